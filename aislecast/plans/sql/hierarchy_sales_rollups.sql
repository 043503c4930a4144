WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
members AS (
    SELECT store_nbr, item_nbr, grain, key_a, key_b
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM daily_sales WHERE salesdate >= DATE '2017-01-01')
    LEFT JOIN products USING (item_nbr) LEFT JOIN (SELECT DISTINCT * FROM stores) USING (store_nbr)
    CROSS JOIN LATERAL (VALUES
        ('store', store_nbr::VARCHAR, ''),
        ('item', item_nbr::VARCHAR, ''),
        ('class', item_class::VARCHAR, ''),
        ('perishable', perishable::VARCHAR, ''),
        ('family_item', item_family::VARCHAR, item_nbr::VARCHAR),
        ('cluster_item', store_cluster::VARCHAR, item_nbr::VARCHAR),
        ('state_item', store_state::VARCHAR, item_nbr::VARCHAR),
        ('type_item', store_type::VARCHAR, item_nbr::VARCHAR),
        ('city_item', city::VARCHAR, item_nbr::VARCHAR),
        ('perishable_class', perishable::VARCHAR, item_class::VARCHAR),
        ('type_class', store_type::VARCHAR, item_class::VARCHAR),
        ('city_class', city::VARCHAR, item_class::VARCHAR),
        ('state_class', store_state::VARCHAR, item_class::VARCHAR),
        ('cluster_class', store_cluster::VARCHAR, item_class::VARCHAR),
        ('state_cluster', store_state::VARCHAR, store_cluster::VARCHAR),
        ('cluster_store', store_cluster::VARCHAR, store_nbr::VARCHAR),
        ('class_store', item_class::VARCHAR, store_nbr::VARCHAR)
    ) AS grains(grain, key_a, key_b)
    WHERE key_a IS NOT NULL AND key_b IS NOT NULL
)
SELECT grain, key_a, key_b, salesdate, sum(y) AS log_sales, count(*) AS n_rows
FROM members JOIN sales USING (store_nbr, item_nbr)
WHERE salesdate >= DATE '2017-01-01'
GROUP BY ALL
