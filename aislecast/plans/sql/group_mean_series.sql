WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
members AS (
    SELECT store_nbr, item_nbr, grain, key_a, key_b
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM future_days)
    LEFT JOIN products USING (item_nbr) LEFT JOIN (SELECT DISTINCT * FROM stores) USING (store_nbr)
    CROSS JOIN LATERAL (VALUES
        ('store', store_nbr::VARCHAR, ''),
        ('item', item_nbr::VARCHAR, ''),
        ('family', item_family::VARCHAR, ''),
        ('class', item_class::VARCHAR, ''),
        ('city', city::VARCHAR, ''),
        ('state', store_state::VARCHAR, ''),
        ('type', store_type::VARCHAR, ''),
        ('cluster', store_cluster::VARCHAR, ''),
        ('item_city', item_nbr::VARCHAR, city::VARCHAR),
        ('item_type', item_nbr::VARCHAR, store_type::VARCHAR),
        ('item_cluster', item_nbr::VARCHAR, store_cluster::VARCHAR),
        ('family_city', item_family::VARCHAR, city::VARCHAR),
        ('family_type', item_family::VARCHAR, store_type::VARCHAR),
        ('family_cluster', item_family::VARCHAR, store_cluster::VARCHAR),
        ('store_family', store_nbr::VARCHAR, item_family::VARCHAR),
        ('store_class', store_nbr::VARCHAR, item_class::VARCHAR)
    ) AS grains(grain, key_a, key_b)
    WHERE key_a IS NOT NULL AND key_b IS NOT NULL
)
SELECT grain, key_a, key_b, salesdate, n_members, sum(y / n_members) AS mean_log
FROM (SELECT *, count(*) OVER (PARTITION BY grain, key_a, key_b) AS n_members FROM members)
JOIN sales USING (store_nbr, item_nbr)
WHERE unit_sales > 0
GROUP BY ALL
