WITH members AS (
    SELECT store_nbr, item_nbr, grain, key_a, key_b
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM daily_sales WHERE salesdate >= DATE '2017-01-01')
    LEFT JOIN products USING (item_nbr) LEFT JOIN (SELECT DISTINCT * FROM stores) USING (store_nbr)
    CROSS JOIN LATERAL (VALUES
        ('store', store_nbr::VARCHAR, ''),
        ('family_item', item_family::VARCHAR, item_nbr::VARCHAR),
        ('type_item', store_type::VARCHAR, item_nbr::VARCHAR),
        ('cluster_item', store_cluster::VARCHAR, item_nbr::VARCHAR),
        ('type_class', store_type::VARCHAR, item_class::VARCHAR),
        ('perishable_class', perishable::VARCHAR, item_class::VARCHAR),
        ('city_class', city::VARCHAR, item_class::VARCHAR),
        ('state_class', store_state::VARCHAR, item_class::VARCHAR),
        ('cluster_class', store_cluster::VARCHAR, item_class::VARCHAR),
        ('cluster_store', store_cluster::VARCHAR, store_nbr::VARCHAR),
        ('class_store', item_class::VARCHAR, store_nbr::VARCHAR)
    ) AS grains(grain, key_a, key_b)
    WHERE key_a IS NOT NULL AND key_b IS NOT NULL
)
SELECT grain, key_a, key_b, salesdate, sum(txn_count)::BIGINT AS txn_total
FROM members JOIN (SELECT DISTINCT * FROM store_traffic) USING (store_nbr)
WHERE salesdate >= DATE '2017-01-01' AND txn_count IS NOT NULL
GROUP BY ALL
