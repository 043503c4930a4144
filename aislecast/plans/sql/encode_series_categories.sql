WITH coded AS (
    SELECT
        store_nbr, item_nbr,
        (dense_rank() OVER (ORDER BY store_nbr) - 1)::INTEGER AS store_code,
        (dense_rank() OVER (ORDER BY store_type) - 1)::INTEGER AS type_code,
        (dense_rank() OVER (ORDER BY store_cluster) - 1)::INTEGER AS cluster_code,
        (dense_rank() OVER (ORDER BY item_family) - 1)::INTEGER AS family_code,
        (dense_rank() OVER (ORDER BY item_class) - 1)::INTEGER AS class_code,
        (dense_rank() OVER (ORDER BY city) - 1)::INTEGER AS city_code,
        (dense_rank() OVER (ORDER BY store_state) - 1)::INTEGER AS state_code,
        10 * count(*) OVER (PARTITION BY store_nbr) AS store_count,
        10 * count(*) OVER (PARTITION BY store_type) AS type_count,
        10 * count(*) OVER (PARTITION BY store_cluster) AS cluster_count,
        10 * count(*) OVER (PARTITION BY item_family) AS family_count,
        10 * count(*) OVER (PARTITION BY item_class) AS class_count
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM daily_sales WHERE salesdate >= DATE '2017-01-01')
    JOIN products USING (item_nbr)
    JOIN (SELECT DISTINCT * FROM stores) USING (store_nbr)
),
blocks AS (
    SELECT
        max(store_code) + 1 AS type_start,
        type_start + max(type_code) + 1 AS cluster_start,
        cluster_start + max(cluster_code) + 1 AS family_start,
        family_start + max(family_code) + 1 AS class_start,
        class_start + max(class_code) + 1 AS hot_width
    FROM coded
)
SELECT
    coded.*,
    hot_width,
    [
        store_code,
        type_start + type_code,
        cluster_start + cluster_code,
        family_start + family_code,
        class_start + class_code
    ] AS hot_positions
FROM coded, blocks
