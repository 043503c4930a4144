WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
listed AS (
    SELECT * FROM sales LEFT JOIN products USING (item_nbr) LEFT JOIN (SELECT DISTINCT * FROM stores) USING (store_nbr)
)
SELECT
    store_nbr, item_nbr,
    (SELECT avg(y) FROM listed WHERE listed.item_family = pairs.item_family) AS family_mean,
    (SELECT avg(y) FROM listed WHERE listed.city = pairs.city) AS city_mean,
    (SELECT avg(y) FROM listed WHERE listed.store_state = pairs.store_state) AS state_mean,
    (SELECT avg(y) FROM listed WHERE listed.store_type = pairs.store_type) AS type_mean
FROM (
    SELECT * FROM (SELECT DISTINCT store_nbr, item_nbr FROM future_days)
    LEFT JOIN products USING (item_nbr) LEFT JOIN (SELECT DISTINCT * FROM stores) USING (store_nbr)
) AS pairs
