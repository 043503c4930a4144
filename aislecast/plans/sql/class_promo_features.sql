WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
promoted AS (
    SELECT store_nbr, item_nbr, salesdate, 1 AS p FROM daily_sales WHERE onpromotion
    UNION
    SELECT store_nbr, item_nbr, salesdate, 1 FROM future_days WHERE onpromotion
),
anchors AS (
    SELECT DATE '2017-06-07' + 7 * n::INTEGER AS anchor FROM range(8) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y, coalesce(p, 0) AS p
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(-15, 64) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
    LEFT JOIN promoted USING (store_nbr, item_nbr, salesdate)
),
shelves AS (
    SELECT store_nbr, item_class, salesdate, sum(y) AS s, sum(p) AS c
    FROM sales FULL JOIN promoted USING (store_nbr, item_nbr, salesdate) JOIN products USING (item_nbr)
    GROUP BY ALL
),
joined AS (
    SELECT store_nbr, item_nbr, anchor, k, p, class_items, coalesce(s, 0) AS s, coalesce(c, 0)::BIGINT AS c
    FROM (SELECT *, anchor - k::INTEGER AS salesdate FROM days)
    JOIN (SELECT *, count(*) OVER (PARTITION BY item_class) AS class_items FROM products) USING (item_nbr)
    LEFT JOIN shelves USING (store_nbr, item_class, salesdate)
)
SELECT
    store_nbr, item_nbr, anchor, class_items,
    avg(s) FILTER (k BETWEEN 1 AND 3) AS class_mean_3,
    avg(s) FILTER (k BETWEEN 1 AND 7) AS class_mean_7,
    avg(s) FILTER (k BETWEEN 1 AND 14) AS class_mean_14,
    avg(s) FILTER (k BETWEEN 1 AND 28) AS class_mean_28,
    avg(s) FILTER (k BETWEEN 1 AND 63) AS class_mean_63,
    sum(c) FILTER (k BETWEEN 1 AND 14)::BIGINT AS class_promo_14,
    sum(c) FILTER (k BETWEEN 1 AND 28)::BIGINT AS class_promo_28,
    sum(c) FILTER (k BETWEEN 1 AND 63)::BIGINT AS class_promo_63,
    sum(c / class_items) FILTER (k BETWEEN 1 AND 14) AS promo_per_item_14,
    sum(c / class_items) FILTER (k BETWEEN 1 AND 28) AS promo_per_item_28,
    sum(c / class_items) FILTER (k BETWEEN 1 AND 63) AS promo_per_item_63,
    max(c) FILTER (k = 0) AS class_day_0,
    max(c) FILTER (k = -1) AS class_day_1,
    max(c) FILTER (k = -2) AS class_day_2,
    max(c) FILTER (k = -3) AS class_day_3,
    max(c) FILTER (k = -4) AS class_day_4,
    max(c) FILTER (k = -5) AS class_day_5,
    max(c) FILTER (k = -6) AS class_day_6,
    max(c) FILTER (k = -7) AS class_day_7,
    max(c) FILTER (k = -8) AS class_day_8,
    max(c) FILTER (k = -9) AS class_day_9,
    max(c) FILTER (k = -10) AS class_day_10,
    max(c) FILTER (k = -11) AS class_day_11,
    max(c) FILTER (k = -12) AS class_day_12,
    max(c) FILTER (k = -13) AS class_day_13,
    max(c) FILTER (k = -14) AS class_day_14,
    max(c) FILTER (k = -15) AS class_day_15,
    max(p / nullif(c, 0)) FILTER (k = 0) AS own_share_0,
    max(p / nullif(c, 0)) FILTER (k = -1) AS own_share_1,
    max(p / nullif(c, 0)) FILTER (k = -2) AS own_share_2,
    max(p / nullif(c, 0)) FILTER (k = -3) AS own_share_3,
    max(p / nullif(c, 0)) FILTER (k = -4) AS own_share_4,
    max(p / nullif(c, 0)) FILTER (k = -5) AS own_share_5,
    max(p / nullif(c, 0)) FILTER (k = -6) AS own_share_6,
    max(p / nullif(c, 0)) FILTER (k = -7) AS own_share_7,
    max(p / nullif(c, 0)) FILTER (k = -8) AS own_share_8,
    max(p / nullif(c, 0)) FILTER (k = -9) AS own_share_9,
    max(p / nullif(c, 0)) FILTER (k = -10) AS own_share_10,
    max(p / nullif(c, 0)) FILTER (k = -11) AS own_share_11,
    max(p / nullif(c, 0)) FILTER (k = -12) AS own_share_12,
    max(p / nullif(c, 0)) FILTER (k = -13) AS own_share_13,
    max(p / nullif(c, 0)) FILTER (k = -14) AS own_share_14,
    max(p / nullif(c, 0)) FILTER (k = -15) AS own_share_15
FROM joined
GROUP BY ALL
