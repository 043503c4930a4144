WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
promoted AS (
    SELECT store_nbr, item_nbr, salesdate, 1 AS p FROM daily_sales WHERE onpromotion
    UNION
    SELECT store_nbr, item_nbr, salesdate, 1 FROM future_days WHERE onpromotion
),
anchors AS (
    SELECT DATE '2017-06-07' + 7 * n::INTEGER AS anchor FROM range(10) AS weeks(n)
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y, coalesce(p, 0) AS p
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(-15, 365) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
    LEFT JOIN promoted USING (store_nbr, item_nbr, salesdate)
)
SELECT
    store_nbr, item_nbr, anchor, h::INTEGER AS horizon, anchor + h::INTEGER AS target_date,
    max(y) FILTER (k = -h) AS label_log,
    max(p) FILTER (k = -h) AS promo,
    max(y) FILTER (k = 364 - h) AS ly_day,
    avg(y) FILTER (k BETWEEN 1 AND 7) AS mean_7,
    avg(y) FILTER (k BETWEEN 1 AND 30) AS mean_30,
    avg(y) FILTER (k BETWEEN 1 AND 140) AS mean_140,
    avg(y) FILTER (k BETWEEN 1 AND 28 AND (k + h) % 7 = 0) AS dow_4,
    avg(y) FILTER (k BETWEEN 1 AND 140 AND (k + h) % 7 = 0) AS dow_20,
    avg(y) FILTER (k BETWEEN 1 AND 364 AND (k + h) % 7 = 0) AS dow_52
FROM days, range(16) AS horizons(h)
WHERE (anchor - DATE '2017-06-07') // 7 < CASE WHEN h <= 5 THEN 10 WHEN h <= 12 THEN 9 ELSE 8 END
GROUP BY ALL
