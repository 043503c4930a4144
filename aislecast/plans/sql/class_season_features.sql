WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
daily AS (
    SELECT item_class, salesdate, avg(y) AS y FROM sales JOIN products USING (item_nbr) GROUP BY ALL
),
anchors AS (
    SELECT DATE '2016-08-03' + 7 * n::INTEGER AS anchor FROM range(4) AS weeks(n)
    UNION ALL SELECT DATE '2017-05-31' + 7 * n::INTEGER AS anchor FROM range(9) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT item_class, anchor, k, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT item_class FROM daily)
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 729) AS back(k))
    LEFT JOIN daily USING (item_class, salesdate)
)
SELECT
    item_class, anchor, i::INTEGER AS horizon,
    sum(y) FILTER (k BETWEEN 1 AND 364) AS ly_sum,
    sum(y) FILTER (k = 364 - i) AS ly_day,
    sum(y) FILTER (k + 7 * (i // 7) BETWEEN 358 AND 364) AS ly_week,
    sum(y) FILTER (k BETWEEN 365 AND 728) AS l2y_sum,
    sum(y) FILTER (k = 728 - i) AS l2y_day,
    sum(y) FILTER (k + 7 * (i // 7) BETWEEN 722 AND 728) AS l2y_week,
    ly_day / nullif(ly_sum, 0) AS day_share,
    ly_week / nullif(ly_sum, 0) AS week_share
FROM days, range(16) AS horizons(i)
GROUP BY item_class, anchor, i
