WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
days AS (
    SELECT store_nbr, item_nbr, n, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate BETWEEN DATE '2017-05-31' AND DATE '2017-08-15')
    CROSS JOIN (SELECT n, DATE '2017-05-31' + n::INTEGER AS salesdate FROM range(77) AS days(n))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
)
SELECT
    store_nbr, item_nbr,
    list(y ORDER BY n) FILTER (n // 7 = 0) AS w_20170531,
    list(y ORDER BY n) FILTER (n // 7 = 1) AS w_20170607,
    list(y ORDER BY n) FILTER (n // 7 = 2) AS w_20170614,
    list(y ORDER BY n) FILTER (n // 7 = 3) AS w_20170621,
    list(y ORDER BY n) FILTER (n // 7 = 4) AS w_20170628,
    list(y ORDER BY n) FILTER (n // 7 = 5) AS w_20170705,
    list(y ORDER BY n) FILTER (n // 7 = 6) AS w_20170712,
    list(y ORDER BY n) FILTER (n // 7 = 7) AS w_20170719,
    list(y ORDER BY n) FILTER (n // 7 = 8) AS w_20170726,
    list(y ORDER BY n) FILTER (n // 7 = 9) AS w_20170802,
    list(y ORDER BY n) FILTER (n // 7 = 10) AS w_20170809
FROM days
GROUP BY ALL
