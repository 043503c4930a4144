WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
offered AS (
    SELECT store_nbr, item_nbr, coalesce(min(salesdate), DATE '2017-08-16') AS first_date
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM future_days) LEFT JOIN sales USING (store_nbr, item_nbr)
    GROUP BY ALL
),
days AS (
    SELECT store_nbr, item_nbr, salesdate, first_date, coalesce(y, 0) AS y, coalesce(unit_sales, 0) AS u
    FROM (SELECT *, unnest(generate_series(first_date, DATE '2017-08-31', INTERVAL 1 DAY))::DATE AS salesdate FROM offered)
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
)
SELECT
    store_nbr, item_nbr, salesdate, y AS log_units,
    lag(y, 1, 0) OVER by_date AS lag_1,
    lag(y, 7, 0) OVER by_date AS lag_7,
    lag(y, 14, 0) OVER by_date AS lag_14,
    lag(y, 16, 0) OVER by_date AS lag_16,
    lag(y, 21, 0) OVER by_date AS lag_21,
    lag(y, 28, 0) OVER by_date AS lag_28,
    lag(y, 35, 0) OVER by_date AS lag_35,
    lag(y, 91, 0) OVER by_date AS lag_91,
    lag(y, 182, 0) OVER by_date AS lag_182,
    lag(y, 365, 0) OVER by_date AS lag_365,
    lag(y, 730, 0) OVER by_date AS lag_730,
    lag(y, 1095, 0) OVER by_date AS lag_1095,
    u = 0 AS is_zero,
    u < 0 AS is_negative,
    floor(ln(1 + (salesdate - first_date)))::INTEGER AS age_bucket,
    coalesce(avg(y) FILTER (salesdate <= DATE '2017-08-15') OVER (PARTITION BY store_nbr, item_nbr), 0) AS series_mean,
    y - series_mean AS centred
FROM days
WINDOW by_date AS (PARTITION BY store_nbr, item_nbr ORDER BY salesdate)
