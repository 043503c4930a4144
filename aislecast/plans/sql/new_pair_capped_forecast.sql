WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
forecast AS (
    SELECT future_days.*, coalesce(unit_sales, 0)::DECIMAL(15, 4) AS base
    FROM future_days
    LEFT JOIN (SELECT DISTINCT * FROM forecast_files WHERE file_name = 'base') USING (row_id)
),
last_sales AS (
    SELECT store_nbr, item_nbr, max(salesdate) AS last_date FROM daily_sales GROUP BY ALL
),
launches AS (
    SELECT * FROM sales WHERE salesdate >= DATE '2016-08-01'
    QUALIFY min(salesdate) OVER (PARTITION BY store_nbr, item_nbr) >= DATE '2017-08-07'
)
SELECT
    row_id, last_date IS NULL AND rate IS NOT NULL AS replaced,
    CASE WHEN replaced THEN rate ELSE base END AS unit_sales,
    CASE WHEN replaced THEN least(rate, 0.1) ELSE base END AS capped_sales
FROM forecast
LEFT JOIN last_sales USING (store_nbr, item_nbr)
LEFT JOIN (SELECT item_nbr, avg(unit_sales) / 9 AS rate FROM launches GROUP BY ALL) USING (item_nbr)
