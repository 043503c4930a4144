WITH forecast AS (
    SELECT future_days.*, coalesce(unit_sales, 0)::DECIMAL(15, 4) AS base
    FROM future_days
    LEFT JOIN (SELECT DISTINCT * FROM forecast_files WHERE file_name = 'base') USING (row_id)
),
last_sales AS (
    SELECT store_nbr, item_nbr, max(salesdate) AS last_date FROM daily_sales GROUP BY ALL
)
SELECT
    row_id, last_date,
    CASE WHEN last_date <= DATE '2017-05-16' THEN 0 ELSE base END AS units_90,
    CASE WHEN last_date <= DATE '2017-06-16' THEN 0 ELSE base END AS units_60,
    CASE WHEN last_date <= DATE '2017-07-01' THEN 0 ELSE base END AS units_45,
    CASE WHEN last_date <= DATE '2017-07-15' THEN 0 ELSE base END AS units_30
FROM forecast LEFT JOIN last_sales USING (store_nbr, item_nbr)
