WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
forecast AS (
    SELECT future_days.*, coalesce(unit_sales, 0)::DECIMAL(15, 4) AS base
    FROM future_days
    LEFT JOIN (SELECT DISTINCT * FROM forecast_files WHERE file_name = 'base') USING (row_id)
),
rates AS (
    SELECT item_nbr, avg(total) / 14 AS item_rate
    FROM (SELECT store_nbr, item_nbr, sum(unit_sales) AS total FROM sales GROUP BY ALL HAVING min(salesdate) >= DATE '2017-08-02')
    GROUP BY ALL
)
SELECT
    row_id, item_rate, (base = 0 AND item_rate > 0) IS TRUE AS filled,
    CASE WHEN filled THEN item_rate ELSE base END AS unit_sales
FROM forecast LEFT JOIN rates USING (item_nbr)
