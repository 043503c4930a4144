WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
forecast AS (
    SELECT future_days.*, coalesce(unit_sales, 0)::DECIMAL(15, 4) AS base
    FROM future_days
    LEFT JOIN (SELECT DISTINCT * FROM forecast_files WHERE file_name = 'base') USING (row_id)
),
silent AS (
    SELECT
        store_nbr, item_nbr, min(salesdate) AS first_date, max(salesdate) AS last_date,
        (last_date - first_date + 1)::INTEGER AS span_days, sum(unit_sales)::DECIMAL(28, 3) AS total_units,
        total_units::DOUBLE / span_days AS avg_per_day, avg(unit_sales) AS avg_per_row
    FROM sales
    GROUP BY store_nbr, item_nbr
    HAVING last_date <= DATE '2017-05-15'
)
SELECT row_id, store_nbr, item_nbr, salesdate, base AS fcst, silent.* EXCLUDE (store_nbr, item_nbr)
FROM forecast JOIN silent USING (store_nbr, item_nbr)
