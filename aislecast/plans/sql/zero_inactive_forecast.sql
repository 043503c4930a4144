WITH forecast AS (
    SELECT future_days.*, coalesce(unit_sales, 0)::DECIMAL(15, 4) AS base
    FROM future_days
    LEFT JOIN (SELECT DISTINCT * FROM forecast_files WHERE file_name = 'base') USING (row_id)
),
last_sales AS (
    SELECT store_nbr, item_nbr, max(salesdate) AS last_date FROM daily_sales GROUP BY ALL
),
summer_months AS (
    SELECT store_nbr, item_nbr, count(DISTINCT month(salesdate)) AS months
    FROM daily_sales
    WHERE unit_sales > 0 AND salesdate BETWEEN DATE '2017-06-01' AND DATE '2017-07-31'
    GROUP BY ALL
)
SELECT
    row_id, last_date IS NULL AS no_history,
    item_nbr NOT IN (SELECT item_nbr FROM daily_sales WHERE salesdate > DATE '2017-08-10') AS item_idle,
    months IS DISTINCT FROM 2 AS quiet_month,
    CASE WHEN last_date IS NULL OR months IS DISTINCT FROM 2 THEN 0
        WHEN item_nbr IN (SELECT item_nbr FROM daily_sales WHERE salesdate > DATE '2017-08-10') THEN base
        ELSE 0
    END AS unit_sales
FROM forecast LEFT JOIN last_sales USING (store_nbr, item_nbr) LEFT JOIN summer_months USING (store_nbr, item_nbr)
