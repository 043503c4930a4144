WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
lives AS (
    SELECT
        store_nbr, item_nbr,
        CASE
            WHEN future_rows IS NULL THEN 'o'
            WHEN history_rows IS NULL THEN 'n'
            WHEN first_date >= DATE '2016-08-01' THEN 'p'
            ELSE 'm'
        END AS life,
        first_date, coalesce(history_rows, 0) AS history_rows, coalesce(future_rows, 0) AS future_rows
    FROM (SELECT store_nbr, item_nbr, min(salesdate) AS first_date, count(*) AS history_rows FROM sales GROUP BY ALL)
    FULL JOIN (SELECT store_nbr, item_nbr, count(*) AS future_rows FROM future_days GROUP BY ALL) USING (store_nbr, item_nbr)
),
stacked AS (
    SELECT 'actual' AS kind, store_nbr, item_nbr, salesdate, unit_sales AS units, 0 AS fcst, onpromotion FROM sales
    UNION ALL
    SELECT 'forecast', store_nbr, item_nbr, salesdate, 0, round(unit_sales, 3), onpromotion
    FROM future_days JOIN (SELECT DISTINCT * FROM forecast_files WHERE file_name = 'base') USING (row_id)
)
SELECT
    kind, store_nbr, item_nbr, salesdate, units::DECIMAL(18, 3) AS units, fcst::DECIMAL(18, 3) AS fcst,
    (onpromotion IS TRUE)::INTEGER AS promo, life
FROM stacked JOIN lives USING (store_nbr, item_nbr)
