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
)
SELECT
    life, count(DISTINCT (store_nbr, item_nbr)) AS n_pairs, count(row_id) AS future_rows,
    count(row_id) FILTER (coalesce(unit_sales, 0) = 0) AS zero_rows,
    coalesce(sum(unit_sales), 0)::DECIMAL(35, 4) AS forecast_units
FROM lives
LEFT JOIN future_days USING (store_nbr, item_nbr)
LEFT JOIN (SELECT DISTINCT * FROM forecast_files WHERE file_name = 'base') USING (row_id)
GROUP BY life
