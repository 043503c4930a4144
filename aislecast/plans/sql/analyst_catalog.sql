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
),
always_promoted AS (
    SELECT store_nbr, item_nbr, count(*) AS wednesday_rows
    FROM sales
    WHERE salesdate > DATE '2017-01-01' AND isodow(salesdate) = 3
    GROUP BY ALL
    HAVING bool_and(onpromotion IS TRUE)
),
continued AS (
    SELECT store_nbr, item_nbr, min(salesdate) AS promo_start, max(salesdate) AS promo_end
    FROM future_days
    WHERE onpromotion
    GROUP BY ALL
    HAVING count_if(salesdate > DATE '2017-08-15') BETWEEN 11 AND 15
        AND count_if(salesdate BETWEEN DATE '2017-08-16' AND DATE '2017-08-18') >= 2
),
gaps AS (
    SELECT store_nbr, item_nbr, count(*) AS gap_rows, sum(fcst) AS gap_fcst
    FROM (
        SELECT stacked.* FROM stacked JOIN always_promoted USING (store_nbr, item_nbr) WHERE isodow(salesdate) = 3
        UNION ALL
        SELECT stacked.*
        FROM stacked JOIN continued USING (store_nbr, item_nbr) LEFT JOIN always_promoted USING (store_nbr, item_nbr)
        WHERE salesdate BETWEEN promo_start AND promo_end AND (wednesday_rows IS NULL OR isodow(salesdate) <> 3)
    )
    WHERE kind = 'forecast' AND NOT onpromotion
    GROUP BY ALL
),
totals AS (
    SELECT
        store_nbr, item_nbr, count(*) FILTER (kind = 'actual') AS actual_rows,
        count(*) FILTER (kind = 'forecast') AS forecast_rows, sum(units) AS total_units, sum(fcst) AS total_fcst
    FROM stacked
    GROUP BY ALL
)
SELECT
    store_nbr, item_nbr, life, actual_rows, forecast_rows, total_units::DECIMAL(28, 3) AS total_units,
    coalesce(total_fcst, 0)::DECIMAL(28, 3) AS total_fcst, wednesday_rows, promo_start, promo_end,
    coalesce(gap_rows, 0) AS gap_rows, coalesce(gap_fcst, 0)::DECIMAL(28, 3) AS gap_fcst
FROM totals
JOIN lives USING (store_nbr, item_nbr)
LEFT JOIN always_promoted USING (store_nbr, item_nbr)
LEFT JOIN continued USING (store_nbr, item_nbr)
LEFT JOIN gaps USING (store_nbr, item_nbr)
