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
recent AS (
    SELECT
        store_nbr, item_nbr, min(salesdate) AS first_date, max(salesdate) AS last_date,
        (last_date - first_date + 1)::INTEGER AS span_days, count(*) AS n_rows, avg(unit_sales) AS avg_sales,
        count(*) FILTER (onpromotion) AS promo_rows, count(DISTINCT isodow(salesdate))::INTEGER AS weekdays,
        CASE
            WHEN last_date BETWEEN DATE '2017-07-15' AND DATE '2017-08-03' AND avg_sales > 5 THEN 'early'
            WHEN last_date BETWEEN DATE '2017-08-04' AND DATE '2017-08-09' AND avg_sales > 50 THEN 'late'
        END AS band
    FROM sales
    WHERE salesdate > DATE '2017-05-01' AND NOT (item_nbr = 30000001 AND store_nbr IN (5, 9))
    GROUP BY store_nbr, item_nbr
)
SELECT
    row_id,
    CASE
        WHEN last_sales.last_date <= DATE '2017-07-15' THEN 'discontinued'
        WHEN NOT onpromotion AND isodow(salesdate) = 3 AND wednesday_rows > 0 THEN 'wednesday'
        WHEN NOT onpromotion AND salesdate BETWEEN promo_start AND promo_end THEN 'promo_gap'
        WHEN band IS NOT NULL THEN 'stopped'
    END AS rule_name,
    CASE WHEN rule_name IS NULL THEN base ELSE 0 END AS unit_sales
FROM forecast
LEFT JOIN last_sales USING (store_nbr, item_nbr)
LEFT JOIN always_promoted USING (store_nbr, item_nbr)
LEFT JOIN continued USING (store_nbr, item_nbr)
LEFT JOIN recent USING (store_nbr, item_nbr)
