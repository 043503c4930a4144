WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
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
    store_nbr, item_nbr, band, row_number() OVER (PARTITION BY band ORDER BY avg_sales DESC, store_nbr, item_nbr) AS place,
    first_date, last_date, span_days, n_rows, avg_sales, promo_rows, weekdays
FROM recent
WHERE band IS NOT NULL
