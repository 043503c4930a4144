WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
)
SELECT
    store_nbr, item_nbr, min(salesdate) AS first_date, max(salesdate) AS last_date, count(*) AS n_rows,
    sum(unit_sales)::DECIMAL(28, 3) AS total_units, count(*) FILTER (onpromotion) AS promo_rows,
    count(DISTINCT isodow(salesdate))::INTEGER AS weekdays, max(salesdate) <= DATE '2017-07-15' AS discontinued
FROM sales
GROUP BY ALL
