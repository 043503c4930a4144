WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
both_frames AS (
    SELECT 'train' AS frame, * FROM sales
    UNION ALL BY NAME
    SELECT 'test' AS frame, * FROM future_days
),
spans AS (
    SELECT store_nbr, item_nbr, min(salesdate) AS first_date, max(salesdate) AS last_date FROM both_frames GROUP BY ALL
),
promoted AS (
    SELECT store_nbr, item_nbr, salesdate, 1 AS p FROM daily_sales WHERE onpromotion
    UNION
    SELECT store_nbr, item_nbr, salesdate, 1 FROM future_days WHERE onpromotion
)
SELECT
    store_nbr, item_nbr, avg(coalesce(y, 0)) FILTER (p IS NULL) AS avg_regular,
    avg(coalesce(y, 0)) FILTER (p = 1) AS avg_promo, avg_promo / avg_regular AS uplift
FROM spans
JOIN (SELECT DATE '2017-01-01' + n::INTEGER AS salesdate FROM range(151) AS days(n))
    ON salesdate BETWEEN first_date AND last_date
LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
LEFT JOIN promoted USING (store_nbr, item_nbr, salesdate)
GROUP BY store_nbr, item_nbr
HAVING count(p) > 0 AND avg_regular > 0
