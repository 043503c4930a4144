WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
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
),
calendar AS (
    SELECT fiscal_weeks.*, n::INTEGER AS daynumber, startdate - 26 + n::INTEGER AS salesdate
    FROM fiscal_weeks, range(1, 8) AS days(n)
    WHERE yearplusweekno BETWEEN 201301 AND 201801
)
SELECT store_nbr, item_nbr, salesdate, greatest(unit_sales, 0)::DECIMAL(18, 3) AS units, coalesce(p, 0) AS promo
FROM spans
JOIN (SELECT DISTINCT salesdate FROM calendar) ON salesdate BETWEEN first_date AND last_date
LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
LEFT JOIN promoted USING (store_nbr, item_nbr, salesdate)
