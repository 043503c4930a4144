WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
sold AS (
    SELECT store_nbr, item_nbr, sum(unit_sales)::DECIMAL(28, 3) AS total_units, min(salesdate) AS first_date
    FROM sales
    GROUP BY ALL
)
SELECT 'dropped' AS change_kind, store_nbr, item_nbr, total_units FROM sold ANTI JOIN future_days USING (store_nbr, item_nbr)
UNION
SELECT 'recent', store_nbr, item_nbr, total_units FROM sold WHERE first_date > DATE '2017-07-01'
UNION
SELECT 'new', store_nbr, item_nbr, NULL FROM future_days ANTI JOIN sold USING (store_nbr, item_nbr)
