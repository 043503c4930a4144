WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
always_promoted AS (
    SELECT store_nbr, item_nbr, count(*) AS wednesday_rows
    FROM sales
    WHERE salesdate > DATE '2017-01-01' AND isodow(salesdate) = 3
    GROUP BY ALL
    HAVING bool_and(onpromotion IS TRUE)
),
both_frames AS (
    SELECT 'train' AS frame, * FROM sales
    UNION ALL BY NAME
    SELECT 'test' AS frame, * FROM future_days
)
SELECT
    frame, store_nbr, item_nbr, salesdate, row_id, y AS log_sales,
    CASE WHEN wednesday_rows > 0 AND isodow(salesdate) = 3 THEN false ELSE onpromotion END AS onpromotion
FROM both_frames LEFT JOIN always_promoted USING (store_nbr, item_nbr)
