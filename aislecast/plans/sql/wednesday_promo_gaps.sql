WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
always_promoted AS (
    SELECT store_nbr, item_nbr, count(*) AS wednesday_rows
    FROM sales
    WHERE salesdate > DATE '2017-01-01' AND isodow(salesdate) = 3
    GROUP BY ALL
    HAVING bool_and(onpromotion IS TRUE)
)
SELECT row_id, store_nbr, item_nbr, salesdate, wednesday_rows
FROM future_days JOIN always_promoted USING (store_nbr, item_nbr)
WHERE isodow(salesdate) = 3 AND NOT onpromotion
