WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
both_frames AS (
    SELECT 'train' AS frame, * FROM sales
    UNION ALL BY NAME
    SELECT 'test' AS frame, * FROM future_days
),
pairs AS (
    SELECT store_nbr, item_nbr, CASE WHEN min(salesdate) <= DATE '2016-08-10' THEN 'mature' ELSE 'partial' END AS segment
    FROM sales
    GROUP BY ALL
)
SELECT frame, store_nbr, item_nbr, salesdate, row_id, coalesce(segment, 'new') AS segment, unit_sales, onpromotion
FROM both_frames LEFT JOIN pairs USING (store_nbr, item_nbr)
