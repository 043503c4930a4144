WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
both_frames AS (
    SELECT 'train' AS frame, * FROM sales
    UNION ALL BY NAME
    SELECT 'test' AS frame, * FROM future_days
),
pairs AS (
    SELECT store_nbr, item_nbr, avg((onpromotion IS TRUE)::INTEGER) > 0.5 OR min(salesdate) > DATE '2017-05-01' AS hit
    FROM sales
    GROUP BY ALL
)
SELECT
    frame, store_nbr, item_nbr, salesdate, row_id, hit IS TRUE AS is_reset,
    CASE WHEN hit THEN false ELSE onpromotion END AS onpromotion
FROM both_frames LEFT JOIN pairs USING (store_nbr, item_nbr)
