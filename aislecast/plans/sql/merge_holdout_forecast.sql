WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
)
SELECT
    store_nbr, item_nbr, salesdate, greatest(unit_sales, 0)::DECIMAL(18, 3) AS units,
    CASE WHEN hit THEN round(pred_sales, 3) ELSE 0 END::DECIMAL(18, 3) AS fcst, hit IS TRUE AS matched
FROM sales LEFT JOIN (SELECT DISTINCT *, true AS hit FROM holdout_forecast) USING (store_nbr, item_nbr, salesdate)
