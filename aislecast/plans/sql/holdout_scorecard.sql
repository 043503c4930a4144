WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
scored AS (
    SELECT
        store_nbr, item_nbr, salesdate, row_id IS NOT NULL AS recorded, CASE WHEN perishable = 1 THEN 1.25 ELSE 1 END::DOUBLE AS w,
        greatest(pred_sales, 0)::DOUBLE AS f, greatest(unit_sales, 0)::DOUBLE AS a, ln(1 + f) AS lf, ln(1 + a) AS la
    FROM (SELECT DISTINCT * FROM holdout_forecast WHERE pred_sales IS NOT NULL)
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
    JOIN products USING (item_nbr)
)
SELECT
    segment, count(*) AS n_rows, min(salesdate) AS first_date, max(salesdate) AS last_date,
    sqrt(sum(w * (lf - la) ** 2) / sum(w)) AS nwrmsle,
    avg((lf - la) ** 2) AS log_mse,
    sum(lf) / nullif(sum(la), 0) - 1 AS log_bias,
    sum(f) / nullif(sum(a), 0) - 1 AS unit_bias,
    sum(abs(f - a)) / nullif(sum(a), 0) AS wmape,
    abs(sum(ln(1 + abs(lf - la))) - sum(la)) / nullif(sum(la), 0) AS log_wmape,
    sum(lf) AS sum_log_pred,
    avg(lf) AS mean_log_pred
FROM (
    SELECT 'all' AS segment, * FROM scored
    UNION ALL
    SELECT CASE WHEN salesdate < DATE '2017-07-31' THEN 'p1' ELSE 'p2' END, * FROM scored
)
GROUP BY ALL
