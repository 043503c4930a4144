WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
scored AS (
    SELECT
        store_nbr, item_nbr, salesdate, row_id IS NOT NULL AS recorded,
        greatest(pred_sales, 0)::DOUBLE AS f, greatest(unit_sales, 0)::DOUBLE AS a, ln(1 + f) AS lf, ln(1 + a) AS la
    FROM (SELECT DISTINCT * FROM holdout_forecast WHERE pred_sales IS NOT NULL)
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
),
curves AS (
    SELECT
        a,
        sum(a) OVER by_forecast / nullif(sum(a) OVER (), 0) - row_number() OVER by_forecast / count(*) OVER () AS lead,
        sum(a) OVER by_actual / nullif(sum(a) OVER (), 0) - row_number() OVER by_actual / count(*) OVER () AS best_lead
    FROM scored
    WINDOW by_forecast AS (ORDER BY f DESC, store_nbr, item_nbr, salesdate), by_actual AS (ORDER BY a DESC, store_nbr, item_nbr, salesdate)
)
SELECT
    count(*) AS n_rows, avg(lead) AS gini_forecast, avg(best_lead) AS gini_best,
    CASE WHEN min(a) < max(a) THEN gini_forecast / gini_best END AS normalized_gini
FROM curves
