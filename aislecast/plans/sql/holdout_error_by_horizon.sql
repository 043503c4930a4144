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
    salesdate, (salesdate - DATE '2017-07-26')::INTEGER AS horizon, count(*) AS n_rows,
    sqrt(sum(w * (lf - la) ** 2) / sum(w)) AS nwrmsle,
    (SELECT sqrt(sum(w * (lf - la) ** 2) / sum(w)) FROM scored WHERE salesdate <= today.salesdate) AS nwrmsle_to_date,
    avg(CASE WHEN f = 0 OR a = 0 THEN 2 ELSE 2 * abs(f - a) / (f + a) END) FILTER (recorded) AS smape
FROM scored AS today
GROUP BY salesdate
