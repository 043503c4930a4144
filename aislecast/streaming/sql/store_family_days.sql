WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
)
SELECT store_nbr, item_family, salesdate, count(*) AS n_rows, sum(y) AS log_sales, avg(y) AS avg_log_sales
FROM sales JOIN products USING (item_nbr)
GROUP BY ALL
