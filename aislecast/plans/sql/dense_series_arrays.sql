WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
both_frames AS (
    SELECT 'train' AS frame, * FROM sales
    UNION ALL BY NAME
    SELECT 'test' AS frame, * FROM future_days
),
offered AS (
    SELECT store_nbr, item_nbr, coalesce(min(salesdate), DATE '2017-08-16') AS first_date
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM future_days) LEFT JOIN sales USING (store_nbr, item_nbr)
    GROUP BY ALL
),
leading_rows AS (
    SELECT *, coalesce(unit_sales, -1)::DOUBLE AS u FROM both_frames
    QUALIFY row_number() OVER (PARTITION BY store_nbr, item_nbr, salesdate ORDER BY frame = 'train') = 1
),
items AS (
    SELECT item_nbr, bool_and(unit_sales = round(unit_sales)) AS whole FROM sales GROUP BY ALL
)
SELECT
    store_nbr, item_nbr,
    list(coalesce(u, 0) ORDER BY salesdate) AS units,
    list(ln(1 + greatest(u, 0)) ORDER BY salesdate) AS log_units,
    list(coalesce(onpromotion::INTEGER, 2) ORDER BY salesdate) AS promo,
    list(coalesce(row_id, 0) ORDER BY salesdate) AS row_ids,
    (first_date - DATE '2013-01-01')::INTEGER AS start_index,
    whole IS TRUE AS is_discrete
FROM offered
CROSS JOIN (SELECT d::DATE AS salesdate FROM generate_series(DATE '2013-01-01', DATE '2017-08-31', INTERVAL 1 DAY) AS axis(d))
LEFT JOIN leading_rows USING (store_nbr, item_nbr, salesdate)
LEFT JOIN items USING (item_nbr)
GROUP BY ALL
