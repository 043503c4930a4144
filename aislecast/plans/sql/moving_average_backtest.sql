WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
anchors AS (
    SELECT DATE '2017-07-26' AS anchor
),
history AS (
    SELECT * FROM sales JOIN anchors ON salesdate >= DATE '2016-08-01' AND salesdate < anchor
),
grid AS (
    SELECT anchor, store_nbr, item_nbr, isodow(salesdate) AS dow, age, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT anchor, store_nbr, item_nbr FROM history)
    JOIN (SELECT DISTINCT anchor, salesdate, max(salesdate) OVER (PARTITION BY anchor) - salesdate AS age FROM history)
        USING (anchor)
    LEFT JOIN history USING (anchor, store_nbr, item_nbr, salesdate)
),
levels AS (
    SELECT anchor, store_nbr, item_nbr, list_median([
        avg(y), avg(y) FILTER (age < 112), avg(y) FILTER (age < 56), avg(y) FILTER (age < 28),
        avg(y) FILTER (age < 14), avg(y) FILTER (age < 7), avg(y) FILTER (age < 3), avg(y) FILTER (age < 1)
    ]) AS level
    FROM grid
    GROUP BY ALL
),
model AS (
    SELECT anchor, store_nbr, item_nbr, dow, level * m / nullif(avg(m) OVER (PARTITION BY anchor, store_nbr, item_nbr), 0) AS f
    FROM (SELECT anchor, store_nbr, item_nbr, dow, avg(y) AS m FROM grid GROUP BY ALL)
    JOIN levels USING (anchor, store_nbr, item_nbr)
)
SELECT
    store_nbr, item_nbr, salesdate, greatest(unit_sales, 0)::DOUBLE AS actual,
    (exp(coalesce(f, 0)) - 1) * CASE WHEN onpromotion THEN 1.25 ELSE 1 END AS pred_sales,
    CASE WHEN perishable = 1 THEN 1.25 ELSE 1 END::DOUBLE AS weight
FROM (SELECT *, isodow(salesdate) AS dow FROM sales WHERE salesdate BETWEEN DATE '2017-07-26' AND DATE '2017-08-10')
LEFT JOIN model USING (store_nbr, item_nbr, dow)
LEFT JOIN products USING (item_nbr)
