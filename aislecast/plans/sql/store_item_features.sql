WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
always_promoted AS (
    SELECT store_nbr, item_nbr, count(*) AS wednesday_rows
    FROM sales
    WHERE salesdate > DATE '2017-01-01' AND isodow(salesdate) = 3
    GROUP BY ALL
    HAVING bool_and(onpromotion IS TRUE)
),
promoted AS (
    SELECT store_nbr, item_nbr, salesdate, 1 AS p FROM daily_sales WHERE onpromotion
    UNION
    SELECT store_nbr, item_nbr, salesdate, 1 FROM future_days WHERE onpromotion
),
cleaned AS (
    SELECT promoted.* FROM promoted LEFT JOIN always_promoted USING (store_nbr, item_nbr)
    WHERE wednesday_rows IS NULL OR isodow(salesdate) <> 3
),
anchors AS (
    SELECT DATE '2014-08-06' + 7 * n::INTEGER AS anchor FROM range(4) AS weeks(n)
    UNION ALL SELECT DATE '2015-08-05' + 7 * n::INTEGER AS anchor FROM range(4) AS weeks(n)
    UNION ALL SELECT DATE '2016-08-03' + 7 * n::INTEGER AS anchor FROM range(4) AS weeks(n)
    UNION ALL SELECT DATE '2017-05-31' + 7 * n::INTEGER AS anchor FROM range(9) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y, coalesce(p, 0) AS p
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2013-05-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(-15, 425) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
    LEFT JOIN cleaned USING (store_nbr, item_nbr, salesdate)
)
SELECT
    store_nbr, item_nbr, anchor,
    avg(y) FILTER (k = 1) AS mean_1,
    avg(y) FILTER (k BETWEEN 1 AND 3) AS mean_3,
    avg(y) FILTER (k BETWEEN 1 AND 7) AS mean_7,
    avg(y) FILTER (k BETWEEN 1 AND 14) AS mean_14,
    avg(y) FILTER (k BETWEEN 1 AND 21) AS mean_21,
    avg(y) FILTER (k BETWEEN 1 AND 30) AS mean_30,
    avg(y) FILTER (k BETWEEN 1 AND 42) AS mean_42,
    avg(y) FILTER (k BETWEEN 1 AND 60) AS mean_60,
    avg(y) FILTER (k BETWEEN 1 AND 91) AS mean_91,
    avg(y) FILTER (k BETWEEN 1 AND 140) AS mean_140,
    avg(y) FILTER (k BETWEEN 1 AND 182) AS mean_182,
    avg(y) FILTER (k BETWEEN 1 AND 364) AS mean_364,
    avg(y) FILTER (k BETWEEN 365 AND 371) AS mean_ly_7,
    avg(y) FILTER (k BETWEEN 365 AND 378) AS mean_ly_14,
    avg(y) FILTER (k BETWEEN 365 AND 385) AS mean_ly_21,
    avg(y) FILTER (k BETWEEN 365 AND 394) AS mean_ly_30,
    avg(y) FILTER (k BETWEEN 349 AND 364) AS mean_ly_next16,
    list(y ORDER BY k DESC) FILTER (k BETWEEN 349 AND 364) AS ly_day,
    [
        avg(y) FILTER (k BETWEEN 7 AND 7 AND k % 7 = 0),
        avg(y) FILTER (k BETWEEN 6 AND 6 AND k % 7 = 6),
        avg(y) FILTER (k BETWEEN 5 AND 5 AND k % 7 = 5),
        avg(y) FILTER (k BETWEEN 4 AND 4 AND k % 7 = 4),
        avg(y) FILTER (k BETWEEN 3 AND 3 AND k % 7 = 3),
        avg(y) FILTER (k BETWEEN 2 AND 2 AND k % 7 = 2),
        avg(y) FILTER (k BETWEEN 1 AND 1 AND k % 7 = 1)
    ] AS dow_1,
    [
        avg(y) FILTER (k BETWEEN 7 AND 28 AND k % 7 = 0),
        avg(y) FILTER (k BETWEEN 6 AND 27 AND k % 7 = 6),
        avg(y) FILTER (k BETWEEN 5 AND 26 AND k % 7 = 5),
        avg(y) FILTER (k BETWEEN 4 AND 25 AND k % 7 = 4),
        avg(y) FILTER (k BETWEEN 3 AND 24 AND k % 7 = 3),
        avg(y) FILTER (k BETWEEN 2 AND 23 AND k % 7 = 2),
        avg(y) FILTER (k BETWEEN 1 AND 22 AND k % 7 = 1)
    ] AS dow_4,
    [
        avg(y) FILTER (k BETWEEN 7 AND 56 AND k % 7 = 0),
        avg(y) FILTER (k BETWEEN 6 AND 55 AND k % 7 = 6),
        avg(y) FILTER (k BETWEEN 5 AND 54 AND k % 7 = 5),
        avg(y) FILTER (k BETWEEN 4 AND 53 AND k % 7 = 4),
        avg(y) FILTER (k BETWEEN 3 AND 52 AND k % 7 = 3),
        avg(y) FILTER (k BETWEEN 2 AND 51 AND k % 7 = 2),
        avg(y) FILTER (k BETWEEN 1 AND 50 AND k % 7 = 1)
    ] AS dow_8,
    [
        avg(y) FILTER (k BETWEEN 7 AND 91 AND k % 7 = 0),
        avg(y) FILTER (k BETWEEN 6 AND 90 AND k % 7 = 6),
        avg(y) FILTER (k BETWEEN 5 AND 89 AND k % 7 = 5),
        avg(y) FILTER (k BETWEEN 4 AND 88 AND k % 7 = 4),
        avg(y) FILTER (k BETWEEN 3 AND 87 AND k % 7 = 3),
        avg(y) FILTER (k BETWEEN 2 AND 86 AND k % 7 = 2),
        avg(y) FILTER (k BETWEEN 1 AND 85 AND k % 7 = 1)
    ] AS dow_13,
    [
        avg(y) FILTER (k BETWEEN 7 AND 182 AND k % 7 = 0),
        avg(y) FILTER (k BETWEEN 6 AND 181 AND k % 7 = 6),
        avg(y) FILTER (k BETWEEN 5 AND 180 AND k % 7 = 5),
        avg(y) FILTER (k BETWEEN 4 AND 179 AND k % 7 = 4),
        avg(y) FILTER (k BETWEEN 3 AND 178 AND k % 7 = 3),
        avg(y) FILTER (k BETWEEN 2 AND 177 AND k % 7 = 2),
        avg(y) FILTER (k BETWEEN 1 AND 176 AND k % 7 = 1)
    ] AS dow_26,
    [
        avg(y) FILTER (k BETWEEN 7 AND 364 AND k % 7 = 0),
        avg(y) FILTER (k BETWEEN 6 AND 363 AND k % 7 = 6),
        avg(y) FILTER (k BETWEEN 5 AND 362 AND k % 7 = 5),
        avg(y) FILTER (k BETWEEN 4 AND 361 AND k % 7 = 4),
        avg(y) FILTER (k BETWEEN 3 AND 360 AND k % 7 = 3),
        avg(y) FILTER (k BETWEEN 2 AND 359 AND k % 7 = 2),
        avg(y) FILTER (k BETWEEN 1 AND 358 AND k % 7 = 1)
    ] AS dow_52,
    [
        avg(y) FILTER (k BETWEEN 350 AND 364 AND k % 7 = 0),
        avg(y) FILTER (k BETWEEN 349 AND 363 AND k % 7 = 6),
        avg(y) FILTER (k BETWEEN 348 AND 362 AND k % 7 = 5),
        avg(y) FILTER (k BETWEEN 347 AND 361 AND k % 7 = 4),
        avg(y) FILTER (k BETWEEN 346 AND 360 AND k % 7 = 3),
        avg(y) FILTER (k BETWEEN 345 AND 359 AND k % 7 = 2),
        avg(y) FILTER (k BETWEEN 344 AND 358 AND k % 7 = 1)
    ] AS dow_ly3w,
    [
        avg(y) FILTER (k BETWEEN 350 AND 392 AND k % 7 = 0),
        avg(y) FILTER (k BETWEEN 349 AND 391 AND k % 7 = 6),
        avg(y) FILTER (k BETWEEN 348 AND 390 AND k % 7 = 5),
        avg(y) FILTER (k BETWEEN 347 AND 389 AND k % 7 = 4),
        avg(y) FILTER (k BETWEEN 346 AND 388 AND k % 7 = 3),
        avg(y) FILTER (k BETWEEN 345 AND 387 AND k % 7 = 2),
        avg(y) FILTER (k BETWEEN 344 AND 386 AND k % 7 = 1)
    ] AS dow_ly8w,
    CASE WHEN avg(y) FILTER (k BETWEEN 1 AND 7) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 1 AND 7) / nullif(avg(y) FILTER (k BETWEEN 365 AND 371), 0), 'inf') END AS ratio_tyly_7,
    CASE WHEN avg(y) FILTER (k BETWEEN 1 AND 14) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 1 AND 14) / nullif(avg(y) FILTER (k BETWEEN 365 AND 378), 0), 'inf') END AS ratio_tyly_14,
    CASE WHEN avg(y) FILTER (k BETWEEN 1 AND 30) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 1 AND 30) / nullif(avg(y) FILTER (k BETWEEN 365 AND 394), 0), 'inf') END AS ratio_tyly_30,
    CASE WHEN avg(y) FILTER (k BETWEEN 1 AND 60) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 1 AND 60) / nullif(avg(y) FILTER (k BETWEEN 365 AND 424), 0), 'inf') END AS ratio_tyly_60,
    CASE WHEN avg(y) FILTER (k BETWEEN 1 AND 7) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 1 AND 7) / nullif(avg(y) FILTER (k BETWEEN 8 AND 14), 0), 'inf') END AS ratio_prev_7,
    CASE WHEN avg(y) FILTER (k BETWEEN 1 AND 14) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 1 AND 14) / nullif(avg(y) FILTER (k BETWEEN 15 AND 28), 0), 'inf') END AS ratio_prev_14,
    CASE WHEN avg(y) FILTER (k BETWEEN 1 AND 30) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 1 AND 30) / nullif(avg(y) FILTER (k BETWEEN 31 AND 60), 0), 'inf') END AS ratio_prev_30,
    CASE WHEN avg(y) FILTER (k BETWEEN 1 AND 60) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 1 AND 60) / nullif(avg(y) FILTER (k BETWEEN 61 AND 120), 0), 'inf') END AS ratio_prev_60,
    CASE WHEN avg(y) FILTER (k BETWEEN 358 AND 364) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 358 AND 364) / nullif(avg(y) FILTER (k BETWEEN 365 AND 371), 0), 'inf') END AS ratio_ly_7,
    CASE WHEN avg(y) FILTER (k BETWEEN 349 AND 364) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 349 AND 364) / nullif(avg(y) FILTER (k BETWEEN 365 AND 380), 0), 'inf') END AS ratio_ly_16,
    (sum(p) FILTER (k BETWEEN 1 AND 14))::INTEGER AS promo_sum_14,
    (sum(p) FILTER (k BETWEEN 1 AND 60))::INTEGER AS promo_sum_60,
    (sum(p) FILTER (k BETWEEN 1 AND 140))::INTEGER AS promo_sum_140,
    list(p ORDER BY k DESC) FILTER (k <= 0) AS promo,
    list(y ORDER BY k DESC) FILTER (k <= 0 AND anchor < DATE '2017-08-16') AS label
FROM days
GROUP BY ALL
