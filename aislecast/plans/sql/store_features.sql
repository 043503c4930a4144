WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
daily AS (
    SELECT store_nbr, salesdate, avg(y) AS y FROM sales GROUP BY ALL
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
    SELECT store_nbr, anchor, k, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT store_nbr FROM daily WHERE salesdate >= DATE '2013-05-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 365) AS back(k))
    LEFT JOIN daily USING (store_nbr, salesdate)
)
SELECT
    store_nbr, anchor,
    avg(y) FILTER (k = 1) AS store_mean_1,
    avg(y) FILTER (k BETWEEN 1 AND 7) AS store_mean_7,
    avg(y) FILTER (k BETWEEN 1 AND 21) AS store_mean_21,
    avg(y) FILTER (k BETWEEN 1 AND 42) AS store_mean_42,
    avg(y) FILTER (k BETWEEN 1 AND 91) AS store_mean_91,
    avg(y) FILTER (k BETWEEN 1 AND 182) AS store_mean_182,
    avg(y) FILTER (k BETWEEN 1 AND 364) AS store_mean_364,
    avg(y) FILTER (k BETWEEN 7 AND 28 AND k % 7 = 0) AS store_dow_4_0,
    avg(y) FILTER (k BETWEEN 6 AND 27 AND k % 7 = 6) AS store_dow_4_1,
    avg(y) FILTER (k BETWEEN 5 AND 26 AND k % 7 = 5) AS store_dow_4_2,
    avg(y) FILTER (k BETWEEN 4 AND 25 AND k % 7 = 4) AS store_dow_4_3,
    avg(y) FILTER (k BETWEEN 3 AND 24 AND k % 7 = 3) AS store_dow_4_4,
    avg(y) FILTER (k BETWEEN 2 AND 23 AND k % 7 = 2) AS store_dow_4_5,
    avg(y) FILTER (k BETWEEN 1 AND 22 AND k % 7 = 1) AS store_dow_4_6,
    avg(y) FILTER (k BETWEEN 7 AND 91 AND k % 7 = 0) AS store_dow_13_0,
    avg(y) FILTER (k BETWEEN 6 AND 90 AND k % 7 = 6) AS store_dow_13_1,
    avg(y) FILTER (k BETWEEN 5 AND 89 AND k % 7 = 5) AS store_dow_13_2,
    avg(y) FILTER (k BETWEEN 4 AND 88 AND k % 7 = 4) AS store_dow_13_3,
    avg(y) FILTER (k BETWEEN 3 AND 87 AND k % 7 = 3) AS store_dow_13_4,
    avg(y) FILTER (k BETWEEN 2 AND 86 AND k % 7 = 2) AS store_dow_13_5,
    avg(y) FILTER (k BETWEEN 1 AND 85 AND k % 7 = 1) AS store_dow_13_6,
    avg(y) FILTER (k BETWEEN 7 AND 182 AND k % 7 = 0) AS store_dow_26_0,
    avg(y) FILTER (k BETWEEN 6 AND 181 AND k % 7 = 6) AS store_dow_26_1,
    avg(y) FILTER (k BETWEEN 5 AND 180 AND k % 7 = 5) AS store_dow_26_2,
    avg(y) FILTER (k BETWEEN 4 AND 179 AND k % 7 = 4) AS store_dow_26_3,
    avg(y) FILTER (k BETWEEN 3 AND 178 AND k % 7 = 3) AS store_dow_26_4,
    avg(y) FILTER (k BETWEEN 2 AND 177 AND k % 7 = 2) AS store_dow_26_5,
    avg(y) FILTER (k BETWEEN 1 AND 176 AND k % 7 = 1) AS store_dow_26_6,
    avg(y) FILTER (k BETWEEN 7 AND 364 AND k % 7 = 0) AS store_dow_52_0,
    avg(y) FILTER (k BETWEEN 6 AND 363 AND k % 7 = 6) AS store_dow_52_1,
    avg(y) FILTER (k BETWEEN 5 AND 362 AND k % 7 = 5) AS store_dow_52_2,
    avg(y) FILTER (k BETWEEN 4 AND 361 AND k % 7 = 4) AS store_dow_52_3,
    avg(y) FILTER (k BETWEEN 3 AND 360 AND k % 7 = 3) AS store_dow_52_4,
    avg(y) FILTER (k BETWEEN 2 AND 359 AND k % 7 = 2) AS store_dow_52_5,
    avg(y) FILTER (k BETWEEN 1 AND 358 AND k % 7 = 1) AS store_dow_52_6
FROM days
GROUP BY ALL
