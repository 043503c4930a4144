WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
daily AS (
    SELECT item_class, salesdate, avg(y) AS y FROM sales JOIN products USING (item_nbr) GROUP BY ALL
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
    SELECT item_class, anchor, k, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT item_class FROM daily)
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 365) AS back(k))
    LEFT JOIN daily USING (item_class, salesdate)
)
SELECT
    item_class, anchor,
    avg(y) FILTER (k = 1) AS class_mean_1,
    avg(y) FILTER (k BETWEEN 1 AND 3) AS class_mean_3,
    avg(y) FILTER (k BETWEEN 1 AND 7) AS class_mean_7,
    avg(y) FILTER (k BETWEEN 1 AND 14) AS class_mean_14,
    avg(y) FILTER (k BETWEEN 1 AND 21) AS class_mean_21,
    avg(y) FILTER (k BETWEEN 1 AND 42) AS class_mean_42,
    avg(y) FILTER (k BETWEEN 1 AND 91) AS class_mean_91,
    avg(y) FILTER (k BETWEEN 1 AND 182) AS class_mean_182,
    avg(y) FILTER (k BETWEEN 1 AND 364) AS class_mean_364,
    avg(y) FILTER (k BETWEEN 7 AND 7 AND k % 7 = 0) AS class_dow_1_0,
    avg(y) FILTER (k BETWEEN 6 AND 6 AND k % 7 = 6) AS class_dow_1_1,
    avg(y) FILTER (k BETWEEN 5 AND 5 AND k % 7 = 5) AS class_dow_1_2,
    avg(y) FILTER (k BETWEEN 4 AND 4 AND k % 7 = 4) AS class_dow_1_3,
    avg(y) FILTER (k BETWEEN 3 AND 3 AND k % 7 = 3) AS class_dow_1_4,
    avg(y) FILTER (k BETWEEN 2 AND 2 AND k % 7 = 2) AS class_dow_1_5,
    avg(y) FILTER (k BETWEEN 1 AND 1 AND k % 7 = 1) AS class_dow_1_6,
    avg(y) FILTER (k BETWEEN 7 AND 21 AND k % 7 = 0) AS class_dow_3_0,
    avg(y) FILTER (k BETWEEN 6 AND 20 AND k % 7 = 6) AS class_dow_3_1,
    avg(y) FILTER (k BETWEEN 5 AND 19 AND k % 7 = 5) AS class_dow_3_2,
    avg(y) FILTER (k BETWEEN 4 AND 18 AND k % 7 = 4) AS class_dow_3_3,
    avg(y) FILTER (k BETWEEN 3 AND 17 AND k % 7 = 3) AS class_dow_3_4,
    avg(y) FILTER (k BETWEEN 2 AND 16 AND k % 7 = 2) AS class_dow_3_5,
    avg(y) FILTER (k BETWEEN 1 AND 15 AND k % 7 = 1) AS class_dow_3_6,
    avg(y) FILTER (k BETWEEN 7 AND 42 AND k % 7 = 0) AS class_dow_6_0,
    avg(y) FILTER (k BETWEEN 6 AND 41 AND k % 7 = 6) AS class_dow_6_1,
    avg(y) FILTER (k BETWEEN 5 AND 40 AND k % 7 = 5) AS class_dow_6_2,
    avg(y) FILTER (k BETWEEN 4 AND 39 AND k % 7 = 4) AS class_dow_6_3,
    avg(y) FILTER (k BETWEEN 3 AND 38 AND k % 7 = 3) AS class_dow_6_4,
    avg(y) FILTER (k BETWEEN 2 AND 37 AND k % 7 = 2) AS class_dow_6_5,
    avg(y) FILTER (k BETWEEN 1 AND 36 AND k % 7 = 1) AS class_dow_6_6,
    avg(y) FILTER (k BETWEEN 7 AND 91 AND k % 7 = 0) AS class_dow_13_0,
    avg(y) FILTER (k BETWEEN 6 AND 90 AND k % 7 = 6) AS class_dow_13_1,
    avg(y) FILTER (k BETWEEN 5 AND 89 AND k % 7 = 5) AS class_dow_13_2,
    avg(y) FILTER (k BETWEEN 4 AND 88 AND k % 7 = 4) AS class_dow_13_3,
    avg(y) FILTER (k BETWEEN 3 AND 87 AND k % 7 = 3) AS class_dow_13_4,
    avg(y) FILTER (k BETWEEN 2 AND 86 AND k % 7 = 2) AS class_dow_13_5,
    avg(y) FILTER (k BETWEEN 1 AND 85 AND k % 7 = 1) AS class_dow_13_6,
    avg(y) FILTER (k BETWEEN 7 AND 182 AND k % 7 = 0) AS class_dow_26_0,
    avg(y) FILTER (k BETWEEN 6 AND 181 AND k % 7 = 6) AS class_dow_26_1,
    avg(y) FILTER (k BETWEEN 5 AND 180 AND k % 7 = 5) AS class_dow_26_2,
    avg(y) FILTER (k BETWEEN 4 AND 179 AND k % 7 = 4) AS class_dow_26_3,
    avg(y) FILTER (k BETWEEN 3 AND 178 AND k % 7 = 3) AS class_dow_26_4,
    avg(y) FILTER (k BETWEEN 2 AND 177 AND k % 7 = 2) AS class_dow_26_5,
    avg(y) FILTER (k BETWEEN 1 AND 176 AND k % 7 = 1) AS class_dow_26_6,
    avg(y) FILTER (k BETWEEN 7 AND 364 AND k % 7 = 0) AS class_dow_52_0,
    avg(y) FILTER (k BETWEEN 6 AND 363 AND k % 7 = 6) AS class_dow_52_1,
    avg(y) FILTER (k BETWEEN 5 AND 362 AND k % 7 = 5) AS class_dow_52_2,
    avg(y) FILTER (k BETWEEN 4 AND 361 AND k % 7 = 4) AS class_dow_52_3,
    avg(y) FILTER (k BETWEEN 3 AND 360 AND k % 7 = 3) AS class_dow_52_4,
    avg(y) FILTER (k BETWEEN 2 AND 359 AND k % 7 = 2) AS class_dow_52_5,
    avg(y) FILTER (k BETWEEN 1 AND 358 AND k % 7 = 1) AS class_dow_52_6
FROM days
GROUP BY ALL
