WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
promoted AS (
    SELECT store_nbr, item_nbr, salesdate, 1 AS p FROM daily_sales WHERE onpromotion
    UNION
    SELECT store_nbr, item_nbr, salesdate, 1 FROM future_days WHERE onpromotion
),
anchors AS (
    SELECT yearplusweekno AS wknum, startdate - 25 AS anchor
    FROM fiscal_weeks
    WHERE yearplusweekno // 100 IN (2014, 2015, 2016) AND yearplusweekno % 100 BETWEEN 31 AND 34
        OR yearplusweekno BETWEEN 201722 AND 201730 OR yearplusweekno = 201733
),
weeks AS (
    -- Every week around every anchor; k counts weeks back from it.
    SELECT store_nbr, item_nbr, wknum, k, coalesce(sum(y), 0) AS y, coalesce(max(p), 0) AS p
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales)
    CROSS JOIN (
        SELECT wknum, k, anchor + (d - 7 * k)::INTEGER AS salesdate FROM anchors, range(-1, 21) AS back(k), range(7) AS days(d)
    )
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
    LEFT JOIN promoted USING (store_nbr, item_nbr, salesdate)
    GROUP BY ALL
)
SELECT
    store_nbr, item_nbr, wknum,
    avg(y) FILTER (k = 1) AS mean_1,
    avg(y) FILTER (k BETWEEN 1 AND 2) AS mean_2,
    avg(y) FILTER (k BETWEEN 1 AND 3) AS mean_3,
    avg(y) FILTER (k BETWEEN 1 AND 4) AS mean_4,
    avg(y) FILTER (k BETWEEN 1 AND 5) AS mean_5,
    avg(y) FILTER (k BETWEEN 1 AND 6) AS mean_6,
    avg(y) FILTER (k BETWEEN 1 AND 8) AS mean_8,
    avg(y) FILTER (k BETWEEN 1 AND 10) AS mean_10,
    avg(y) FILTER (k BETWEEN 1 AND 12) AS mean_12,
    avg(y) FILTER (k BETWEEN 1 AND 16) AS mean_16,
    avg(y) FILTER (k BETWEEN 1 AND 20) AS mean_20,
    (sum(p) FILTER (k = 1))::INTEGER AS promo_sum_1,
    (sum(p) FILTER (k BETWEEN 1 AND 2))::INTEGER AS promo_sum_2,
    (sum(p) FILTER (k BETWEEN 1 AND 3))::INTEGER AS promo_sum_3,
    (sum(p) FILTER (k BETWEEN 1 AND 6))::INTEGER AS promo_sum_6,
    (sum(p) FILTER (k BETWEEN 1 AND 10))::INTEGER AS promo_sum_10,
    (sum(p) FILTER (k BETWEEN 1 AND 20))::INTEGER AS promo_sum_20,
    CASE WHEN avg(y) FILTER (k = 2) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k = 2) / nullif(avg(y) FILTER (k = 1), 0), 'inf') END AS ratio_1,
    CASE WHEN avg(y) FILTER (k BETWEEN 3 AND 4) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 3 AND 4) / nullif(avg(y) FILTER (k BETWEEN 1 AND 2), 0), 'inf') END AS ratio_2,
    CASE WHEN avg(y) FILTER (k BETWEEN 4 AND 6) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 4 AND 6) / nullif(avg(y) FILTER (k BETWEEN 1 AND 3), 0), 'inf') END AS ratio_3,
    CASE WHEN avg(y) FILTER (k BETWEEN 6 AND 10) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 6 AND 10) / nullif(avg(y) FILTER (k BETWEEN 1 AND 5), 0), 'inf') END AS ratio_5,
    CASE WHEN avg(y) FILTER (k BETWEEN 11 AND 20) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 11 AND 20) / nullif(avg(y) FILTER (k BETWEEN 1 AND 10), 0), 'inf') END AS ratio_10,
    max(p) FILTER (k = 0) AS promo_0,
    max(p) FILTER (k = -1) AS promo_1,
    max(y) FILTER (k = 0 AND wknum <> 201733) AS label_0,
    max(y) FILTER (k = -1 AND wknum <> 201733) AS label_1
FROM weeks
GROUP BY ALL
