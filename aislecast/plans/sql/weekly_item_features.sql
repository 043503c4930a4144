WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
anchors AS (
    SELECT yearplusweekno AS wknum, startdate - 25 AS anchor
    FROM fiscal_weeks
    WHERE yearplusweekno // 100 IN (2014, 2015, 2016) AND yearplusweekno % 100 BETWEEN 31 AND 34
        OR yearplusweekno BETWEEN 201722 AND 201730 OR yearplusweekno = 201733
),
weeks AS (
    -- Every week around every anchor; k counts weeks back from it.
    SELECT item_nbr, wknum, k, coalesce(sum(y), 0) AS y
    FROM (SELECT DISTINCT item_nbr FROM sales WHERE salesdate >= DATE '2013-05-01')
    CROSS JOIN (
        SELECT wknum, k, anchor + (d - 7 * k)::INTEGER AS salesdate FROM anchors, range(-1, 21) AS back(k), range(7) AS days(d)
    )
    LEFT JOIN sales USING (item_nbr, salesdate)
    GROUP BY ALL
)
SELECT
    item_nbr, wknum,
    avg(y) FILTER (k = 1) AS item_mean_1,
    avg(y) FILTER (k BETWEEN 1 AND 2) AS item_mean_2,
    avg(y) FILTER (k BETWEEN 1 AND 3) AS item_mean_3,
    avg(y) FILTER (k BETWEEN 1 AND 4) AS item_mean_4,
    avg(y) FILTER (k BETWEEN 1 AND 5) AS item_mean_5,
    avg(y) FILTER (k BETWEEN 1 AND 6) AS item_mean_6,
    avg(y) FILTER (k BETWEEN 1 AND 8) AS item_mean_8,
    avg(y) FILTER (k BETWEEN 1 AND 10) AS item_mean_10,
    avg(y) FILTER (k BETWEEN 1 AND 12) AS item_mean_12,
    avg(y) FILTER (k BETWEEN 1 AND 16) AS item_mean_16,
    avg(y) FILTER (k BETWEEN 1 AND 20) AS item_mean_20,
    CASE WHEN avg(y) FILTER (k = 2) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k = 2) / nullif(avg(y) FILTER (k = 1), 0), 'inf') END AS item_ratio_1,
    CASE WHEN avg(y) FILTER (k BETWEEN 3 AND 4) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 3 AND 4) / nullif(avg(y) FILTER (k BETWEEN 1 AND 2), 0), 'inf') END AS item_ratio_2,
    CASE WHEN avg(y) FILTER (k BETWEEN 4 AND 6) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 4 AND 6) / nullif(avg(y) FILTER (k BETWEEN 1 AND 3), 0), 'inf') END AS item_ratio_3,
    CASE WHEN avg(y) FILTER (k BETWEEN 6 AND 10) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 6 AND 10) / nullif(avg(y) FILTER (k BETWEEN 1 AND 5), 0), 'inf') END AS item_ratio_5,
    CASE WHEN avg(y) FILTER (k BETWEEN 11 AND 20) = 0 THEN 0
        ELSE coalesce(avg(y) FILTER (k BETWEEN 11 AND 20) / nullif(avg(y) FILTER (k BETWEEN 1 AND 10), 0), 'inf') END AS item_ratio_10
FROM weeks
GROUP BY ALL
