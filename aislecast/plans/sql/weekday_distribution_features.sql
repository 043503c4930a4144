WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
anchors AS (
    SELECT DATE '2017-06-07' + 7 * n::INTEGER AS anchor FROM range(8) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 141) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
),
windows AS (
    SELECT
        store_nbr, item_nbr, anchor, ((7 - k % 7) % 7)::INTEGER AS dow_index, n,
        avg(y) AS w_mean, median(y) AS w_median, min(y) AS w_min, max(y) AS w_max,
        CASE WHEN min(y) = max(y) THEN 0 ELSE stddev_samp(y) END AS w_std, count_if(y = 0)::INTEGER AS w_zeros
    FROM days, unnest([4, 8, 10, 13, 20]) AS lengths(n)
    WHERE k <= 7 * n
    GROUP BY ALL
),
levels AS (
    SELECT store_nbr, item_nbr, anchor, avg(y) AS level FROM days WHERE k <= 28 GROUP BY ALL
)
SELECT
    store_nbr, item_nbr, anchor, dow_index,
    max(w_mean) FILTER (n = 4) AS mean_4,
    max(w_mean) FILTER (n = 10) AS mean_10,
    max(w_mean) FILTER (n = 20) AS mean_20,
    max(w_median) FILTER (n = 4) AS median_4,
    max(w_median) FILTER (n = 8) AS median_8,
    max(w_median) FILTER (n = 13) AS median_13,
    max(w_median) FILTER (n = 20) AS median_20,
    max(w_min) FILTER (n = 4) AS min_4,
    max(w_min) FILTER (n = 20) AS min_20,
    max(w_max) FILTER (n = 4) AS max_4,
    max(w_max) FILTER (n = 20) AS max_20,
    max(w_std) FILTER (n = 4) AS std_4,
    max(w_std) FILTER (n = 20) AS std_20,
    max(w_zeros) FILTER (n = 4) AS zeros_4,
    max(w_zeros) FILTER (n = 20) AS zeros_20,
    max(w_mean) FILTER (n = 4) / nullif(max(level), 0) AS weekday_share
FROM windows JOIN levels USING (store_nbr, item_nbr, anchor)
GROUP BY ALL
