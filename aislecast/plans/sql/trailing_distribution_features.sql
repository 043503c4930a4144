WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
anchors AS (
    SELECT DATE '2017-06-14' + 7 * n::INTEGER AS anchor FROM range(7) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 148) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
),
windows AS (
    SELECT
        store_nbr, item_nbr, anchor, s, n, avg(y) AS w_mean, median(y) AS w_median, min(y) AS w_min, max(y) AS w_max,
        CASE WHEN min(y) = max(y) THEN 0 ELSE stddev_samp(y) END AS w_std, sum(y * pow(0.9, k - s - 1)) AS w_decay,
        (arg_min(y, k) - arg_max(y, k)) / (n - 1) AS w_diff
    FROM days, unnest([0, 7]) AS shifts(s), unnest([3, 7, 14, 30, 60, 140]) AS lengths(n)
    WHERE k - s BETWEEN 1 AND n
    GROUP BY store_nbr, item_nbr, anchor, s, n
)
SELECT
    store_nbr, item_nbr, anchor,
    list(w_mean ORDER BY n) FILTER (s = 0) AS recent_mean,
    list(w_median ORDER BY n) FILTER (s = 0) AS recent_median,
    list(w_min ORDER BY n) FILTER (s = 0) AS recent_min,
    list(w_max ORDER BY n) FILTER (s = 0) AS recent_max,
    list(w_std ORDER BY n) FILTER (s = 0) AS recent_std,
    list(w_decay ORDER BY n) FILTER (s = 0) AS recent_decay,
    list(w_diff ORDER BY n) FILTER (s = 0) AS recent_diff,
    list(w_mean ORDER BY n) FILTER (s = 7) AS prior_mean,
    list(w_median ORDER BY n) FILTER (s = 7) AS prior_median,
    list(w_min ORDER BY n) FILTER (s = 7) AS prior_min,
    list(w_max ORDER BY n) FILTER (s = 7) AS prior_max,
    list(w_std ORDER BY n) FILTER (s = 7) AS prior_std,
    list(w_decay ORDER BY n) FILTER (s = 7) AS prior_decay,
    list(w_diff ORDER BY n) FILTER (s = 7) AS prior_diff
FROM windows
GROUP BY ALL
