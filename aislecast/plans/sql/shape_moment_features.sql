WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
anchors AS (
    SELECT DATE '2017-05-31' + 7 * n::INTEGER AS anchor FROM range(9) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 141) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
),
centred AS (
    SELECT *, y - avg(y) OVER (PARTITION BY store_nbr, item_nbr, anchor, n) AS d
    FROM days, unnest([3, 7, 14, 28, 60, 63, 140]) AS lengths(n)
    WHERE k <= n
),
windows AS (
    SELECT
        store_nbr, item_nbr, anchor, n, min(y) = max(y) AS flat,
        CASE WHEN flat THEN 0 ELSE var_samp(y) END AS var,
        n / sum(1 / (y + 1)) AS hmean,
        CASE WHEN flat THEN 0 ELSE avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew,
        CASE WHEN flat THEN 0 ELSE avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurt,
        skew * sqrt(n * (n - 1)) / (n - 2) AS adj_skew,
        sum(y * exp((k - n) / 5)) AS exp_sum,
        CASE WHEN flat THEN 0 ELSE ((n + 1) * kurt + 6) * (n - 1) / nullif((n - 2) * (n - 3), 0) END AS adj_kurt
    FROM centred
    GROUP BY store_nbr, item_nbr, anchor, n
)
SELECT
    store_nbr, item_nbr, anchor,
    max(var) FILTER (n = 3) AS var_3,
    max(var) FILTER (n = 7) AS var_7,
    max(var) FILTER (n = 14) AS var_14,
    max(var) FILTER (n = 28) AS var_28,
    max(var) FILTER (n = 63) AS var_63,
    max(var) FILTER (n = 140) AS var_140,
    max(hmean) FILTER (n = 3) AS hmean_3,
    max(hmean) FILTER (n = 7) AS hmean_7,
    max(hmean) FILTER (n = 14) AS hmean_14,
    max(hmean) FILTER (n = 28) AS hmean_28,
    max(hmean) FILTER (n = 63) AS hmean_63,
    max(hmean) FILTER (n = 140) AS hmean_140,
    max(skew) FILTER (n = 7) AS skew_7,
    max(skew) FILTER (n = 14) AS skew_14,
    max(skew) FILTER (n = 28) AS skew_28,
    max(skew) FILTER (n = 63) AS skew_63,
    max(skew) FILTER (n = 140) AS skew_140,
    max(kurt) FILTER (n = 7) AS kurt_7,
    max(kurt) FILTER (n = 14) AS kurt_14,
    max(kurt) FILTER (n = 28) AS kurt_28,
    max(kurt) FILTER (n = 63) AS kurt_63,
    max(kurt) FILTER (n = 140) AS kurt_140,
    max(adj_skew) FILTER (n = 3) AS adj_skew_3,
    max(adj_skew) FILTER (n = 7) AS adj_skew_7,
    max(adj_skew) FILTER (n = 14) AS adj_skew_14,
    max(adj_skew) FILTER (n = 28) AS adj_skew_28,
    max(adj_skew) FILTER (n = 60) AS adj_skew_60,
    max(adj_skew) FILTER (n = 140) AS adj_skew_140,
    max(exp_sum) FILTER (n = 3) AS exp_sum_3,
    max(exp_sum) FILTER (n = 7) AS exp_sum_7,
    max(exp_sum) FILTER (n = 14) AS exp_sum_14,
    max(exp_sum) FILTER (n = 28) AS exp_sum_28,
    max(exp_sum) FILTER (n = 60) AS exp_sum_60,
    max(exp_sum) FILTER (n = 140) AS exp_sum_140,
    max(adj_kurt) FILTER (n = 7) AS adj_kurt_7,
    max(adj_kurt) FILTER (n = 14) AS adj_kurt_14,
    max(adj_kurt) FILTER (n = 28) AS adj_kurt_28,
    max(adj_kurt) FILTER (n = 60) AS adj_kurt_60,
    max(adj_kurt) FILTER (n = 140) AS adj_kurt_140
FROM windows
GROUP BY ALL
