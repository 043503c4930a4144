WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
anchors AS (
    SELECT DATE '2017-06-07' + 7 * n::INTEGER AS anchor FROM range(8) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y, onpromotion
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 141) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
),
windows AS (
    SELECT
        store_nbr, item_nbr, anchor, n,
        avg(y) FILTER (onpromotion) AS promo_mean,
        avg(y) FILTER (NOT onpromotion) AS norm_mean,
        promo_mean - norm_mean AS gap,
        CASE WHEN gap IS NOT NULL THEN greatest(promo_mean / (norm_mean + 0.000001), 1) END AS scale
    FROM days, unnest([28, 63, 140]) AS lengths(n)
    WHERE k <= n
    GROUP BY store_nbr, item_nbr, anchor, n
)
SELECT
    store_nbr, item_nbr, anchor,
    max(promo_mean) FILTER (n = 28) AS promo_mean_28,
    max(promo_mean) FILTER (n = 63) AS promo_mean_63,
    max(promo_mean) FILTER (n = 140) AS promo_mean_140,
    max(norm_mean) FILTER (n = 28) AS norm_mean_28,
    max(norm_mean) FILTER (n = 63) AS norm_mean_63,
    max(norm_mean) FILTER (n = 140) AS norm_mean_140,
    max(scale) FILTER (n = 28) AS scale_28,
    max(scale) FILTER (n = 63) AS scale_63,
    max(scale) FILTER (n = 140) AS scale_140,
    max(gap) FILTER (n = 28) AS gap_28,
    max(gap) FILTER (n = 63) AS gap_63,
    max(gap) FILTER (n = 140) AS gap_140
FROM windows
GROUP BY ALL
