WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
anchors AS (
    SELECT DATE '2017-06-14' + 7 * n::INTEGER AS anchor FROM range(7) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y, (onpromotion IS TRUE)::INTEGER AS p
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 141) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
),
raw AS (
    SELECT
        store_nbr, item_nbr, anchor,
        avg(y) FILTER (k BETWEEN 1 AND 3) AS mean_3,
        avg(y) FILTER (k BETWEEN 1 AND 7) AS mean_7,
        avg(y) FILTER (k BETWEEN 1 AND 14) AS mean_14,
        avg(y) FILTER (k BETWEEN 1 AND 30) AS mean_30,
        avg(y) FILTER (k BETWEEN 1 AND 60) AS mean_60,
        avg(y) FILTER (k BETWEEN 1 AND 140) AS mean_140,
        sum(p) FILTER (k BETWEEN 1 AND 14) AS promo_14,
        sum(p) FILTER (k BETWEEN 1 AND 60) AS promo_60,
        sum(p) FILTER (k BETWEEN 1 AND 140) AS promo_140
    FROM days
    GROUP BY ALL
)
SELECT
    store_nbr, item_nbr, anchor,
    coalesce((mean_3 - avg(mean_3) OVER ()) / nullif(stddev_pop(mean_3) OVER (), 0), 0) AS z_mean_3,
    coalesce((mean_7 - avg(mean_7) OVER ()) / nullif(stddev_pop(mean_7) OVER (), 0), 0) AS z_mean_7,
    coalesce((mean_14 - avg(mean_14) OVER ()) / nullif(stddev_pop(mean_14) OVER (), 0), 0) AS z_mean_14,
    coalesce((mean_30 - avg(mean_30) OVER ()) / nullif(stddev_pop(mean_30) OVER (), 0), 0) AS z_mean_30,
    coalesce((mean_60 - avg(mean_60) OVER ()) / nullif(stddev_pop(mean_60) OVER (), 0), 0) AS z_mean_60,
    coalesce((mean_140 - avg(mean_140) OVER ()) / nullif(stddev_pop(mean_140) OVER (), 0), 0) AS z_mean_140,
    coalesce((promo_14 - avg(promo_14) OVER ()) / nullif(stddev_pop(promo_14) OVER (), 0), 0) AS z_promo_14,
    coalesce((promo_60 - avg(promo_60) OVER ()) / nullif(stddev_pop(promo_60) OVER (), 0), 0) AS z_promo_60,
    coalesce((promo_140 - avg(promo_140) OVER ()) / nullif(stddev_pop(promo_140) OVER (), 0), 0) AS z_promo_140
FROM raw
