WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
promoted AS (
    SELECT store_nbr, item_nbr, salesdate, 1 AS p FROM daily_sales WHERE onpromotion
    UNION
    SELECT store_nbr, item_nbr, salesdate, 1 FROM future_days WHERE onpromotion
),
anchors AS (
    SELECT DATE '2017-06-14' + 7 * n::INTEGER AS anchor FROM range(7) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y, coalesce(p, 0) AS p
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 141) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
    LEFT JOIN promoted USING (store_nbr, item_nbr, salesdate)
),
windows AS (
    SELECT
        store_nbr, item_nbr, anchor, n,
        avg(y) FILTER (p = 1) AS promo_mean,
        sum(p * y * pow(0.9, k - 1)) AS promo_decay,
        avg(y) FILTER (p = 0) AS plain_mean,
        sum((1 - p) * y * pow(0.9, k - 1)) AS plain_decay
    FROM days, unnest([3, 7, 14, 30, 60, 140]) AS lengths(n)
    WHERE k <= n
    GROUP BY store_nbr, item_nbr, anchor, n
)
SELECT
    store_nbr, item_nbr, anchor,
    max(promo_mean) FILTER (n = 3) AS promo_mean_3,
    max(promo_mean) FILTER (n = 7) AS promo_mean_7,
    max(promo_mean) FILTER (n = 14) AS promo_mean_14,
    max(promo_mean) FILTER (n = 30) AS promo_mean_30,
    max(promo_mean) FILTER (n = 60) AS promo_mean_60,
    max(promo_mean) FILTER (n = 140) AS promo_mean_140,
    max(promo_decay) FILTER (n = 3) AS promo_decay_3,
    max(promo_decay) FILTER (n = 7) AS promo_decay_7,
    max(promo_decay) FILTER (n = 14) AS promo_decay_14,
    max(promo_decay) FILTER (n = 30) AS promo_decay_30,
    max(promo_decay) FILTER (n = 60) AS promo_decay_60,
    max(promo_decay) FILTER (n = 140) AS promo_decay_140,
    max(plain_mean) FILTER (n = 3) AS plain_mean_3,
    max(plain_mean) FILTER (n = 7) AS plain_mean_7,
    max(plain_mean) FILTER (n = 14) AS plain_mean_14,
    max(plain_mean) FILTER (n = 30) AS plain_mean_30,
    max(plain_mean) FILTER (n = 60) AS plain_mean_60,
    max(plain_mean) FILTER (n = 140) AS plain_mean_140,
    max(plain_decay) FILTER (n = 3) AS plain_decay_3,
    max(plain_decay) FILTER (n = 7) AS plain_decay_7,
    max(plain_decay) FILTER (n = 14) AS plain_decay_14,
    max(plain_decay) FILTER (n = 30) AS plain_decay_30,
    max(plain_decay) FILTER (n = 60) AS plain_decay_60,
    max(plain_decay) FILTER (n = 140) AS plain_decay_140
FROM windows
GROUP BY ALL
