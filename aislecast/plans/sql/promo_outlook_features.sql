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
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(-15, 17) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
    LEFT JOIN promoted USING (store_nbr, item_nbr, salesdate)
),
plans AS (
    SELECT
        store_nbr, item_nbr, anchor,
        list(p ORDER BY k DESC) FILTER (k <= 0) AS promo,
        list(p ORDER BY k) FILTER (k > 0) AS back,
        sum(p) FILTER (k BETWEEN -3 AND -1)::INTEGER AS ahead_3,
        sum(p) FILTER (k BETWEEN -7 AND -1)::INTEGER AS ahead_7,
        sum(p) FILTER (k BETWEEN -14 AND -1)::INTEGER AS ahead_14,
        sum(p) FILTER (k BETWEEN -15 AND -1)::INTEGER AS ahead_15,
        coalesce(16 - min(-k) FILTER (k < 0 AND p = 1), 0)::INTEGER AS first_ahead,
        coalesce(141 - max(-k) FILTER (k < 0 AND p = 1), 140)::INTEGER AS last_ahead,
        count_if(k <= 0 AND p = 0)::INTEGER AS off_16,
        count_if(k <= -5 AND p = 0)::INTEGER AS off_11,
        sum(p) FILTER (k BETWEEN 1 AND 14) AS fortnight
    FROM days
    GROUP BY ALL
)
SELECT
    * EXCLUDE (fortnight),
    [coalesce(promo[i] * (1 - list_avg(promo[i + 1:])), 0) FOR i IN range(1, 17)] AS later_off,
    [CASE WHEN flag = 1 THEN 0 ELSE 255 * fortnight END::INTEGER FOR flag IN promo] AS after_promo
FROM plans
