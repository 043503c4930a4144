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
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y, coalesce(p, 0) AS p, row_id, onpromotion
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 141) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
    LEFT JOIN promoted USING (store_nbr, item_nbr, salesdate)
),
windows AS (
    SELECT
        store_nbr, item_nbr, anchor, n,
        count_if(y > 0) AS sale_days,
        count_if(y = 0) AS zero_days,
        coalesce(min(k) FILTER (y > 0), n) AS last_sale,
        coalesce(max(k) FILTER (y > 0), 0) AS first_sale,
        sum(p) AS promo_days,
        coalesce(min(k) FILTER (p = 1), n) AS last_promo,
        coalesce(max(k) FILTER (p = 1), 0) AS first_promo,
        n - count(row_id) AS absent_days,
        n - count(onpromotion) AS unflagged_days
    FROM days, unnest([7, 14, 30, 60, 140]) AS lengths(n)
    WHERE k <= n
    GROUP BY store_nbr, item_nbr, anchor, n
)
SELECT
    store_nbr, item_nbr, anchor,
    max(sale_days) FILTER (n = 7)::INTEGER AS sale_days_7,
    max(sale_days) FILTER (n = 14)::INTEGER AS sale_days_14,
    max(sale_days) FILTER (n = 30)::INTEGER AS sale_days_30,
    max(sale_days) FILTER (n = 60)::INTEGER AS sale_days_60,
    max(sale_days) FILTER (n = 140)::INTEGER AS sale_days_140,
    max(zero_days) FILTER (n = 7)::INTEGER AS zero_days_7,
    max(zero_days) FILTER (n = 14)::INTEGER AS zero_days_14,
    max(zero_days) FILTER (n = 30)::INTEGER AS zero_days_30,
    max(zero_days) FILTER (n = 60)::INTEGER AS zero_days_60,
    max(zero_days) FILTER (n = 140)::INTEGER AS zero_days_140,
    max(last_sale) FILTER (n = 7)::INTEGER AS last_sale_7,
    max(last_sale) FILTER (n = 14)::INTEGER AS last_sale_14,
    max(last_sale) FILTER (n = 30)::INTEGER AS last_sale_30,
    max(last_sale) FILTER (n = 60)::INTEGER AS last_sale_60,
    max(last_sale) FILTER (n = 140)::INTEGER AS last_sale_140,
    max(first_sale) FILTER (n = 7)::INTEGER AS first_sale_7,
    max(first_sale) FILTER (n = 14)::INTEGER AS first_sale_14,
    max(first_sale) FILTER (n = 30)::INTEGER AS first_sale_30,
    max(first_sale) FILTER (n = 60)::INTEGER AS first_sale_60,
    max(first_sale) FILTER (n = 140)::INTEGER AS first_sale_140,
    max(promo_days) FILTER (n = 7)::INTEGER AS promo_days_7,
    max(promo_days) FILTER (n = 14)::INTEGER AS promo_days_14,
    max(promo_days) FILTER (n = 30)::INTEGER AS promo_days_30,
    max(promo_days) FILTER (n = 60)::INTEGER AS promo_days_60,
    max(promo_days) FILTER (n = 140)::INTEGER AS promo_days_140,
    max(last_promo) FILTER (n = 7)::INTEGER AS last_promo_7,
    max(last_promo) FILTER (n = 14)::INTEGER AS last_promo_14,
    max(last_promo) FILTER (n = 30)::INTEGER AS last_promo_30,
    max(last_promo) FILTER (n = 60)::INTEGER AS last_promo_60,
    max(last_promo) FILTER (n = 140)::INTEGER AS last_promo_140,
    max(first_promo) FILTER (n = 7)::INTEGER AS first_promo_7,
    max(first_promo) FILTER (n = 14)::INTEGER AS first_promo_14,
    max(first_promo) FILTER (n = 30)::INTEGER AS first_promo_30,
    max(first_promo) FILTER (n = 60)::INTEGER AS first_promo_60,
    max(first_promo) FILTER (n = 140)::INTEGER AS first_promo_140,
    max(absent_days) FILTER (n = 7)::INTEGER AS absent_days_7,
    max(absent_days) FILTER (n = 14)::INTEGER AS absent_days_14,
    max(absent_days) FILTER (n = 30)::INTEGER AS absent_days_30,
    max(unflagged_days) FILTER (n = 7)::INTEGER AS unflagged_days_7,
    max(unflagged_days) FILTER (n = 14)::INTEGER AS unflagged_days_14,
    max(unflagged_days) FILTER (n = 30)::INTEGER AS unflagged_days_30
FROM windows
GROUP BY ALL
