WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
anchors AS (
    SELECT DATE '2017-06-14' + 7 * n::INTEGER AS anchor FROM range(7) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
members AS (
    SELECT store_nbr, item_nbr, 'item' AS grain, [item_nbr::VARCHAR] AS grp FROM sales
    UNION
    SELECT store_nbr, item_nbr, 'storeclass', [store_nbr::VARCHAR, item_class::VARCHAR] FROM sales JOIN products USING (item_nbr)
    UNION
    SELECT store_nbr, item_nbr, 'cityitem', [city, item_nbr::VARCHAR] FROM sales JOIN stores USING (store_nbr)
),
daily AS (
    SELECT grain, grp, salesdate, sum(y) AS y, count_if(onpromotion) AS p
    FROM sales JOIN members USING (store_nbr, item_nbr)
    GROUP BY ALL
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT grain, grp, anchor, k, coalesce(y, 0) AS y, coalesce(p, 0) AS p
    FROM (SELECT DISTINCT grain, grp FROM daily WHERE salesdate >= DATE '2017-01-01')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 141) AS back(k))
    LEFT JOIN daily USING (grain, grp, salesdate)
),
series AS (
    SELECT store_nbr, item_nbr, anchor, grain, back, promos
    FROM (SELECT grain, grp, anchor, list(y ORDER BY k) AS back, list(p ORDER BY k) AS promos FROM days GROUP BY ALL)
    JOIN members USING (grain, grp)
    SEMI JOIN (SELECT * FROM sales WHERE salesdate >= DATE '2017-01-01') USING (store_nbr, item_nbr)
)
SELECT
    store_nbr, item_nbr, anchor,
    max([list_avg(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'item') AS item_mean,
    max([list_median(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'item') AS item_median,
    max([list_min(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'item') AS item_min,
    max([list_max(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'item') AS item_max,
    max([list_stddev_samp(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'item') AS item_std,
    max([list_avg(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'storeclass') AS storeclass_mean,
    max([list_median(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'storeclass') AS storeclass_median,
    max([list_min(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'storeclass') AS storeclass_min,
    max([list_max(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'storeclass') AS storeclass_max,
    max([list_stddev_samp(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'storeclass') AS storeclass_std,
    max([list_avg(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'cityitem') AS cityitem_mean,
    max([list_median(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'cityitem') AS cityitem_median,
    max([list_min(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'cityitem') AS cityitem_min,
    max([list_max(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'cityitem') AS cityitem_max,
    max([list_stddev_samp(back[1:n]) FOR n IN [3, 7, 14, 30, 60]]) FILTER (grain = 'cityitem') AS cityitem_std,
    max(list_sum(promos[1:14])::BIGINT) FILTER (grain = 'item') AS item_promo_14,
    max(list_sum(promos[1:60])::BIGINT) FILTER (grain = 'item') AS item_promo_60,
    max(list_sum(promos[1:140])::BIGINT) FILTER (grain = 'item') AS item_promo_140,
    max(list_sum(promos[1:14])::BIGINT) FILTER (grain = 'storeclass') AS storeclass_promo_14,
    max(list_sum(promos[1:60])::BIGINT) FILTER (grain = 'storeclass') AS storeclass_promo_60,
    max(list_sum(promos[1:140])::BIGINT) FILTER (grain = 'storeclass') AS storeclass_promo_140,
    max(list_sum(promos[1:14])::BIGINT) FILTER (grain = 'cityitem') AS cityitem_promo_14,
    max(list_sum(promos[1:60])::BIGINT) FILTER (grain = 'cityitem') AS cityitem_promo_60,
    max(list_sum(promos[1:140])::BIGINT) FILTER (grain = 'cityitem') AS cityitem_promo_140,
    max([list_avg(back[7 - i:28:7]) FOR i IN range(7)]) FILTER (grain = 'item') AS item_dow_4,
    max([list_avg(back[7 - i:140:7]) FOR i IN range(7)]) FILTER (grain = 'item') AS item_dow_20,
    max([list_avg(back[7 - i:28:7]) FOR i IN range(7)]) FILTER (grain = 'storeclass') AS storeclass_dow_4,
    max([list_avg(back[7 - i:140:7]) FOR i IN range(7)]) FILTER (grain = 'storeclass') AS storeclass_dow_20,
    max([list_avg(back[7 - i:28:7]) FOR i IN range(7)]) FILTER (grain = 'cityitem') AS cityitem_dow_4,
    max([list_avg(back[7 - i:140:7]) FOR i IN range(7)]) FILTER (grain = 'cityitem') AS cityitem_dow_20
FROM series
GROUP BY ALL
