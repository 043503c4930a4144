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
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 145) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
),
series AS (
    SELECT store_nbr, item_nbr, anchor, list(y ORDER BY k) AS back FROM days GROUP BY ALL
)
SELECT
    store_nbr, item_nbr, anchor,
    back[1:15] AS lags,
    [list_avg(back[14 - j:16 - j]) FOR j IN range(14)] AS slides,
    list_avg(back[1:1]) AS since_dow_1,
    list_avg(back[1:2]) AS since_dow_2,
    list_avg(back[1:3]) AS since_dow_3,
    list_avg(back[1:4]) AS since_dow_4,
    list_avg(back[1:5]) AS since_dow_5,
    list_avg(back[1:6]) AS since_dow_6,
    list_avg(back[1:8]) AS since_dow_8,
    list_avg(back[1:9]) AS since_dow_9,
    list_avg(back[1:10]) AS since_dow_10,
    list_avg(back[1:11]) AS since_dow_11,
    list_avg(back[1:12]) AS since_dow_12,
    list_avg(back[1:13]) AS since_dow_13,
    [list_avg(back[2:1 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_1,
    [list_avg(back[3:2 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_2,
    [list_avg(back[4:3 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_3,
    [list_avg(back[5:4 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_4,
    [list_avg(back[6:5 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_5,
    [list_avg(back[7:6 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_6,
    [list_avg(back[8:7 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_7,
    [list_avg(back[9:8 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_8,
    [list_avg(back[10:9 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_9,
    [list_avg(back[11:10 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_10,
    [list_avg(back[12:11 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_11,
    [list_avg(back[13:12 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_12,
    [list_avg(back[14:13 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_13,
    [list_avg(back[15:14 + n]) FOR n IN [3, 7, 14, 28, 60, 130]] AS shift_14,
    list_avg(back[1:7]) - list_avg(back[1:14]) AS gap_7_14,
    list_avg(back[1:14]) - list_avg(back[1:28]) AS gap_14_28,
    list_avg(back[1:28]) - list_avg(back[1:63]) AS gap_28_63
FROM series
