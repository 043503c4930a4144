WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
anchors AS (
    SELECT DATE '2016-08-03' + 7 * n::INTEGER AS anchor FROM range(4) AS weeks(n)
    UNION ALL SELECT DATE '2017-05-31' + 7 * n::INTEGER AS anchor FROM range(9) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
),
days AS (
    -- Every day around every anchor; k counts days back from it.
    SELECT store_nbr, item_nbr, anchor, k, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT store_nbr, item_nbr FROM sales WHERE salesdate >= DATE '2014-05-07')
    CROSS JOIN (SELECT anchor, k, anchor - k::INTEGER AS salesdate FROM anchors, range(1, 760) AS back(k))
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
)
SELECT
    store_nbr, item_nbr, anchor,
    avg(y) FILTER (k BETWEEN 730 AND 736) AS l2y_mean_7,
    avg(y) FILTER (k BETWEEN 730 AND 743) AS l2y_mean_14,
    avg(y) FILTER (k BETWEEN 730 AND 750) AS l2y_mean_21,
    avg(y) FILTER (k BETWEEN 730 AND 759) AS l2y_mean_30,
    avg(y) FILTER (k BETWEEN 715 AND 729 AND k % 7 = 1) AS l2y_dow3w_0,
    avg(y) FILTER (k BETWEEN 714 AND 728 AND k % 7 = 0) AS l2y_dow3w_1,
    avg(y) FILTER (k BETWEEN 713 AND 727 AND k % 7 = 6) AS l2y_dow3w_2,
    avg(y) FILTER (k BETWEEN 712 AND 726 AND k % 7 = 5) AS l2y_dow3w_3,
    avg(y) FILTER (k BETWEEN 711 AND 725 AND k % 7 = 4) AS l2y_dow3w_4,
    avg(y) FILTER (k BETWEEN 710 AND 724 AND k % 7 = 3) AS l2y_dow3w_5,
    avg(y) FILTER (k BETWEEN 709 AND 723 AND k % 7 = 2) AS l2y_dow3w_6,
    avg(y) FILTER (k BETWEEN 717 AND 759 AND k % 7 = 3) AS l2y_dow8w_0,
    avg(y) FILTER (k BETWEEN 716 AND 758 AND k % 7 = 2) AS l2y_dow8w_1,
    avg(y) FILTER (k BETWEEN 715 AND 757 AND k % 7 = 1) AS l2y_dow8w_2,
    avg(y) FILTER (k BETWEEN 714 AND 756 AND k % 7 = 0) AS l2y_dow8w_3,
    avg(y) FILTER (k BETWEEN 713 AND 755 AND k % 7 = 6) AS l2y_dow8w_4,
    avg(y) FILTER (k BETWEEN 712 AND 754 AND k % 7 = 5) AS l2y_dow8w_5,
    avg(y) FILTER (k BETWEEN 711 AND 753 AND k % 7 = 4) AS l2y_dow8w_6,
    avg(y) FILTER (k BETWEEN 358 AND 364) AS ly_next_7,
    avg(y) FILTER (k BETWEEN 351 AND 364) AS ly_next_14,
    avg(y) FILTER (k BETWEEN 344 AND 364) AS ly_next_21,
    364 * avg(y) FILTER (k = 364) / nullif(avg(y) FILTER (k BETWEEN 1 AND 364), 0) AS ly_day_share
FROM days
GROUP BY ALL
