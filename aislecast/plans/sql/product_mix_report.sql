SELECT
    item_family, item_class, count(DISTINCT item_nbr) AS listed_items,
    count(DISTINCT item_nbr) FILTER (row_id IS NOT NULL) AS selling_items,
    count(DISTINCT (store_nbr, item_nbr)) FILTER (row_id IS NOT NULL) AS n_pairs,
    count(row_id) AS n_rows, count(*) FILTER (onpromotion) AS promo_rows, coalesce(sum(unit_sales), 0) AS total_units
FROM products LEFT JOIN (SELECT DISTINCT * FROM daily_sales) USING (item_nbr)
GROUP BY item_family, item_class
