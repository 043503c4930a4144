WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
)
SELECT
    store_nbr, item_nbr, month(salesdate)::INTEGER AS month_no, city, item_family,
    sum(greatest(unit_sales, 0)) FILTER (year(salesdate) = 2013)::DECIMAL(28, 3) AS units_2013,
    sum(greatest(unit_sales, 0)) FILTER (year(salesdate) = 2014)::DECIMAL(28, 3) AS units_2014,
    sum(greatest(unit_sales, 0)) FILTER (year(salesdate) = 2015)::DECIMAL(28, 3) AS units_2015,
    sum(greatest(unit_sales, 0)) FILTER (year(salesdate) = 2016)::DECIMAL(28, 3) AS units_2016,
    sum(greatest(unit_sales, 0)) FILTER (year(salesdate) = 2017)::DECIMAL(28, 3) AS units_2017
FROM sales JOIN products USING (item_nbr) JOIN (SELECT DISTINCT * FROM stores) USING (store_nbr)
WHERE year(salesdate) BETWEEN 2013 AND 2017
GROUP BY ALL
