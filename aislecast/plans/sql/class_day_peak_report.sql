WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
)
SELECT item_class, salesdate, sum(unit_sales)::DECIMAL(28, 3) AS total_units
FROM sales JOIN products USING (item_nbr)
WHERE upper(rtrim(item_family, ' ')) = 'DRY PANTRY' AND salesdate BETWEEN DATE '2017-07-30' AND DATE '2017-08-02'
GROUP BY ALL
