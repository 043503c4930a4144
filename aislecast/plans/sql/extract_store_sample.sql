SELECT 'train' AS frame, * FROM daily_sales WHERE store_nbr = 1
UNION ALL BY NAME
SELECT 'test' AS frame, * FROM future_days WHERE store_nbr = 1
