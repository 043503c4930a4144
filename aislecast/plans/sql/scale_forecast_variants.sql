SELECT
    row_id,
    round(unit_sales::DECIMAL(24, 4) * 1.02, 4)::DECIMAL(16, 4) AS up_2,
    round(unit_sales::DECIMAL(24, 4) * 1.05, 4)::DECIMAL(16, 4) AS up_5,
    round(unit_sales::DECIMAL(24, 4) * 1.10, 4)::DECIMAL(16, 4) AS up_10
FROM (SELECT DISTINCT * FROM forecast_files WHERE file_name = 'base')
