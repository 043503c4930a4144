WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
both_frames AS (
    SELECT 'train' AS frame, * FROM sales
    UNION ALL BY NAME
    SELECT 'test' AS frame, * FROM future_days
),
calendar AS (
    SELECT fiscal_weeks.*, n::INTEGER AS daynumber, startdate - 26 + n::INTEGER AS salesdate
    FROM fiscal_weeks, range(1, 8) AS days(n)
    WHERE yearplusweekno BETWEEN 201301 AND 201801
),
days AS (
    SELECT item_family, salesdate, coalesce(sum(y), 0) AS log_sales FROM both_frames JOIN products USING (item_nbr) GROUP BY ALL
),
forecasts AS (
    SELECT item_family, salesdate, sum(ln(1 + greatest(pred_sales, 0)::DOUBLE)) AS log_forecast
    FROM (
        SELECT item_nbr, salesdate, pred_sales FROM (SELECT DISTINCT * FROM holdout_forecast)
        UNION ALL
        SELECT item_nbr, salesdate, unit_sales
        FROM future_days JOIN (SELECT DISTINCT * FROM forecast_files WHERE file_name = 'base') USING (row_id)
    )
    JOIN products USING (item_nbr)
    WHERE pred_sales IS NOT NULL
    GROUP BY ALL
)
SELECT item_family, salesdate, yearplusweekno, fiscalyear, fiscalperiod, fiscalweek, daynumber, log_sales, log_forecast
FROM days JOIN calendar USING (salesdate) LEFT JOIN forecasts USING (item_family, salesdate)
