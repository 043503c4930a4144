WITH sales AS (
    SELECT DISTINCT * FROM daily_sales WHERE year(salesdate) BETWEEN 2014 AND 2017 AND month(salesdate) IN (6, 7, 8)
),
both_frames AS (
    SELECT 'train' AS frame, * FROM sales
    UNION ALL BY NAME
    SELECT 'test' AS frame, * FROM future_days
)
SELECT
    frame, store_nbr, item_nbr, salesdate, greatest(unit_sales, 0)::DECIMAL(18, 3) AS units,
    (isodow(salesdate) - 1)::INTEGER AS weekday_no, week(salesdate)::INTEGER AS iso_week,
    year(salesdate)::INTEGER AS year_no, month(salesdate)::INTEGER AS month_no, day(salesdate)::INTEGER AS day_no,
    avg(units) FILTER (frame = 'train' AND month_no = 6) OVER pair_year AS avg_june,
    avg(units) FILTER (frame = 'train' AND month_no = 7) OVER pair_year AS avg_july
FROM both_frames
WINDOW pair_year AS (PARTITION BY store_nbr, item_nbr, year(salesdate))
