WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
),
calendar AS (
    SELECT fiscal_weeks.*, n::INTEGER AS daynumber, startdate - 26 + n::INTEGER AS salesdate
    FROM fiscal_weeks, range(1, 8) AS days(n)
)
SELECT
    store_nbr, item_nbr,
    coalesce(sum(y) FILTER (fiscalyear = 2017 AND fiscalperiod = 5)
        / nullif(sum(y) FILTER (fiscalyear = 2017 AND fiscalperiod = 4), 0), 0) AS ratio_ty_lm,
    coalesce(sum(y) FILTER (fiscalyear = 2016 AND fiscalperiod = 6)
        / nullif(sum(y) FILTER (fiscalyear = 2016 AND fiscalperiod = 5), 0), 0) AS ratio_ly_tm
FROM sales LEFT JOIN (SELECT DISTINCT salesdate, fiscalyear, fiscalperiod FROM calendar) USING (salesdate)
GROUP BY ALL
