WITH calendar AS (
    SELECT fiscal_weeks.*, n::INTEGER AS daynumber, startdate - 26 + n::INTEGER AS salesdate
    FROM fiscal_weeks, range(1, 8) AS days(n)
    WHERE yearplusweekno BETWEEN 201301 AND 201801
)
SELECT yearplusweekno, daynumber, salesdate, fiscalyear, fiscalquarter, fiscalperiod, fiscalweek FROM calendar
