WITH sales AS (
    SELECT DISTINCT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM daily_sales
)
SELECT
    store_nbr, salesdate, log_sales,
    max(temperature) FILTER (j = -3) AS temperature_m3,
    max(temperature) FILTER (j = -2) AS temperature_m2,
    max(temperature) FILTER (j = -1) AS temperature_m1,
    max(temperature) FILTER (j = 0) AS temperature_0,
    max(temperature) FILTER (j = 1) AS temperature_p1,
    max(temperature) FILTER (j = 2) AS temperature_p2,
    max(temperature) FILTER (j = 3) AS temperature_p3,
    max(visibility) FILTER (j = -3) AS visibility_m3,
    max(visibility) FILTER (j = -2) AS visibility_m2,
    max(visibility) FILTER (j = -1) AS visibility_m1,
    max(visibility) FILTER (j = 0) AS visibility_0,
    max(visibility) FILTER (j = 1) AS visibility_p1,
    max(visibility) FILTER (j = 2) AS visibility_p2,
    max(visibility) FILTER (j = 3) AS visibility_p3,
    max(rainfall) FILTER (j = -3) AS rainfall_m3,
    max(rainfall) FILTER (j = -2) AS rainfall_m2,
    max(rainfall) FILTER (j = -1) AS rainfall_m1,
    max(rainfall) FILTER (j = 0) AS rainfall_0,
    max(rainfall) FILTER (j = 1) AS rainfall_p1,
    max(rainfall) FILTER (j = 2) AS rainfall_p2,
    max(rainfall) FILTER (j = 3) AS rainfall_p3
FROM (SELECT store_nbr, salesdate, sum(y) AS log_sales FROM sales GROUP BY ALL)
CROSS JOIN range(-3, 4) AS nearby(j)
JOIN weather_days ON yearmoda = strftime(salesdate + j::INTEGER, '%Y%m%d')::BIGINT
GROUP BY ALL
HAVING count(*) = 7
