WITH anchors AS (
    SELECT DATE '2015-08-05' + 7 * n::INTEGER AS anchor FROM range(4) AS weeks(n)
    UNION ALL SELECT DATE '2016-08-03' + 7 * n::INTEGER AS anchor FROM range(4) AS weeks(n)
    UNION ALL SELECT DATE '2017-05-31' + 7 * n::INTEGER AS anchor FROM range(9) AS weeks(n)
    UNION ALL SELECT DATE '2017-08-16'
)
SELECT
    anchor, i::INTEGER AS day_index,
    coalesce(max(temperature) FILTER (j = 0), 0) AS temperature_0,
    coalesce(max(temperature) FILTER (j = 1), 0) AS temperature_1,
    coalesce(max(temperature) FILTER (j = 2), 0) AS temperature_2,
    coalesce(max(temperature) FILTER (j = 3), 0) AS temperature_3,
    coalesce(max(temperature) FILTER (j = 4), 0) AS temperature_4,
    coalesce(max(temperature) FILTER (j = 5), 0) AS temperature_5,
    coalesce(max(temperature) FILTER (j = 6), 0) AS temperature_6,
    coalesce(max(visibility) FILTER (j = 0), 0) AS visibility_0,
    coalesce(max(visibility) FILTER (j = 1), 0) AS visibility_1,
    coalesce(max(visibility) FILTER (j = 2), 0) AS visibility_2,
    coalesce(max(visibility) FILTER (j = 3), 0) AS visibility_3,
    coalesce(max(visibility) FILTER (j = 4), 0) AS visibility_4,
    coalesce(max(visibility) FILTER (j = 5), 0) AS visibility_5,
    coalesce(max(visibility) FILTER (j = 6), 0) AS visibility_6,
    coalesce(max(rainfall) FILTER (j = 0), 0) AS rainfall_0,
    coalesce(max(rainfall) FILTER (j = 1), 0) AS rainfall_1,
    coalesce(max(rainfall) FILTER (j = 2), 0) AS rainfall_2,
    coalesce(max(rainfall) FILTER (j = 3), 0) AS rainfall_3,
    coalesce(max(rainfall) FILTER (j = 4), 0) AS rainfall_4,
    coalesce(max(rainfall) FILTER (j = 5), 0) AS rainfall_5,
    coalesce(max(rainfall) FILTER (j = 6), 0) AS rainfall_6
FROM anchors
CROSS JOIN range(16) AS days(i)
CROSS JOIN range(7) AS nearby(j)
LEFT JOIN weather_days ON yearmoda = strftime(anchor + (3 - i - j)::INTEGER, '%Y%m%d')::BIGINT
GROUP BY ALL
