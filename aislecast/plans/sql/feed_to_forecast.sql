WITH fields AS (
    SELECT line_id, [
        CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN x[2:-2] ELSE x END
        FOR x IN string_split(CASE WHEN ends_with(raw_line, chr(13)) THEN raw_line[:-2] ELSE raw_line END, ',')
    ] AS f
    FROM sales_feed
),
judged AS (
    SELECT line_id, f, CASE
        WHEN f[1] = 'id' THEN 'header'
        WHEN len(f) = 6
            AND regexp_full_match(f[1], '[0-9]{1,18}')
            AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[2] AS DATE) >= DATE '1900-01-01'
            AND regexp_full_match(f[3], '[0-9]{1,18}')
            AND regexp_full_match(f[4], '[0-9]{1,18}')
            AND regexp_full_match(f[5], '-?[0-9]{1,15}(\.[0-9]{1,3})?')
            AND regexp_full_match(f[6], '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]|') THEN 'ok'
        ELSE 'bad'
    END AS status
    FROM fields
),
lines AS (
    SELECT
        line_id, status, v[1]::BIGINT AS row_id, v[2]::DATE AS salesdate, v[3]::BIGINT AS store_nbr,
        v[4]::BIGINT AS item_nbr, v[5]::DECIMAL(18, 3) AS unit_sales, nullif(v[6], '')::BOOLEAN AS onpromotion
    FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM judged)
),
latest AS (
    SELECT * FROM lines WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY store_nbr, item_nbr, salesdate ORDER BY line_id DESC) = 1
),
-- The history twice: as delivered, and fed with the latest valid lines.
sales AS (
    SELECT DISTINCT false AS fed, store_nbr, item_nbr, salesdate, unit_sales, onpromotion FROM daily_sales
    UNION ALL
    SELECT DISTINCT true, store_nbr, item_nbr, salesdate, unit_sales, onpromotion
    FROM daily_sales ANTI JOIN latest USING (store_nbr, item_nbr, salesdate)
    UNION ALL
    SELECT true, store_nbr, item_nbr, salesdate, unit_sales, onpromotion FROM latest
),
changed AS (
    SELECT store_nbr, item_nbr, count(*) AS changed_rows
    FROM (SELECT * EXCLUDE fed FROM sales WHERE fed EXCEPT SELECT * EXCLUDE fed FROM sales WHERE NOT fed)
    GROUP BY ALL
),
history AS (
    SELECT *, ln(1 + greatest(unit_sales, 0)::DOUBLE) AS y FROM sales WHERE salesdate >= DATE '2016-08-01'
),
grid AS (
    SELECT fed, store_nbr, item_nbr, isodow(salesdate) AS dow, age, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT fed, store_nbr, item_nbr FROM history)
    JOIN (SELECT DISTINCT fed, salesdate, max(salesdate) OVER (PARTITION BY fed) - salesdate AS age FROM history)
        USING (fed)
    LEFT JOIN history USING (fed, store_nbr, item_nbr, salesdate)
),
levels AS (
    SELECT fed, store_nbr, item_nbr, list_median([
        avg(y), avg(y) FILTER (age < 112), avg(y) FILTER (age < 56), avg(y) FILTER (age < 28),
        avg(y) FILTER (age < 14), avg(y) FILTER (age < 7), avg(y) FILTER (age < 3), avg(y) FILTER (age < 1)
    ]) AS level
    FROM grid
    GROUP BY ALL
),
model AS (
    SELECT fed, store_nbr, item_nbr, dow, level * m / nullif(avg(m) OVER (PARTITION BY fed, store_nbr, item_nbr), 0) AS f
    FROM (SELECT fed, store_nbr, item_nbr, dow, avg(y) AS m FROM grid GROUP BY ALL)
    JOIN levels USING (fed, store_nbr, item_nbr)
),
habits AS (
    SELECT
        fed, store_nbr, item_nbr, max(salesdate) AS last_date,
        bool_and(onpromotion IS TRUE) FILTER (salesdate > DATE '2017-01-01' AND isodow(salesdate) = 3) AS every_wednesday,
        avg(unit_sales) FILTER (salesdate > DATE '2017-05-01' AND NOT (item_nbr = 30000001 AND store_nbr IN (5, 9)))
            AS avg_sales
    FROM sales
    GROUP BY fed, store_nbr, item_nbr
),
continued AS (
    SELECT store_nbr, item_nbr, min(salesdate) AS promo_start, max(salesdate) AS promo_end
    FROM future_days
    WHERE onpromotion
    GROUP BY ALL
    HAVING count_if(salesdate > DATE '2017-08-15') BETWEEN 11 AND 15
        AND count_if(salesdate BETWEEN DATE '2017-08-16' AND DATE '2017-08-18') >= 2
),
forecasts AS (
    SELECT
        fed, row_id, store_nbr, item_nbr,
        (exp(coalesce(f, 0)) - 1) * CASE WHEN onpromotion THEN 1.5 ELSE 1 END AS model_units,
        CASE
            WHEN last_date <= DATE '2017-07-15' THEN 'discontinued'
            WHEN NOT onpromotion AND dow = 3 AND every_wednesday THEN 'wednesday'
            WHEN NOT onpromotion AND salesdate BETWEEN promo_start AND promo_end THEN 'promo_gap'
            WHEN last_date <= DATE '2017-08-03' AND avg_sales > 5 THEN 'stopped'
            WHEN last_date <= DATE '2017-08-09' AND avg_sales > 50 THEN 'stopped'
        END AS rule_name,
        CASE WHEN rule_name IS NULL THEN model_units ELSE 0 END AS unit_sales
    FROM (SELECT *, isodow(salesdate) AS dow, unnest([false, true]) AS fed FROM future_days)
    LEFT JOIN model USING (fed, store_nbr, item_nbr, dow)
    LEFT JOIN habits USING (fed, store_nbr, item_nbr)
    LEFT JOIN continued USING (store_nbr, item_nbr)
)
SELECT row_id, coalesce(changed_rows, 0) AS changed_rows, previous_units, model_units, rule_name, unit_sales
FROM (FROM forecasts WHERE fed)
JOIN (SELECT row_id, unit_sales AS previous_units FROM forecasts WHERE NOT fed) USING (row_id)
LEFT JOIN changed USING (store_nbr, item_nbr)
