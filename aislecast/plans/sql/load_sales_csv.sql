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
)
SELECT * FROM lines
