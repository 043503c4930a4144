WITH kept AS (
    SELECT *, string_split(page_key, '_') AS pieces, len(visits) AS n FROM page_visits WHERE len(pieces) > 3
),
patched AS (
    SELECT *, [
        CASE WHEN i <= n - 3 THEN visits[i] ELSE [v FOR v IN visits[greatest(n - 2, 1):i] IF v IS NOT NULL][-1] END
        FOR i IN range(1, n + 1)
    ] AS tail
    FROM kept
)
SELECT
    page_key,
    row_number() OVER (ORDER BY page_key) - 1 AS page_id,
    array_to_string(pieces[:-4], ' ') AS page_name,
    (dense_rank() OVER (ORDER BY pieces[-3]) - 1)::INTEGER AS site_code,
    (dense_rank() OVER (ORDER BY pieces[-2]) - 1)::INTEGER AS access_code,
    (dense_rank() OVER (ORDER BY pieces[-1]) - 1)::INTEGER AS agent_code,
    [coalesce(v, 0) FOR v IN visits] AS visits_filled,
    [(v IS NULL)::INTEGER FOR v IN visits] AS missing,
    [coalesce(v, 0) FOR v IN tail] AS tail_filled,
    [(v IS NULL)::INTEGER FOR v IN tail] AS tail_missing
FROM patched
