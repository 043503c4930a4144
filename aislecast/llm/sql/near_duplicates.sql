WITH RECURSIVE worded AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingled AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place < greatest(n_words - 2, 1)
),
sets AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS size FROM worded LEFT JOIN shingled USING (row_no) GROUP BY ALL
),
entries AS MATERIALIZED (SELECT row_no, size, shingle FROM shingled JOIN sets USING (row_no)),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached (row_no, doc_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT links.row_no, reached.doc_id FROM reached JOIN links ON links.other = reached.row_no
)
SELECT
    doc_id,
    size AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row_no = sets.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE links.row_no = sets.row_no) AS n_links
FROM sets
