WITH hashed AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    text_sha256
FROM hashed
WINDOW same_text AS (PARTITION BY text_sha256)
