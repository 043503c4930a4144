WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INTEGER + 1] FOR i IN range(32)], ''
    ) AS payload_digest,
    if(page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM first_id, first_id, NULL) AS refers_to
FROM payloads
