WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original_id
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place:place + 4])::INT + 1] FOR place IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = original_id, 'response', 'revisit') AS record_type,
    nullif(original_id, page_id) AS refers_to
FROM payloads
