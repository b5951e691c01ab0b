WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS size, unhex(sha1(coalesce(html, '')))::BIT AS bits,
           row_number() OVER copies AS copy, first(page_id) OVER copies AS first_page
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id)
)
SELECT page_id, size AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits::VARCHAR, i, 5))::INT]
            FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(copy = 1, 'response', 'revisit') AS record_type,
       if(copy = 1, NULL, first_page) AS refers_to
FROM payloads
