"""DuckDB reference queries for the corpus jobs whose output can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes,
           CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || substr(bits, place, 5) AS INTEGER)]
           FOR place IN range(1, 160, 5)
       ], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM digested
"""
