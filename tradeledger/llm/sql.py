"""DuckDB reference implementations of the corpus queries expressible in SQL. Tests compare results against them."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS digest_bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_page_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(
           [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + ('0b' || substr(digest_bits, place, 5))::INT, 1)
            FOR place IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = response_page_id, 'response', 'revisit') AS record_type,
       nullif(response_page_id, page_id) AS refers_to,
       3 AS n_records
FROM payloads
"""

EXACT_DUPLICATES = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW equal AS (PARTITION BY content)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id, b.doc_id AS partner_id, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT i.doc_id, partner_id
    FROM intersections i JOIN sizes a ON a.doc_id = i.doc_id JOIN sizes b ON b.doc_id = partner_id
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reached.doc_id, partner_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
