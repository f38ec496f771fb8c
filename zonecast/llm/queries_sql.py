"""DuckDB reference SQL for the parts of the corpus queries that can be expressed in SQL."""

# DuckDB has no CRC-32 function, so the hash that assigns folds is computed bit by bit with the standard polynomial.
UNIGRAM_SCORES = r"""
WITH crc_steps AS (
    SELECT doc_id, text, flatten(list_transform(
        string_split(doc_id::VARCHAR, ''), lambda digit: [ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0])) AS steps
    FROM documents
), folds AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text, coalesce(xor(list_reduce(
        list_prepend(4294967295, steps),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
    ), 4294967295) % 7 = 2, false) AS held_out
    FROM crc_steps
), tokens AS MATERIALIZED (
    SELECT row_id, doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_id, doc_id, held_out, n
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT *, min(page_id) OVER (PARTITION BY html) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS html FROM pages)
)
SELECT page_id, strlen(html) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(sha1(html), i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5) & 31)]), '') AS payload_digest,
    if(page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM first_id, first_id, NULL) AS refers_to
FROM payloads
"""
