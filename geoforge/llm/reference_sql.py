"""DuckDB SQL that states what corpus jobs return, for checks of their results."""

# Documents cut in three and put in another order, by hashes of their ids.
MIDDLES = """
WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS h FROM documents
), drawn AS (
    SELECT doc_id, text, length(text) AS n,
        ('0x' || substr(h, 1, 8))::BIGINT % (length(text) + 1) AS c1, ('0x' || substr(h, 9, 8))::BIGINT % (length(text) + 1) AS c2,
        CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') OR ('0x' || substr(h, 17, 8))::BIGINT % 100 >= 90 THEN 'plain'
             WHEN ('0x' || substr(h, 25, 8))::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM hashed
), cut AS (
    SELECT *, least(c1, c2) AS a, greatest(c1, c2) AS b FROM drawn
), parts AS (
    SELECT *, substring(text, 1, a) AS prefix, substring(text, a + 1, b - a) AS middle, substring(text, b + 1) AS suffix FROM cut
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN a END AS prefix_chars, CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                     ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""

# Pages by whether their payload is stored in a record of its own or in that of an equal page.
ARCHIVED_PAGES = """
WITH sized AS (
    SELECT page_id, coalesce(html, '') AS html, octet_length(encode(coalesce(html, ''))) AS bytes FROM pages
), shared AS (
    SELECT html, max(page_id) AS holder FROM sized WHERE bytes >= 1000 GROUP BY html
)
SELECT page_id, bytes AS payload_bytes, sha1(html) AS payload_digest,
    CASE WHEN page_id <> holder THEN 'revisit' ELSE 'response' END AS record_type, CASE WHEN page_id <> holder THEN holder END AS refers_to
FROM sized LEFT JOIN shared USING (html)
"""
