"""Straightforward DuckDB reference implementations of the corpus queries."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
    FROM items WHERE len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM passages JOIN windows USING (passage)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

REPEATED_PASSAGES = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS passage
    FROM docs
), repeats AS (
    SELECT doc_id, start FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 2, 1) + 1)]) AS shingle
    FROM docs WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM docs
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(origin) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
