"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM overlap JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 85 * (x.n + y.n - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT
    doc_id,
    coalesce(any_value(n), 0) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_NGRAMS_SQL = "[array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]"

BENCHMARK_OVERLAP = f"""
WITH
items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark
),
windows AS (SELECT DISTINCT item_id, unnest({_NGRAMS_SQL}) AS stretch FROM items WHERE size > 0),
worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
stretches AS (
    SELECT doc_id, size, unnest({_NGRAMS_SQL}) AS stretch, unnest(range(len(words))) AS place
    FROM worded, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM stretches JOIN windows USING (stretch)
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
"""

ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""
