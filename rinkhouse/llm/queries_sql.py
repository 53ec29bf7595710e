"""DuckDB reference SQL for the result columns in `queries` that can be compared exactly."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') AS w FROM documents),
grams AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(w) - 3, 2))]) AS gram
    FROM worded WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM grams GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM grams a JOIN grams b ON a.gram = b.gram AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 5 * shared >= 4 * (a.size + b.size - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links,
       count(*) AS class_size
FROM reached GROUP BY doc_id"""

BENCHMARK_CONTAMINATION = f"""
WITH
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_WORD_PATTERN}') AS w FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_WORD_PATTERN}') AS w,
           least(len(w), 10) AS size
    FROM benchmark WHERE len(w) > 0),
windows AS (
    SELECT item, unnest([array_to_string(w[i:i + size - 1], ' ')
                         FOR i IN range(1, len(w) - size + 2)]) AS words
    FROM items),
seen AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS start,
           unnest([array_to_string(w[i:i + size - 1], ' ')
                   FOR i IN range(1, len(w) - size + 2)]) AS words
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM worded)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place
          FROM seen JOIN windows USING (words))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)"""

QUALITY_RULE_VERDICTS = f"""
WITH
docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS w,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '{_WORD_PATTERN}')] AS filled
    FROM documents),
repeated AS (
    SELECT * FROM (
        SELECT doc_id, unnest(range(1, len(w) - 3)) AS start,
               unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS words
        FROM docs)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id),
lines AS (
    SELECT doc_id, [source] AS host, sha256(body) AS content, len(w) AS words,
           regexp_extract_all(regexp_replace(lower(unnest(filled)), '[0-9]+', '0', 'g'), '{_WORD_PATTERN}')
           AS line
    FROM docs),
hosts AS (SELECT [source] AS host, count(DISTINCT body) AS size FROM docs GROUP BY ALL),
frequent AS (
    SELECT host, line FROM lines JOIN hosts USING (host) GROUP BY host, line, size
    HAVING count(DISTINCT content) > greatest(4, least(size / 100, 24))),
hits AS (
    SELECT *, count(DISTINCT line) OVER own AS n_frequent,
           words - sum(len(line)) OVER own < greatest(10, words / 2) AS depleted
    FROM lines JOIN frequent USING (host, line) WINDOW own AS (PARTITION BY doc_id)),
holders AS (
    SELECT host, line,
           first(content ORDER BY n_frequent DESC, words, content) FILTER (depleted) AS holder
    FROM hits GROUP BY host, line
    HAVING count(DISTINCT content) FILTER (NOT depleted)
           < least(count(DISTINCT content) FILTER (depleted), 4)),
going AS (
    SELECT doc_id, line, content IS DISTINCT FROM holder AS goes,
           sum(len(line) * goes::INT) OVER (PARTITION BY doc_id) AS still_lost
    FROM hits LEFT JOIN holders USING (host, line)
    QUALIFY goes OR still_lost > 0 AND words - still_lost < greatest(10, words / 2)),
removed AS (
    SELECT doc_id, count(*) AS lost_lines, sum(len(line))::BIGINT AS lost
    FROM going GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(filled) - len(list_distinct(filled)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND (n_words - lost < 10 OR 2 * lost > n_words) IS NOT TRUE AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost, 0) AS n_removed_words
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN removed USING (doc_id)"""
