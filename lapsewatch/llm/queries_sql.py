"""DuckDB SQL reference implementations of selected corpus queries."""

BOILERPLATE_FREE_TEXTS = r"""WITH
    lines AS (
        SELECT *, regexp_replace(line, '^[ \t\x0b\x0c\r]+|[ \t\x0b\x0c\r]+$', '', 'g') AS trimmed
        FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
              FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))),
    judged AS (
        SELECT *, trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 10 AS goes FROM lines)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_lines_removed,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') END AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

REPEATED_PASSAGES = r"""WITH
    words AS (
        SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place, len(parts) AS n
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
        FROM words),
    repeats AS (
        SELECT *, place + 12 <= n AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows),
    judged AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
