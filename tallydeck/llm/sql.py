"""Brute-force DuckDB SQL implementations of the corpus queries that can be expressed in plain SQL."""

from tallydeck.llm.tables import UNSPACED_SCRIPT_RANGES

DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
filled AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines WHERE bare <> ''),
ahead AS (
    SELECT doc_id, list(number) OVER down AS numbers, list(bare) OVER down AS texts
    FROM filled WINDOW down AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
runs AS (
    SELECT doc_id, numbers[1] AS first, numbers[n] AS last, array_to_string(texts[1:n], chr(10)) AS run
    FROM ahead, range(1, 4) AS lengths(n)
    WHERE n <= len(texts) AND len(regexp_extract_all(run, '[{UNSPACED_SCRIPT_RANGES}]|[^\x20\x09-\x0D{UNSPACED_SCRIPT_RANGES}]+')) >= 3),
later AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS gone FROM later),
rest AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
           count(gone) AS lines_removed
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id)
SELECT doc_id, rest.text, coalesce(lines_removed, 0) AS lines_removed FROM documents LEFT JOIN rest USING (doc_id)
"""

DEDUPLICATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM split),
windows AS (
    SELECT doc_id, number, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
later AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(number, number + 20)) AS number, true AS gone FROM later),
rest AS (
    SELECT doc_id, count(*) AS n_words, count(gone) AS n_removed,
           string_agg(word, ' ' ORDER BY number) FILTER (gone IS NULL) AS kept
    FROM words LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM documents LEFT JOIN rest USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first, NULL) AS refers_to
FROM payloads
"""
