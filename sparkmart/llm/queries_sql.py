"""Brute-force DuckDB reference implementations of the exact corpus queries, used for expected results in tests."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_COMPONENTS = """
reach (id, other) AS (SELECT id, id FROM items UNION SELECT id, b FROM reach JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id, id = min(other) AS kept FROM reach GROUP BY id)
"""

URL_VERDICTS_SQL = f"""
WITH rules (rule_host, rule_path, decision) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id, {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(decision, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE items AS (
    SELECT id, list_distinct([array_to_string(w[i + 1:i + 5], ' ')
                              FOR i IN range(greatest(len(w) - 4, least(len(w), 1)))]) AS shingles
    FROM (SELECT doc_id AS id, {_WORDS.format(_ASCII_LOWER.format("text"))} AS w FROM documents)
), entries AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
links AS (
    SELECT x.id AS a, y.id AS b FROM entries AS x JOIN entries AS y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
), {_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, kept FROM items JOIN components USING (id)
"""

DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM items WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND [x FOR x IN v IF x <> 0] <> []
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable AS x JOIN usable AS y ON x.label = y.label AND len(x.v) = len(y.v)
    WHERE x.id <> y.id AND list_cosine_similarity(x.v, y.v) >= 0.98
), {_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, kept FROM components
"""

DOCUMENT_QUALITY_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS t, {_WORDS.format("text")} AS w,
           [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, i FROM (
        SELECT doc_id, unnest(range(len(w) - 4)) AS i,
               unnest([array_to_string(w[k + 1:k + 5], ' ') FOR k IN range(len(w) - 4)]) AS run
        FROM parts
    ) QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT i + step) AS n FROM repeats, range(5) AS steps (step) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 100 * n_symbols <= 10 * n_words AND 100 * n_dup_lines <= 30 * len(lines)
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * len(regexp_extract_all(t, '[\pL\pM]')) >= word_chars
           AND 2 * len(regexp_extract_all(t, '\p{{Lu}}')) <= word_chars AS kept
FROM parts LEFT JOIN covered USING (doc_id)
"""
