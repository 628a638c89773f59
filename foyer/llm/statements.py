"""DuckDB reference queries for testing the corpus jobs that produce exact results.

The queries favor simplicity over scalability and share no code with the jobs.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WORDS_SQL} AS words FROM (SELECT doc_id, translate(text, {_LOWERCASE_TRANSLATE_ARGS}) AS text FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(words) - 2, 2)), lambda i: words[i:i + 3])) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

REPEAT_REMOVAL_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS place,
        unnest(list_transform(range(1, len(words) - 11), lambda i: array_to_string(words[i:i + 12], ' '))) AS phrase
    FROM texts
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
