"""Brute-force DuckDB reference queries that define the expected output of some corpus jobs."""

_COMPONENTS = """
reach(id, reached) AS (
    SELECT id, id FROM items
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.reached
),
components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)
"""

GROUP_EMBEDDINGS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS (
    SELECT * FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
    component_id, id = component_id AS kept
FROM components
"""

GROUP_DOCUMENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT id, shingle FROM (
        SELECT id, place, n_words, string_agg(word, ' ') OVER five AS shingle
        FROM placed WINDOW five AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    ) WHERE place <= greatest(1, n_words - 4)
),
items AS (SELECT id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.id, other FROM shared JOIN items a ON a.id = shared.id JOIN items b ON b.id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
),
{_COMPONENTS}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM items JOIN components USING (id)
"""

STRIP_SHARED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(keeper != doc_id, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
