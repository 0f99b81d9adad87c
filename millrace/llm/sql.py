"""DuckDB reference implementations of the corpus queries, where expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
               range(1, if(len(words) = 0, 1, greatest(len(words) - 2, 2))),
               lambda start: array_to_string(words[start:start + 3], ' '))) AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words
          FROM (SELECT doc_id, translate(text, '{_CAPITALS}', '{_CAPITALS.lower()}') AS text
                FROM documents))
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

# Water-filling allocation: sources reach their cap in order of size / weight. Any assumed set of
# capped sources gives a lower bound on the true level for the rest, so take the maximum.
MIX_TARGETS_SQL = f"""
WITH sized AS (
    SELECT doc_id, source, len({_WORDS}) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (3 * sum(source_size) OVER rest - 2 * sum(source_size) OVER ())
           / sum(weight) OVER rest AS level
    FROM sources
    WINDOW rest AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
