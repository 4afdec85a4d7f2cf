"""Independent brute-force DuckDB SQL reference implementations of the exact reports in ``queries``."""

_WORDS_TEMPLATE = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_CASED_WORDS = _WORDS_TEMPLATE.format("coalesce(text, '')")
_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_WORDS = _WORDS_TEMPLATE.format(_LOWER_TEXT)

# All columns except ``taken``, which depends on sampling. Each set of capped sources gives a candidate
# water-filling level, and the highest candidate is the solution.
MIX_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_CASED_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i + 1:i + 5], ' ') FOR i IN range(least(len(w), greatest(len(w) - 4, 1)))]
    ) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS} AS w FROM documents)
), held AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, len(shingles) AS n_shingles, min(node) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH words AS MATERIALIZED (
    SELECT doc_id, generate_subscripts(w, 1) AS place, unnest(w) AS word
    FROM (SELECT doc_id, {_CASED_WORDS} AS w FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS covered FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS MATERIALIZED (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS overall FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS MATERIALIZED (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * (overall + 1) // sum(overall + 1) OVER (PARTITION BY lang, source) AS q
    FROM (
        SELECT lang, source, term, overall, count(doc) AS n
        FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
    )
), pairs AS (
    SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS f
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), items AS (
    SELECT lang, source, 'pair' AS part, item, sum(f)::BIGINT AS value FROM pairs WHERE source != item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""

# The exactly computed columns of the whitening report, with one row per valid row of ``embeddings``.
EMBEDDING_DEVIATIONS = """
WITH entries AS (
    SELECT place, vec_id, generate_subscripts(embedding, 1) AS dimension,
           floor(1024 * unnest(embedding)::DOUBLE)::BIGINT + 100000 AS x
    FROM (SELECT *, row_number() OVER () AS place FROM embeddings)
    WHERE list_bool_and([coalesce(isfinite(c), false) FOR c IN embedding])
), centred AS (
    SELECT place, vec_id, count(*) OVER alike AS n, n * x - sum(x) OVER alike AS y
    FROM entries WINDOW alike AS (PARTITION BY dimension)
)
SELECT vec_id, n, sum(y * y)::BIGINT AS deviation FROM centred GROUP BY place, vec_id, n
"""


def build_unigram_scores_sql(held_out: str) -> str:
    """Build the SQL for all language model report columns except ``score``, given the ``held_out`` predicate."""
    return f"""
    WITH tokens AS MATERIALIZED (
        SELECT doc_id, {held_out} AS held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token FROM documents
    ), counts AS MATERIALIZED (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
           (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
    """
