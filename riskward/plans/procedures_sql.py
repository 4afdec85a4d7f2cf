"""DuckDB reference queries for the ``procedures`` jobs. These apply the cleaning rules one at a time."""

from riskward.plans.common_sql import is_missing

_FILLER_PATTERNS = r"\b\d+\b \bleft \bright \bpost\b \bhours \bintra"
_SPINE_REPLACEMENTS = {
    r"\bc\d+": "cervical spine ",
    r"\bt\d+": "thoracic spine ",
    r"\bl\d+": "lumbar spine ",
}


def _space_replacements(patterns: str) -> dict[str, str]:
    return dict.fromkeys(patterns.split(), " ")


def _chain_regex_replacements(replacements: dict[str, str]) -> str:
    # Unicode lowercases the dotted capital I (U+0130) to two code points, but DuckDB produces only one.
    expr = "lower(replace(procedure_text, chr(304), 'i' || chr(775)))"
    for pattern, replacement in replacements.items():
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return expr


_FULL_CLEAN_EXPR = _chain_regex_replacements(
    _space_replacements(
        rf"[^a-z0-9] \bunos\b \ba[a-z]{{2,3}}[0-9]{{3,4}}\b \bmoma \broom\s?\d+ {_FILLER_PATTERNS}"
    )
    | _SPINE_REPLACEMENTS
    | {r"\b[a-z0-9]{1,2}\b": "", " +": " ", " none": ""}
)
_LIGHT_CLEAN_EXPR = _chain_regex_replacements(
    _space_replacements(f"[^a-z0-9] {_FILLER_PATTERNS}")
    | _SPINE_REPLACEMENTS
    | _space_replacements(r"\bunos \bmoma \broom")
)

PROCEDURE_TEXT_CLEAN = f"""
SELECT feed_id,
       CASE WHEN {is_missing("procedure_text")} THEN 'NA' ELSE coalesce(nullif(trim({_FULL_CLEAN_EXPR}), ''), 'NA')
       END AS cleaned,
       CASE WHEN cleaned = 'NA' THEN 0 ELSE len(string_split(cleaned, ' '))::INTEGER END AS words
FROM live_feed
"""

PROCEDURE_TEXT_LIGHT_CLEAN = (
    f"SELECT feed_id, {_LIGHT_CLEAN_EXPR} AS cleaned FROM live_feed"
)

_WORDS = f"SELECT feed_id, unnest(string_split(cleaned, ' ')) AS word FROM ({PROCEDURE_TEXT_CLEAN}) WHERE words > 0"

PROCEDURE_EMBEDDING = f"""
WITH fallback AS (SELECT vec FROM word_vectors WHERE token = '<unk>'),
matched AS (
    SELECT feed_id, list(coalesce(vec, (FROM fallback))) AS vectors, count(*) - count(vec) AS unknown_words
    FROM ({_WORDS}) LEFT JOIN word_vectors ON token = word GROUP BY feed_id
)
SELECT feed_id,
       [coalesce(list_sum([vec[i] FOR vec IN vectors]), 0) FOR i IN generate_series(1, dimensions)] AS embedding,
       coalesce(unknown_words, 0)::INTEGER AS unknown_words, (vectors IS NULL)::INTEGER AS bow_na
FROM (SELECT feed_id, (SELECT len(vec) FROM fallback) AS dimensions FROM live_feed) LEFT JOIN matched USING (feed_id)
"""

VOCABULARY_USAGE = f"""
SELECT word, count(*) AS uses, count(DISTINCT feed_id) AS feed_rows, count(DISTINCT csn) AS encounters,
       word IN (SELECT token FROM word_vectors) AS known
FROM ({_WORDS}) JOIN live_feed USING (feed_id) GROUP BY word
"""
