"""JSON helpers for repairing logged requests, strict parsing and building responses."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from riskward.functions.sql import Sql, bind, literal, replace_pattern

# Spark's JSON parsers stop after the first value and ignore the rest. To reject trailing content, the text is
# parsed as the first element of an array whose second element must be this marker.
ROOT_PATH = "$[0]"
_END_MARKER = "riskward: end of document"

# A variant is limited to 128 MB. Text below this threshold always fits, so a parse failure means malformed JSON.
_VARIANT_SAFE_BYTES = 16 << 20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def normalize_quotes(message: Sql) -> Sql:
    """Replace single quotes in a log message with double quotes, except apostrophes between two letters."""
    return replace_pattern(message, "'(?!(?<=[A-Za-z]')[A-Za-z])", '"')


def parse_document(text: Sql) -> Sql:
    """Parse text into a variant with the document at ``ROOT_PATH``; see ``is_valid_json``.

    A valid document that is too large for a variant fails the job, so it is never misclassified as malformed.
    """
    wrapped = f"""concat('[', {text}, ',"{_END_MARKER}"]')"""
    too_large = f"octet_length({text}) > {_VARIANT_SAFE_BYTES} AND json_array_length({wrapped}) = 2"
    error = f"raise_error(concat('A valid JSON document of ', octet_length({text}), ' bytes is too large to parse'))"
    return f"coalesce(try_parse_json({wrapped}), if({too_large}, {error}, NULL))"


def is_valid_json(parsed: Sql) -> Sql:
    """Check whether the input to ``parse_document`` was a single complete, valid JSON value. Never null."""
    return f"(try_variant_get({parsed}, '$[1]', 'string') <=> '{_END_MARKER}')"


def from_json(text: Sql, schema: str, **options: str) -> Sql:
    """Parse strict JSON of any size with a schema. Non-string values in string fields are returned as JSON text."""
    map_args = ", ".join(
        literal(item)
        for option in (_STRICT_JSON_OPTIONS | options).items()
        for item in option
    )
    return f"from_json({text}, {literal(schema)}, map({map_args}))"


def is_json_object(text: Sql) -> Sql:
    """Check whether text of any size is a single complete, valid JSON object, without materializing its fields."""
    wrapped = f"""concat('{{"listed":[', {text}, ',{{"{_END_MARKER}":""}}]}}')"""
    schema = f"listed array<struct<`{_END_MARKER}`: string>>, fault string"
    has_two_objects = (
        "array_size(_read.listed) = 2 AND get(_read.listed, 0) IS NOT NULL"
    )
    is_valid = f"_read.fault IS NULL AND {has_two_objects} AND get(_read.listed, 1).`{_END_MARKER}` <=> ''"
    return bind(
        from_json(wrapped, schema, columnNameOfCorruptRecord="fault"), "_read", is_valid
    )


def to_json_items(values: Sql) -> Sql:
    """Serialize an array to JSON without the enclosing brackets, so that chunks can be joined with commas."""
    return f"transform(array(to_json({values})), _json -> substring(_json, 2, length(_json) - 2))[0]"


def build_response_template(score_name: Sql, features: Sequence[str] = ()) -> list[Sql]:
    """Return the JSON fragments that go before, between and after the arrays of a response.

    The arrays hold the scores as strings, the (id, id type) pairs in the same order, and each feature's contributions.
    """
    name_json = to_json_items(f"array({score_name})")
    scores_prefix = [
        literal('{"Outputs":{"Classification1":{"Scores":{'),
        name_json,
        literal(':{"Values":['),
    ]
    ids_prefix = [
        literal(']}}}},"ScoreDisplayed":'),
        name_json,
        literal(',"EntityId":['),
    ]
    separators = ['],"FeatureContributions":{', *["]},"] * len(features)]
    return [
        *(f"concat({', '.join(parts)})" for parts in (scores_prefix, ids_prefix)),
        *(
            literal(sep + json.dumps(feature) + ':{"Contributions":[')
            for sep, feature in zip(separators, features)
        ),
        literal("]}}}" if features else "]}"),
    ]


def build_response(
    score_name: Sql,
    scores: Sql,
    entity_ids: Sql,
    contributions: Mapping[str, Sql] | None = None,
) -> Sql:
    """Build the response JSON by filling ``build_response_template`` with arrays serialized by ``to_json_items``."""
    contributions = contributions or {}
    *prefixes, suffix = build_response_template(score_name, list(contributions))
    sections = zip(prefixes, [scores, entity_ids, *contributions.values()])
    return f"concat({', '.join(part for section in sections for part in section)}, {suffix})"


def extract_response_scores(parsed: Sql, score_name: str) -> Sql:
    """Extract the score strings from a parsed response; null if it is malformed or has no scores with that name."""
    path = f"{ROOT_PATH}.Outputs.Classification1.Scores['{score_name}'].Values"
    return f"if({is_valid_json(parsed)}, try_variant_get({parsed}, {literal(path)}, 'array<string>'), NULL)"
