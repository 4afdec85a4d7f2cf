"""Parse and validate scoring requests: columnar JSON with one list per feature and one list element per patient.

All operations here are narrow transformations, so nothing shuffles. ``unpacking`` distributes large requests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskward.functions.documents import (
    ROOT_PATH,
    from_json,
    is_json_object,
    is_valid_json,
    parse_document,
    normalize_quotes,
)
from riskward.functions.sql import (
    Sql,
    array,
    bind,
    column,
    case_when,
    literal,
    lookup,
    is_in,
    struct,
)
from riskward.functions.values import parse_number, present
from riskward.operators.columns import with_columns, project, project_without_pushdown
from riskward.sources.name_map import NameMap

STATUS_OK = "ok"
REJECTION_STATUSES = ("bad_json", "no_entities", "ragged")
IS_OK = f"status = '{STATUS_OK}'"

# Requests above this size are never fully parsed; they are only split into the raw JSON of each list.
LARGE_REQUEST_THRESHOLD_BYTES = 4 << 20

ENTITY_KEY = "EntityId"
# Keys of a request's Data object that are not features.
RESERVED_KEYS = ("OutputType", "PredictiveContext", ENTITY_KEY)

# The sender encodes missing values as []. This sentinel escapes the literal string "[]" to keep the two distinct.
_BRACKET_SENTINEL = "[\ue000]"


def parse_logged_requests(log_df: DataFrame) -> DataFrame:
    """Apply ``parse_request_json`` to the quote-normalized ``log_message`` of each log row with an ``error_id``."""
    return parse_request_json(
        log_df.filter("error_id IS NOT NULL"), normalize_quotes("log_message")
    )


def parse_request_json(df: DataFrame, json_expr: Sql) -> DataFrame:
    """Parse and validate one JSON request per row. Invalid requests are flagged; none is rejected for its size.

    Adds ``status`` (``ok`` or one of ``REJECTION_STATUSES``), ``naming`` (``display`` or ``field``), ``entity_ids``,
    ``lists`` (a map from each feature key to its values), the ``payload`` and whether it is ``wrapped``. For a large
    request, the values in ``lists`` are null and ``list_texts`` holds the raw JSON of each list.
    """
    keep_cols = [*df.columns, "payload"]
    is_large_expr = is_large("payload")
    parse_exprs = {
        "_parsed": f"if({is_large_expr}, NULL, {parse_document('payload')})",
        "_outline": f"if({is_large_expr}, {parse_envelope('payload')}, NULL)",
    }
    parsed_df = project_without_pushdown(
        with_columns(df, {"payload": json_expr}), keep_cols, parse_exprs
    )
    flagged_df = with_columns(
        parsed_df,
        {
            "wrapped": f"coalesce(_outline.wrapped, {_get_message_field('.modelInput', 'variant')} IS NOT NULL)"
        },
    )
    envelope_ids = from_json(f"_outline.data['{ENTITY_KEY}']", "array<variant>")
    placeholder_lists = (
        "transform_values(_outline.data, (key, _) -> CAST(NULL AS array<variant>))"
    )
    is_parsed_object = f"{is_valid_json('_parsed')} AND {_get_message_field('', 'struct<_: int>')} IS NOT NULL"
    extracted_df = project_without_pushdown(
        flagged_df,
        [*keep_cols, "wrapped"],
        {
            "_is_object": f"_outline IS NOT NULL OR ({is_parsed_object})",
            "entity_ids": f"coalesce({_get_data_field(f'.{ENTITY_KEY}', 'array<variant>')}, {envelope_ids})",
            "lists": drop_reserved_keys(
                f"coalesce({_get_data_field('', 'map<string, array<variant>>')}, {placeholder_lists})"
            ),
            "list_texts": drop_reserved_keys("_outline.data"),
        },
    )
    lengths = f"coalesce({list_lengths('list_texts')}, transform(map_values(lists), list -> array_size(list)))"
    return with_columns(
        extracted_df,
        build_validation_columns(
            "_is_object", "array_size(entity_ids)", lengths, "lists"
        ),
    ).drop("_is_object")


def is_large(json_expr: Sql) -> Sql:
    return f"(coalesce(octet_length({json_expr}), 0) > {LARGE_REQUEST_THRESHOLD_BYTES})"


def parse_envelope(json_expr: Sql) -> Sql:
    """Return a struct of the ``wrapped`` flag and ``data`` (a map to raw JSON), or null if not a valid JSON object."""
    wrapped_data = (
        from_json("_text", "modelInput struct<Data: map<string, string>>")
        + ".modelInput.Data"
    )
    top_level_data = from_json("_text", "Data map<string, string>") + ".Data"
    envelope_struct = struct(
        {
            "wrapped": "_wrapped",
            "data": f"if(_wrapped, {wrapped_data}, {top_level_data})",
        }
    )
    envelope_expr = bind(
        "array_contains(json_object_keys(_text), 'modelInput')",
        "_wrapped",
        envelope_struct,
    )
    return bind(
        json_expr, "_text", f"if({is_json_object('_text')}, {envelope_expr}, NULL)"
    )


def drop_reserved_keys(data: Sql) -> Sql:
    return f"map_filter({data}, (key, _) -> NOT {is_in('key', RESERVED_KEYS)})"


def list_lengths(list_texts: Sql) -> Sql:
    return f"transform(map_values({list_texts}), list -> json_array_length(list))"


def build_validation_columns(
    is_valid: Sql, entity_count: Sql, lengths: Sql, lists: Sql
) -> dict[str, Sql]:
    """Build ``status`` and ``naming`` from the entity count and the lengths and keys of the feature lists."""
    rejection_conditions = {
        "bad_json": f"NOT {is_valid}",
        "no_entities": f"coalesce({entity_count}, 0) = 0",
        "ragged": f"NOT forall({lengths}, _length -> _length <=> 0 OR _length <=> {entity_count})",
    }
    return {
        "status": case_when(
            (
                (rejection_conditions[reason], literal(reason))
                for reason in REJECTION_STATUSES
            ),
            literal(STATUS_OK),
        ),
        "naming": f"if(exists(map_keys({lists}), key -> contains(key, ' ')), 'display', 'field')",
    }


def _get_message_field(path: str, sql_type: str) -> Sql:
    """Extract a field from the parsed message; null if it is missing or cannot be cast to ``sql_type``."""
    return f"try_variant_get(_parsed, '{ROOT_PATH}{path}', '{sql_type}')"


def _get_data_field(path: str, sql_type: str) -> Sql:
    return f"if(wrapped, {_get_message_field(f'.modelInput.Data{path}', sql_type)}, {_get_message_field(f'.Data{path}', sql_type)})"


def get_rejected_requests(
    requests_df: DataFrame, keys: Sequence[str] = ("log_row", "error_id")
) -> DataFrame:
    """Return the rejected requests for quarantine, with the original message and the rejection status."""
    return requests_df.filter(f"NOT {IS_OK}").selectExpr(*keys, "status", "log_message")


def resolve_field_names(names: NameMap) -> Sql:
    """Map each key in a parsed request's ``lists`` to its field name. Unknown keys are left unchanged."""
    field_name_expr = lookup("k", names.translation("display_name", "field_name"), "k")
    return f"if(naming = 'display', transform(map_keys(lists), k -> {field_name_expr}), map_keys(lists))"


def get_feature_keys(names: NameMap, features: Sequence[str]) -> list[str]:
    """Return the request keys (display names and field names) that can hold the given features."""
    display_to_field = names.translation("display_name", "field_name")
    return list(
        dict.fromkeys(
            [
                *(key for key, field in display_to_field.items() if field in features),
                *features,
            ]
        )
    )


def select_feature_lists(
    lists_by_key: Mapping[str, Sql], names: NameMap, features: Sequence[str]
) -> Sql:
    """Build an array with one value list per feature, given the list for each key from ``get_feature_keys``."""
    display_to_field = names.translation("display_name", "field_name")

    def resolve_feature_list(feature: str) -> Sql:
        display_candidates = ", ".join(
            [
                *(
                    lists_by_key[key]
                    for key in lists_by_key
                    if display_to_field.get(key, key) == feature
                ),
                "NULL",
            ]
        )
        return f"if(naming = 'display', coalesce({display_candidates}), {lists_by_key[feature]})"

    return array(map(resolve_feature_list, features))


def mark_brackets(json_expr: Sql) -> Sql:
    """Escape literal ``"[]"`` strings so that the lists can be parsed as string arrays for ``explode_entities``."""
    return f"""replace({json_expr}, '"[]"', '"{_BRACKET_SENTINEL}"')"""


def _with_feature_lists(
    requests_df: DataFrame, names: NameMap, features: Sequence[str]
) -> DataFrame:
    """Add ``_texts``, one string array per feature. Re-parsing with a schema is faster than casting variants."""
    keys = get_feature_keys(names, features)
    escaped_payload = mark_brackets("payload")
    data_schema = (
        f"struct<{', '.join(f'{column(key)}: array<string>' for key in keys)}>"
    )
    wrapped_data = f"from_json({escaped_payload}, {literal(f'modelInput struct<Data: {data_schema}>')}).modelInput.Data"
    top_level_data = (
        f"from_json({escaped_payload}, {literal(f'Data {data_schema}')}).Data"
    )
    # Keys may differ only by case, so rename the struct fields by position.
    positional_schema = f"struct<{', '.join(f'key{index}: array<string>' for index in range(len(keys)))}>"
    lists_by_key = {key: f"_sent.key{index}" for index, key in enumerate(keys)}
    parsed_df = with_columns(
        requests_df,
        {
            "_sent": f"CAST(if(wrapped, {wrapped_data}, {top_level_data}) AS {positional_schema})"
        },
    )
    return with_columns(
        parsed_df, {"_texts": select_feature_lists(lists_by_key, names, features)}
    )


def entity_csn(entity: Sql) -> Sql:
    return _get_entity_id_field(entity, 0, "ID")


def _get_entity_id_field(entity: Sql, index: int, key: str) -> Sql:
    return f"coalesce(try_variant_get({entity}, '$[{index}]', 'string'), try_variant_get({entity}, '$.{key}', 'string'))"


def to_entities(
    requests_df: DataFrame,
    names: NameMap,
    features: Sequence[str],
    keep_cols: Sequence[str],
    with_rejected: bool = False,
) -> DataFrame:
    """Explode accepted requests into one row per patient: ``pos``, ``csn``, ``id_type`` and the features as strings.

    Missing features are null. ``with_rejected`` lets a job process all requests in a single pass: it adds
    ``status``, plus one row per rejected request with a null ``pos`` and the original ``log_message``.
    """
    if with_rejected:
        keep_cols = [*keep_cols, "status", "log_message"]
        requests_df = with_columns(
            requests_df, {"log_message": f"if({IS_OK}, NULL, log_message)"}
        )
    return explode_entities(
        _with_feature_lists(requests_df, names, features),
        features,
        keep_cols,
        outer=with_rejected,
    )


def explode_entities(
    df: DataFrame,
    features: Sequence[str],
    keep_cols: Sequence[str],
    pos_offset: Sql = "0",
    outer: bool = False,
) -> DataFrame:
    """Zip and explode ``entity_ids`` and ``_texts`` of accepted rows. With ``outer``, other rows yield one null row."""
    value_expr = f"if(get(texts, i) = '[]', NULL, replace(get(texts, i), '{_BRACKET_SENTINEL}', '[]'))"
    entity_struct = struct(
        {
            "pos": f"{pos_offset} + i",
            "csn": entity_csn("e"),
            "id_type": _get_entity_id_field("e", 1, "Type"),
            "_cells": f"transform(_texts, texts -> {value_expr})",
        }
    )
    generator = "inline_outer" if outer else "inline"
    explode_expr = f"{generator}(if({IS_OK}, transform(entity_ids, (e, i) -> {entity_struct}), NULL))"
    feature_exprs = {
        name: f"get(_cells, {index})" for index, name in enumerate(features)
    }
    return project(
        df.selectExpr(*map(column, keep_cols), explode_expr),
        [*keep_cols, "pos", "csn", "id_type"],
        feature_exprs,
    )


def to_cells(
    requests_df: DataFrame, names: NameMap, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode accepted requests into one typed row per patient and key, including keys not in the name map."""

    def lookup_attribute(attribute: str, default: Sql) -> Sql:
        by_display_name = lookup(
            "sent_key", names.translation("display_name", attribute), default
        )
        by_field_name = lookup(
            "sent_key", names.translation("field_name", attribute), default
        )
        return f"if(naming = 'display', {by_display_name}, {by_field_name})"

    entries = "arrays_zip(map_keys(lists), map_values(lists), coalesce(map_values(list_texts), array()))"
    lists_df = requests_df.filter(IS_OK).selectExpr(
        *keep_cols,
        "naming",
        "array_size(entity_ids) AS _entities",
        f"inline_outer({entries}) AS (sent_key, _list, _json)",
    )
    parse_exprs = {"_list": f"coalesce(_list, {from_json('_json', 'array<variant>')})"}
    resolved_df = project(
        with_columns(lists_df.filter("sent_key IS NOT NULL"), parse_exprs),
        [*keep_cols, "sent_key", "_entities", "_list"],
        {
            "_texts": "try_cast(_list AS array<string>)",
            "field_name": lookup_attribute("field_name", "sent_key"),
            "_is_text": f"{lookup_attribute('dtype', literal('str'))} = 'str'",
        },
    )
    is_empty_list = (
        "get(_texts, i) = '[]' AND schema_of_variant(get(_list, i)) != 'STRING'"
    )
    values_expr = f"transform(sequence(0, _entities - 1), i -> if({is_empty_list}, NULL, get(_texts, i)))"
    cells_df = resolved_df.selectExpr(
        *keep_cols,
        "sent_key",
        "field_name",
        "_is_text",
        f"posexplode(transform({values_expr}, t -> {present('t')})) AS (pos, _text)",
    )
    key_cols = [*keep_cols, "pos", "sent_key", "field_name"]
    typed_df = project(
        cells_df,
        [*key_cols, "_is_text", "_text"],
        {"number_value": f"if(_is_text, NULL, {parse_number('_text')})"},
    )
    return project(
        typed_df,
        key_cols,
        {
            "text_value": "if(_is_text, _text, NULL)",
            "number_value": "number_value",
            "bad_number": "NOT _is_text AND _text IS NOT NULL AND number_value IS NULL",
        },
    )
