"""Serialize rows into request and response documents, and parse stored responses back into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskward.functions.documents import (
    to_json_items,
    parse_document,
    build_response,
    build_response_template,
    extract_response_scores,
)
from riskward.functions.sql import Sql, array, column, literal, lookup, matches, struct
from riskward.functions.text import raw_value
from riskward.functions.values import parse_number
from riskward.operators.columns import (
    aggregate,
    with_columns,
    project,
    project_without_pushdown,
)
from riskward.operators.requests import IS_OK
from riskward.operators.sampling import top_n_per_group
from riskward.session import broadcast_if_small
from riskward.sources.files import write_partitioned_text

# Name of each model's score in a response.
SCORE_NAMES = {"icu": "ICU", "mortality": "Death_in_30d", "aki": "AKI"}

# Export rows are serialized in chunks of at most this many consecutive row ids.
IDS_PER_CHUNK = 4096
# Spark limits a single value to 2 GB. A patient with feature contributions takes up to 1 KB.
MAX_DOCUMENT_BYTES = 2_000_000_000

_SCORE_TEXTS = to_json_items("CAST(_members.score AS array<string>)")


def _collect_sorted(fields: Sql) -> Sql:
    """Collect a group's rows into an array of structs, sorted by the first field."""
    return f"sort_array(collect_list(struct({fields})))"


def _transform_members(expr: Sql) -> Sql:
    return f"transform(_members, m -> {expr})"


def build_request_responses(
    scored_df: DataFrame, model_name: str, keys: Sequence[str] = ("log_row",)
) -> DataFrame:
    """Build one response or error per request, identified by ``keys``, from its scored patients or rejection row.

    Each group is bounded by the size of the single log message it was exploded from.
    """
    agg_exprs = {
        "entities": "int(count(pos))",
        "_members": _collect_sorted("pos, score, csn, id_type"),
    }
    grouped_df = aggregate(scored_df, [*keys, "status"], agg_exprs)
    response_expr = build_response(
        literal(SCORE_NAMES[model_name]),
        _SCORE_TEXTS,
        to_json_items(_transform_members("array(m.csn, m.id_type)")),
    )
    return project(
        grouped_df,
        [*keys, "entities"],
        {
            "error": f"if({IS_OK}, NULL, status)",
            "response": f"if({IS_OK}, {response_expr}, NULL)",
        },
    )


def build_export_responses(
    explained_df: DataFrame,
    features: Sequence[str],
    max_bytes: int = MAX_DOCUMENT_BYTES,
) -> DataFrame:
    """Build one response per export and model, with the scores and each feature's ``points`` in ``row_id`` order.

    Unscored rows keep their position in every list as nulls. Chunks are serialized in parallel, and the final
    step only concatenates them. A document larger than ``max_bytes`` fails the job; see ``write_export_parts``.
    """
    keys = ["export_id", "model_name"]
    chunks_df = _build_export_chunks(explained_df, keys, features)
    size_expr = "sum(octet_length(array_join(_lists, ','))) OVER (PARTITION BY export_id, model_name)"
    error_expr = f"raise_error(concat('The response to export ', export_id, ' would exceed {max_bytes} bytes'))"
    validated_df = with_columns(chunks_df, {"_size": size_expr}).filter(
        f"if(_size > {max_bytes}, {error_expr}, true)"
    )
    agg_exprs = {
        "entities": "sum(entities)",
        "scored": "sum(scored)",
        "_members": _collect_sorted("_span, _lists"),
    }
    concat_expr = f"transform(sequence(0, {len(features) + 1}), i -> array_join({_transform_members('m._lists[i]')}, ','))"
    merged_df = project(
        aggregate(validated_df, keys, agg_exprs),
        [*keys, "entities", "scored"],
        {"_whole": concat_expr},
    )
    contributions = {
        feature: f"_whole[{index}]" for index, feature in enumerate(features, start=2)
    }
    response_expr = build_response(
        lookup("model_name", SCORE_NAMES, "model_name"),
        "_whole[0]",
        "_whole[1]",
        contributions,
    )
    return project(
        merged_df, [*keys, "entities", "scored"], {"response": response_expr}
    )


def write_export_parts(
    explained_df: DataFrame, model_name: str, features: Sequence[str], output_dir: str
) -> None:
    """Write one model's ``build_export_responses`` documents, of any size, each as a directory of ordered parts."""
    model_df = explained_df.filter(f"model_name = {literal(model_name)}")
    template = build_response_template(
        literal(SCORE_NAMES.get(model_name, model_name)), features
    )
    first_chunks_df = aggregate(
        model_df, ["export_id"], {"_first": f"min({_chunk_start('row_id')})"}
    )
    chunks_df = _build_export_chunks(model_df, ["export_id"], features).join(
        broadcast_if_small(first_chunks_df), "export_id"
    )
    _write_parts(chunks_df, ["export_id"], template, output_dir)


def write_request_parts(
    scored_df: DataFrame, model_name: str, keys: Sequence[str], output_dir: str
) -> None:
    """Write ``build_request_responses`` documents as ordered parts. Expects accepted requests with numeric keys."""
    agg_exprs = {"_members": _collect_sorted("pos, score, csn, id_type")}
    grouped_df = aggregate(
        with_columns(scored_df, {"_span": _chunk_start("pos")}),
        [*keys, "_span"],
        agg_exprs,
    )
    lists_expr = array(
        [_SCORE_TEXTS, to_json_items(_transform_members("array(m.csn, m.id_type)"))]
    )
    chunks_df = with_columns(grouped_df, {"_lists": lists_expr, "_first": "0"})
    _write_parts(
        chunks_df,
        keys,
        build_response_template(literal(SCORE_NAMES[model_name])),
        output_dir,
    )


def _write_parts(
    chunks_df: DataFrame, keys: Sequence[str], template: Sequence[Sql], output_dir: str
) -> None:
    """Write each chunk's ``_lists``, prefixed by the template in a document's ``_first`` chunk and commas in others."""
    first_chunk_expr = f"zip_with({array(template)}, _lists, (before, items) -> concat_ws('', before, items))"
    texts_expr = f"if(_span = _first, {first_chunk_expr}, transform(_lists, items -> concat(',', items)))"
    lines_df = chunks_df.selectExpr(
        *map(column, keys), "_span", f"posexplode({texts_expr}) AS (_list, text)"
    )
    write_partitioned_text(lines_df, keys, ["_list", "_span"], output_dir)


def _chunk_start(position: Sql) -> Sql:
    return f"{position} - pmod({position}, {IDS_PER_CHUNK})"


def _build_export_chunks(
    explained_df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Serialize each chunk (``_span``) of an export's row ids into ``_lists``, one fragment per response list."""
    agg_exprs = {
        "entities": "count(*)",
        "scored": "count(score)",
        "_members": _collect_sorted("row_id, mrn, score, points"),
    }
    points_by_feature = f"transform(sequence(0, {len(features) - 1}), i -> {to_json_items(_transform_members('get(m.points, i)'))})"
    entity_ids = to_json_items(_transform_members("array(m.mrn, 'MRN')"))
    return project(
        aggregate(
            with_columns(explained_df, {"_span": _chunk_start("row_id")}),
            [*keys, "_span"],
            agg_exprs,
        ),
        [*keys, "_span", "entities", "scored"],
        {"_lists": f"concat(array({_SCORE_TEXTS}, {entity_ids}), {points_by_feature})"},
    )


def build_sample_requests(
    df: DataFrame, features: Sequence[str], sample_size: int
) -> DataFrame:
    """Build one ``request`` struct per export from the raw values of its first ``sample_size`` rows."""
    members_expr = _collect_sorted(
        f"row_id, mrn, {array(map(column, features))} AS cells"
    )
    grouped_df = aggregate(
        top_n_per_group(df, "export_id", "row_id", sample_size),
        ["export_id"],
        {"_members": members_expr},
    )
    lists_expr = f"transform(sequence(0, {len(features) - 1}), i -> {_transform_members(raw_value('get(m.cells, i)'))})"
    data_fields = {name: f"get(_lists, {index})" for index, name in enumerate(features)}
    data_fields["EntityId"] = _transform_members(f"array({raw_value('m.mrn')}, 'MRN')")
    return project(
        project_without_pushdown(
            grouped_df, ["export_id", "_members"], {"_lists": lists_expr}
        ),
        ["export_id"],
        {
            "entities": "array_size(_members)",
            "first_row_id": "array_min(_members.row_id)",
            "last_row_id": "array_max(_members.row_id)",
            "request": struct({"Data": struct(data_fields)}),
        },
    )


def parse_result_files(files_df: DataFrame, model_name: str = "icu") -> DataFrame:
    """Extract the ``log_row`` and raw scores from each result file, i.e. any file whose path ends in a number.

    ``scores`` is null if the body is not a valid response for the given model.
    """
    results_df = files_df.filter(matches("file_path", r"[0-9]\z"))
    parsed_df = project_without_pushdown(
        results_df, ["file_path"], {"_parsed": parse_document("body")}
    )
    trailing_number_pattern = literal(r"(?<![0-9])[0-9]{1,18}\z")
    return project(
        parsed_df,
        ["file_path"],
        {
            "log_row": f"try_cast(regexp_extract(file_path, {trailing_number_pattern}, 0) AS bigint)",
            "scores": extract_response_scores("_parsed", SCORE_NAMES[model_name]),
        },
    )


def explode_stored_scores(results_df: DataFrame) -> DataFrame:
    """Explode the ``scores`` from ``parse_result_files`` into rows of ``pos`` and ``score`` (null if not numeric)."""
    keep_cols = [name for name in results_df.columns if name != "scores"]
    return results_df.selectExpr(
        *keep_cols,
        f"posexplode(transform(scores, text -> {parse_number('text')})) AS (pos, score)",
    )
