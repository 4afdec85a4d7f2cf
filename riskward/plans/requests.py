"""Jobs that validate and flatten the logged scoring requests and generate test requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions import times
from riskward.functions.sql import literal, is_in
from riskward.operators.columns import aggregate, with_columns, project
from riskward.operators.requests import (
    IS_OK,
    resolve_field_names,
    parse_logged_requests,
    get_rejected_requests,
    to_cells,
)
from riskward.operators.responses import build_sample_requests
from riskward.operators.summaries import aggregate_with_expected_keys
from riskward.operators.unpacking import to_live_rows
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import REPORT_FEATURES, get_feature_columns
from riskward.sources.storage import new_temp_path, materialize, save_table
from riskward.sources.tables import Inputs, read_table


def _load_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return parse_logged_requests(read_table(spark, inputs, "payload_log", spread=True))


def request_validation(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Check whether each logged request can be scored. Writes results to ``checks`` and rejects to ``quarantine``."""
    out_dir = out_dir or new_temp_path(spark, "request-validation")
    is_readable = "status IN ('ok', 'ragged')"
    checks_df = project(
        _load_requests(spark, inputs),
        ["log_row", "error_id", "status"],
        {
            "entities": f"if({is_readable}, array_size(entity_ids), NULL)",
            "features": f"if({is_readable}, cardinality(lists), NULL)",
            "naming": f"if({is_readable}, naming, NULL)",
            "log_message": f"if({IS_OK}, NULL, log_message)",
        },
    )
    saved_df = save_table(checks_df, f"{out_dir}/checks")
    get_rejected_requests(saved_df).write.parquet(f"{out_dir}/quarantine")
    return saved_df.drop("log_message")


def request_cells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per value in the accepted requests, typed and with its field name, including unknown features."""
    return to_cells(
        _load_requests(spark, inputs), NameMap.load(spark, inputs, "feed"), ["log_row"]
    )


def live_extract(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per patient in each accepted request, with the feed's feature columns."""
    return to_live_rows(
        read_table(spark, inputs, "payload_log", spread=True),
        NameMap.load(spark, inputs, "feed"),
    )


def request_layouts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group the accepted requests by their set of features.

    Only the first request's layout is marked ``stackable``; the others would fail a union that requires identical columns.
    """
    fields_expr = f"sort_array(array_distinct({resolve_field_names(NameMap.load(spark, inputs, 'feed'))}))"
    request_fields_df = project(
        _load_requests(spark, inputs).filter(IS_OK),
        ["log_row", "entity_ids"],
        {"fields": fields_expr},
    )
    layouts_df = materialize(
        aggregate(
            with_columns(
                request_fields_df,
                {"layout": "array_join(fields, '|')", "features": "array_size(fields)"},
            ),
            ["layout"],
            {
                "features": "min_by(features, log_row)",
                "requests": "count(*)",
                "entities": "sum(array_size(entity_ids))",
                "first_log_row": "min(log_row)",
            },
        )
    )
    (min_log_row,) = layouts_df.selectExpr("min(first_log_row)").first()
    return with_columns(
        layouts_df, {"stackable": f"first_log_row <=> {literal(min_log_row)}"}
    )


def column_set_diff(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare feature names across the feed, name map and requests, with each name's first and last request date."""
    name_map = NameMap.load(spark, inputs, "feed")
    feed_fields = get_feature_columns(read_table(spark, inputs, "live_feed").columns)
    mapped_fields = list(name_map.by("field_name"))
    requests_df = with_columns(
        _load_requests(spark, inputs).filter(IS_OK),
        {"day": times.parse_date("record_creation_date")},
    )
    return aggregate_with_expected_keys(
        requests_df.selectExpr(
            "log_row",
            "day",
            f"explode(array_distinct({resolve_field_names(name_map)})) AS field_name",
        ),
        "field_name",
        [*feed_fields, *mapped_fields],
        {
            "in_feed": is_in("field_name", feed_fields),
            "in_map": is_in("field_name", mapped_fields),
            "in_requests": "count(log_row) > 0",
            "requests": "count(log_row)",
            "first_day": "min(day)",
            "last_day": "max(day)",
        },
    )


def report_to_requests(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    sample_size: int = 8,
) -> DataFrame:
    """Build a scorer test request from the first ``sample_size`` patients of each report export.

    Writes ``requests`` as JSON Lines: one request per line, wrapped in ``modelInput`` alongside its ``export_id``.
    """
    samples_df = materialize(
        build_sample_requests(
            read_table(spark, inputs, "report_cells"), REPORT_FEATURES, sample_size
        )
    )
    payloads_df = samples_df.selectExpr("export_id", "request AS modelInput")
    payloads_df.write.json(
        f"{out_dir or new_temp_path(spark, 'test-requests')}/requests"
    )
    return with_columns(samples_df, {"request": "to_json(request)"})
