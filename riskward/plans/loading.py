"""Jobs that load exported reports into typed tables. Inputs can be raw report files or Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskward.functions import times
from riskward.functions.sql import literal
from riskward.functions.values import parse_number
from riskward.operators.columns import (
    get_matching_columns,
    with_columns,
    project,
    union_by_name,
)
from riskward.operators.summaries import describe_columns
from riskward.profiles import report
from riskward.session import run_concurrently
from riskward.sources.files import read_csv_inferred
from riskward.sources.storage import new_temp_path, save_table
from riskward.sources.tables import Inputs, read_table, resolve_source

TRAINING_TABLES = ("preop_cases", "case_outcomes")


def log_report_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the rows of the scorer's log report that contain a request, and parse their record date."""
    return project(
        read_table(spark, inputs, "payload_log").filter("error_id IS NOT NULL"),
        ["log_row", "error_id"],
        {
            "log_message": "nullif(log_message, '')",
            "instant_of_entry": "nullif(instant_of_entry, '')",
            "record_date": times.parse_date("record_creation_date"),
        },
    )


def score_log_load(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the score log to one row per filing and parse its timestamps and dates. Writes ``filings``."""
    # Duplicates match on every column, so distinct() yields one row per filing using a hash aggregate instead of a sort.
    filings_df = read_table(spark, inputs, "score_log").distinct()
    typed_df = project(
        with_columns(
            filings_df, {"entered_at": times.parse_timestamp("instant_of_entry")}
        ),
        ["filing_id"],
        {
            "rule_filed_at": times.parse_timestamp("rule_filing_instant_utc"),
            "score_filed_at": times.parse_timestamp("score_filing_instant_utc"),
            "entered_at": "entered_at",
            "entered_local": times.to_local_time("entered_at"),
            **{
                name: times.parse_date(name)
                for name in get_matching_columns(filings_df, "_date$")
            },
            "score": parse_number("acuity_rule_score"),
        },
    )
    return save_table(
        typed_df, f"{out_dir or new_temp_path(spark, 'score-log')}/filings"
    )


def report_cell_values(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract typed raw values from a report export whose cells contain display text followed by the raw value."""
    return report.parse_cell_values(read_table(spark, inputs, "report_cells"))


def unquoted_export_read(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Read an unquoted CSV export. Rows malformed by unescaped commas are also written to ``quarantine``."""
    export_df = read_table(spark, inputs, "unquoted_export")
    malformed_df = export_df.filter("NOT ok").select("feed_id", "fields", "line")
    malformed_df.write.parquet(
        f"{out_dir or new_temp_path(spark, 'unquoted-export')}/quarantine"
    )
    return export_df.drop("line")


def inferred_csv_load(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    tables: tuple[str, ...] = TRAINING_TABLES,
) -> DataFrame:
    """Load CSV tables with schema inference and return a summary of each column.

    Writes each table under its own name with the inferred schema.
    """
    out_dir = out_dir or new_temp_path(spark, "inferred")

    def load_and_describe(table_name: str) -> DataFrame:
        df = save_table(
            read_csv_inferred(spark, resolve_source(inputs, table_name)),
            f"{out_dir}/{table_name}",
        )
        return describe_columns(df).selectExpr(
            f"{literal(table_name)} AS table_name", "*"
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(load_and_describe, table_name) for table_name in tables)
        )
    )
