"""Jobs that reconcile the scores filed in patient charts with the logged requests and their replayed results.

Filings have no patient or request ID, so the two sources can only be compared by time and score value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions import times
from riskward.functions.sql import Sql
from riskward.functions.values import parse_number
from riskward.models.icu import IcuScorer
from riskward.operators.columns import (
    aggregate,
    with_columns,
    project,
    project_without_pushdown,
    rename,
    union_by_name,
    to_long,
)
from riskward.operators.ranks import quantiles
from riskward.operators.responses import parse_result_files, explode_stored_scores
from riskward.operators.summaries import (
    aggregate_with_expected_keys,
    overlap_sizes,
    total,
)
from riskward.sources.files import list_document_paths
from riskward.sources.storage import new_temp_path, materialize, save_table
from riskward.sources.tables import Inputs, read_table

_ENTERED_AT = times.parse_timestamp("instant_of_entry")
_RECORD_DATE = times.parse_date("record_creation_date")
_COUNTS_BY_SOURCE = {
    "filed": "count_if(is_filed)",
    "replayed": "count_if(NOT is_filed)",
}


def _get_replayed_scores(results_df: DataFrame, inputs: Inputs) -> DataFrame:
    # log_row is unique in the log, so adaptive query execution can split a skewed join key across many tasks.
    joined_df = results_df.join(
        read_table(results_df.sparkSession, inputs, "payload_log"), "log_row", "left"
    )
    time_exprs = {"entered_at": _ENTERED_AT, "record_date": _RECORD_DATE}
    return explode_stored_scores(project(joined_df, results_df.columns, time_exprs))


def _load_and_validate_results(
    spark: SparkSession, inputs: Inputs, out_dir: str
) -> DataFrame:
    """Parse the result files once and record those that are unreadable or empty (e.g. after a scorer crash)."""
    documents_df = read_table(spark, inputs, "replay_files")
    results_df = materialize(parse_result_files(documents_df))
    empty_files_df = (
        list_document_paths(documents_df)
        .join(results_df, "file_path", "left_anti")
        .selectExpr("*", "'' AS body")
    )
    unreadable_df = results_df.filter("scores IS NULL").union(
        parse_result_files(empty_files_df)
    )
    unreadable_df.drop("scores").write.parquet(f"{out_dir}/unreadable_files")
    return results_df


def replay_scores(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Return one row per score in the replay result files, with its request time. Writes ``unreadable_files``."""
    results_df = _load_and_validate_results(
        spark, inputs, out_dir or new_temp_path(spark, "replay")
    )
    return _get_replayed_scores(results_df, inputs).selectExpr(
        "file_path", "pos", "log_row", "score", "entered_at", "record_date"
    )


def replay_regression_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rescore the logged requests and measure the difference between stored and recomputed scores per request."""
    log_df = read_table(spark, inputs, "payload_log", spread=True)
    rescored_df = (
        IcuScorer.load(spark, inputs)
        .score_requests(log_df)
        .selectExpr("log_row", "pos", "score AS fresh")
    )
    stored_df = explode_stored_scores(
        parse_result_files(read_table(spark, inputs, "replay_files")).filter(
            "log_row IS NOT NULL"
        )
    )
    # Any number of files can share a log_row. Their count, sum, min and max give the pairwise metrics without a join.
    patient_stats_df = aggregate(
        union_by_name([rescored_df, stored_df]),
        ["log_row", "pos"],
        {
            "fresh_scores": "count(fresh)",
            "stored_scores": "count(file_path)",
            "pairs": "count(fresh) * count(score)",
            "shift": "max(fresh) * count(score) - sum(score)",
            "gap": "greatest(max(fresh) - min(score), max(score) - max(fresh))",
        },
    )
    count_aggs = {
        name: f"sum({name})" for name in ("fresh_scores", "stored_scores", "pairs")
    }
    diff_aggs = {
        "mean_shift": "try_divide(sum(shift), sum(pairs))",
        "max_gap": "max(gap)",
    }
    return aggregate(patient_stats_df, ["log_row"], count_aggs | diff_aggs)


def _union_filed_and_replayed_scores(
    results_df: DataFrame, inputs: Inputs
) -> DataFrame:
    """Union the filed and replayed scores, keeping rows with a numeric score and a valid timestamp."""
    filing_exprs = {
        "is_filed": "true",
        "score": parse_number("acuity_rule_score"),
        "entered_at": _ENTERED_AT,
    }
    filed_df = project_without_pushdown(
        read_table(results_df.sparkSession, inputs, "score_log"), [], filing_exprs
    )
    return filed_df.union(
        _get_replayed_scores(results_df, inputs).selectExpr(
            "false AS is_filed", "score", "entered_at"
        )
    ).dropna()


def score_reconciliation(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Count how often each score (rounded to one decimal) was filed and replayed on each day with filings.

    Comparing counts instead of two sorted lists limits each day to about a thousand rows regardless of volume. Writes
    ``comparison`` and ``unreadable_files``.
    """
    out_dir = out_dir or new_temp_path(spark, "reconciliation")
    group_keys = {
        "score_day": times.to_local_date("entered_at"),
        "score": "bround(score, 1)",
    }
    scores_df = _union_filed_and_replayed_scores(
        _load_and_validate_results(spark, inputs, out_dir), inputs
    )
    counts_df = aggregate(
        with_columns(scores_df, group_keys), group_keys, _COUNTS_BY_SOURCE
    )
    comparison_df = (
        with_columns(counts_df, {"_any": "max(filed) OVER (PARTITION BY score_day)"})
        .filter("_any > 0")
        .drop("_any")
    )
    return save_table(comparison_df, f"{out_dir}/comparison")


def hourly_score_volume(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the count and mean of filed and replayed scores by hour of day, in the hospital's local time."""
    results_df = parse_result_files(read_table(spark, inputs, "replay_files"))
    scores_df = with_columns(
        _union_filed_and_replayed_scores(results_df, inputs),
        {"hour_of_day": f"hour({times.to_local_time('entered_at')})"},
    )
    mean_aggs = {
        "filed_mean": "avg(if(is_filed, score, NULL))",
        "replayed_mean": "avg(if(is_filed, NULL, score))",
    }
    return aggregate_with_expected_keys(
        scores_df, "hour_of_day", range(24), _COUNTS_BY_SOURCE | mean_aggs, "int"
    )


def filing_date_lags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cross-tabulate the days between a filing's contact date, patient date and creation date."""
    date_exprs = {
        name: times.parse_date(name)
        for name in ("contact_date", "patient_date", "record_creation_date")
    }
    raw_counts_df = aggregate(
        read_table(spark, inputs, "score_log"), date_exprs, {"filings": "count(*)"}
    )
    lag_exprs = {
        "contact_lag": "datediff(contact_date, patient_date)",
        "creation_lag": "datediff(patient_date, record_creation_date)",
    }
    valid_df = project_without_pushdown(raw_counts_df, ["filings"], date_exprs).dropna()
    return aggregate(
        with_columns(valid_df, lag_exprs), lag_exprs, {"filings": "sum(filings)"}
    )


def _unpivot_measures(
    df: DataFrame,
    id_columns: list[str],
    name_column: str,
    measures: dict[str, Sql],
    value_type: str,
) -> DataFrame:
    """Unpivot to one row per input row and measure, dropping rows whose ``value`` is null."""
    long_df = to_long(
        project(df, id_columns, measures),
        id_columns,
        list(measures),
        name_column,
        "value",
        value_type,
    )
    return long_df.filter("value IS NOT NULL").drop("slot")


def filing_instant_lags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count filings by the lag of their filing timestamps relative to the entry time and the creation date."""
    rule_filed_at = times.parse_timestamp("rule_filing_instant_utc")
    score_filed_at = times.parse_timestamp("score_filing_instant_utc")
    measures = {
        "rule_minus_entry_seconds": f"unix_seconds({rule_filed_at}) - unix_seconds({_ENTERED_AT})",
        "filing_minus_creation_days": f"datediff({times.to_local_date(score_filed_at)}, {_RECORD_DATE})",
    }
    deltas_df = _unpivot_measures(
        read_table(spark, inputs, "score_log"), [], "measure", measures, "bigint"
    )
    return aggregate(
        rename(deltas_df, {"value": "delta"}),
        ["measure", "delta"],
        {"filings": "count(*)"},
    )


def _load_logged_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs, "payload_log").filter("error_id IS NOT NULL")


def _load_entry_timestamps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the unparsed entry time and creation date of every request (``is_request``) and filing."""
    source_dfs = {
        True: _load_logged_requests(spark, inputs),
        False: read_table(spark, inputs, "score_log"),
    }
    return union_by_name(
        df.selectExpr(
            f"{is_request} AS is_request", "instant_of_entry", "record_creation_date"
        )
        for is_request, df in source_dfs.items()
    )


def instant_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the distinct entry times in requests only, filings only or both, compared as raw text and as timestamps."""
    basis_exprs = {
        "text": "instant_of_entry",
        "instant": f"string(unix_seconds({_ENTERED_AT}))",
    }
    entry_times_df = _unpivot_measures(
        _load_entry_timestamps(spark, inputs),
        ["is_request"],
        "basis",
        basis_exprs,
        "string",
    )
    overlap_df = overlap_sizes(entry_times_df, "basis", basis_exprs, "is_request")
    return rename(
        overlap_df, {"only_left": "only_requests", "only_right": "only_filed"}
    )


def approx_instant_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate how many entry times requests and filings share per day, using theta sketches (about 1% error)."""
    entries_df = project_without_pushdown(
        _load_entry_timestamps(spark, inputs),
        ["is_request"],
        {"entered_at": _ENTERED_AT},
    ).dropna()

    def build_sketch_agg(condition: Sql) -> Sql:
        return f"theta_sketch_agg(if({condition}, unix_seconds(entered_at), NULL), 14)"

    sketches_df = aggregate(
        with_columns(entries_df, {"score_day": times.to_local_date("entered_at")}),
        ["score_day"],
        {
            "requests": build_sketch_agg("is_request"),
            "filings": build_sketch_agg("NOT is_request"),
        },
    )
    estimate_exprs = {
        "request_instants": "theta_sketch_estimate(requests)",
        "filed_instants": "theta_sketch_estimate(filings)",
    }
    overlap_expr = f"least(theta_sketch_estimate(theta_intersection(requests, filings)), {', '.join(estimate_exprs.values())})"
    return project(
        sketches_df, ["score_day"], {**estimate_exprs, "in_both": overlap_expr}
    )


def instant_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute exact percentiles of request, entry and filing times. A constant gap indicates a clock or time zone offset."""
    request_measures = {"request_seconds": f"unix_seconds({_ENTERED_AT})"}
    filing_measures = {
        "entry_seconds": f"unix_seconds({_ENTERED_AT})",
        "filing_seconds": f"unix_seconds({times.parse_timestamp('score_filing_instant_utc')})",
    }
    sample_dfs = [
        _unpivot_measures(
            _load_logged_requests(spark, inputs),
            [],
            "sample",
            request_measures,
            "bigint",
        ),
        _unpivot_measures(
            read_table(spark, inputs, "score_log"),
            [],
            "sample",
            filing_measures,
            "bigint",
        ),
    ]
    quantiles_df = quantiles(union_by_name(sample_dfs), ["sample"], "value", range(101))
    pivot_aggs = {
        name: f"max(if(sample = '{name}', quantile, NULL))"
        for name in request_measures | filing_measures
    }
    return aggregate_with_expected_keys(
        quantiles_df, "percent", range(101), pivot_aggs, "int"
    )


def daily_median_gap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each day's median request entry time minus its median filing entry time, in seconds."""
    time_exprs = {
        "record_date": _RECORD_DATE,
        "seconds": f"unix_seconds({_ENTERED_AT})",
    }
    entries_df = project_without_pushdown(
        _load_entry_timestamps(spark, inputs), ["is_request"], time_exprs
    ).dropna()
    return aggregate(
        quantiles(entries_df, ["record_date", "is_request"], "seconds", [50]),
        ["record_date"],
        {
            "requests": total("size", "is_request"),
            "filings": total("size", "NOT is_request"),
            "gap_seconds": "max(if(is_request, quantile, NULL)) - max(if(is_request, NULL, quantile))",
        },
    )
