"""Quantile-map live laboratory values onto the training distribution, regardless of their unit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.values import SENTINEL, measurement
from riskward.operators.columns import (
    aggregate,
    with_columns,
    project,
    project_without_pushdown,
    union_by_name,
    to_long,
)
from riskward.operators.ranks import with_running_totals
from riskward.operators.summaries import numeric_value_counts
from riskward.profiles import registry
from riskward.session import broadcast_if_small, run_concurrently
from riskward.sources.storage import new_temp_path, materialize, save_table
from riskward.sources.tables import Inputs, read_table

# Maps each lab column in the feed to its column in the case registry.
LABS = {
    **{
        name: name
        for name in (
            "albumin",
            "creatinine",
            "glucose",
            "hematocrit",
            "sodium",
            "potassium",
            "inr",
        )
    },
    "bun": "urea_nitrogen",
    "wbc": "white_cells",
}

# Bin size for the range join that looks up training values by rank.
_RANKS_PER_BLOCK = 1024


@dataclass(frozen=True)
class LabAlignment:
    """Live and training histograms (count ``n`` per ``lab`` and ``value``), which are the only fitted state."""

    live: DataFrame
    train: DataFrame

    @classmethod
    def fit(cls, feed_df: DataFrame, cases_df: DataFrame, folder: str) -> LabAlignment:
        """Compute the live and training histograms and save them to a new directory."""
        train_labs_df = registry.deduplicate_cases(project(cases_df, ["caseid"], LABS))
        return cls(
            *run_concurrently(
                feed_df.sparkSession,
                lambda: save_table(_build_lab_histogram(feed_df), f"{folder}/live"),
                lambda: save_table(
                    _build_lab_histogram(train_labs_df), f"{folder}/train"
                ),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LabAlignment:
        return cls(
            spark.read.parquet(f"{folder}/live"), spark.read.parquet(f"{folder}/train")
        )

    def apply(self, feed_df: DataFrame) -> DataFrame:
        """Return each lab value with its mid-rank quantile in the live histogram and the matching training value.

        A value not seen during fitting is ranked by the fraction of fitted values below it.
        """
        histogram_df = aggregate(
            union_by_name(
                [self.live, with_columns(_build_lab_histogram(feed_df), {"n": "0L"})]
            ),
            ["lab", "value"],
            {"n": "sum(n)"},
        )
        ranked_df = with_running_totals(histogram_df, ["lab"], "value", ["n"])
        quantiles_df = ranked_df.selectExpr(
            "lab",
            "value AS live_value",
            "try_divide(n_below + n / 2D, n_total) AS rank_share",
        )
        mapping_df = broadcast_if_small(
            materialize(self._with_aligned_values(quantiles_df)), 1_000_000
        )
        long_df = to_long(feed_df, ["feed_id"], list(LABS), "lab", "text", "string")
        values_df = project_without_pushdown(
            long_df, ["feed_id", "lab"], {"live_value": measurement("text")}
        )
        return values_df.join(mapping_df, ["lab", "live_value"]).select(
            *values_df.columns, "rank_share", "aligned_value"
        )

    def _with_aligned_values(self, quantiles_df: DataFrame) -> DataFrame:
        """Add ``aligned_value`` by interpolating linearly between the two training values around each quantile."""
        first_block = f"n_below div {_RANKS_PER_BLOCK}"
        last_block = f"(n_below + n - 1) div {_RANKS_PER_BLOCK}"
        ranked_df = with_running_totals(self.train, ["lab"], "value", ["n"])
        blocks_df = ranked_df.selectExpr(
            "lab",
            "value",
            "n_below",
            "n",
            f"explode(sequence({first_block}, {last_block})) AS block",
        )

        sizes_df = aggregate(self.train, ["lab"], {"size": "sum(n)"})
        positions_df = with_columns(
            quantiles_df.join(broadcast_if_small(sizes_df), "lab"),
            {"place": "(size - 1) * rank_share"},
        )
        target_ranks_df = positions_df.selectExpr(
            "*", "explode(sequence(floor(place), ceil(place))) AS neighbour"
        )
        candidates_df = with_columns(
            target_ranks_df, {"block": f"neighbour div {_RANKS_PER_BLOCK}"}
        ).join(blocks_df, ["lab", "block"])
        neighbours_df = candidates_df.filter(
            "neighbour >= n_below AND neighbour < n_below + n"
        )
        interpolation_expr = "least(min(value) + (max(value) - min(value)) * (max(place) % 1), max(value))"
        return aggregate(
            union_by_name([neighbours_df, quantiles_df]),
            quantiles_df.columns,
            {"aligned_value": interpolation_expr},
        )


def _build_lab_histogram(df: DataFrame) -> DataFrame:
    counts_df = numeric_value_counts(df, list(LABS)).filter(f"value != {SENTINEL}")
    return aggregate(
        with_columns(counts_df, {"lab": "column_name"}),
        ["lab", "value"],
        {"n": "sum(n)"},
    )


def lab_rank_alignment(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Map each live lab value to the training value at the same quantile, making it robust to unit changes.

    Applies the saved mapping in ``mapping_dir`` if given; otherwise fits a new one and writes it to ``mapping``.
    """
    feed_df = read_table(spark, inputs, "live_feed")
    if mapping_dir:
        return LabAlignment.load(spark, mapping_dir).apply(feed_df)
    folder = f"{out_dir or new_temp_path(spark, 'lab-alignment')}/mapping"
    return LabAlignment.fit(
        feed_df, read_table(spark, inputs, "preop_cases"), folder
    ).apply(feed_df)
