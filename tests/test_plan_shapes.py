"""Tests for the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest
from riskward.operators import ranks, summaries
from riskward.operators.requests import IS_OK, parse_logged_requests
from riskward.plans import backtest, explanations, recodes, requests
from riskward.session import broadcast_if_small
from riskward.sources.tables import read_table
from tests.support import inputs_with


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def unspread(spark):
    """Return the inputs as DataFrames, so jobs skip the initial repartition as they do for large tables."""
    table_names = ("live_feed", "payload_log", "report_cells")
    return inputs_with(
        **{name: read_table(spark, inputs_with(), name) for name in table_names}
    )


def test_requests_are_parsed_once_with_error_id_filter_pushdown(unspread, plan_of):
    plan = plan_of(
        parse_logged_requests(unspread["payload_log"])
        .filter(IS_OK)
        .select("log_row", "naming")
    )
    assert plan.count("parseJson") == 1
    assert "PushedFilters: [IsNotNull(error_id)]" in plan


def test_tree_scoring_is_excluded_from_whole_stage_codegen(spark, plan_of):
    scores_df = backtest.cohort_backtest(spark, inputs_with())
    scores_df.collect()
    scoring_node, *_ = [
        node
        for node in plan_of(scores_df).split("\n\n")
        if node.count("if ((_input") > 100
    ]
    assert "codegen id" not in scoring_node and not re.search(
        r"array\([^)]*if \(\(_input", scoring_node
    )


def test_shap_udf_is_evaluated_once_per_model(spark, unspread, plan_of):
    assert (
        plan_of(explanations.tree_contributions(spark, unspread)).count("tree_shapley(")
        == 2
    )


def test_recodes_prune_unused_columns(spark, plan_of):
    plan = plan_of(recodes.recode_service_group(spark, inputs_with()))
    assert "ReadSchema: struct<feed_id:bigint,service:string>" in plan


def test_only_small_lookups_are_broadcast_when_auto_broadcast_is_disabled(
    spark, plan_of
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin LeftOuter" in plan_of(
            backtest.cohort_backtest(spark, inputs_with())
        )
        assert "Broadcast" not in plan_of(
            spark.range(9).join(broadcast_if_small(spark.range(4), max_rows=3), "id")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_running_totals_range_partition_a_large_group(spark, plan_of):
    df = spark.range(200_000).selectExpr("exp(id / 1000) AS x", "1L AS n")
    ranked_df = ranks.with_running_totals(df, [], "x", ["n"], rows_per_range=100)
    assert re.search(
        r"windowspecdefinition\(.*_range#\d+, x#\d+ ASC", plan_of(ranked_df)
    )
    assert ranked_df.filter(
        "n_below != round(1000 * ln(x)) OR n_total != 200000"
    ).isEmpty()


def test_distinct_count_partitions_scale_with_table_size(spark, monkeypatch, plan_of):
    monkeypatch.setattr(summaries, "_CELLS_PER_TASK", 100)
    for num_rows, num_partitions in ((600, 13), (1200, 25)):
        df = spark.range(num_rows).selectExpr(
            "if(id % 2 = 0, id % 10, NULL) AS who", "'x' AS a", "string(NULL) AS b"
        )
        counts_df = summaries.distinct_counts(df, ["a", "b"], "who")
        partition_counts = re.findall(
            r"hashpartitioning\(_member.*, (\d+)\)", plan_of(counts_df)
        )
        assert partition_counts == [str(num_partitions)]
        assert list(map(tuple, counts_df.collect())) == [("a", "x", num_rows, 5)]
