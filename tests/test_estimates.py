"""Compare sketch-based jobs with exact results, using enough rows to force the sketches to approximate."""

from __future__ import annotations

import numpy as np
import pytest

from riskward.plans import (
    backtest,
    backtest_sql,
    feed_quality,
    reconciliation,
    reconciliation_sql,
)
from tests.awkward_tables import format_instant
from tests.support import (
    assert_tables_equal,
    inputs_with,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def test_approx_feed_profile_is_close_to_exact_statistics(spark):
    num_rows = 120_000
    feed_df = spark.range(num_rows).selectExpr(
        "id AS feed_id",
        "if(id % 3 = 0, 0, id) AS csn",
        "string(id * id) AS glucose",
        "if(id < 10, string(id), if(id % 2 = 0, '-1', 'junk')) AS pulse",
        "string(NULL) AS sao2",
    )
    glucose, pulse, sao2 = collect_sorted_tuples(
        feed_quality.approx_feed_profile(spark, inputs_with(live_feed=feed_df))
    )
    assert glucose[1:3] == (num_rows, pytest.approx(num_rows * 2 / 3, rel=0.03))
    assert np.sqrt(glucose[3:]) / num_rows == pytest.approx(
        [0.05, 0.5, 0.95], abs=0.005
    )
    assert pulse == ("pulse", 10, 7, 0.0, 4.0, 9.0)
    assert sao2 == ("sao2", 0, 0, None, None, None)


def test_approx_instant_overlap_is_exact_at_low_cardinality(spark, awkward):
    expected = run_sql(reconciliation_sql.DAILY_INSTANT_OVERLAP, awkward)
    assert_tables_equal(reconciliation.approx_instant_overlap(spark, awkward), expected)


def test_approx_instant_overlap_is_close_at_high_cardinality(spark):
    def make_log_df(start, end):
        instant_expr = f"concat({format_instant('2024-10-01', '')} + id, ' CDT') AS instant_of_entry"
        return spark.range(start, end).selectExpr(
            "id AS error_id", instant_expr, "'' AS record_creation_date"
        )

    inputs = {
        "payload_log": make_log_df(0, 60_000),
        "score_log": make_log_df(20_000, 86_000),
    }
    ((_, *counts),) = collect_sorted_tuples(
        reconciliation.approx_instant_overlap(spark, inputs)
    )
    assert counts == pytest.approx([60_000, 66_000, 40_000], rel=0.03)


@pytest.mark.parametrize(
    "tolerance", [0.005, 1e-12], ids=["binned", "falls back on exact"]
)
def test_approx_backtest_auc_is_within_tolerance(spark, awkward, tolerance):
    exact_rows = run_sql(
        f"FROM ({backtest_sql.BACKTEST_AUC}) WHERE scope = 'all' ORDER BY model_name",
        awkward,
    ).to_pylist()
    estimates = collect_dicts(
        backtest.approx_backtest_auc(spark, awkward, tolerance).orderBy("model_name")
    )
    assert len(estimates) == 2
    for estimate, expected in zip(estimates, exact_rows):
        assert estimate == pytest.approx(
            {name: expected[name] for name in estimate}, abs=tolerance
        )
