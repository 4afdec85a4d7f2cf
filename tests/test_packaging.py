"""Tests for the Bayesian imputer, the random forest, and models packaged as a single Spark ML pipeline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from riskward.models import bayesian, kernels
from riskward.models.forest import RandomForest
from riskward.plans import packaging, recodes, scoring
from tests.support import (
    assert_tables_equal,
    data_dir,
    make_df,
    inputs_with,
    collect_sorted_tuples,
)


def reference_ridge(x, y):
    x_centred = x - x.mean(axis=0)
    y_centred = y - y.mean()
    noise_precision = 1 / (y.var() + 1e-16)
    weight_precision = 1.0
    for _ in range(5000):
        posterior_cov = np.linalg.inv(
            noise_precision * x_centred.T @ x_centred
            + weight_precision * np.eye(x.shape[1])
        )
        coef = noise_precision * posterior_cov @ x_centred.T @ y_centred
        effective_dof = x.shape[1] - weight_precision * posterior_cov.trace()
        prev_weight_precision = weight_precision
        weight_precision = (effective_dof + 2e-6) / (coef @ coef + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((y_centred - x_centred @ coef) ** 2).sum() + 2e-6
        )
        if abs(weight_precision / prev_weight_precision - 1) < 1e-10:
            break
    return coef, y.mean() - x.mean(axis=0) @ coef


def reference_imputation(train, test, max_rounds):
    """Impute `test` with round-robin regressions fitted on `train`; return the imputed rows and the round count."""
    combined = np.vstack([train, test])
    is_train = np.arange(len(train) + len(test)) < len(train)
    is_missing = np.isnan(combined)
    values = np.where(is_missing, np.nanmean(train, axis=0), combined)
    for num_rounds in range(1, max_rounds + 1):
        prev_values = values.copy()
        for col_idx in np.argsort(is_missing[is_train].sum(axis=0), kind="stable"):
            predictors = np.delete(values, col_idx, axis=1)
            is_observed = is_train & ~is_missing[:, col_idx]
            coef, intercept = reference_ridge(
                predictors[is_observed], values[is_observed, col_idx]
            )
            values[is_missing[:, col_idx], col_idx] = (
                predictors[is_missing[:, col_idx]] @ coef + intercept
            )
        if np.abs(values - prev_values)[is_train].sum(axis=1).max() < 1e-3 * np.nanmax(
            np.abs(train)
        ):
            break
    return values[~is_train], num_rounds


@pytest.mark.parametrize(
    ("offset", "max_rounds"), [(0, 2), (900, 9)], ids=["round limit", "converges"]
)
def test_bayesian_imputer_matches_reference_implementation(
    spark, monkeypatch, offset, max_rounds
):
    rng = np.random.default_rng(3)
    feature_cols = list("abcde")
    data = (
        rng.normal(size=(260, 3)) @ rng.normal(size=(3, 5))
        + rng.normal(size=(260, 5)) * 0.5
    )
    data = data * [1, 10, 0.1, 1, 3] + offset
    data[rng.random(data.shape) < [0.3, 0.1, 0.2, 0.0, 0.1]] = np.nan
    data[-1] = np.nan
    rows = [
        (i, *(None if np.isnan(value) else value for value in row), None)
        for i, row in enumerate(data.tolist())
    ]
    df = make_df(
        spark,
        ", ".join(["id int", *(f"{name} double" for name in (*feature_cols, "never"))]),
        rows,
    )
    # Lower the limit so that each pass processes three columns.
    monkeypatch.setattr(bayesian, "_MAX_ENTRIES", 8 * 36)
    imputer = bayesian.fit_bayesian_imputer(
        df.where("id < 200").coalesce(2), [*feature_cols, "never"], max_rounds
    )

    expected, num_rounds = reference_imputation(data[:200], data[200:], max_rounds)
    assert len(imputer.rounds) == num_rounds < 9
    actual = collect_sorted_tuples(imputer.transform(df.where("id >= 200")))
    assert np.array([row[1:-1] for row in actual]) == pytest.approx(expected, abs=1e-6)
    assert {row[-1] for row in actual} == {None}


def test_report_imputation_fills_missing_and_preserves_observed_values(spark):
    imputed_pdf = (
        packaging.report_imputation(spark, inputs_with(), max_rounds=1)
        .toArrow()
        .to_pandas()
    )
    patients_pdf = (
        recodes.report_recode(spark, inputs_with())
        .where("NOT excluded")
        .toArrow()
        .to_pandas()
    )
    original_pdf = patients_pdf.assign(charlson=patients_pdf.charlson / 100).melt(
        "row_id", set(imputed_pdf.feature), "feature", "given"
    )
    merged_pdf = imputed_pdf.merge(original_pdf)
    assert (
        len(merged_pdf) == len(imputed_pdf) == 36 * len(patients_pdf)
        and np.isfinite(merged_pdf.value).all()
    )
    assert (merged_pdf.imputed == merged_pdf.given.isna()).all() and (
        merged_pdf.imputed | (merged_pdf.value == merged_pdf.given)
    ).all()


@pytest.mark.parametrize(("size", "covers"), [(50, [50, 10, 40]), (49, [49])])
def test_node_split_requires_fifty_samples_regardless_of_balance(spark, size, covers):
    train_df = spark.range(size, numPartitions=2).selectExpr(
        "id", "int(id < 10) AS label"
    )
    (tree,) = (
        RandomForest(trees=1, bootstrap=False).fit(train_df, {"x": "id"}, "id").trees
    )
    assert [node.cover for node in tree] == covers
    assert [node.leaf_value for node in tree] == (
        [None, 1, 0] if size == 50 else [10 / 49]
    )


def test_packaged_models_correlate_with_deployed_and_score_without_training_data(
    spark, out
):
    input_dir = data_dir("sf0.01")
    scores_df = packaging.packaged_model_scoring(spark, input_dir, out)
    scores_pdf = scores_df.toArrow().to_pandas()
    assert (
        scores_pdf.score.isna() == scores_pdf.excluded
    ).all() and scores_pdf.score.dropna().between(0, 100).all()
    deployed_scores = (
        scoring.aki_scoring(spark, input_dir)
        .toArrow()
        .to_pandas()
        .set_index("row_id")
        .score
    )
    aki_pdf = scores_pdf.query("model_name == 'aki'").pivot(
        index="row_id", columns="family", values="score"
    )
    assert (
        len(scores_pdf) == 4 * len(deployed_scores)
        and aki_pdf.rank().corrwith(deployed_scores.rank()).min() > 0.5
    )

    sample_df = spark.read.parquet(f"{input_dir}/report_cells.parquet").where(
        "row_id % 50 = 0"
    )
    rescored_df = packaging.packaged_model_scoring(
        spark, {"report_cells": sample_df}, model_dir=f"{out}/models"
    )
    assert_tables_equal(rescored_df, scores_df.where("row_id % 50 = 0"))


def test_partition_aggregator_emits_one_row_per_missingness_pattern_across_batches(
    monkeypatch,
):
    monkeypatch.setattr(bayesian, "_CASES_AT_ONCE", 10)
    data = np.arange(120.0).reshape(40, 3)
    data[::2, 0] = np.nan
    batches = (
        pa.record_batch({"cells": kernels.to_list_array(chunk)})
        for chunk in np.split(data, 4)
    )
    (output_batch,) = bayesian._make_partition_aggregator([], range(2))(batches)
    imputed = kernels.impute(data, [])
    assert output_batch["pattern"].to_pylist() == [0, 1]
    assert output_batch["products"].to_pylist() == [
        (group.T @ group).ravel().tolist() for group in (imputed[1::2], imputed[::2])
    ]
