"""Tests for the training set, imputation and all learners, using invariants and held-out accuracy."""

from __future__ import annotations

import csv
import json
import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from riskward.models.spec import FeatureSpec
from riskward.plans import cohort, cohort_sql, explanations, release, scoring
from riskward.profiles import report
from riskward.sources.schemas import REPORT_FEATURES, REPORT_NUMERIC_FEATURES
from riskward.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    data_dir,
    make_df,
    inputs_with,
    collect_dicts,
    run_sql,
    table,
    collect_sorted_tuples,
)


def read_csv_rows(directory: Path) -> list[dict]:
    return [
        row
        for path in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines(True))
    ]


def test_extract_matches_registry_features_and_samples_one_valid_row_per_case(
    spark, awkward, out
):
    extract_df = cohort.training_extract(spark, awkward, out)
    expected = run_sql(cohort_sql.TRAINING_FEATURES, awkward)
    assert_tables_equal(
        extract_df.drop("service", "mortality_30d", "aki"),
        expected.drop_columns("surg_type"),
    )

    surg_type_by_case = {
        row["caseid"]: row["surg_type"] for row in expected.to_pylist()
    }
    services_by_surg_type = defaultdict(set)
    for service, _, surg_type in collect_sorted_tuples(
        read_table(spark, awkward, "service_map")
    ):
        services_by_surg_type[surg_type].add(service or "NA")
    outcomes = {
        tuple(
            value if value is not None and math.isfinite(value) else None
            for value in row.values()
        )
        for row in collect_dicts(read_table(spark, awkward, "case_outcomes"))
    }
    for case in collect_dicts(extract_df):
        assert case["service"] in (
            services_by_surg_type[surg_type_by_case[case["caseid"]]] or {"NA"}
        )
        assert (case["caseid"], case["mortality_30d"], case["aki"]) in outcomes

    features = read_csv_rows(Path(out, "features"))
    labels = read_csv_rows(Path(out, "labels"))
    assert list(features[0]) == ["caseid", *REPORT_FEATURES]
    assert (
        [int(row["caseid"]) for row in features]
        == [int(row["caseid"]) for row in labels]
        == sorted(surg_type_by_case)
    )


def test_extract_ignores_row_order_and_round_trips_through_csv(spark, out):
    extract_df = cohort.training_extract(spark, inputs_with(), out)
    assert_tables_equal(cohort.read_extract(spark, out), extract_df)
    table_names = ("preop_cases", "case_outcomes", "service_map")
    shuffled_tables = {
        name: read_table(spark, inputs_with(), name).repartition(5)
        for name in table_names
    }
    assert_tables_equal(
        cohort.training_extract(spark, inputs_with(**shuffled_tables)), extract_df
    )


def test_extract_uses_registry_comorbidity_index_when_present(spark):
    cases_df = read_table(spark, inputs_with(), "preop_cases").selectExpr(
        "*", "2D AS cci"
    )
    extract_df = cohort.training_extract(spark, inputs_with(preop_cases=cases_df))
    ((survival,),) = collect_sorted_tuples(extract_df.select("charlson").distinct())
    assert survival == pytest.approx(0.983 ** math.exp(1.8))


def test_split_holds_out_a_third_of_the_cases(spark):
    split_by_case = dict(
        collect_sorted_tuples(cohort.train_test_split(spark, data_dir("sf0.1")))
    )
    assert sorted(split_by_case) == sorted(
        run_sql(cohort_sql.TRAINING_FEATURES, data_dir("sf0.1"))["caseid"].to_pylist()
    )
    assert (
        abs(list(split_by_case.values()).count("test") - 0.33 * len(split_by_case))
        <= 2 * math.sqrt(len(split_by_case)) + 1
    )


def test_fitted_spec_round_trips_through_json(spark, out):
    cases_df = make_df(
        spark,
        "x double, g double, c string, gone double",
        [(1, 1, "é", -1), (3, 4, "B", None)],
    )
    spec = FeatureSpec.fit(
        cases_df,
        {"x": "continuous", "g": "ordinal", "c": "categorical", "gone": "ordinal"},
    )
    spec.save(spark, f"{out}/spec.json")
    assert FeatureSpec.load(spark, f"{out}/spec.json") == spec
    assert list(spec.encoded()) == ["x", "g", "c=B", "c=é", "c=nan", "gone"]
    assert [feature.stand_in for feature in spec.features] == [2.0, 2.5, None, None]


def test_imputation_preserves_observed_values_and_beats_mean_baseline_for_bmi(spark):
    raw_pdf = (
        cohort.training_extract(spark, data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
        .set_index("caseid")
        .sort_index()
    )
    imputed_df = cohort.iterative_imputation(spark, data_dir("sf0.01"))
    imputed_pdf = imputed_df.toArrow().to_pandas().set_index("caseid").sort_index()
    observed = raw_pdf[list(REPORT_NUMERIC_FEATURES)]
    filled = imputed_pdf[list(REPORT_NUMERIC_FEATURES)]
    assert np.isfinite(filled).all(axis=None) and filled.where(observed.notna()).equals(
        observed
    )
    assert (imputed_pdf.imputed == observed.isna().sum(axis=1)).all() and set(
        imputed_pdf.rounds
    ) <= {1, 2, 3, 4, 5}

    true_bmi = (raw_pdf.weight / raw_pdf.height**2)[raw_pdf.bmi.isna()].dropna()
    assert len(true_bmi) >= 100
    assert ((imputed_pdf.bmi - true_bmi) ** 2).mean() < 0.1 * (
        (raw_pdf.bmi.mean() - true_bmi) ** 2
    ).mean()
    assert_tables_equal(
        cohort.iterative_imputation(spark, data_dir("sf0.01")), imputed_df
    )


def test_linear_contributions_sum_to_margin_and_have_zero_mean(spark, awkward, out):
    contributions = (
        explanations.linear_contributions(spark, awkward, out).toArrow().to_pandas()
    )
    by_case = contributions.groupby("caseid")
    assert contributions.notna().all(axis=None) and set(by_case.size()) == {
        len(REPORT_FEATURES)
    }
    assert np.allclose(
        by_case.base.first() + by_case.log_odds.sum(), by_case.margin.first(), atol=1e-9
    )
    assert np.allclose(contributions.groupby("feature").log_odds.mean(), 0, atol=1e-9)

    ((_, _, slope, mean),) = collect_sorted_tuples(
        spark.read.parquet(f"{out}/coefficients").where("feature = 'age'")
    )
    ages = (
        run_sql(cohort_sql.TRAINING_FEATURES, awkward)
        .to_pandas()
        .set_index("caseid")
        .age.dropna()
    )
    assert np.allclose(
        contributions[contributions.feature == "age"]
        .set_index("caseid")
        .log_odds[ages.index],
        slope * (ages - mean),
    )


def test_resumed_release_skips_completed_stages_and_is_deployable(
    spark, out, monkeypatch
):
    original_build_model = release._build_model

    def build_mortality_or_fail(spark, learner, directory, model_name, *args):
        if model_name != "mortality":
            raise RuntimeError("stopped")
        original_build_model(spark, learner, directory, model_name, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(release, "_build_model", build_mortality_or_fail)
        release.model_release(spark, inputs_with(), out, version="2.0")
    for conflicting_options in ({"version": "2.1"}, {"version": "2.0", "max_depth": 9}):
        with pytest.raises(ValueError, match="cannot be resumed"):
            release.model_release(spark, inputs_with(), out, **conflicting_options)
    resumed_df = release.model_release(
        spark, inputs_with(preop_cases="/not/needed.parquet"), out, version="2.0"
    )
    assert_tables_equal(resumed_df, release.model_release(spark, inputs_with()))
    versions = [
        json.loads(Path(out, name, "manifest.json").read_text())["version"]
        for name in ("mortality", "aki")
    ]
    assert versions == ["2.0", "2.0"]

    scores_df = scoring.aki_scoring(
        spark, inputs_with(model_trees=f"{out}/aki/model_trees.parquet")
    )
    sample_df = (
        scores_df.orderBy("row_id").limit(8).select("row_id", "excluded", "score")
    )
    assert_tables_equal(
        sample_df,
        resumed_df.where("model_name = 'aki'").select("row_id", "excluded", "score"),
    )
