"""End-to-end tests for the reports and the corpus pipeline on a full dataset."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from riskward.llm import queries, queries_sql
from riskward.llm.__main__ import REPORTS, main
from riskward.llm.corpus import keep
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_random_text,
    perturb_text,
)
from tests.support import (
    assert_tables_equal,
    brute_force_auc,
    data_dir,
    make_df,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def run_reference_sql(sql, folder):
    return run_sql(sql, folder, ["documents", "embeddings"])


def join_with_table(result_df, folder, table):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{folder}/{table}.parquet"), on="doc_id")
    )


def test_exact_reports_match_reference_sql(spark, folder):
    assert_tables_equal(
        queries.near_duplicate_groups(spark, folder),
        run_reference_sql(queries_sql.NEAR_DUPLICATE_GROUPS, folder),
    )
    assert_tables_equal(
        queries.repeated_passages(spark, folder),
        run_reference_sql(queries_sql.REPEATED_PASSAGES, folder),
    )
    assert_tables_equal(
        queries.source_divergence(spark, folder),
        run_reference_sql(queries_sql.SOURCE_DIVERGENCE, folder),
    )


def test_whitened_embeddings_have_exact_deviations_and_identity_covariance(
    spark, folder
):
    report_df = queries.whitened_embeddings(spark, folder)
    deviations_df = report_df.where("component = 8").select("vec_id", "n", "deviation")
    assert_tables_equal(
        deviations_df, run_reference_sql(queries_sql.EMBEDDING_DEVIATIONS, folder)
    )
    actual = report_df.toArrow().to_pandas()
    covariance = actual.pivot(
        index="vec_id", columns="component", values="whitened"
    ).cov(ddof=0)
    assert (
        covariance.values == pytest.approx(np.eye(8), abs=1e-9)
        and actual.identity_error.max() < 1e-9
    )
    assert actual.groupby("component").explained.first().is_monotonic_decreasing


def test_source_mix_approximates_targets(spark, folder):
    report_df = queries.source_mix(spark, folder)
    assert_tables_equal(
        report_df.drop("taken"), run_reference_sql(queries_sql.MIX_TARGETS, folder)
    )
    docs = join_with_table(report_df, folder, "documents")
    assert (docs.taken <= 2 * docs["size"]).all()
    sources = docs.groupby("source").agg({"taken": "sum", "target": "first"})
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.35)
    assert sources.taken.sum() == pytest.approx(1.5 * docs["size"].sum(), rel=0.04)


def test_unigram_baseline_matches_sql_and_language_model_outperforms_it(spark, folder):
    actual = (
        queries.language_model_scores(spark, folder)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    held_out_ids = tuple(
        doc_id for doc_id in actual.doc_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    expected = (
        run_reference_sql(
            queries_sql.build_unigram_scores_sql(f"doc_id IN {held_out_ids}"), folder
        )
        .sort_by("doc_id")
        .to_pandas()
    )
    pd.testing.assert_frame_equal(actual.drop(columns="score"), expected, rtol=1e-9)
    assert (actual.score > actual.base_score)[actual.held_out].mean() > 0.9


def test_classifiers_are_accurate_on_held_out_documents(spark, folder):
    toxicity = join_with_table(
        queries.toxicity_scores(spark, folder), folder, "labels"
    ).query("held_out")
    assert (toxicity.predicted == toxicity.toxic).mean() > 0.95
    languages = join_with_table(
        queries.predicted_languages(spark, folder), folder, "documents"
    ).query("held_out")
    assert (languages.lang_pred == languages.lang).mean() > 0.98
    quality = join_with_table(
        queries.quality_decisions(spark, folder), folder, "labels"
    )
    assert brute_force_auc(zip(quality.quality, -quality.perplexity)) > 0.9
    assert quality.query("quality == 1").keep.mean() > 0.97


def test_reports_secrets_and_benchmark_contamination(spark, folder):
    secrets = join_with_table(queries.secret_spans(spark, folder), folder, "documents")
    assert list(secrets.n_hex) == list(secrets.text.str.count("[0-9a-f]{24,}"))
    for row in secrets.itertuples():
        pattern_spans = [
            span for span in row.spans.split(",") if span and "entropy" not in span
        ]
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode()).hexdigest()

    benchmark_items = pd.read_parquet(f"{folder}/benchmark.parquet").values
    exact_matches = {
        (row.doc_id, item_id)
        for row in secrets.itertuples()
        for item_id, text in benchmark_items
        if text in row.text
    }
    assert exact_matches and exact_matches <= {
        row[:2]
        for row in collect_sorted_tuples(queries.benchmark_contamination(spark, folder))
    }


@pytest.mark.parametrize("filled", [True, False], ids=["odd rows", "empty tables"])
def test_document_reports_return_one_row_per_input_row(spark, tmp_path, filled):
    rows = [
        (n, text, "a", None)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, make_random_text(1, 60), make_random_text(1, 60)]
        )
    ]
    rows = [*rows, rows[-1], (None, make_random_text(2, 30), None, "b")] * filled
    make_corpus_df(spark, rows, "lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (7, 1, 0),
        (7, 1, 0),
        (3, 0, 1),
        (0, 1, 1),
        (4, None, None),
        (None, 1, 1),
    ] * filled
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_items = [
        (1, make_random_text(2, 20)),
        (1, make_random_text(2, 20)),
        (None, None),
    ] * filled
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    for name, report in REPORTS.items():
        if report in (queries.source_divergence, queries.whitened_embeddings):
            continue
        expected = rows[-1:] if report is queries.benchmark_contamination else rows
        actual = report(spark, str(tmp_path)).toArrow().to_pydict()
        assert Counter(actual["doc_id"]) == Counter(row[0] for row in expected), name
        if report is queries.source_mix:
            assert all(
                taken <= 2 * size
                for taken, size in zip(actual["taken"], actual["size"])
            )


def test_cli_writes_report(spark, folder, out):
    main(["document_fingerprints", "--data", folder, "--result", out])
    fingerprints = join_with_table(
        spark.read.parquet(out).drop("tree"), folder, "documents"
    )
    assert (
        fingerprints.fingerprint.nunique()
        == fingerprints.text.nunique()
        < len(fingerprints)
    )


def test_each_stage_changes_targeted_rows_and_preserves_edge_cases(spark, folder):
    labelled_docs = pd.read_parquet(f"{folder}/documents.parquet").merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    # Concatenate several toxic texts because a few labels are wrong. The token is a fake test value.
    injected_texts = [
        "\n".join(labelled_docs.query("toxic == 1 and lang == 'en'").text[:3]),
        perturb_text(make_random_text(1, 200), 1, 1),
        f"{make_random_text(2, 50)} {pd.read_parquet(f'{folder}/benchmark.parquet').text[0]}",
        "token = abcdef123",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_random_text(1, 200)]),
        (3, "one"),
        (None, "no id"),
        *enumerate(injected_texts, start=100),
    ]
    rows.append((200, make_random_text(3, 200_000)))
    docs, changed_ids = (
        make_corpus_df(spark, rows, "lang string, source string, n_chars long"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = keep(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        changed_ids[name], docs = [
            row[0] for row in collect_sorted_tuples(docs.exceptAll(output_df))
        ], output_df
    assert changed_ids == {
        "toxicity": [100],
        "near_duplicates": [3, 101],
        "decontamination": [102],
        "secrets": [103],
    }
    assert collect_sorted_tuples(
        docs.where("doc_id = 103").select("text", "n_chars")
    ) == [("token = [REDACTED]", 18)]

    mixed_df = corpus_pipeline.mix(spark, docs, folder)
    assert_tables_equal(mixed_df.where("copy = 1").drop("copy"), docs.drop("copy"))
    assert docs.count() < mixed_df.count() < 2 * docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).isEmpty()


def test_pipeline_removes_duplicates_contamination_and_secrets(spark, folder):
    result = corpus_pipeline.run(spark, folder).toArrow().to_pandas()
    assert list(result.columns) == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
    ]
    texts = result.query("copy == 1").text
    assert (
        texts.is_unique
        and len(texts) > 600
        and not texts.str.contains("[0-9a-f]{24}").any()
    )
    assert not any(
        item in text
        for item in pd.read_parquet(f"{folder}/benchmark.parquet").text
        for text in texts
    )
