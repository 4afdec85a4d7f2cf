from __future__ import annotations

from collections import Counter

import pytest

from riskward.llm import mixing, queries
from riskward.operators.sampling import uniform
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_random_text,
    uses_python_udf,
)
from tests.support import make_df, collect_sorted_tuples


def make_source_sizes_df(spark, *rows):
    return make_df(spark, "source string, source_size long", rows)


def weights(spark, *rows):
    return make_df(spark, "source string, weight double", rows)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources_df = make_source_sizes_df(
        spark, *((source, 1) for source in [None, "😀", "￮", "b", "B", ""])
    )
    actual = dict(
        collect_sorted_tuples(mixing.assign_cyclic_weights(sources_df, (3, 1, 2)))
    )
    assert actual == {"": 3, "B": 1, "b": 2, "￮": 3, "😀": 1, None: 2}


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Of 1,500 tokens, "a" is capped at 20. Its excess pushes "b" from 450 past its cap of 500; the rest is split 1:1.
    sources_df = make_source_sizes_df(
        spark,
        ("a", 10),
        ("b", 250),
        ("c", 300),
        (None, 400),
        ("empty", 0),
        ("unlisted", 40),
    )
    weights_df = weights(
        spark, ("a", 4), ("b", 1), ("b", 2), ("c", 1), (None, 1), ("empty", 1)
    )
    actual = dict(
        collect_sorted_tuples(
            mixing.compute_source_rates(sources_df, weights_df, 1.5, 2).select(
                "source", "target"
            )
        )
    )
    assert actual == pytest.approx(
        {"a": 20, "b": 500, "c": 490, None: 490, "empty": 0, "unlisted": 0}
    )


def test_mix_is_under_budget_when_all_sources_are_capped(spark):
    rates_df = mixing.compute_source_rates(
        make_source_sizes_df(spark, ("a", 1), ("b", 9)),
        weights(spark, ("a", 1), ("b", 1)),
        5,
        2,
    )
    assert collect_sorted_tuples(rates_df.select("target", "rate")) == [(2, 2), (18, 2)]


def test_copy_counts_use_seeded_stochastic_rounding(spark):
    docs = make_corpus_df(
        spark,
        [(n, "two words", "small" if n < 1000 else None) for n in range(5000)],
        "source string",
    )
    weights_df = weights(spark, ("small", 9), (None, 11))
    mixed_df = mixing.mix_sources(docs, weights_df)
    assert mixed_df.columns == docs.columns and not uses_python_udf(mixed_df)
    emitted = collect_sorted_tuples(mixed_df.select("doc_id", "copy"))
    copies = Counter(doc_id for doc_id, _ in emitted)
    assert len(set(emitted)) == len(emitted)
    assert Counter(copies[n] for n in range(1000)) == pytest.approx(
        {2: 750, 3: 250}, abs=45
    )
    assert Counter(copies[n] for n in range(1000, 5000)) == pytest.approx(
        {0: 1250, 1: 2750}, abs=90
    )
    assert (
        collect_sorted_tuples(
            mixing.mix_sources(docs.repartition(7), weights_df).select("doc_id", "copy")
        )
        == emitted
    )
    assert (
        collect_sorted_tuples(
            mixing.mix_sources(docs, weights_df, seed=1).select("doc_id", "copy")
        )
        != emitted
    )


def test_sampled_word_counts_match_reference_implementation(spark, tmp_path):
    docs = make_corpus_df(
        spark,
        [(n, make_random_text(n, 1 + n % 9), "abc"[n % 7 % 3]) for n in range(200)],
        "source string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    draws = dict(
        collect_sorted_tuples(docs.selectExpr("doc_id", uniform("mix", ["doc_id"])))
    )
    for doc_id, size, source_size, target, sampled_words in collect_sorted_tuples(
        queries.source_mix(spark, str(tmp_path))
    ):
        full_copies, fraction = divmod(target / source_size, 1)
        assert (size, sampled_words) == (
            1 + doc_id % 9,
            size * (full_copies + (draws[doc_id] < fraction)),
        )


def test_edge_case_rows_are_counted_and_sampled(spark):
    rows = [
        *((1, text, "a") for text in EDGE_CASE_TEXTS),
        (None, "word " * 300_000, "a"),
    ]
    docs = make_corpus_df(spark, rows, "source string")
    assert collect_sorted_tuples(mixing.compute_source_sizes(docs)) == [("a", 300_008)]
    assert collect_sorted_tuples(
        mixing.mix_sources(docs, weights(spark, ("a", 1)), 2).drop("copy")
    ) == collect_sorted_tuples(docs.union(docs).drop("copy"))
    assert (
        collect_sorted_tuples(
            mixing.mix_sources(docs.limit(0), weights(spark, ("a", 1)))
        )
        == []
    )
