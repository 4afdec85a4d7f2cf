"""Tests for the toxicity classifier. The insults are made-up nonsense words."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from riskward.llm.corpus import sample_labelled_documents
from riskward.llm.tokens import TokenizedTexts
from riskward.llm.toxicity import ToxicityModel, noisy_or_gradients
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_gradients_match,
    make_corpus_df,
    make_random_text,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples

INSULTS = ["grobnik", "flärg", "snurd", "wobblehead"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = make_random_text(seed, 80).split(" ")
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def docs(spark):
    return make_corpus_df(
        spark,
        [
            (n, make_toxic_text(n) if n % 6 == 0 else make_random_text(n, 80))
            for n in range(900)
        ],
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    noisy_labels = [(1, 1), (7, 1), (None, 1), (8, None), (9, 5)]
    return ToxicityModel.fit(
        docs,
        make_labels_df(
            spark, [*((n, int(n % 6 == 0)) for n in range(600)), *noisy_labels]
        ),
    )


def test_classifies_held_out_documents_correctly(docs, model):
    for row in collect_dicts(model.score(docs.filter("doc_id >= 600"))):
        assert (
            (row["score"] >= 0.5) == bool(row["sentences"]) == (row["doc_id"] % 6 == 0)
        )


def test_toxic_sentences_are_located_and_combined_by_noisy_or(spark, model):
    text = f"😀 İé bake. You “FLÄRG” keli!\nMonu é. {make_random_text(1, 200_000)}. Zu snurd"
    ((_, score, sentences),) = collect_sorted_tuples(
        model.score(make_corpus_df(spark, [(1, text)]))
    )
    assert [text[span["start"] : span["end"]] for span in sentences] == [
        "You “FLÄRG” keli",
        "Zu snurd",
    ]
    assert 1 - score == pytest.approx(
        0.99 * (1 - sentences[0]["score"]) * (1 - sentences[1]["score"]), rel=0.01
    )


def test_scores_match_reference_implementation(spark, model):
    weights = dict(zip(model.features.tolist(), model.weights))

    def word_weight(word):
        stems = {size: pa.array([word.encode()[: size or None]]) for size in (4, 6, 0)}
        return sum(
            weights.get((int(TokenizedTexts.of(stem).hashes()[0]) + size) % 2**64, 0)
            for size, stem in stems.items()
        )

    texts = [
        make_toxic_text(1),
        make_random_text(2, 50),
        "Grobnikish ba. wobbly wobble!\nsnurds",
        "snurd. " * 3,
        "",
    ]
    for text, row in zip(
        texts,
        collect_sorted_tuples(
            model.score(make_corpus_df(spark, enumerate(texts))).drop("sentences")
        ),
        strict=True,
    ):
        sentences = filter(
            None,
            (
                re.findall(r"\w+", sentence)
                for sentence in re.split("[.!?\n]", text.lower())
            ),
        )
        clean_prob = math.prod(
            1 / (1 + math.exp(sum(map(word_weight, words)) - 18)) for words in sentences
        )
        assert 1 - row[1] == pytest.approx(math.exp(-0.01) * clean_prob)


def test_noisy_or_gradients_match_finite_differences():
    logits = np.array([-2.0, 0.5, -1.0, 1.5, -4.0])
    doc_indices = np.array([0, 0, 1, 1, 2])
    is_toxic = np.array([1, 0, 1], bool)

    def loss():
        clean_probs = [
            math.exp(-0.01) * np.prod(1 / (1 + np.exp(logits[doc_indices == i])))
            for i in range(3)
        ]
        return -np.log(np.where(is_toxic, 1 - np.array(clean_probs), clean_probs)).sum()

    assert_gradients_match(
        loss,
        {"logits": logits},
        {"logits": noisy_or_gradients(logits, doc_indices, is_toxic)},
    )


def test_edge_case_rows_are_kept_unless_their_own_text_is_toxic(spark, model):
    clean_rows = [*((None, text) for text in EDGE_CASE_TEXTS), (1, "ba! " * 300_000)]
    docs = make_corpus_df(
        spark, [*clean_rows, (1, "grobnik snurd"), (None, "grobnik snurd")]
    )
    assert collect_sorted_tuples(model.reject(docs)) == collect_sorted_tuples(
        make_corpus_df(spark, clean_rows)
    )
    assert all(0 < row["score"] <= 1 for row in collect_dicts(model.score(docs)))
    assert collect_sorted_tuples(model.score(docs.limit(0))) == []


@pytest.mark.parametrize("known", [[], [(1, 0)], [(0, 1)], [(0, 1), (1, 0)]])
def test_model_with_too_few_labels_rejects_nothing(spark, docs, known):
    assert (
        ToxicityModel.fit(docs, make_labels_df(spark, known)).reject(docs).count()
        == 900
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(docs):
    labels_df = docs.selectExpr("doc_id", "doc_id % 6 = 0 AS label")
    sample = collect_sorted_tuples(sample_labelled_documents(docs, labels_df, 20_000))
    for target_label in (True, False):
        assert (
            8000
            < sum(len(text.encode()) for text, label in sample if label == target_label)
            <= 10_000
        )
    assert (
        collect_sorted_tuples(
            sample_labelled_documents(
                docs.union(docs).repartition(7), labels_df, 20_000
            )
        )
        == sample
    )


def test_label_with_only_oversized_texts_is_sampled_or_raises(spark):
    docs = make_corpus_df(
        spark, [(1, "short"), (2, "long " * 400), (3, "longer " * 400)]
    )
    labels_df = docs.selectExpr("doc_id", "doc_id > 1 AS label")
    assert collect_sorted_tuples(sample_labelled_documents(docs, labels_df, 1000)) == [
        ("long " * 400, True),
        ("short", False),
    ]
    with pytest.raises(ValueError, match="raise the sample size"):
        sample_labelled_documents(docs, labels_df, 100)
