from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskward.llm.bilinear import LogBilinearNetwork
from riskward.llm.lm_scoring import LanguageModel
from riskward.llm.tokens import TokenizedTexts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_gradients_match,
    make_corpus_df,
    split_words,
)
from tests.support import collect_dicts, collect_sorted_tuples


def make_counting_text(seed, length):
    """Generate numbered words that increase by one or two, so each word strongly predicts the next."""
    rng = random.Random(seed)
    return " ".join(
        f"W{number % 40}" for number in seed + np.cumsum(rng.choices([1, 2], k=length))
    )


@pytest.fixture(scope="module")
def training():
    return [*(make_counting_text(seed, 300) for seed in range(400)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageModel.fit(make_corpus_df(spark, enumerate(training)), max_words=23)


@pytest.fixture
def network():
    return LogBilinearNetwork(
        (freqs := 1 / np.arange(1, 301)) / freqs.sum(), context=2, dimensions=3
    )


@pytest.fixture
def weights(network):
    rng = np.random.default_rng(0)
    return rng.normal(0, 0.5, network.initial(rng).shape)


def reference_prediction(network, weights, context):
    inputs, _, _, position_weights = network.parts(weights)
    context_vector = sum(
        inputs[symbol] @ matrix
        for symbol, matrix in zip(context, np.split(position_weights, network.context))
    )
    return np.append(context_vector[:-1], 1)


def test_gradients_match_finite_differences(network, weights):
    rng = np.random.default_rng(1)
    ngrams = rng.integers(280, 290, (6, 3))
    noise_symbols = rng.integers(280, 290, 6)
    noise_classes = rng.integers(0, 5, (2, 4))

    def loss():
        total, (_, outputs, class_outputs, _) = 0, network.parts(weights)
        for (*context, target), classes, symbol in zip(
            ngrams, np.repeat(noise_classes, 3, axis=0), noise_symbols
        ):
            predicted = reference_prediction(network, weights, context)
            logits = outputs @ predicted
            class_logits = class_outputs @ predicted - math.log(4)
            error_logits = [
                -class_logits[network.classes[target]],
                *class_logits[classes],
                -logits[target],
                logits[symbol],
            ]
            total += np.logaddexp(0, error_logits).sum()
        return total

    row_indices, gradients = network.gradients(
        weights, ngrams, noise_classes, noise_symbols
    )
    (dense_gradients := np.zeros_like(weights))[row_indices] = gradients
    assert_gradients_match(
        loss,
        dict(enumerate(network.parts(weights))),
        dict(enumerate(network.parts(dense_gradients))),
    )


def test_scores_match_reference_implementation(spark, training, model):
    counts = Counter(
        token for text in training for token in [*split_words(text, lower=True), " "]
    )
    symbols, network = model.symbols, model.network
    _, outputs, class_outputs, _ = network.parts(model.weights)

    def get_symbol_id(token):
        if token == " ":
            return symbols.numbers[0]
        token_hash = TokenizedTexts.of(pa.array([token])).hashes().view(np.int64)[0]
        suffix = int.from_bytes(token.encode()[-2:])
        matches = [*(symbols.words == token_hash), *(symbols.endings == suffix), True]
        return symbols.numbers[1 + matches.index(True)]

    texts = [make_counting_text(7, 60), "unseen w1 W2", *EDGE_CASE_TEXTS]
    for text, actual in zip(
        texts,
        collect_sorted_tuples(model.score(make_corpus_df(spark, enumerate(texts)))),
        strict=True,
    ):
        context = [get_symbol_id(" ")] * network.context
        expected = 0
        for token in [*split_words(text, lower=True), " "]:
            predicted = reference_prediction(network, model.weights, context)
            target = get_symbol_id(token)
            class_scores = np.exp(class_outputs @ predicted) * np.bincount(
                network.classes, symbols.masses
            )
            symbol_scores = (
                np.exp(outputs @ predicted)
                * symbols.masses
                * (network.classes == network.classes[target])
            )
            probability = (
                class_scores[network.classes[target]]
                / class_scores.sum()
                * symbol_scores[target]
                / symbol_scores.sum()
            )
            expected += math.log10(
                probability * (counts[token] + 1) / symbols.masses[target]
            )
            context = [*context[1:], target]
        assert actual[-1] == pytest.approx(expected, rel=1e-4)


def test_weights_are_independent_of_partitioning(spark, training):
    docs = make_corpus_df(spark, enumerate(training[-60:]))
    single_partition_model, multi_partition_model = (
        LanguageModel.fit(docs.repartition(partitions), rounds=2)
        for partitions in (1, 23)
    )
    assert (
        single_partition_model.weights.tolist()
        == multi_partition_model.weights.tolist()
    )


def test_probabilities_sum_to_one(network, weights, model):
    ngrams = np.array([[3, 1, symbol] for symbol in range(300)])
    assert np.exp(network.log_probabilities(weights, ngrams)).sum() == pytest.approx(
        1, abs=1e-5
    )
    oov_pseudocounts = len(model.symbols.endings) + 1
    assert (
        model.symbols.masses.sum()
        == model.train_tokens + model.distinct_tokens + oov_pseudocounts
    )


def test_counts_and_base_scores_match_brute_force_for_every_row(spark, training, model):
    counts = Counter(
        token for text in training for token in [*split_words(text, lower=True), " "]
    )
    rows = [
        (None, "w1 W1 É"),
        *enumerate([*EDGE_CASE_TEXTS, "unseen words", make_counting_text(1, 400_000)]),
        (9, "w2"),
        (9, "w2"),
    ]
    for (doc_id, text), actual in zip(
        rows,
        collect_sorted_tuples(model.score(make_corpus_df(spark, rows))),
        strict=True,
    ):
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), " "]
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert actual[:4] == (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score, rel=1e-9),
        )
        assert -math.inf < actual[4] < 0


def test_model_beats_unigram_baseline_on_held_out_text_and_is_order_sensitive(
    spark, model
):
    text = make_counting_text(1000, 500)
    docs = make_corpus_df(spark, enumerate([text, " ".join(reversed(text.split()))]))
    forward_row, reversed_row = sorted(
        collect_dicts(model.score(docs)), key=lambda row: row["doc_id"]
    )
    assert forward_row["base_score"] == reversed_row["base_score"]
    assert reversed_row["score"] < forward_row["base_score"] < 2 * forward_row["score"]


def test_empty_tables(spark, model):
    docs = make_corpus_df(spark, [(1, "two words")])
    assert collect_sorted_tuples(model.score(docs.limit(0))) == []
    assert collect_sorted_tuples(LanguageModel.fit(docs.limit(0)).score(docs)) == [
        (1, 3, 0, 0, pytest.approx(3 * math.log10(0.5)))
    ]
