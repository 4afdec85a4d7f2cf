from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskward.llm.quality import KneserNeyModel
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus_df, split_words
from tests.support import collect_dicts, collect_sorted_tuples


def ngrams(text, order):
    padded = [" start"] * (order - 1) + split_words(text) + [" end"]
    return list(zip(*(padded[offset:] for offset in range(order))))


def reference_kneser_ney(texts, order):
    """Return a recursive reference implementation of interpolated modified Kneser-Ney, fitted on the texts."""
    counts, levels = Counter(gram for text in texts for gram in ngrams(text, order)), {}
    for length in range(order, 0, -1):
        count_of_counts, followers, discounts = (
            Counter(counts.values()),
            defaultdict(dict),
            [0, 0.5, 1, 1.5],
        )
        if all(count_of_counts[n] for n in (1, 2, 3, 4)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimated = [
                n - (n + 1) * scale * count_of_counts[n + 1] / count_of_counts[n]
                for n in (1, 2, 3)
            ]
            discounts = [0, *estimated] if min(estimated) > 0 else discounts
        for gram, count in counts.items():
            followers[gram[:-1]][gram[-1]] = count
        levels[length], counts = (followers, discounts), Counter(
            gram[1:] for gram in counts
        )

    def probability(gram):
        if not gram:
            return 1 / (len(levels[1][0][()]) + 1)
        followers, discounts = levels[len(gram)]
        if not (follower_counts := followers.get(gram[:-1])):
            return probability(gram[1:])
        count = follower_counts.get(gram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in follower_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * probability(gram[1:])
        ) / sum(follower_counts.values())

    return probability


def make_zipf_text(seed, length):
    return " ".join(
        f"w{word}"
        for word in random.Random(seed).choices(
            range(900), 1 / np.arange(1, 901), k=length
        )
    )


@pytest.fixture(scope="module")
def trusted():
    return [
        *(make_zipf_text(seed, seed) for seed in range(90)),
        *EDGE_CASE_TEXTS,
        "one",
    ]


@pytest.mark.parametrize(("order", "max_hot_keys"), [(3, 50), (2, 0), (4, 10**6)])
def test_perplexities_match_reference_implementation(
    spark, trusted, order, max_hot_keys
):
    probability = reference_kneser_ney(trusted, order)
    vocabulary = {word for text in trusted for word in split_words(text)} | {
        " end",
        "unseen",
    }
    assert sum(
        probability(("w0",) * (order - 1) + (word,)) for word in vocabulary
    ) == pytest.approx(1)

    texts = [
        *trusted[::9],
        *(make_zipf_text(seed, 50) for seed in range(100, 110)),
        "never seen before",
        "w0",
    ]
    model = KneserNeyModel.fit(
        make_corpus_df(spark, enumerate(trusted)), order, max_hot_keys
    )
    actual = collect_sorted_tuples(
        model.perplexities(make_corpus_df(spark, enumerate(texts), "lang string"))
    )
    for text, (*_, perplexity) in zip(texts, actual, strict=True):
        expected = math.exp(
            -np.mean([math.log(probability(gram)) for gram in ngrams(text, order)])
        )
        assert perplexity == (
            pytest.approx(expected, rel=1e-8) if split_words(text) else None
        )


def test_classify_uses_per_language_thresholds_and_handles_edge_cases(spark, trusted):
    rows = [
        *((n, make_zipf_text(n, 300), "a") for n in range(200, 208)),
        (1, make_zipf_text(1, 300_000), "a"),
        (2, "x# y#", "a"),
    ]
    rows += [(None, "x# y#", None), (None, "x# y#", None), (3, None, "a"), (4, "", "b")]
    docs = make_corpus_df(spark, rows, "lang string")
    classified = collect_dicts(
        KneserNeyModel.fit(make_corpus_df(spark, enumerate(trusted))).classify(docs)
    )
    assert len(classified) == len(rows) and {
        row["doc_id"] for row in classified if not row["keep"]
    } == {2, 3, 4}
    lang_a_rows = [row for row in classified if row["lang"] == "a" and row["n_words"]]
    assert lang_a_rows[0]["threshold"] == pytest.approx(
        np.percentile([row["perplexity"] for row in lang_a_rows], 90)
    )


def test_folds_give_training_and_unseen_texts_similar_perplexity(spark):
    docs = make_corpus_df(
        spark, [(n, make_zipf_text(n, 200), "a") for n in range(80)], "lang string"
    )
    perplexities = [
        row[-1]
        for row in collect_sorted_tuples(
            KneserNeyModel.fit(docs.filter("doc_id < 40"), folds=2).perplexities(docs)
        )
    ]
    assert (
        np.median(perplexities[:40])
        == pytest.approx(np.median(perplexities[40:]), rel=0.15)
        and 100 < min(perplexities) < 300
    )


def test_empty_tables(spark):
    docs = make_corpus_df(spark, [(1, "any text", "a")], "lang string")
    model = KneserNeyModel.fit(docs.limit(0))
    assert collect_sorted_tuples(model.classify(docs)) == [(1, "a", 2, 1, 1, True)]
    assert collect_sorted_tuples(model.classify(docs.limit(0))) == []
