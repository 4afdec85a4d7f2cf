from __future__ import annotations

import numpy as np
import pytest

from riskward.llm import gru
from riskward.llm.language_id import LanguageIdentifier
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_gradients_match,
    make_corpus_df,
    make_random_text,
)
from tests.support import collect_dicts, collect_sorted_tuples

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
LANGUAGES = {"forth": ["abc", "def"], "back": ["cba", "fed"], "greek": ["αβ", "γο"]}


@pytest.fixture(scope="module")
def docs(spark):
    doc_langs = enumerate(list(LANGUAGES) * 60)
    return make_corpus_df(
        spark,
        [
            (n, make_random_text(n, 3 + n % 40, LANGUAGES[lang]), lang)
            for n, lang in doc_langs
        ],
        "lang string",
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    null_rows_df = make_corpus_df(
        spark,
        [(500, None, "back"), (501, "abc", None), (None, "abc", "back")],
        "lang string",
    )
    return LanguageIdentifier.fit(
        docs.filter("doc_id < 120").union(null_rows_df), steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: value.astype(float) for name, value in gru.initial(3, 2, rng).items()
    }
    windows = rng.integers(0, 4, (6, 5))
    labels = rng.integers(0, 2, 5)
    windows[3:, 0] = gru.PAD

    def loss():
        return -np.log(
            gru.predict_probabilities(parameters, windows)[:, labels, np.arange(5)][
                windows != gru.PAD
            ]
        ).mean()

    assert_gradients_match(loss, parameters, gru.gradients(parameters, windows, labels))
    assert gru.predict_probabilities(parameters, windows)[:3, :, :1] == pytest.approx(
        gru.predict_probabilities(parameters, windows[:3, :1])
    )


def reference_probabilities(parameters, text_bytes):
    """Return the mean per-byte label probabilities, computed with an unvectorized bidirectional GRU."""
    logits = np.tile(parameters["bias"].astype(float), (len(text_bytes), 1))
    for start in range(0, len(text_bytes), 64):
        window = range(start, min(start + 64, len(text_bytes)))
        for direction, positions in enumerate((window, reversed(window))):
            state = np.zeros(parameters["output"].shape[-1])
            for position in positions:
                input_proj = parameters["inputs"][:, direction, text_bytes[position]]
                hidden_proj = state @ parameters["recurrent"][:, direction]
                update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
                state = (1 - update) * state + update * np.tanh(
                    input_proj[2] + reset * hidden_proj[2]
                )
                logits[position] += parameters["output"][direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


def test_probabilities_match_reference_implementation(spark, model):
    texts = [
        make_random_text(1, 30, LANGUAGES["back"])
        + make_random_text(2, 9, LANGUAGES["greek"]),
        "a",
        "Other wörds 😀",
    ]
    for text, actual in zip(
        texts,
        collect_sorted_tuples(model.identify(make_corpus_df(spark, enumerate(texts)))),
        strict=True,
    ):
        expected = reference_probabilities(model.parameters, text.encode())
        assert dict(actual[-1]) == pytest.approx(
            dict(zip(model.languages, expected)), abs=1e-5
        )


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = LanguageIdentifier(
        model.languages, {name: 0 * value for name, value in model.parameters.items()}
    )
    assert collect_sorted_tuples(
        uniform_model.identify(make_corpus_df(spark, [(1, "abc")]))
    )[0][1:3] == ("back", pytest.approx(1 / 3))


def test_held_out_documents_are_identified(docs, model):
    for row in collect_dicts(model.identify(docs.filter("doc_id >= 120"))):
        assert row["lang_pred"] == list(LANGUAGES)[row["doc_id"] % 3]
        probabilities = dict(row["probabilities"])
        assert row["score"] == probabilities[row["lang_pred"]] > 0.8 and sum(
            probabilities.values()
        ) == pytest.approx(1)


def test_segments_cover_every_byte_and_prediction_uses_full_text(spark, model):
    prefix = make_random_text(1, 2000, LANGUAGES["greek"])
    body = make_random_text(2, 150_000, LANGUAGES["back"])
    docs = make_corpus_df(spark, [(1, prefix + body), (2, None)])
    segments = collect_sorted_tuples(model.segment(docs))
    assert [segment[1] for segment in segments] == [
        0,
        *(segment[2] for segment in segments[:-1]),
    ]
    assert segments[-1][2] == len((prefix + body).encode())
    assert sum(
        end - start for _, start, end, lang in segments if lang == "greek"
    ) == pytest.approx(len(prefix.encode()), rel=0.01)
    assert collect_sorted_tuples(model.identify(docs))[0][1] == "back"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_sorted_tuples(
        model.identify(
            make_corpus_df(
                spark,
                [*enumerate(EDGE_CASE_TEXTS), (None, "12 ²"), (9, "漢"), (9, "漢")],
            )
        )
    )
    assert [
        doc_id for doc_id, lang, score, _ in predictions if (lang, score) == ("und", 0)
    ] == [None, 0, 1, 2, 6]
    assert [doc_id for doc_id, lang, _, _ in predictions if lang in LANGUAGES] == [
        3,
        4,
        5,
        9,
        9,
    ]


def test_empty_tables(docs, model):
    assert collect_sorted_tuples(model.identify(docs.limit(0))) == []
    untrained_predictions_df = LanguageIdentifier.fit(docs.limit(0)).identify(docs)
    assert collect_sorted_tuples(
        untrained_predictions_df.select("lang_pred", "score").distinct()
    ) == [("und", 0)]
