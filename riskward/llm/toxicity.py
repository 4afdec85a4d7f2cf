"""Toxicity classification by multiple-instance learning: sentence scores are learnt from document-level labels.

A logistic model scores each sentence from its words and their prefixes, which approximate stems. A document is
toxic if any sentence is, so its score is the noisy-OR of the sentence scores, and training maximises the likelihood
of the document labels. Weights are sparse and non-negative, so length alone cannot flag a text and benign padding
cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskward.llm.corpus import collect_sample, select_id_and_text, text_or_empty
from riskward.llm.descent import Adam, sigmoid
from riskward.llm.tokens import (
    ALPHANUMERIC_MASK,
    TokenizedTexts,
    bounds_to_row_indices,
    run_bounds,
    slice_batches,
    sums,
    to_list_array,
    to_struct_array,
)
from riskward.operators.sampling import SEED

THRESHOLD = 0.5

_STEM_BYTES = (4, 6, None)
_SENTENCE_END_MASK = bytes(byte in b".!?\n" for byte in range(256))
# Typographic quotes, dashes and spaces, which would otherwise be tokenized as part of adjacent words.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
# The log-odds of a sentence with no active features, and the noisy-OR leak: the hazard of unexplained toxicity.
_BIAS = -18.0
_LEAK = 0.01
_TRAINING_STEPS = 400
_L1_PENALTY = 5.0
_DROPOUT_RATE = 0.4
# With many thousands of words, some come close to this log-likelihood ratio by chance.
_SIGNIFICANCE_THRESHOLD = 10.0
_SCORES_SCHEMA = "doc_id long, score double, sentences array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class _SentenceBatch:
    """Texts split into sentences: ``word_bounds`` groups words by sentence, ``bounds`` groups sentences by text."""

    words: TokenizedTexts
    word_bounds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _SentenceBatch:
        words = TokenizedTexts.of(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
            ),
            ALPHANUMERIC_MASK,
        )
        sentence_ends = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_SENTENCE_END_MASK), bool)
        )
        word_bounds = np.union1d(np.searchsorted(words.starts, sentence_ends), [0])
        return cls(words, word_bounds, np.searchsorted(word_bounds, words.bounds))

    def features(self) -> np.ndarray:
        """Return a row of feature hashes per word, distinct even for short words so each can have its own weight."""
        return np.column_stack(
            [self.words.hashes(size) + np.uint64(size or 0) for size in _STEM_BYTES]
        )

    def code_points(self, byte_offsets: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.words.data >> 6 == 2)
        text_starts, positions = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (self.words.text_bounds[texts], byte_offsets)
        )
        return (positions - text_starts).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes of toxic words and stems, with the weight each adds to a sentence's log-odds."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_bytes: int = 16 << 20,
        seed: int = SEED,
    ) -> ToxicityModel:
        """Train on a class-balanced sample of at most ``max_bytes`` of text, using ``labels`` (``doc_id``, ``toxic``).

        Labels other than 0 and 1 are ignored. If either class is missing, the model is empty and flags nothing.
        """
        valid_labels_df = labels.select(
            "doc_id", col("toxic").cast("int").alias("label")
        ).where("label IN (0, 1)")
        sample = collect_sample(docs, valid_labels_df, max_bytes)
        batches = list(slice_batches(sample.to_batches()))
        is_toxic = sample["label"].to_numpy() == 1
        if (
            is_toxic.all()
            or not is_toxic.any()
            or (feature_llr := _select_features(batches)).empty
        ):
            return cls(np.zeros(0, np.uint64), np.zeros(0))
        weights = _fit_weights(batches, is_toxic, feature_llr, seed)
        return cls(feature_llr.index.to_numpy()[weights > 0], weights[weights > 0])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and the toxic ``sentences`` for every row, regardless of its id.

        Each sentence has ``start`` and ``end`` offsets in code points and its own ``score``. Sentences that reach
        the threshold on their own are listed, and a toxic document's highest-scoring sentence is always included.
        A text without words scores 0.01. Even a very long text is scored by a single task, in linear time.
        """
        score_fn = partial(_score_texts, self.features, self.weights)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **score_fn(batch["text"])}
                )

        return select_id_and_text(docs).mapInArrow(score_batches, _SCORES_SCHEMA)

    def reject(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, with all their columns. Requires no shuffle."""
        score_fn = partial(_score_texts, self.features, self.weights)

        def compute_scores(texts: pa.Array) -> pa.Array:
            batch_scores = [
                score_fn(batch["text"])["score"]
                for batch in slice_batches(pa.table({"text": texts}).to_batches())
            ]
            return pa.array(np.concatenate([[], *batch_scores]))

        return docs.where(
            arrow_udf(compute_scores, "double")(text_or_empty()) < threshold
        )


def _score_texts(
    features: np.ndarray, weights: np.ndarray, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    sentences = _SentenceBatch.of(texts)
    feature_idx = pd.Index(features).get_indexer(sentences.features().ravel())
    logits = _BIAS + sums(
        np.append(weights, 0)[feature_idx], sentences.word_bounds * len(_STEM_BYTES)
    )
    scores = -np.expm1(-_LEAK - sums(np.logaddexp(0, logits), sentences.bounds))

    text_idx = bounds_to_row_indices(sentences.bounds)
    max_logits = np.full(len(texts), -np.inf)
    np.maximum.at(max_logits, text_idx, logits)
    flagged = np.flatnonzero(
        (scores[text_idx] >= THRESHOLD)
        & (logits >= np.minimum(max_logits[text_idx], 0))
    )
    spans = to_struct_array(
        start=sentences.code_points(
            sentences.words.starts[sentences.word_bounds[flagged]], text_idx[flagged]
        ),
        end=sentences.code_points(
            sentences.words.ends[sentences.word_bounds[flagged + 1] - 1],
            text_idx[flagged],
        ),
        score=sigmoid(logits[flagged]),
    )
    return {
        "score": scores,
        "sentences": to_list_array(spans, np.searchsorted(flagged, sentences.bounds)),
    }


def noisy_or_gradients(
    logits: np.ndarray, text_idx: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the gradient of the labels' negative log-likelihood with respect to each sentence's logit."""
    hazards = _LEAK + np.bincount(text_idx, np.logaddexp(0, logits), len(is_toxic))
    return np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1)[
        text_idx
    ] * sigmoid(logits)


def _select_features(batches: list[pa.RecordBatch]) -> pd.Series:
    """Select features that occur mostly in toxic documents and return their log-likelihood ratios (LLR).

    Each word counts once per document, so repetition adds no evidence, but different words sharing a stem do.
    """
    batch_counts = []
    for batch in batches:
        sentences = _SentenceBatch.of(batch["text"])
        features = sentences.features()
        text_idx = bounds_to_row_indices(sentences.words.bounds)
        order = np.argsort(features[:, -1], kind="stable")
        distinct_idx = order[run_bounds(features[order, -1], text_idx[order])[:-1]]
        labels = np.repeat(
            batch["label"].to_numpy()[text_idx[distinct_idx]], len(_STEM_BYTES)
        )
        occurrences = pd.DataFrame(
            {"toxic": labels, "all": np.int32(1)}, features[distinct_idx].ravel()
        )
        batch_counts.append(occurrences.groupby(level=0).sum())
    counts = pd.concat(batch_counts).groupby(level=0).sum()
    base_rate = (counts["toxic"].sum() + 1) / (counts["all"].sum() + 2)
    counts = counts[
        (counts["toxic"] > 1) & (counts["toxic"] > base_rate * counts["all"])
    ]
    toxic_rate = np.minimum(counts["toxic"] / counts["all"], 1 - 1e-9)
    llr = counts["all"] * (
        toxic_rate * np.log(toxic_rate / base_rate)
        + (1 - toxic_rate) * np.log((1 - toxic_rate) / (1 - base_rate))
    )
    return llr[toxic_rate > (1 + base_rate) / 2]


def _fit_weights(
    batches: list[pa.RecordBatch],
    is_toxic: np.ndarray,
    feature_llr: pd.Series,
    seed: int,
) -> np.ndarray:
    """Fit weights by projected Adam on the noisy-OR likelihood, with a weaker L1 penalty for higher-LLR features.

    Significant features are trained with word dropout on toxic documents. Otherwise the model would learn only the
    smallest set of toxic words that explains the labels. Other features get no dropout and must explain what no
    other feature does, or their weights would add up to false positives on long clean texts. Sentences without
    features have negligible effect and are skipped.
    """
    occurrences, text_offset = [], 0
    for batch in batches:
        sentences = _SentenceBatch.of(batch["text"])
        matches = feature_llr.index.get_indexer(sentences.features().ravel())
        word_idx = np.flatnonzero(matches >= 0) // len(_STEM_BYTES)
        sentence_idx = bounds_to_row_indices(sentences.word_bounds)[word_idx]
        occurrences.append(
            [
                matches[matches >= 0],
                word_idx,
                sentence_idx,
                bounds_to_row_indices(sentences.bounds)[sentence_idx] + text_offset,
            ]
        )
        text_offset += len(batch)
    feature_idx, word_idx, sentence_idx, text_idx = np.concatenate(occurrences, axis=1)
    word_idx = bounds_to_row_indices(run_bounds(word_idx, text_idx))
    in_clean_text = ~is_toxic[text_idx]
    occurrence_bounds = run_bounds(sentence_idx, text_idx)
    sentence_idx, text_idx = (
        bounds_to_row_indices(occurrence_bounds),
        text_idx[occurrence_bounds[:-1]],
    )

    # Gradients vanish at zero, so initialise all weights high and let the L1 penalty shrink the uninformative ones.
    weights = np.full(len(feature_llr), -_BIAS)
    penalties = _L1_PENALTY / feature_llr.to_numpy() ** 2
    optimiser = Adam({"weights": weights})
    rng = np.random.default_rng(seed)

    def compute_gradient(mask: np.ndarray | bool) -> np.ndarray:
        logit_gradients = noisy_or_gradients(
            _BIAS + sums(weights[feature_idx] * mask, occurrence_bounds),
            text_idx,
            is_toxic,
        )
        return (
            np.bincount(feature_idx, logit_gradients[sentence_idx] * mask, len(weights))
            + penalties
        )

    for step in range(_TRAINING_STEPS):
        keep_mask = (
            in_clean_text | (rng.random(word_idx[-1] + 1) >= _DROPOUT_RATE)[word_idx]
        )
        gradient = np.where(
            feature_llr >= _SIGNIFICANCE_THRESHOLD,
            compute_gradient(keep_mask),
            compute_gradient(True),
        )
        optimiser.step(
            {"weights": np.clip(gradient, -3, 3)}, 0.3 * (1 - step / _TRAINING_STEPS)
        )
        np.maximum(weights, 0, out=weights)
    return weights
