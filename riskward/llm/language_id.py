"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, which the network processes in batches. It classifies every byte, and a
document's probabilities are the mean over all its bytes. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from riskward.llm import gru
from riskward.llm.corpus import collect_sample, select_id_and_text
from riskward.llm.descent import Parameters
from riskward.llm.tokens import (
    counts_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    run_bounds,
    slice_batches,
    to_list_array,
)
from riskward.operators.sampling import SEED

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    parameters: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_bytes: int = 4 << 20,
        hidden_size: int = 16,
        steps: int = 300,
        seed: int = SEED,
    ) -> LanguageIdentifier:
        """Train on rows with a non-null ``lang``, sampling up to ``max_bytes`` of text split evenly across languages.

        If there is no labelled text, the model's only language is ``und``.
        """
        sample = collect_sample(
            docs,
            docs.select("doc_id", col("lang").cast("string").alias("label")),
            max_bytes,
        )
        if not len(sample):
            return cls((UNDETERMINED,), gru.initial(1, 1, np.random.default_rng(seed)))
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        windows, doc_indices = _split_into_windows(sample["text"].combine_chunks())
        return cls(
            tuple(languages),
            gru.train(windows, labels[doc_indices], hidden_size, steps, seed),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its probability as ``score``, and all ``probabilities`` for every row.

        A text with no letters is labelled ``und`` with score 0. Ties go to the first language in code point order.
        """
        languages = self.languages
        parameters = self.parameters

        def identify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            label_names = np.array([*languages, UNDETERMINED], object)
            for batch in slice_batches(batches):
                windows, doc_indices = _split_into_windows(batch["text"])
                doc_probs = np.zeros((len(batch), len(languages)))
                for window_slice, byte_probs in _predict_in_batches(
                    parameters, windows
                ):
                    np.add.at(
                        doc_probs, doc_indices[window_slice], byte_probs.sum(axis=0).T
                    )
                doc_probs /= np.maximum(doc_probs.sum(axis=1, keepdims=True), 1e-9)
                has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                    zero_copy_only=False
                )
                predictions = label_names[
                    np.where(has_letter, doc_probs.argmax(axis=1), -1)
                ]
                columns = {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": doc_probs.max(1) * (predictions != UNDETERMINED),
                }
                prob_lists = to_list_array(
                    doc_probs.ravel(), np.arange(len(batch) + 1) * len(languages)
                )
                yield pa.record_batch(columns | {"probabilities": prob_lists})

        schema = (
            "doc_id long, lang_pred string, score double, probabilities array<double>"
        )
        probs_by_language = map_from_arrays(lit(list(languages)), "probabilities")
        return (
            select_id_and_text(docs)
            .mapInArrow(identify_batches, schema)
            .withColumn("probabilities", probs_by_language)
        )

    def segment(self, docs: DataFrame) -> DataFrame:
        """Split each text into single-language spans with ``doc_id``, ``start``, ``end`` and ``lang_pred``.

        Offsets are in UTF-8 bytes. The spans cover the text without gaps, and an empty text yields no spans.
        """
        languages = self.languages
        parameters = self.parameters

        def segment_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                windows, _ = _split_into_windows(batch["text"])
                byte_labels = np.empty(windows.shape, np.int32)
                for window_slice, byte_probs in _predict_in_batches(
                    parameters, windows
                ):
                    byte_labels[:, window_slice] = byte_probs.argmax(axis=1)
                byte_labels = byte_labels.T[windows.T != gru.PAD]
                text_bounds = counts_to_bounds(
                    pc.binary_length(batch["text"]).to_numpy()
                )
                span_bounds = np.union1d(run_bounds(byte_labels), text_bounds)
                doc_indices = (
                    np.searchsorted(text_bounds, span_bounds[:-1], side="right") - 1
                )
                offsets = {
                    "start": span_bounds[:-1] - text_bounds[doc_indices],
                    "end": span_bounds[1:] - text_bounds[doc_indices],
                }
                predictions = pa.array(languages).take(byte_labels[span_bounds[:-1]])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices),
                        **offsets,
                        "lang_pred": predictions,
                    }
                )

        return select_id_and_text(docs).mapInArrow(
            segment_batches, "doc_id long, start long, end long, lang_pred string"
        )


def _predict_in_batches(
    parameters: Parameters, windows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE):
        window_slice = slice(start, start + _WINDOW_BATCH_SIZE)
        yield window_slice, gru.predict_probabilities(
            parameters, windows[:, window_slice]
        )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows with shape (position, window), and the index of each window's source text."""
    byte_lengths = pc.binary_length(texts).to_numpy()
    window_counts = -(-byte_lengths // _WINDOW_BYTES)
    doc_indices = bounds_to_row_indices(counts_to_bounds(window_counts))
    remaining_bytes = byte_lengths[doc_indices] - _WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    windows = np.full((len(doc_indices), _WINDOW_BYTES), gru.PAD, np.int16)
    raw_bytes = b"".join(texts.cast(pa.large_binary()).to_pylist())
    windows[np.arange(_WINDOW_BYTES) < remaining_bytes[:, None]] = np.frombuffer(
        raw_bytes, np.uint8
    )
    return windows.T, doc_indices
