"""Exact substring deduplication by super-k-mer partitioning.

A window is k consecutive words, and its minimiser is the short n-gram in it with the lowest hash. Identical windows
have the same minimiser, as do most adjacent ones. A run of windows with the same minimiser is therefore shuffled to
that minimiser's bucket as one string, costing about three words per window instead of k. Each bucket sorts its
windows and compares their raw bytes, so a hash collision can never cause a word to be removed.

Skew is mitigated in two ways. Each task deduplicates identical strings and shuffles only the earliest, which limits
the cost of duplicates. Windows with a hot minimiser, such as boilerplate, are bucketed individually by their own hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr

from riskward.llm import super_kmers, tokens
from riskward.llm.corpus import select_id_and_text, keep, count_text_bytes
from riskward.llm.tokens import TokenizedTexts
from riskward.session import shuffle_partitions

# An average bucket yields about 300 samples, so a minimiser is hot once it fills about a fifth of a bucket.
_STRIDES_PER_BUCKET = 2048
_HOT_KEY_MIN_PROBES = 64
_MAX_HOT_KEYS = 1_000_000

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, bucket_bytes: int = 3 << 20
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace. Earlier means a smaller ``doc_id``, or an earlier start in the same document.
    Windows are compared on the original input. Each bucket holds the windows of about ``bucket_bytes`` of text.

    For every row, returns ``doc_id``, the remaining ``text`` (removed words also lose their trailing whitespace),
    ``n_words``, ``n_removed``, and the ``removed`` word index ranges (zero-based, end exclusive). A null text is
    returned as empty. Duplicate rows do not count as earlier than each other and get identical results. Different
    texts with the same ID are ordered by hash. Rows with a null ID are excluded from matching and left intact.
    """
    texts = select_id_and_text(docs).withColumn("variant", F.hash("text"))
    repeats = keep(
        _find_repeated_windows(texts.dropna(subset="doc_id"), width, bucket_bytes)
    )
    spans_per_text = repeats.groupBy("doc_id", "variant").agg(
        collect_list("start").alias("starts"),
        collect_list(expr(f"start + windows + {width - 1}")).alias("ends"),
    )
    return texts.join(spans_per_text, ["doc_id", "variant"], "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_windows(
    texts: DataFrame, width: int, bucket_bytes: int
) -> DataFrame:
    # Buckets are assigned round-robin, so that every partition gets the same number of them.
    total_bytes = count_text_bytes(texts)
    num_partitions = shuffle_partitions(texts.sparkSession)
    num_buckets = num_partitions * max(
        math.ceil(total_bytes / bucket_bytes / num_partitions), 1
    )
    hot_minimisers = _find_hot_minimisers(
        texts, width, max(total_bytes // num_buckets // _STRIDES_PER_BUCKET, 1)
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return super_kmers.to_blocks(batches, width, num_buckets, hot_minimisers)

    def find_repeats(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return super_kmers.find_repeats_in_bucket(blocks, width)

    blocks = texts.mapInArrow(build_blocks, super_kmers.BLOCK_SCHEMA).repartitionById(
        num_partitions, "bucket"
    )
    return blocks.groupBy("bucket").applyInArrow(find_repeats, super_kmers.SPAN_SCHEMA)


def _find_hot_minimisers(texts: DataFrame, width: int, stride: int) -> np.ndarray:
    """Find hot minimisers by sampling every ``stride``-th window. They affect only partitioning, never the result."""

    def sample_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slice_batches(batches):
            yield pa.record_batch(
                {
                    "minimiser": super_kmers.compute_minimisers(
                        batch["text"], width
                    ).view(np.int64)[::stride]
                }
            )

    counts = (
        texts.select("text")
        .mapInArrow(sample_minimisers, "minimiser long")
        .groupBy("minimiser")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") >= _HOT_KEY_MIN_PROBES)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return hot_keys.toArrow()["minimiser"].to_numpy().view(np.uint64)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        coverage_diff = np.zeros(len(words.starts) + 1, np.int64)
        for name, delta in (("starts", 1), ("ends", -1)):
            endpoints, bounds = tokens.from_list_array(batch[name])
            row_idx = tokens.bounds_to_row_indices(bounds)
            np.add.at(
                coverage_diff,
                words.bounds[row_idx] + np.minimum(endpoints, words.counts[row_idx]),
                delta,
            )
        covered = np.cumsum(coverage_diff[:-1]) > 0

        bounds = np.union1d(tokens.run_bounds(covered), words.bounds)
        word_starts, word_ends = (
            bounds[:-1][covered[bounds[:-1]]],
            bounds[1:][covered[bounds[:-1]]],
        )
        row_idx = np.searchsorted(words.bounds, word_starts, side="right") - 1
        keep_mask = np.ones(words.text_bounds[-1], bool)
        keep_mask[words.text_bounds[1:] - 1] = False
        byte_ends = np.minimum(
            np.append(words.starts, len(keep_mask))[word_ends],
            words.text_bounds[row_idx + 1] - 1,
        )
        for a, b in zip(words.starts[word_starts].tolist(), byte_ends.tolist()):
            keep_mask[a:b] = False

        span_bounds = np.searchsorted(word_starts, words.bounds)
        sizes = (
            np.diff(words.text_bounds)
            - 1
            - tokens.sums(byte_ends - words.starts[word_starts], span_bounds)
        )
        buffers = map(
            pa.py_buffer,
            (
                tokens.counts_to_bounds(sizes).astype(np.int32),
                words.data[: len(keep_mask)][keep_mask],
            ),
        )
        start, stop = (
            (offsets - words.bounds[row_idx]).astype(np.int32)
            for offsets in (word_starts, word_ends)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.StringArray.from_buffers(len(batch), *buffers),
                "n_words": words.counts,
                "n_removed": tokens.sums(word_ends - word_starts, span_bounds),
                "removed": tokens.to_list_array(
                    tokens.to_struct_array(start=start, end=stop), span_bounds
                ),
            }
        )
