"""Exact deduplication of long byte strings with suffix arrays, built by bucket-pointer refinement.

A single suffix array would be many times the size of the corpus, so suffixes are sharded by ``anchors`` such that
all suffixes with the same prefix land in the same shard:

1. Count the anchors without their text. A suffix whose anchor occurs once has no duplicate and is not shuffled.
2. Extract the other suffixes as chunks. Each task emits identical chunks once, which limits skew from duplicates.
3. Re-anchor the chunks of hot anchors, such as boilerplate that appears in many contexts, using longer n-grams
   until no anchor is hot.
4. In each shard, build suffix arrays over about a megabyte of chunks at a time and compare adjacent suffixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from riskward.llm import anchors, tokens
from riskward.llm.corpus import (
    MAX_BROADCAST_ROWS,
    Store,
    select_id_and_text,
    keep,
    scratch,
)
from riskward.operators.columns import union_by_name
from riskward.session import broadcast_if_small, shuffle_partitions

_SHARD_BYTES = 16 << 20
_REACH_DIVISOR = 5
_RESULT_SCHEMA = "doc_id long, kept binary, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, crowded_from: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including the first. They may overlap or be in the same document, never span
    documents, and are matched on the original input. An anchor with at least ``crowded_from`` distinct chunks is
    treated as hot; this threshold does not affect the result.

    For every row, returns ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed``, the maximal ``removed`` ranges
    (zero-based, end exclusive) and ``text``: the kept bytes with a replacement character wherever a removal split a
    character. A null text is treated as empty. IDs do not affect matching, so they may be null or non-unique, and
    identical rows count as duplicates of each other. A very long text is distributed across all shards, but its task
    needs about ten times its size in memory.
    """
    if length < 1:
        raise ValueError("length must be positive")
    # Rows with the same key have the same text, and therefore the same result.
    keys = {
        "id": coalesce("doc_id", lit(0)),
        "variant": xxhash64("text"),
        "text": col("text").cast("binary"),
    }
    texts = select_id_and_text(docs).withColumns(keys)
    with scratch(docs.sparkSession) as store:
        reach = math.ceil(2 * length / 3)
        chunks = store(
            _extract_shared_chunks(texts.drop("doc_id"), length, reach, store)
        )
        spans = _find_repeats(
            _split_skewed_anchors(chunks, length, reach, crowded_from, store), length
        )
        repeats = keep(
            spans.groupBy(anchors.KEY_COLUMNS).agg(
                collect_set(struct("start", "windows")).alias("repeats")
            )
        )
    deduped = texts.join(repeats, anchors.KEY_COLUMNS, "left").mapInArrow(
        partial(_remove_spans, length=length), _RESULT_SCHEMA
    )
    return deduped.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _extract_shared_chunks(
    texts: DataFrame, length: int, reach: int, store: Store
) -> DataFrame:
    """Extract the chunks whose anchor occurs more than once. Each batch looks up a hot anchor at most once."""
    segments = store(
        texts.mapInArrow(
            partial(anchors.stretches, length=length, reach=reach),
            anchors.SEGMENT_SCHEMA,
        )
    )
    shared_anchors = segments.groupBy("anchor").count().filter("count > 1")
    selected = union_by_name(
        [
            segments.filter("NOT alone"),
            segments.filter("alone").join(shared_anchors, "anchor", "left_semi"),
        ]
    )
    per_text = selected.groupBy(anchors.KEY_COLUMNS).agg(
        collect_set(struct("start", "windows", "anchor")).alias("chosen")
    )
    texts_with_segments = texts.join(store(per_text), anchors.KEY_COLUMNS)
    return texts_with_segments.mapInArrow(
        partial(anchors.chosen_pieces, length=length), anchors.CHUNK_SCHEMA
    )


def _split_skewed_anchors(
    chunks: DataFrame, length: int, reach: int, crowded_from: int, store: Store
) -> DataFrame:
    """Re-anchor the chunks of hot anchors with a smaller ``reach`` until no anchor is hot.

    At reach 1 each window is its own anchor, so all chunks of an anchor are identical and no anchor is hot.
    """
    unskewed = []
    while reach > 1:
        distinct_counts = (
            chunks.dropna()
            .groupBy("anchor")
            .agg(count_distinct(xxhash64("text")).alias("kinds"))
        )
        hot_anchors = store(
            distinct_counts.filter(col("kinds") >= crowded_from).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        hot_anchors = broadcast_if_small(hot_anchors, MAX_BROADCAST_ROWS)
        reach = max(reach // _REACH_DIVISOR, 1)
        unskewed.append(chunks.join(hot_anchors, "anchor", "left_anti"))
        reanchor = partial(anchors.shorter_pieces, length=length, reach=reach)
        chunks = store(
            chunks.join(hot_anchors, "anchor", "left_semi").mapInArrow(
                reanchor, anchors.CHUNK_SCHEMA
            )
        )
    return union_by_name([chunks, *unskewed])


def _find_repeats(chunks: DataFrame, length: int) -> DataFrame:
    anchored = chunks.filter("anchor IS NOT NULL")
    num_shards = max(
        math.ceil(anchored.count() * length / _SHARD_BYTES),
        shuffle_partitions(chunks.sparkSession),
    )
    sharded = anchored.repartition(num_shards, "anchor").sortWithinPartitions("anchor")
    repeats = sharded.mapInArrow(
        partial(anchors.repeats, length=length), anchors.SPAN_SCHEMA
    )
    return repeats.union(chunks.filter("anchor IS NULL").select(repeats.columns))


def _remove_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in tokens.slice_batches(batches):
        data, bounds = anchors.flatten_bytes(batch["text"])
        local_starts, num_windows = (
            field.to_numpy() for field in batch["repeats"].flatten().flatten()
        )
        row_idx = tokens.bounds_to_row_indices(
            tokens.counts_to_bounds(
                batch["repeats"].value_lengths().fill_null(0).to_numpy()
            )
        )
        order = np.lexsort([local_starts, row_idx])
        starts = bounds[row_idx] + local_starts[order]
        max_ends = np.maximum.accumulate(starts + num_windows[order] + length - 1)
        runs = tokens.run_bounds(row_idx, np.cumsum(starts > np.roll(max_ends, 1)))
        row_idx, starts, ends = (
            row_idx[runs[:-1]],
            starts[runs[:-1]],
            max_ends[runs[1:] - 1],
        )

        span_bounds = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        n_removed = tokens.sums(ends - starts, span_bounds)
        kept_bytes = b"".join(
            data[a:b]
            for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
        )
        buffers = map(
            pa.py_buffer,
            (
                tokens.counts_to_bounds(np.diff(bounds) - n_removed).astype(np.int32),
                kept_bytes,
            ),
        )
        removed = tokens.to_struct_array(
            start=starts - bounds[row_idx], end=ends - bounds[row_idx]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": pa.Array.from_buffers(
                    pa.binary(), len(batch), [None, *buffers]
                ),
                "n_bytes": np.diff(bounds),
                "n_removed": n_removed,
                "removed": tokens.to_list_array(removed, span_bounds),
            }
        )
