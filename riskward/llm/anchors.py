"""Partition suffixes by anchor (minimizer hash) and build the text chunks that are shuffled for suffix sorting.

A window is the first ``length`` bytes of a suffix. It contains ``reach`` overlapping n-grams, and their minimum hash
is its anchor. Equal windows have equal anchors, and consecutive windows share one for ``reach / 2`` positions on
average. Each such segment of windows is shuffled as one chunk. Hashes only determine partitioning, so collisions
cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskward.llm import bucket_pointers, tokens

# A span consists of the key of its text, the offset of its first window, and its window count.
KEY_COLUMNS = ["id", "variant"]
SPAN_SCHEMA = "id long, variant long, start int, windows int"
SEGMENT_SCHEMA = f"{SPAN_SCHEMA}, anchor long, alone boolean"
# A chunk with null anchor and text is already known to be a duplicate.
CHUNK_SCHEMA = f"{SPAN_SCHEMA}, anchor long, text binary"

# Longer segments occur only in highly repetitive text and are split.
_MAX_WINDOWS = 256
_BLOCK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def stretches(
    texts: Iterable[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into ``SEGMENT_SCHEMA`` rows. ``alone`` marks segments whose anchor is unique within the batch."""
    for batch in tokens.slice_batches(texts):
        row, start, windows, anchor, repeats_nearby = _split_into_segments(
            batch["text"], length, reach
        )
        is_unique = ~repeats_nearby & ~np.isin(anchor, _find_duplicate_values(anchor))
        yield _spans(batch, row, start, windows, anchor=anchor, alone=is_unique)


def chosen_pieces(
    texts: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``CHUNK_SCHEMA`` rows for the segments listed in each text's ``chosen`` column."""
    for batch in tokens.slice_batches(texts):
        start, windows, anchor = (
            field.to_numpy() for field in batch["chosen"].flatten().flatten()
        )
        row = tokens.bounds_to_row_indices(
            tokens.counts_to_bounds(pc.list_value_length(batch["chosen"]).to_numpy())
        )
        substrings = _extract_substrings(
            batch["text"], row, start, windows + length - 1
        )
        yield from _deduplicate_chunks(
            _spans(batch, row, start, windows, anchor=anchor, text=substrings)
        )


def shorter_pieces(
    pieces: Iterable[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Re-split chunks into ``CHUNK_SCHEMA`` rows over the same windows, using a smaller ``reach`` (longer n-grams)."""
    for batch in tokens.slice_batches(pieces):
        row, start, windows, anchor, _ = _split_into_segments(
            batch["text"], length, reach
        )
        substrings = _extract_substrings(
            batch["text"], row, start, windows + length - 1
        )
        start += batch["start"].to_numpy()[row]
        yield from _deduplicate_chunks(
            _spans(batch, row, start, windows, anchor=anchor, text=substrings)
        )


def repeats(pieces: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Yield ``SPAN_SCHEMA`` rows for repeated windows. The input chunks must be sorted by anchor."""
    pending = []
    for batch in tokens.slice_batches(pieces):
        distinct, duplicates = _deduplicate_chunks(
            pa.concat_batches([*pending, batch.cast(pending[0].schema)])
            if pending
            else batch
        )
        last_run_start = tokens.run_bounds(distinct["anchor"].to_numpy())[-2]
        yield from (
            duplicates.drop_columns(["anchor", "text"]),
            _find_repeated_spans(distinct[:last_run_start], length),
        )
        pending = [distinct[last_run_start:]]
    yield from (_find_repeated_spans(remainder, length) for remainder in pending)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts into a ragged array: the concatenated bytes and their row offsets."""
    return np.frombuffer(
        b"".join(texts.to_pylist()), np.uint8
    ), tokens.counts_to_bounds(pc.binary_length(texts).to_numpy())


def _find_repeated_spans(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, bounds = flatten_bytes(pieces["text"])
    offsets = bucket_pointers.find_repeated_starts(
        data, tokens.concat_ranges(bounds[:-1], pieces["windows"].to_numpy()), length
    )
    row = np.searchsorted(bounds, offsets, side="right") - 1
    return _merge_adjacent_spans(
        pieces,
        row,
        pieces["start"].to_numpy()[row] + offsets - bounds[row],
        np.ones_like(offsets),
    )


def _deduplicate_chunks(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the distinct chunks, which still need sorting, and the spans of all duplicated chunks, without text."""
    codes = pieces["text"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    row = np.flatnonzero(counts[codes] > 1)
    duplicates = _merge_adjacent_spans(
        pieces, row, pieces["start"].to_numpy()[row], pieces["windows"].to_numpy()[row]
    )
    for name in ("anchor", "text"):
        duplicates = duplicates.append_column(
            name, pa.nulls(len(duplicates), pieces[name].type)
        )
    return pieces.take(first_indices), duplicates


def _merge_adjacent_spans(
    source: pa.RecordBatch, row: np.ndarray, start: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    """Merge consecutive spans of the same text when each starts where the previous one ends."""
    keys = (source[name].to_numpy()[row] for name in KEY_COLUMNS)
    bounds = tokens.run_bounds(*keys, start - tokens.counts_to_bounds(windows)[:-1])
    return _spans(
        source, row[bounds[:-1]], start[bounds[:-1]], tokens.sums(windows, bounds)
    )


def _spans(
    source: pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    windows: np.ndarray,
    **extra_columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    span_columns = {
        "start": start.astype(np.int32),
        "windows": windows.astype(np.int32),
    }
    return pa.record_batch(
        {name: source[name].take(row) for name in KEY_COLUMNS}
        | span_columns
        | extra_columns
    )


def _extract_substrings(
    texts: pa.Array, row: np.ndarray, start: np.ndarray, size: np.ndarray
) -> pa.Array:
    raw_texts = texts.to_pylist()
    ranges = zip(row.tolist(), start.tolist(), (start + size).tolist())
    return pa.array(
        [raw_texts[idx][begin:end] for idx, begin, end in ranges], pa.binary()
    )


def _split_into_segments(
    texts: pa.Array, length: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, start, window count, anchor, and whether the anchor repeats in its block."""
    data, bounds = flatten_bytes(texts)
    blocks = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    for offset in range(0, len(data) - length + 1, _BLOCK_SIZE):
        hashes = _hash_ngrams(
            data[offset : offset + _BLOCK_SIZE + length - 1], length - reach + 1
        )
        min_hashes = _sliding_min(hashes, reach)
        run_starts = tokens.run_bounds(min_hashes)[:-1]
        anchor = min_hashes[run_starts]
        blocks.append(
            (
                offset + run_starts,
                anchor,
                np.isin(anchor, _find_duplicate_values(hashes[hashes <= anchor.max()])),
            )
        )
    run_starts, anchor, repeats_nearby = map(np.concatenate, zip(*blocks))

    segment_starts = np.union1d(run_starts, bounds[bounds < len(data)])
    row = np.searchsorted(bounds, segment_starts, side="right") - 1
    segment_ends = np.minimum(
        np.append(segment_starts, len(data))[1:], bounds[row + 1] - length + 1
    )
    num_splits = (
        np.maximum(segment_ends - segment_starts + _MAX_WINDOWS - 1, 0) // _MAX_WINDOWS
    )
    segment_idx = tokens.bounds_to_row_indices(tokens.counts_to_bounds(num_splits))
    start = segment_starts[segment_idx] + _MAX_WINDOWS * tokens.concat_ranges(
        np.zeros_like(num_splits), num_splits
    )
    run_idx = np.searchsorted(run_starts, start, side="right") - 1
    row = row[segment_idx]
    return (
        row,
        start - bounds[row],
        np.minimum(segment_ends[segment_idx] - start, _MAX_WINDOWS),
        anchor[run_idx],
        repeats_nearby[run_idx],
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes. Each pass doubles the number of bytes a hash covers."""
    width = 8 if ngram_size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    while step := min(width, ngram_size - width):
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
        combined += hashes[step:]
        hashes, width = combined, width + step
    return (hashes * _HASH_MULTIPLIER).view(np.int64)


def _sliding_min(values: np.ndarray, reach: int) -> np.ndarray:
    width = 1
    while step := min(width, reach - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _find_duplicate_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
