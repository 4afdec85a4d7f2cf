"""Vectorized tokenization, word hashing and ragged array helpers for batches of texts.

A ragged array is a flat array plus row offsets (``bounds``): row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables marking the byte values that can be part of a word.
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into about 1 MiB of ``text`` each to bound task memory. Individual texts are never split."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW)
            // _SLICE_BYTES
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word offsets into ``data``, a UTF-8 buffer of texts that are each followed by a newline."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_mask: bytes = NON_SPACE_MASK) -> TokenizedTexts:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad with newlines so that ``hashes`` can safely read eight bytes at any word.
        raw = b"\n".join([*encoded, b"\n" * 8])
        text_bounds = counts_to_bounds(pc.binary_length(texts).to_numpy() + 1)
        edges = np.flatnonzero(
            np.diff(np.frombuffer(raw.translate(word_mask), bool), prepend=False)
        )
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            np.frombuffer(raw, np.uint8),
            text_bounds,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        starts = self.starts
        lengths = (
            self.ends - starts
            if prefix_bytes is None
            else np.minimum(self.ends - starts, prefix_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        hashes[long_words] += sums(
            hash_chunks(
                starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
            counts_to_bounds(extra_chunks),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values at each position. Callers must skip windows that cross a text boundary."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row. Booleans are summed as integers."""
    totals = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def pad_rows(
    values: np.ndarray,
    bounds: np.ndarray,
    left_pad: int,
    start_token: int,
    end_token: int,
) -> np.ndarray:
    """Pad each row with ``left_pad`` leading copies of ``start_token`` and one trailing ``end_token``."""
    counts = np.diff(bounds)
    padded_bounds = counts_to_bounds(counts + left_pad + 1)
    padded = np.full(padded_bounds[-1], start_token, values.dtype)
    padded[concat_ranges(padded_bounds[:-1] + left_pad, counts)] = values
    padded[padded_bounds[1:] - 1] = end_token
    return padded


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow list array, treating null lists as empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), counts_to_bounds(
        counts
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
