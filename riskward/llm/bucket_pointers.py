"""Suffix array construction by bucket-pointer refinement (Schuermann and Stoye, 2007), run by each task on its bytes.

Suffixes are first bucketed by their leading q bytes, and each has a pointer that identifies its bucket. The suffixes
in a bucket share a common prefix, so sorting them by the pointers just past that prefix splits the bucket. Updated
pointers take effect immediately, and each records the common prefix length of its bucket, so a suffix that points
into a fully sorted bucket is resolved in one step.
"""

from __future__ import annotations

import numpy as np

from riskward.llm.tokens import run_bounds

_QGRAM_BYTES = 8
# Buckets are refined together in groups of about this many suffixes. Each group is finished before the next starts.
_GROUP_SIZE = 1 << 14


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes, sorted by at least their first ``depth`` bytes. The data is zero-padded."""
    size = len(data)
    qgrams = _encode_ngrams(data, _QGRAM_BYTES)
    suffix_array = np.argsort(qgrams)
    # A bucket's id is its end index in the suffix array. Positions past the end of the data are in bucket 0.
    pointers = np.zeros(size + depth, np.int64)
    prefix_lengths = np.full(size + depth, depth, np.int32)

    def split_buckets(
        slots: np.ndarray, keys: np.ndarray, offsets: np.ndarray | int
    ) -> np.ndarray:
        """Create a bucket for each run of equal keys, and return the slots that need further refinement."""
        bounds = run_bounds(keys)
        suffixes = suffix_array[slots]
        sizes = np.diff(bounds)
        pointers[suffixes], prefix_lengths[suffixes] = np.repeat(
            slots[bounds[1:] - 1] + 1, sizes
        ), np.minimum(offsets, depth)
        return slots[np.repeat(sizes > 1, sizes) & (offsets < depth)]

    unsorted_slots = split_buckets(np.arange(size), qgrams[suffix_array], _QGRAM_BYTES)
    buckets = pointers[suffix_array[unsorted_slots]]
    for slots in np.split(
        unsorted_slots, np.searchsorted(buckets, buckets[_GROUP_SIZE::_GROUP_SIZE])
    ):
        while len(slots):
            suffixes = suffix_array[slots]
            offsets = prefix_lengths[suffixes]
            shifted = suffixes + offsets
            keys = pointers[suffixes] * (size + 1) + pointers[shifted]
            key_order = np.argsort(keys)
            suffix_array[slots] = suffixes[key_order]
            slots = split_buckets(
                slots, keys[key_order], (offsets + prefix_lengths[shifted])[key_order]
            )
    return suffix_array


def find_repeated_starts(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the ``starts`` whose ``length``-byte substring also occurs at another of them, in ascending order.

    Equal substrings are adjacent in the suffix array, so only neighbours are compared, byte for byte.
    """
    suffix_array = build_suffix_array(data, length)
    flags = np.zeros(len(data), np.int8)
    flags[starts] = 1
    suffix_array = suffix_array[flags[suffix_array] == 1]
    width = min(_QGRAM_BYTES, length)
    qgrams = _encode_ngrams(data, width)
    left = suffix_array[:-1]
    right = suffix_array[1:]
    for offset in (length - width, *range(0, length - width, width)):
        is_equal = qgrams[left + offset] == qgrams[right + offset]
        left, right = left[is_equal], right[is_equal]
    flags[left] = flags[right] = 2
    return np.flatnonzero(flags == 2)


def _encode_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Encode the ``width`` bytes at each offset as an integer, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(_QGRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)) >> np.uint64(
        8 * (_QGRAM_BYTES - width)
    )
