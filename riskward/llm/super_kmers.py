"""Build, pack and deduplicate super-k-mers (runs): consecutive word windows stored as a single string.

A batch of runs has the ``SPAN_COLUMNS``, a partition ``key`` and the run's ``text``. Whitespace is normalised to
single spaces so that equal windows are byte-identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskward.llm import tokens
from riskward.llm.tokens import TokenizedTexts

# A span is a run's start position plus its window count. The position columns are listed in the sort order that
# determines the first occurrence. ``variant`` is a checksum that distinguishes different texts with the same id.
POSITION_COLUMNS = ("doc_id", "variant", "start")
SPAN_COLUMNS = (*POSITION_COLUMNS, "windows")
SPAN_SCHEMA = "doc_id long, variant int, start int, windows int"
BLOCK_SCHEMA = (
    "bucket int, doc_id array<long>, variant array<int>, start array<int>, windows array<int>, shelf array<byte>, "
    "size long, strings binary"
)

_MINIMISER_WORDS = 4
# Only highly repetitive text produces longer runs, which are split at this limit.
_MAX_RUN_WINDOWS = 256
_BYTES_AT_ONCE = 12 << 20
# Each bucket is sorted one shard (``shelf`` column) at a time. Equal windows land in the same bucket and shard.
_NUM_SHARDS = 8


def compute_minimisers(texts: pa.Array, width: int) -> np.ndarray:
    """Return the minimiser of every window in the texts."""
    words = TokenizedTexts.of(texts)
    return _min_phrase_hashes(words, width)[_window_starts(words, width)[1]]


def to_blocks(
    text_batches: Iterable[pa.RecordBatch],
    width: int,
    num_buckets: int,
    hot_minimisers: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield runs as compressed ``BLOCK_SCHEMA`` batches, exploding those with ``hot_minimisers`` into windows."""
    for runs in _coalesce_batches(
        _build_runs(batch, width) for batch in tokens.slice_batches(text_batches)
    ):
        runs, duplicates = _deduplicate_runs(runs)
        is_hot = np.isin(runs["key"].to_numpy(), hot_minimisers)
        yield _pack_blocks(runs.filter(~is_hot), duplicates, num_buckets)
        for windows in _coalesce_batches(
            _explode_windows(chunk, width)
            for chunk in tokens.slice_batches([runs.filter(is_hot)])
        ):
            yield _pack_blocks(*_deduplicate_runs(windows), num_buckets)


def find_repeats_in_bucket(
    blocks: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans (``SPAN_SCHEMA``) of a bucket's duplicate windows, excluding each first occurrence.

    Runs are deduplicated incrementally, so a run sent by every task is held in memory only once.
    """
    unique_batches = []
    for batch in _coalesce_batches(map(_unpack_blocks, blocks)):
        is_duplicate = pc.binary_length(batch["text"]).to_numpy() == 0
        runs, duplicates = _deduplicate_runs(
            pa.concat_batches([*unique_batches, batch.filter(~is_duplicate)])
        )
        yield from (batch.select(SPAN_COLUMNS).filter(is_duplicate), duplicates)
        unique_batches = [runs]
    for runs in unique_batches:
        for shard in range(_NUM_SHARDS):
            yield _deduplicate_runs(
                _explode_windows(
                    runs.filter(pc.equal(runs["shelf"], shard)), width, only_rivals=True
                )
            )[1]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(runs.nbytes for runs in pending) >= _BYTES_AT_ONCE:
            combined, pending = pa.concat_batches(pending), []
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def _window_starts(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each window."""
    counts = np.maximum(words.counts - width + 1, 0)
    return tokens.bounds_to_row_indices(
        tokens.counts_to_bounds(counts)
    ), tokens.concat_ranges(words.bounds[:-1], counts)


def _min_phrase_hashes(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return the minimum phrase hash in each sliding window of ``width`` words. Each pass doubles the range covered."""
    phrase_length = min(_MINIMISER_WORDS, width)
    min_hashes = tokens.hash_windows(words.hashes(), phrase_length)
    covered = 1
    while step := min(covered, width - phrase_length + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _build_runs(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    normalised = [
        b" ".join(text.split())
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]
    words = TokenizedTexts.of(pa.array(normalised, pa.large_binary()))
    text_idx, first_word_idx = _window_starts(words, width)
    start = first_word_idx - words.bounds[text_idx]
    keys = _min_phrase_hashes(words, width)[first_word_idx]
    bounds = tokens.run_bounds(text_idx, keys, start // _MAX_RUN_WINDOWS)
    run_starts = bounds[:-1]
    spans = _spans(batch, text_idx[run_starts], start[run_starts], np.diff(bounds))
    return _with_key_and_text(
        spans, keys[run_starts], words, first_word_idx[run_starts], width
    )


def _explode_windows(
    runs: pa.RecordBatch, width: int, only_rivals: bool = False
) -> pa.RecordBatch:
    """Explode runs into single-window runs keyed by hash. ``only_rivals`` drops windows whose hash is unique."""
    words = TokenizedTexts.of(runs["text"])
    run_idx, first_word_idx = _window_starts(words, width)
    keys = tokens.hash_windows(words.hashes(), width)[first_word_idx]
    if only_rivals:
        order = np.argsort(keys)
        counts = np.diff(tokens.run_bounds(keys[order]))
        candidates = np.sort(order[np.repeat(counts > 1, counts)])
        run_idx = run_idx[candidates]
        first_word_idx = first_word_idx[candidates]
        keys = keys[candidates]
    start = runs["start"].to_numpy()[run_idx] + first_word_idx - words.bounds[run_idx]
    return _with_key_and_text(
        _spans(runs, run_idx, start, np.ones(len(run_idx))),
        keys,
        words,
        first_word_idx,
        width,
    )


def _spans(
    source: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    ids = [source[name].take(rows) for name in ("doc_id", "variant")]
    return pa.record_batch(
        [*ids, start.astype(np.int32), windows.astype(np.int32)], SPAN_COLUMNS
    )


def _with_key_and_text(
    spans: pa.RecordBatch,
    keys: np.ndarray,
    words: TokenizedTexts,
    first_word_idx: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    raw = words.data.tobytes()
    last_word_idx = first_word_idx + spans["windows"].to_numpy() + width - 2
    strings = [
        raw[start:end]
        for start, end in zip(
            words.starts[first_word_idx].tolist(), words.ends[last_word_idx].tolist()
        )
    ]
    return spans.append_column("key", pa.array(keys)).append_column(
        "text", pa.array(strings, pa.large_binary())
    )


def _deduplicate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest run of each distinct text, found by sorting on position, and the spans of later ones."""
    codes = runs["text"].dictionary_encode().indices.to_numpy()
    positions = [runs[name].to_numpy() for name in POSITION_COLUMNS]
    duplicate_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
    order = duplicate_idx[
        np.lexsort([key[duplicate_idx] for key in (*reversed(positions), codes)])
    ]
    bounds = tokens.run_bounds(codes[order])
    earliest = np.arange(len(runs))
    earliest[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
    is_later = np.logical_or.reduce([key != key[earliest] for key in positions])
    return runs.filter(earliest == np.arange(len(runs))), _merge_adjacent_spans(
        runs.select(SPAN_COLUMNS).filter(is_later)
    )


def _merge_adjacent_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge consecutive spans where each starts at the end of the previous one."""
    doc_id, variant, start, windows = (column.to_numpy() for column in spans.columns)
    bounds = tokens.run_bounds(
        doc_id, variant, start - tokens.counts_to_bounds(windows)[:-1]
    )
    return _spans(spans, bounds[:-1], start[bounds[:-1]], tokens.sums(windows, bounds))


def _pack_blocks(
    runs: pa.RecordBatch, duplicates: pa.RecordBatch, num_buckets: int
) -> pa.RecordBatch:
    """Pack one block per bucket. Known ``duplicates`` pass through an arbitrary bucket with empty text."""
    duplicate_keys = pa.array(
        tokens.mix64(duplicates["doc_id"].to_numpy().view(np.uint64))
    )
    empty_text = pa.repeat(pa.scalar(b"", pa.large_binary()), len(duplicates))
    rows = pa.concat_batches(
        [
            runs,
            duplicates.append_column("key", duplicate_keys).append_column(
                "text", empty_text
            ),
        ]
    )
    shard, bucket = np.divmod(
        rows["key"].to_numpy() % np.uint64(num_buckets * _NUM_SHARDS),
        np.uint64(num_buckets),
    )
    order = np.argsort(bucket, kind="stable")
    rows, bounds = rows.take(order), tokens.run_bounds(bucket[order])
    payloads = pc.binary_join(
        tokens.to_list_array(rows["text"], bounds), pa.scalar(b"\n", pa.large_binary())
    )
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]].astype(np.int32),
            **{name: tokens.to_list_array(rows[name], bounds) for name in SPAN_COLUMNS},
            "shelf": tokens.to_list_array(shard[order].astype(np.int8), bounds),
            "size": pc.binary_length(payloads),
            "strings": pa.array(
                [
                    pa.compress(payload.as_buffer(), "zstd", asbytes=True)
                    for payload in payloads
                ],
                pa.binary(),
            ),
        }
    )


def _unpack_blocks(blocks: pa.RecordBatch) -> pa.RecordBatch:
    compressed = zip(blocks["strings"], blocks["size"].to_pylist())
    payloads = [
        pa.decompress(payload.as_buffer(), size, "zstd", asbytes=True)
        for payload, size in compressed
    ]
    texts = pc.split_pattern(pa.array(payloads, pa.large_binary()), b"\n").flatten()
    return pa.record_batch(
        {name: blocks[name].flatten() for name in (*SPAN_COLUMNS, "shelf")}
        | {"text": texts}
    )
