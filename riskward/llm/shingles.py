"""Build each document's set of word shingles, keeping only shared shingles and sorting them by ascending frequency.

Nearly all shingles occur once, so a row per shingle would dominate the cost. Instead, the corpus is hash-partitioned,
each partition sends its distinct shingles and their counts to shards as arrays, and the shards return the totals
greater than one. Each shingle is shuffled once per partition, regardless of its frequency.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from riskward.llm import tokens
from riskward.llm.corpus import select_id_and_text, count_text_bytes
from riskward.llm.tokens import TokenizedTexts
from riskward.session import shuffle_partitions

_PARTITION_BYTES = 6 << 20
_COUNTS_SCHEMA = "part int, shard int, keys array<int>, counts array<int>"
_SETS_SCHEMA = "doc_id long, n_shingles long, digest struct<low: long, high: long>, shingles array<long>"


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, a 128-bit ``digest`` of its set, and its shared ``shingles``.

    Shingles are 64-bit hashes, sorted in the same global order for all documents. A document that shares less than
    ``percent`` of its shingles with the rest of the corpus cannot reach that similarity, so its list is left empty.
    """
    texts = select_id_and_text(docs)
    num_parts = max(
        math.ceil(count_text_bytes(texts) / _PARTITION_BYTES),
        shuffle_partitions(docs.sparkSession),
    )

    def to_keys(shingles: np.ndarray) -> np.ndarray:
        """Map shingles to a shard ID plus 32 bits. Collisions only inflate frequencies, so no similar pair is lost."""
        return (shingles % np.uint64(num_parts << 32)).view(np.int64)

    def count_local(part: pa.Table) -> pa.Table:
        keys, counts = np.unique_counts(to_keys(_hash_shingles(part, width)[0]))
        return _encode_blocks(np.full(len(keys), part["part"][0].as_py()), keys, counts)

    def merge_counts(blocks: pa.Table) -> pa.Table:
        part_ids, keys, counts = _decode_blocks(blocks)
        codes = pd.factorize(keys)[0]
        totals = np.bincount(codes, counts)[codes]
        return _encode_blocks(
            part_ids[totals > 1], keys[totals > 1], totals[totals > 1]
        )

    def build_sorted_sets(part: pa.Table, count_blocks: pa.Table) -> pa.Table:
        shingles, bounds = _hash_shingles(part, width)
        _, keys, totals = _decode_blocks(count_blocks)
        frequency = np.append(totals, 1)[pd.Index(keys).get_indexer(to_keys(shingles))]
        sizes = np.diff(bounds)
        row_idx = tokens.bounds_to_row_indices(bounds)
        is_candidate = 100 * tokens.sums(frequency > 1, bounds) >= percent * sizes
        shared_idx = np.flatnonzero(is_candidate[row_idx] & (frequency > 1))
        sorted_idx = shared_idx[
            np.argsort(row_idx[shared_idx] << 32 | frequency[shared_idx], kind="stable")
        ]
        low, high = (
            tokens.sums(hashes, bounds).view(np.int64)
            for hashes in (shingles, tokens.mix64(shingles))
        )
        return pa.table(
            {
                "doc_id": part["doc_id"],
                "n_shingles": sizes,
                "digest": tokens.to_struct_array(low=low, high=high),
                "shingles": tokens.to_list_array(
                    shingles[sorted_idx].view(np.int64),
                    np.searchsorted(shared_idx, bounds),
                ),
            }
        ).combine_chunks()

    grouped = (
        texts.withColumn("part", pmod(F.hash("doc_id", "text"), num_parts))
        .repartition("part")
        .groupBy("part")
    )
    global_counts = (
        grouped.applyInArrow(count_local, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )
    return grouped.cogroup(global_counts.groupBy("part")).applyInArrow(
        build_sorted_sets, _SETS_SCHEMA
    )


def _hash_shingles(part: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array."""
    per_text = []
    for batch in tokens.slice_batches(part.to_batches()):
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        # Zero-pad between texts so that a text shorter than the window still yields one shingle.
        windows = tokens.hash_windows(
            tokens.pad_rows(words.hashes(), words.bounds, width, 0, 0), width
        )
        starts = tokens.counts_to_bounds(words.counts + width + 1)[:-1] + width
        counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
        per_text += [
            np.sort(windows[start:end])
            for start, end in zip(starts.tolist(), (starts + counts).tolist())
        ]
    shingles = np.concatenate(per_text)
    bounds = tokens.counts_to_bounds([len(hashes) for hashes in per_text])
    distinct_idx = tokens.run_bounds(shingles, tokens.bounds_to_row_indices(bounds))[
        :-1
    ]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, bounds)


def _encode_blocks(
    part_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    bounds = tokens.run_bounds(part_ids, keys >> 32)
    return pa.table(
        {
            "part": part_ids[bounds[:-1]].astype(np.int32),
            "shard": (keys[bounds[:-1]] >> 32).astype(np.int32),
            "keys": tokens.to_list_array(keys.astype(np.int32), bounds),
            "counts": tokens.to_list_array(
                np.minimum(counts, 2**31 - 1).astype(np.int32), bounds
            ),
        }
    )


def _decode_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low_bits, bounds = tokens.from_list_array(blocks["keys"])
    part_ids, shard_ids = (
        np.repeat(blocks[name].to_numpy(), np.diff(bounds))
        for name in ("part", "shard")
    )
    return (
        part_ids,
        shard_ids.astype(np.int64) << 32 | low_bits.view(np.uint32),
        tokens.from_list_array(blocks["counts"])[0],
    )
