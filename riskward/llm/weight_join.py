"""Sum the weights of each document's words or n-grams against a weight table of any size.

The table stays distributed and is joined to the documents. Two bounded-size broadcast structures reduce the join
input first: hot keys, which would skew the join, are looked up within each task, and a Bloom filter drops nearly
all keys that are missing from the table. Neither affects the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    rint,
    zeroifnull,
)

from riskward.llm import tokens
from riskward.llm.corpus import keep, scratch

# Intermediate columns produced by ``WeightTableSummary.look_up`` and consumed by ``WeightTable.complete``.
PARTIAL_SUMS_SCHEMA = "total long, found long, open_keys array<long>"

# Weights are summed in fixed point so that the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-34
_MAX_FILTER_WORDS = 1 << 20
# A key's low bits select a Bloom filter word, and the six bits at each of these offsets select a bit within it.
_FILTER_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class WeightTableSummary:
    """A table's hot keys, their weights and its Bloom filter, broadcast and loaded once per worker."""

    shared: Broadcast[tuple[pd.Index, np.ndarray, np.ndarray]]

    def look_up(
        self, keys: np.ndarray, bounds: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return the ``PARTIAL_SUMS_SCHEMA`` columns for a ragged array of keys."""
        hot_keys, hot_weights, bloom = self.shared.value
        keys = keys.view(np.int64)
        bloom_words = bloom[keys & (len(bloom) - 1)]
        match_bits = np.bitwise_and.reduce(
            [bloom_words >> (keys >> shift & 63) for shift in _FILTER_SHIFTS]
        )
        candidates = np.flatnonzero(match_bits & 1 == 1)
        keys, bounds = keys[candidates], np.searchsorted(candidates, bounds)
        hot_idx = hot_keys.get_indexer(keys)
        hit_counts = tokens.sums(hot_idx >= 0, bounds)
        return {
            "total": tokens.sums(
                hot_weights[hot_idx[hot_idx >= 0]], tokens.counts_to_bounds(hit_counts)
            ),
            "found": hit_counts,
            "open_keys": tokens.to_list_array(
                keys[hot_idx < 0], bounds - tokens.counts_to_bounds(hit_counts)
            ),
        }


@dataclass(frozen=True)
class WeightTable:
    summaries: WeightTableSummary
    shards: DataFrame

    @classmethod
    def of(cls, weights_df: DataFrame, max_hot_keys: int = 1 << 19) -> WeightTable:
        """Build from a materialized table with a unique, uniformly hashed ``key``, a ``weight`` and a ``uses`` count."""
        quantized_df = weights_df.select(
            "key",
            rint(col("weight") / _FIXED_POINT_UNIT).cast("long").alias("units"),
            "uses",
        )
        usage_histogram = sorted(
            quantized_df.groupBy(length(F.bin("uses"))).count().collect()
        )
        num_keys = remaining = sum(count for _, count in usage_histogram)
        min_hot_uses = 0
        for bits, count in usage_histogram:
            if remaining > max_hot_keys:
                min_hot_uses = 1 << bits
                remaining = remaining - count
        hot_table = (
            quantized_df.where(col("uses") >= min_hot_uses).drop("uses").toArrow()
        )

        bloom = np.zeros(
            min(1 << (num_keys // 4).bit_length(), _MAX_FILTER_WORDS), np.int64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        bloom_words = (
            quantized_df.groupBy(col("key").bitwiseAND(len(bloom) - 1))
            .agg(bit_or(expr(mask_expr)))
            .toArrow()
        )
        bloom[bloom_words[0].to_numpy()] = bloom_words[1].to_numpy()
        arrays = (
            pd.Index(hot_table["key"].to_numpy()),
            hot_table["units"].to_numpy(),
            bloom,
        )
        summary = WeightTableSummary(
            weights_df.sparkSession.sparkContext.broadcast(arrays)
        )
        return cls(summary, quantized_df.where(col("uses") < min_hot_uses).drop("uses"))

    def complete(self, partial_sums_df: DataFrame) -> DataFrame:
        """Join the unresolved keys to get each row's final weight sum (``total``) and match count (``found``)."""
        with scratch(partial_sums_df.sparkSession) as materialize:
            # Materialize so the generated row ids are stable. They also work for rows with null or duplicate ids.
            indexed_df = materialize(
                partial_sums_df.withColumn("row", monotonically_increasing_id())
            )
            cold_sums_df = (
                indexed_df.select("row", explode("open_keys").alias("key"))
                .join(self.shards, "key")
                .groupBy("row")
                .agg(
                    F.sum("units").alias("more_units"), F.count("*").alias("more_found")
                )
            )
            total = (col("total") + zeroifnull("more_units")) * _FIXED_POINT_UNIT
            result_df = indexed_df.join(cold_sums_df, "row", "left").withColumns(
                {"total": total, "found": col("found") + zeroifnull("more_found")}
            )
            return keep(result_df.select(partial_sums_df.columns).drop("open_keys"))
