from __future__ import annotations

import random

import pyarrow as pa
import pytest

from riskward.llm import tokens
from riskward.llm.weight_join import PARTIAL_SUMS_SCHEMA, WeightTable
from tests.support import make_df, collect_sorted_tuples

WEIGHTS_SCHEMA = "key long, weight double, uses long"


def compute_weight_sums(spark, table, rows):
    summaries = table.summaries

    def look_up_weights(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | summaries.look_up(*tokens.from_list_array(batch["keys"]))
            )

    partial_sums_df = make_df(spark, "doc_id long, keys array<long>", rows).mapInArrow(
        look_up_weights, f"doc_id long, {PARTIAL_SUMS_SCHEMA}"
    )
    return collect_sorted_tuples(table.complete(partial_sums_df))


@pytest.mark.parametrize(("max_hot_keys", "sharded"), [(0, 100), (40, 63), (100, 0)])
def test_sums_are_identical_for_hot_and_sharded_keys(spark, max_hot_keys, sharded):
    rng = random.Random(0)
    keys = [
        0,
        -(1 << 63),
        (1 << 63) - 1,
        *(rng.getrandbits(64) - (1 << 63) for _ in range(2000)),
    ]
    weights = {key: (i - 50) / 8 for i, key in enumerate(keys[:100])}
    weight_rows = [
        (key, weight, uses) for uses, (key, weight) in enumerate(weights.items(), 1)
    ]
    table = WeightTable.of(make_df(spark, WEIGHTS_SCHEMA, weight_rows), max_hot_keys)
    assert table.shards.count() == sharded

    rows = [
        (None, keys[:3]),
        (1, []),
        (2, keys),
        (2, keys),
        (3, keys[100:]),
        (4, [keys[5], keys[99]] * 10_000),
    ]
    expected = [
        (
            doc_id,
            sum(weights.get(key, 0) for key in doc_keys),
            sum(key in weights for key in doc_keys),
        )
        for doc_id, doc_keys in rows
    ]
    assert compute_weight_sums(spark, table, rows) == expected


def test_empty_weight_table_returns_zero_sums(spark):
    assert compute_weight_sums(
        spark,
        WeightTable.of(make_df(spark, WEIGHTS_SCHEMA, [])),
        [(1, [0, 7]), (2, [])],
    ) == [(1, 0, 0), (2, 0, 0)]
