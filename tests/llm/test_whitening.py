from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskward.llm.whitening import QuantizationGrid, WhiteningModel, identity_error
from tests.support import make_df, collect_sorted_tuples

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None, 0.0]),
    (-3, [math.nan] * 3),
    (None, [0.0, -math.inf, 0.0]),
]


def make_embeddings_df(spark, rows, num_partitions=3):
    conflicting_columns = {
        name: lit("kept") for name in ("x", "c", "pos", "col", "whitened", "deviation")
    }
    return (
        make_df(spark, "vec_id long, embedding array<double>", rows)
        .repartition(num_partitions)
        .withColumns(conflicting_columns)
    )


@pytest.mark.parametrize(
    "spread, middle",
    [(1.0, 0.0), (0.01, 5e8), (1e7, 0.0)],
    ids=["plain", "far off", "huge"],
)
def test_whitening_matches_numpy_reference(spark, spread, middle):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * spread + middle
    vectors[1] = vectors[0]
    rows = [*enumerate(vectors.tolist()), *INVALID_EMBEDDINGS]
    grid = QuantizationGrid(1024, 100_000)
    model = WhiteningModel.fit(make_embeddings_df(spark, rows), 4, grid)

    quantized = np.floor(1024 * vectors).astype(np.int64).astype(object) + 100_000
    scaled = 700 * quantized - quantized.sum(axis=0)
    covariance = (scaled.T @ scaled / 700**3).astype(float)
    variances, eigenvectors = np.linalg.eigh(covariance)
    assert model.variances.tolist() == variances[:1:-1].tolist()
    assert model.explained == pytest.approx(variances[:1:-1] / covariance.trace())

    result_df = model.transform(make_embeddings_df(spark, rows))
    ids, whitened, deviations = zip(*collect_sorted_tuples(result_df))
    assert (
        ids == tuple(range(700))
        and list(deviations) == (scaled * scaled).sum(axis=1).tolist()
    )
    expected = (
        (scaled / 700).astype(float)
        @ eigenvectors[:, :1:-1]
        / np.sqrt(variances[:1:-1])
    )
    assert np.array(whitened) == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-9
    )
    assert identity_error(result_df) < 1e-10
    assert identity_error(
        result_df.selectExpr("transform(whitened, w -> 2 * w + 5) AS whitened")
    ) == pytest.approx(3)


def test_components_are_identical_across_partition_counts(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(90, 5)).tolist()))
    single_partition, multi_partition = (
        WhiteningModel.fit(make_embeddings_df(spark, rows, num_partitions))
        for num_partitions in (1, 17)
    )
    assert (
        single_partition.components.tolist() == multi_partition.components.tolist()
        and single_partition.components.shape == (5, 5)
    )


def test_pads_short_vectors_and_drops_zero_variance_components(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [2.0, 0.0]), (1, [2.0]), (None, []), (None, [0.5, 0.0])]
    )
    actual = collect_sorted_tuples(
        WhiteningModel.fit(embeddings_df, grid=QuantizationGrid(1, 7)).transform(
            embeddings_df
        )
    )
    assert actual == [(None, [-1.0], 16)] * 2 + [(1, [1.0], 16)] * 2


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0])]], ids=["no row", "one row"])
def test_zero_variance_input_has_no_components(spark, rows):
    embeddings_df = make_embeddings_df(spark, [*rows, *INVALID_EMBEDDINGS])
    result_df = WhiteningModel.fit(embeddings_df).transform(embeddings_df)
    assert (
        collect_sorted_tuples(result_df) == [(1, [], 0)] * len(rows)
        and identity_error(result_df) == 0
    )
