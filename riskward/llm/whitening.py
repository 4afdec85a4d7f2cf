"""Embedding whitening, with the covariance computed in exact integer arithmetic via the polarisation identity.

Entries are quantized to integers and centred. Spark computes the sum of squares of each dimension and of each pairwise
sum of dimensions; var(a + b) - var(a) - var(b) is then twice the covariance of a and b. In floating point this would
suffer from catastrophic cancellation; in integers it is exact and independent of partitioning. Only the final matrix
is rounded, for ``eigh``.

The mean is fractional, so tasks subtract its integer part and the sums are corrected for the remainder afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskward.llm import tokens
from riskward.session import collect_with_limit

# A covariance matrix with this many dimensions takes 128 MB on the driver.
MAX_DIMENSIONS = 4096
# Up to this quantized magnitude, the sum of squares over 10**12 rows fits in Spark's widest decimal type.
MAX_STEPS = 1 << 40

_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)
_ENTRIES_PER_BATCH = 1 << 17
# Eigenvalues below this fraction of the largest are too close to rounding error to divide by safely.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each entry c to the integer floor(scale * c) + offset."""

    scale: float = 1024.0
    offset: int = 0

    def points(self, embeddings: DataFrame, dimensions: int = 0) -> DataFrame:
        """Return ``vec_id`` and the quantized vector ``x`` for all-finite rows, zero-padded to ``dimensions``."""
        finite_df = embeddings.filter(
            "forall(embedding, c -> abs(double(c)) < double('Infinity'))"
        )
        scaled = f"double(c) * {float(self.scale)!r}D"
        error = "raise_error(concat('The entry ', c, ' is too large for the grid; choose a smaller scale'))"
        x = f"transform(embedding, c -> if(abs({scaled}) < {MAX_STEPS}, floor({scaled}) + {self.offset}, {error}))"
        padding = f"array_repeat({self.offset}L, {dimensions} - array_size(embedding))"
        return finite_df.selectExpr(
            "bigint(vec_id) AS vec_id", f"concat({x}, {padding}) AS x"
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening model.

    Holds the row count (``size``), per-dimension ``sums``, and top ``components`` (as columns) with their variances.
    """

    grid: QuantizationGrid
    size: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        components: int = 8,
        grid: QuantizationGrid = QuantizationGrid(),
    ) -> WhiteningModel:
        """Fit on every row whose ``embedding`` is non-null and has only finite entries, including duplicates.

        Components are sorted by descending variance and signed so that their largest-magnitude entry is positive.
        Zero-variance directions cannot be whitened and are dropped, so a table with fewer than two distinct points
        has no components. Shorter vectors are zero-padded to the length of the longest.
        """
        size, sums = _count_and_sum(grid.points(embeddings), grid.offset)
        covariance = (
            _compute_covariance(grid.points(embeddings, len(sums)), size, sums)
            if sums
            else np.zeros((0, 0))
        )
        variances, vectors = np.linalg.eigh(covariance)
        top_idx = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[
            ::-1
        ][:components]
        signs = [np.sign(max(vector, key=abs)) for vector in vectors.T[top_idx]]
        return cls(
            grid,
            size,
            sums,
            vectors[:, top_idx] * signs,
            variances[top_idx],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, the ``whitened`` vector and ``deviation`` for each valid row, regardless of its id.

        ``deviation`` is the exact squared distance from the mean times ``size`` squared, or null if that is 10**38
        or more. Entries beyond the fitted dimensions are ignored.
        """
        size, (centre, remainder) = self.size, _mean_divmod(self.size, self.sums)
        projection = self.components / np.sqrt(self.variances)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, centred in _centre_batches(batches, centre):
                whitened = (centred - remainder / max(size, 1)) @ projection
                exact = _upcast_if_overflow(
                    centred, len(centre) * (_max_abs(centred) + size)
                )
                squares = (exact * exact).sum(axis=1).astype(object)
                products = (exact @ remainder).astype(object)
                deviations = (
                    size * size * squares
                    - 2 * size * products
                    + sum(r * r for r in remainder.tolist())
                )
                columns = {
                    "whitened": tokens.to_list_array(
                        whitened.ravel(), np.arange(len(batch) + 1) * whitened.shape[1]
                    ),
                    "deviation": pa.array(
                        np.where(deviations < 10**38, deviations, None),
                        _EXACT_DECIMAL_TYPE,
                    ),
                }
                yield pa.record_batch({"vec_id": batch["vec_id"], **columns})

        points_df = self.grid.points(embeddings, len(centre)).withColumn(
            "x", F.slice("x", 1, len(centre))
        )
        return points_df.mapInArrow(
            whiten, "vec_id long, whitened array<double>, deviation decimal(38, 0)"
        )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of the ``whitened`` vectors and the identity."""

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = np.column_stack(
                [
                    np.ones(len(batch)),
                    tokens.from_list_array(batch[0])[0].reshape(len(batch), -1),
                ]
            )
            yield pa.record_batch(
                {
                    "place": np.arange(rows.shape[1] ** 2),
                    "product": (rows.T @ rows).ravel(),
                }
            )

    partials_df = whitened_df.select("whitened").mapInArrow(
        compute_gram_matrices, "place long, product double"
    )
    gram = (
        partials_df.groupBy("place")
        .sum("product")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )
    if len(gram) <= 1:
        return 0.0
    moments = gram.reshape(round(len(gram) ** 0.5), -1) / gram[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _count_and_sum(points_df: DataFrame, pad_value: int) -> tuple[int, tuple[int, ...]]:
    """Return the row count and per-dimension sums. A zero is prepended so that empty vectors are counted too."""
    entries_df = points_df.selectExpr("posexplode(array_prepend(x, 0L))")
    sums_df = entries_df.groupBy("pos").agg(
        F.count("*"), F.sum(col("col").cast("decimal(18, 0)"))
    )
    stats = sorted(
        collect_with_limit(sums_df, MAX_DIMENSIONS + 1, "The list of dimensions")
    )
    size = stats[0][1] if stats else 0
    return size, tuple(
        int(total) + (size - count) * pad_value for _, count, total in stats[1:]
    )


def _compute_covariance(
    points_df: DataFrame, size: int, sums: tuple[int, ...]
) -> np.ndarray:
    centre, remainder = _mean_divmod(size, sums)

    def sum_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            _squares(centred).astype(object)
            for _, centred in _centre_batches(batches, centre)
        )
        if np.ndim(totals):
            yield pa.record_batch(
                {
                    "pair": np.arange(len(totals)),
                    "squares": pa.array(totals, _EXACT_DECIMAL_TYPE),
                }
            )

    partials_df = points_df.select("x").mapInArrow(
        sum_squares, "pair long, squares decimal(38, 0)"
    )
    square_sums = (
        partials_df.groupBy("pair").sum("squares").toArrow().sort_by("pair")[1]
    )
    # Variance of each dimension and of each pairwise sum, scaled by size**2.
    variances = size * np.array(
        [int(total.as_py()) for total in square_sums], object
    ) - _squares(remainder[None])
    row_idx, col_idx = np.triu_indices(len(sums))
    diagonal = variances[row_idx == col_idx]
    twice_cov = np.where(
        row_idx == col_idx,
        2 * variances,
        variances - diagonal[row_idx] - diagonal[col_idx],
    )
    covariance = np.zeros((len(sums), len(sums)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = twice_cov / (
        2 * size * size
    )
    return covariance


def _squares(centred: np.ndarray) -> np.ndarray:
    """Return sums of squares as a flat upper triangle: single dimensions on the diagonal, pairwise sums elsewhere."""
    by_dimension = np.ascontiguousarray(
        _upcast_if_overflow(centred, 4 * len(centred) * _max_abs(centred)).T
    )
    rows = []
    for dim, values in enumerate(by_dimension):
        pair_sums = by_dimension[dim:] + values
        pair_sums[0] = values
        rows.append(np.einsum("dn,dn->d", pair_sums, pair_sums))
    return np.concatenate(rows)


def _mean_divmod(size: int, sums: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return the floor of each dimension's mean and the remainder of that division."""
    return np.array([total // size for total in sums], np.int64), np.array(
        [total % size for total in sums], np.int64
    )


def _centre_batches(
    batches: Iterable[pa.RecordBatch], centre: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    chunk_size = max(_ENTRIES_PER_BATCH // max(len(centre), 1), 512)
    for batch in batches:
        for chunk in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            yield chunk, tokens.from_list_array(chunk["x"])[0].reshape(
                len(chunk), len(centre)
            ) - centre


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _upcast_if_overflow(values: np.ndarray, factor: int) -> np.ndarray:
    """Upcast to arbitrary-precision integers if multiplying the values by ``factor`` would overflow int64."""
    return values if _max_abs(values) * factor < 1 << 63 else values.astype(object)
