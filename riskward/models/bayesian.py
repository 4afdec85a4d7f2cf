"""Fits the iterative imputer with sequential Bayesian ridge regressions, each using the previously imputed values.

A naive implementation scans the data once per column per round. However, imputing a column applies the same linear
map to every row in which it is missing. Each pass therefore aggregates cross products by missingness pattern over
about a dozen columns, and those columns' regressions run sequentially on the aggregates, with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskward.functions.sql import array, column, double
from riskward.models import kernels
from riskward.models.imputer import IterativeImputer
from riskward.operators.columns import aggregate, to_long

# Fitting converges once every row's L1 change in a round is below this fraction of the largest observed magnitude.
TOLERANCE = 1e-3
# The shape and rate of the Gamma priors on both precisions.
PRIOR = 1e-6

# Maximum number of cross-product entries across all missingness patterns in one pass.
_MAX_ENTRIES = 6_000_000
_CASES_AT_ONCE = 50_000
_MAX_UPDATES = 5000


def fit_bayesian_imputer(
    cases: DataFrame, columns: Sequence[str], max_rounds: int = 5
) -> IterativeImputer:
    """Fit the imputer on materialized columns whose values are finite or null. All-null columns are skipped.

    Each round imputes the columns by ascending null count, with ties in the given order. Values are not scaled.
    """
    if max_rounds < 1:
        raise ValueError("At least one round is needed")
    values_df = to_long(cases, [], columns, "name", "value", "double").filter(
        "value IS NOT NULL"
    )
    stats_df = aggregate(
        values_df,
        ["slot", "name"],
        {"n": "count(*)", "mean": "avg(value)", "size": "max(abs(value))"},
    )
    stats = sorted(stats_df.collect(), key=lambda row: (-row.n, row.slot))
    centred_df = cases.selectExpr(
        f"{array(f'{column(row.name)} - {double(row.mean)}' for row in stats)} AS cells"
    )
    num_cols, rounds = len(stats), []
    cols_per_pass = max(int(math.log2(_MAX_ENTRIES / (num_cols + 1) ** 2)), 1)

    for start in list(range(0, num_cols, cols_per_pass)) * max_rounds:
        col_indices = range(start, min(start + cols_per_pass, num_cols))
        patterns, products, max_change = _cross_products_by_missing_pattern(
            centred_df, rounds, col_indices
        )
        if start == 0:
            if rounds and max_change < TOLERANCE * max(row.size for row in stats):
                break
            rounds.append([])
        for bit, col_idx in enumerate(col_indices):
            is_missing = patterns >> bit & 1 == 1
            coefficients = fit_bayesian_ridge(
                products[~is_missing].sum(axis=0), col_idx
            )
            products[is_missing, col_idx, :] = coefficients @ products[is_missing]
            products[is_missing, :, col_idx] = products[is_missing] @ coefficients
            rounds[-1].append(coefficients.tolist())
    return IterativeImputer(
        [row.name for row in stats],
        [row.mean for row in stats],
        [1.0] * num_cols,
        rounds,
    )


def fit_bayesian_ridge(products: np.ndarray, target: int) -> np.ndarray:
    """Return the coefficients that predict column ``target`` from the others, given their cross-product matrix.

    The last data column must be all ones; it is the intercept, which is not penalised. The noise and weight
    precisions are chosen to maximise the evidence, using the updates of MacKay (1992).
    """
    num_rows = products[-1, -1]
    means = products[-1] / products[-1, -1]
    scatter = products - num_rows * np.outer(means, means)
    predictors = np.delete(np.arange(len(means) - 1), target)
    eigvals, eigvecs = np.linalg.eigh(scatter[np.ix_(predictors, predictors)])
    eigvals = eigvals.clip(0)
    xty = eigvecs.T @ scatter[predictors, target]
    total_ss = max(scatter[target, target], 0.0)

    # The coefficients depend only on the ratio of the two precisions.
    penalty = total_ss / num_rows + np.finfo(float).eps
    for _ in range(_MAX_UPDATES):
        weights = xty / (eigvals + penalty)
        effective_dof = (eigvals / (eigvals + penalty)).sum()
        residual_ss = max(total_ss - weights @ (2 * xty - eigvals * weights), 0.0)
        weight_precision = (effective_dof + 2 * PRIOR) / (weights @ weights + 2 * PRIOR)
        noise_precision = (num_rows - effective_dof + 2 * PRIOR) / (
            residual_ss + 2 * PRIOR
        )
        if math.isclose(
            penalty, penalty := weight_precision / noise_precision, rel_tol=1e-8
        ):
            break
    coefficients = np.zeros(len(means))
    coefficients[predictors] = eigvecs @ weights
    coefficients[-1] = means[target] - means @ coefficients
    return coefficients


def _cross_products_by_missing_pattern(
    centred_df: DataFrame, fitted_rounds: list, places: range
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the missingness bitmasks of columns ``places``, their cross products, and the last round's max change."""
    partials_df = centred_df.mapInArrow(
        _make_partition_aggregator(fitted_rounds, places),
        "pattern long, products array<double>, change double",
    )
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("products")))
    patterns, sums, changes = (
        partials_df.groupBy("pattern")
        .agg(sum_expr, F.max("change"))
        .toArrow()
        .sort_by("pattern")
    )
    flat = kernels.to_matrix(sums.combine_chunks())
    return (
        patterns.to_numpy(),
        flat.reshape(len(flat), math.isqrt(flat.shape[1]), -1).copy(),
        max(changes.to_pylist()),
    )


def _make_partition_aggregator(
    fitted_rounds: list, places: range
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that reduces a partition of any size to one row per missingness pattern."""
    rounds = [np.array(coefficients) for coefficients in fitted_rounds]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, max_change = {}, 0.0
        for batch in kernels.coalesce_batches(batches, _CASES_AT_ONCE):
            values = kernels.to_matrix(batch[0])
            missing = np.isnan(values)
            previous = kernels.impute(values, rounds[:-1])
            imputed = kernels.run_imputation_rounds(
                previous.copy(), missing, rounds[-1:]
            )
            if not places.start:
                max_change = max(
                    max_change, np.abs(imputed - previous).sum(axis=1).max()
                )
            row_patterns = missing[:, places] @ (1 << np.arange(len(places)))
            order = np.argsort(row_patterns, kind="stable")
            patterns, group_starts = np.unique(row_patterns[order], return_index=True)
            for pattern, group in zip(
                patterns.tolist(), np.split(imputed[order], group_starts[1:])
            ):
                totals[pattern] = totals.get(pattern, 0.0) + (group.T @ group).ravel()
        if totals:
            products = kernels.to_list_array(np.array(list(totals.values())))
            changes = np.full(len(totals), max_change)
            yield pa.record_batch(
                {
                    "pattern": np.array(list(totals)),
                    "products": products,
                    "change": changes,
                }
            )

    return sum_batches
