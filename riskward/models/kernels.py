"""NumPy kernels that executors run on one Arrow batch at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree is a list of nodes: (feature index, threshold, left child, right child, null child, leaf value, cover).
Tree = Sequence[tuple]

NODE_SUMS = (
    "cases",
    "events",
    "gradient",
    "cover",
    "expected",
    "loss",
    "squared_error",
    "nulls",
)

_CACHE_BLOCK_ROWS = 4096


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length lists of doubles to the rows of a matrix, mapping null to NaN."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least ``min_rows`` rows. Never yields an empty batch."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def sum_row_groups(matrix: np.ndarray, groups: Sequence[Sequence[int]]) -> np.ndarray:
    """Sum the matrix rows in each group of row indices, returning one row per group."""
    return np.array([matrix[list(group)].sum(axis=0) for group in groups])


def _goes_left(node: tuple, values: np.ndarray) -> np.ndarray:
    _, threshold, left, _, null_child, _, _ = node
    return ~(values >= threshold) if null_child == left else values < threshold


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return each sample's sum of leaf values over all trees. ``features`` has shape (n_features, n_samples)."""
    margins = np.zeros(features.shape[1])
    for tree in trees:
        stack = [(tree[0], np.arange(len(margins)))]
        while stack:
            node, samples = stack.pop()
            feature_idx, _, left, right, _, value, _ = node
            if feature_idx is None:
                margins[samples] += value
            elif len(samples):
                goes_left = _goes_left(node, features[feature_idx, samples])
                stack += [
                    (tree[left], samples[goes_left]),
                    (tree[right], samples[~goes_left]),
                ]
    return margins


def node_sums(
    trees: Sequence[Tree], features: np.ndarray, labels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a matrix per tree with one row of ``NODE_SUMS`` per node, aggregated over the samples that reach it."""
    margin = np.zeros(len(labels))
    prob = np.full(len(labels), 0.5)
    for tree in trees:
        leaf_ids, splits, stack = (
            np.zeros(len(labels), np.int64),
            [],
            [(0, np.arange(len(labels)))],
        )
        while stack:
            node_id, samples = stack.pop()
            feature_idx, _, left, right, _, value, _ = tree[node_id]
            if feature_idx is None:
                leaf_ids[samples] = node_id
                margin[samples] += value
            elif len(samples):
                goes_left = _goes_left(
                    tree[node_id], values := features[feature_idx, samples]
                )
                splits.append((node_id, left, right, np.isnan(values).sum()))
                stack += [(left, samples[goes_left]), (right, samples[~goes_left])]

        prev_prob = prob
        prob = (1 + np.tanh(margin / 2)) / 2
        loss = np.logaddexp(0, np.where(labels, -margin, margin))
        terms = [
            np.ones_like(loss),
            labels,
            prev_prob - labels,
            prev_prob * (1 - prev_prob),
            prob,
            loss,
            (prob - labels) ** 2,
        ]
        sums = np.column_stack(
            [
                *(np.bincount(leaf_ids, term, len(tree)) for term in terms),
                np.zeros(len(tree)),
            ]
        )
        for node_id, left, right, null_count in reversed(splits):
            sums[node_id] = sums[left] + sums[right]
            sums[node_id, -1] = null_count
        yield sums


def compute_shap_values(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Compute exact path-dependent SHAP values (Lundberg et al., 2020), with the same shape as ``features``."""
    shap_values = np.zeros_like(features)
    for tree in trees:
        split_ids = [
            node_id for node_id, node in enumerate(tree) if node[0] is not None
        ]
        if not split_ids:
            continue
        decisions = np.array(
            [
                _goes_left(tree[node_id], features[tree[node_id][0]])
                for node_id in split_ids
            ]
        )
        patterns, inverse = _deduplicate_split_patterns(decisions)
        for feature_idx, values in _compute_tree_shap_values(
            tree, dict(zip(split_ids, patterns))
        ).items():
            shap_values[feature_idx] += values[inverse]
    return shap_values


def _deduplicate_split_patterns(decisions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate samples with identical split decisions, which have identical SHAP values.

    Returns the patterns and the inverse index. Large trees are skipped because they have few duplicates.
    """
    if len(decisions) > 62:
        return decisions, np.arange(decisions.shape[1])
    _, first_idx, inverse = np.unique(
        (1 << np.arange(len(decisions))) @ decisions,
        return_index=True,
        return_inverse=True,
    )
    return decisions[:, first_idx], inverse


def _tree_depth(tree: Tree, node_id: int = 0) -> int:
    feature_idx, _, left, right, *_ = tree[node_id]
    return (
        0
        if feature_idx is None
        else 1 + max(_tree_depth(tree, left), _tree_depth(tree, right))
    )


def _compute_tree_shap_values(
    tree: Tree, goes_left: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute SHAP values per feature in a single tree traversal (based on Yu et al., "Linear TreeShap", 2022).

    On the path to a leaf, each feature has the factor ``cover_frac * (1 - t) + on_path * t``, where ``cover_frac``
    is the fraction of the cover that satisfies the feature's splits and ``on_path`` is whether the sample does.
    Its SHAP value is the integral over t in [0, 1] of the leaf value times ``on_path - cover_frac`` times all other
    features' factors. The integrand is a polynomial of degree less than the tree depth, so Gauss-Legendre quadrature
    is exact with only a few points.

    Samples that satisfy the same features on a path share a group id, and products are computed once per group.
    """
    abscissas, weights = np.polynomial.legendre.leggauss((_tree_depth(tree) + 1) // 2)
    t, weights = (abscissas + 1) / 2, weights / 2
    shap_values = {
        tree[node_id][0]: np.zeros(len(mask)) for node_id, mask in goes_left.items()
    }
    num_samples = len(goes_left[0])
    # A sample's state at a split: it failed an earlier split on this feature (0), fails this one (1), or passes (2).
    on_before = np.array([[0.0], [1.0], [1.0]])
    on_after = np.array([[0.0], [0.0], [1.0]])

    def sum_subtree(
        node_id: int,
        group_ids: np.ndarray,
        products: np.ndarray,
        path: dict[int, tuple],
    ) -> np.ndarray:
        feature_idx, _, left, right, _, _, cover = tree[node_id]
        cover_frac, on_path = path.get(feature_idx, (1.0, True))
        factor = cover_frac + (on_before - cover_frac) * t
        base_keys = 3 * group_ids + on_path
        total = None
        for child, mask in ((left, goes_left[node_id]), (right, ~goes_left[node_id])):
            child_cover_frac = cover_frac * tree[child][6] / cover
            child_on_path = on_path & mask
            child_factor = child_cover_frac + (on_after - child_cover_frac) * t
            keys = base_keys + child_on_path
            # A repeated split on the same feature subtracts the contribution added by the split above it.
            slopes = weights * (
                (on_after - child_cover_frac) / child_factor
                - (on_before - cover_frac) / factor
            )
            unique_keys = np.flatnonzero(np.bincount(keys))
            child_group_ids = np.empty(unique_keys[-1] + 1, np.intp)
            child_group_ids[unique_keys] = np.arange(len(unique_keys))
            child_group_ids, (parent_group_ids, states) = child_group_ids.take(
                keys
            ), np.divmod(unique_keys, 3)
            child_products = products.take(parent_group_ids, axis=0) * (
                child_factor / factor
            ).take(states, axis=0)
            slopes = slopes.take(states, axis=0)
            if tree[child][0] is None:
                child_products *= tree[child][5]
                child_sum = child_products.take(child_group_ids, axis=0)
                shap_values[feature_idx] += np.einsum(
                    "ij,ij->i", child_products, slopes
                ).take(child_group_ids)
            else:
                child_sum = sum_subtree(
                    child,
                    child_group_ids,
                    child_products,
                    {**path, feature_idx: (child_cover_frac, child_on_path)},
                )
                shap_values[feature_idx] += np.einsum(
                    "ij,ij->i", child_sum, slopes.take(child_group_ids, axis=0)
                )
            total = child_sum if total is None else np.add(total, child_sum, out=total)
        return total

    sum_subtree(0, np.zeros(num_samples, np.intp), np.ones((1, len(t))), {})
    return shap_values


def impute(standardized: np.ndarray, rounds: Sequence[np.ndarray]) -> np.ndarray:
    """Initialise NaN entries to 0, then in each round predict them column by column from the current values.

    The result has a trailing column of ones; row ``j`` of a round holds the coefficients that predict column ``j``.
    A partially fitted round has fewer rows.
    """
    missing = np.isnan(standardized)
    imputed = np.column_stack(
        [np.where(missing, 0.0, standardized), np.ones(len(standardized))]
    )
    return run_imputation_rounds(imputed, missing, rounds)


def run_imputation_rounds(
    imputed: np.ndarray, missing: np.ndarray, rounds: Sequence[np.ndarray]
) -> np.ndarray:
    """Apply further rounds to the output of ``impute`` in place, in row blocks that fit in the CPU cache."""
    for start in range(0, len(imputed), _CACHE_BLOCK_ROWS):
        block = imputed[start : start + _CACHE_BLOCK_ROWS]
        missing_rows = [
            np.flatnonzero(column)
            for column in missing[start : start + _CACHE_BLOCK_ROWS].T
        ]
        for coefficients in rounds:
            for col_idx, (row_idx, weights) in enumerate(
                zip(missing_rows, coefficients)
            ):
                if len(row_idx):
                    block[row_idx, col_idx] = np.einsum(
                        "ij,j->i", block.take(row_idx, axis=0), weights
                    )
    return imputed


def compute_observed_gram_matrices(
    standardized: np.ndarray, rounds: Sequence[np.ndarray]
) -> np.ndarray:
    """For each column, compute the Gram matrix of the imputed rows in which that column was observed."""
    imputed = impute(standardized, rounds)
    full_gram = imputed.T @ imputed
    unobserved = (imputed[missing] for missing in np.isnan(standardized).T)
    return np.array([full_gram - rows.T @ rows for rows in unobserved])
