"""An R-tree over the count vectors of sets (Zhang et al., 2017), built by each task for its own partition.

Elements are hashed into buckets, and each set is represented as a point holding its count per bucket. The overlap
of two sets is at most the sum of the element-wise minima of their vectors. The upper corner of a node's bounding
box gives that bound for all points in its subtree at once.
"""

from __future__ import annotations

import numpy as np

from riskward.llm.tokens import bounds_to_row_indices

_FANOUT = 8


def build_count_vectors(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build a count vector per set of hashes. Larger sets get more buckets, as only small counts give a tight bound."""
    num_sets = len(bounds) - 1
    num_buckets = max(16, len(elements) // max(num_sets, 1) // 4)
    flat_indices = bounds_to_row_indices(bounds) * num_buckets + elements % num_buckets
    counts = np.bincount(flat_indices, minlength=num_sets * num_buckets).reshape(
        num_sets, num_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether the overlap and sizes give a Jaccard similarity of at least ``percent``. Also accepts Columns."""
    return overlap * (100 + percent) >= (size + other_size) * percent


class CountVectorRTree:
    """A packed R-tree, bulk-loaded top down by sorting each node's points on their widest axis and splitting evenly."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self._order = np.arange(len(points))
        capacity = _FANOUT
        while capacity < len(points):
            capacity *= _FANOUT
        coords = np.column_stack([points, sizes])
        while capacity > _FANOUT:
            for members in np.split(
                self._order, range(capacity, len(points), capacity)
            ):
                members[:] = members[
                    np.argsort(
                        coords[members, np.ptp(coords[members], axis=0).argmax()]
                    )
                ]
            capacity //= _FANOUT

        # Build the levels from the points up to the root, storing each node's upper corner and minimum set size.
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[-1][0]) > 1:
            corners, min_sizes = self._levels[-1]
            offsets = np.arange(0, len(corners), _FANOUT)
            self._levels.append(
                (
                    np.maximum.reduceat(corners, offsets),
                    np.minimum.reduceat(min_sizes, offsets),
                )
            )

    def search(
        self, points: np.ndarray, sizes: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, indexed point) index pairs not pruned by the overlap bound, ordered by query."""
        query = np.arange(len(points))
        node = np.zeros(len(points), np.intp)
        for corners, min_sizes in reversed(self._levels):
            query = np.repeat(query, _FANOUT)
            node = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            query = query[node < len(corners)]
            node = node[node < len(corners)]
            max_overlap = np.minimum(points[query], corners[node]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = meets_jaccard_threshold(
                max_overlap, sizes[query], min_sizes[node], percent
            )
            query = query[is_candidate]
            node = node[is_candidate]
        return query, self._order[node]
