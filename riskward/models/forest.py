"""Random forests for binary classification. All trees are grown together, with one pass over the data per level."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskward.functions.sql import Sql, column, case_when
from riskward.models import kernels
from riskward.models.growing import Bins, grow
from riskward.models.histograms import SplitRule
from riskward.models.trees import TreeModel
from riskward.operators.sampling import SEED, uniform
from riskward.sources import storage

# Gains this small are rounding error, e.g. in a pure node.
_MIN_GAIN = 1e-6
# Poisson(1) CDF: the probability that a row appears in a bootstrap sample at most 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]).tolist()


@dataclass(frozen=True)
class RandomForest:
    """Trains each tree on a bootstrap sample, considering sqrt(number of inputs) candidate inputs at each node.

    Each node uses the split that reduces Gini impurity the most. Splitting requires at least ``min_split_cases``
    distinct rows, but there is no minimum leaf size.
    """

    trees: int = 100
    max_depth: int = 5
    min_split_cases: int = 50
    bootstrap: bool = True
    seed: int = SEED

    def fit(self, df: DataFrame, inputs: Mapping[str, Sql], key: str) -> TreeModel:
        """Fit trees whose leaf values sum to the probability of ``label`` 1. Sampling is done by hashing ``key``."""
        labelled_df = df.filter("label IN (0, 1)")
        bins = Bins.fit(labelled_df, inputs)
        max_features = math.isqrt(len(inputs))
        rule = SplitRule(
            self.max_depth,
            _MIN_GAIN,
            0.0,
            0.0,
            self.min_split_cases,
            max_features,
            self.seed,
        )

        # With these statistics, a split's gain equals half its reduction in weighted Gini impurity.
        def compute_row_stats(
            batch: pa.RecordBatch, _: np.ndarray
        ) -> Iterator[tuple[int, np.ndarray]]:
            labels = batch["label"].to_numpy()
            for tree_idx, counts in enumerate(
                kernels.to_matrix(batch["times"]).T.copy()
            ):
                yield tree_idx, np.array([counts > 0, counts * labels, counts], float)

        with storage.replaceable_table(df.sparkSession) as materialize:
            bagged_df = materialize(
                labelled_df.select(
                    bins.column(), "label", expr(self._times_drawn(key)).alias("times")
                )
            )
            trees = [
                nodes
                for nodes in grow(
                    bagged_df,
                    bins.widths,
                    rule,
                    compute_row_stats,
                    self.trees,
                    task_cases=0,
                )
                if len(nodes)
            ]
        return TreeModel(
            tuple(
                bins.deployable(tree, tree["gradient"] / tree["cover"] / len(trees))
                for tree in trees
            )
        )

    def _times_drawn(self, key: str) -> Sql:
        """Return SQL for the number of times a row appears in each tree's bootstrap sample."""
        draws = f"transform(sequence(1, {self.trees}), _tree -> {uniform('bag', [column(key), '_tree'], self.seed)})"
        count = case_when(
            (
                (f"_draw < {cum_prob}D", str(n))
                for n, cum_prob in enumerate(_POISSON_CDF)
            ),
            str(len(_POISSON_CDF)),
        )
        return f"transform({draws}, _draw -> tinyint({count if self.bootstrap else 1}))"
