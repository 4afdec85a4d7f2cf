"""Table storage and scoring for boosted tree models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskward.functions.sql import Sql, array, literal, is_in
from riskward.models import kernels
from riskward.operators.columns import aggregate, project
from riskward.sources.schemas import TABLE_SCHEMAS, to_ddl

# Models are collected to the driver and broadcast in full. This limit allows 60 complete trees of depth 15.
MAX_NODES = 4_000_000

# Models with up to this many nodes are evaluated as SQL expressions; larger ones take too long to compile.
MAX_COMPILED_NODES = 10_000

_CASES_AT_ONCE = 50_000

# The lambda excludes the projection from whole-stage code generation, which would put all trees into one method
# too large for the JVM. Compiled separately, the projection is split into many small methods.
_UNFUSED_ZERO = "aggregate(array(), 0D, (zero, _) -> zero)"


class Node(NamedTuple):
    """A split or leaf node. Children are indices into the tree's node list; ``cover`` is the training weight."""

    input_name: str | None
    threshold: float | None
    left_child: int | None
    right_child: int | None
    null_child: int | None
    leaf_value: float | None
    cover: float


Tree = tuple[Node, ...]


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble whose leaf values sum to the log-odds.

    A row goes to the left child if its input is below the threshold, and to ``null_child`` if the input is missing.
    """

    trees: tuple[Tree, ...]

    @cached_property
    def inputs(self) -> list[str]:
        """The sorted names of the inputs that the trees split on."""
        return sorted(
            {
                node.input_name
                for tree in self.trees
                for node in tree
                if node.input_name is not None
            }
        )

    @cached_property
    def base(self) -> float:
        """The expected log-odds over the training set."""
        return sum(_expected_value(tree, 0) for tree in self.trees)

    @property
    def size(self) -> int:
        return sum(map(len, self.trees))

    def intercept_first(self) -> TreeModel:
        """Return the model with its intercept (the first single-leaf tree) moved to the front.

        This makes any prefix of the trees a valid model.
        """
        intercept_idx = next(
            (idx for idx, tree in enumerate(self.trees) if len(tree) == 1), 0
        )
        return TreeModel(
            (
                self.trees[intercept_idx],
                *self.trees[:intercept_idx],
                *self.trees[intercept_idx + 1 :],
            )
        )

    def margin_sql(self, input_exprs: Mapping[str, Sql]) -> Sql:
        """Return the log-odds as nested SQL conditionals over the given input expressions."""
        return _balanced_sum(
            [
                _UNFUSED_ZERO,
                *(_compile_subtree_sql(tree, 0, input_exprs) for tree in self.trees),
            ]
        )

    def margin_udf(self, spark: SparkSession, input_exprs: Mapping[str, Sql]) -> Column:
        """Return the log-odds, computed by an Arrow UDF from a broadcast copy of the trees."""
        broadcast_trees = spark.sparkContext.broadcast(self._numbered())

        @arrow_udf("double")
        def tree_margin(values: pa.Array) -> pa.Array:
            return pa.array(
                kernels.predict_margins(
                    broadcast_trees.value, kernels.to_matrix(values).T.copy()
                )
            )

        return tree_margin(self._input_array(input_exprs))

    def explanation_udf(
        self,
        spark: SparkSession,
        input_exprs: Mapping[str, Sql],
        features: Sequence[str],
    ) -> Column:
        """Return a struct of the ``margin`` and ``log_odds``, an array of each feature's exact SHAP value.

        A one-hot input named ``feature=level`` is attributed to its source feature.
        """
        broadcast_trees = spark.sparkContext.broadcast(self._numbered())
        feature_input_indices = [
            [
                idx
                for idx, name in enumerate(self.inputs)
                if name.partition("=")[0] == feature
            ]
            for feature in features
        ]

        @arrow_udf("struct<margin: double, log_odds: array<double>>")
        def tree_shapley(values: pa.Array) -> pa.Array:
            input_matrix = kernels.to_matrix(values).T.copy()
            shap_values = kernels.sum_row_groups(
                kernels.compute_shap_values(broadcast_trees.value, input_matrix),
                feature_input_indices,
            )
            return pa.StructArray.from_arrays(
                [
                    kernels.predict_margins(broadcast_trees.value, input_matrix),
                    kernels.to_list_array(shap_values.T),
                ],
                ["margin", "log_odds"],
            )

        return tree_shapley(self._input_array(input_exprs))

    def node_sums(self, df: DataFrame, input_exprs: Mapping[str, Sql]) -> DataFrame:
        """Aggregate the rows with a ``label`` of 0 or 1 by each ``tree_no`` (zero-based) and ``node`` they reach.

        ``cases`` counts the rows, ``events`` those with label 1 and ``nulls`` those missing the split's input.
        ``gradient`` and ``cover`` are the derivatives of the loss after the preceding trees. ``expected`` events,
        logistic ``loss`` and ``squared_error`` are computed from the trees up to and including this one. Each task
        emits at most one row per node.
        """
        broadcast_trees = df.sparkSession.sparkContext.broadcast(self._numbered())
        tree_sizes = list(map(len, self.trees))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((sum(tree_sizes), len(kernels.NODE_SUMS)))
            for batch in kernels.coalesce_batches(batches, _CASES_AT_ONCE):
                input_matrix = kernels.to_matrix(batch["inputs"]).T.copy()
                labels = batch["label"].to_numpy()
                totals += np.concatenate(
                    list(kernels.node_sums(broadcast_trees.value, input_matrix, labels))
                )
            visited_nodes = np.flatnonzero(totals[:, 0])
            tree_offsets = np.cumsum([0, *tree_sizes])
            tree_no = np.searchsorted(tree_offsets, visited_nodes, side="right") - 1
            sums = dict(zip(kernels.NODE_SUMS, totals[visited_nodes].T.copy()))
            yield pa.record_batch(
                {
                    "tree_no": tree_no,
                    "node": visited_nodes - tree_offsets[tree_no],
                    **sums,
                }
            )

        labelled_df = df.where("label IN (0, 1)").select(
            self._input_array(input_exprs).alias("inputs"), "label"
        )
        schema = to_ddl(
            {"tree_no": "long", "node": "long"}
            | dict.fromkeys(kernels.NODE_SUMS, "double")
        )
        count_exprs = {
            name: f"sum(bigint({name}))" for name in ("cases", "events", "nulls")
        }
        agg_exprs = {name: f"sum({name})" for name in kernels.NODE_SUMS} | count_exprs
        return aggregate(
            labelled_df.mapInArrow(sum_partition, schema),
            ["tree_no", "node"],
            agg_exprs,
        )

    def _input_array(self, input_exprs: Mapping[str, Sql]) -> Column:
        return expr(
            f"CAST({array(input_exprs.get(name, 'NULL') for name in self.inputs)} AS array<double>)"
        )

    def _numbered(self) -> list[list[tuple]]:
        """Return the trees as plain tuples, with each input name replaced by its index in ``inputs``."""
        input_indices = {name: idx for idx, name in enumerate(self.inputs)}
        return [
            [(input_indices.get(node.input_name), *node[1:]) for node in tree]
            for tree in self.trees
        ]


def _expected_value(tree: Tree, node_idx: int) -> float:
    node = tree[node_idx]
    if node.input_name is None:
        return node.leaf_value
    children = (node.left_child, node.right_child)
    return (
        sum(tree[child].cover * _expected_value(tree, child) for child in children)
        / node.cover
    )


def _compile_subtree_sql(
    tree: Tree, node_idx: int, input_exprs: Mapping[str, Sql]
) -> Sql:
    node = tree[node_idx]
    if node.input_name is None:
        return literal(node.leaf_value)
    if node.input_name not in input_exprs:
        return _compile_subtree_sql(tree, node.null_child, input_exprs)
    value = input_exprs[node.input_name]
    threshold = literal(node.threshold)
    left = _compile_subtree_sql(tree, node.left_child, input_exprs)
    right = _compile_subtree_sql(tree, node.right_child, input_exprs)
    # A comparison with null falls through to the else branch, so the null child must go there.
    if node.null_child == node.right_child:
        return f"if({value} < {threshold}, {left}, {right})"
    return f"if({value} >= {threshold}, {right}, {left})"


def _balanced_sum(terms: Sequence[Sql]) -> Sql:
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


def load_models(table: DataFrame, names: Sequence[str]) -> dict[str, TreeModel]:
    """Load the named models from a ``model_trees`` table."""
    trees_df = table.where(is_in("model_name", names))
    (node_count,) = trees_df.selectExpr("coalesce(sum(array_size(nodes)), 0)").first()
    if node_count > MAX_NODES:
        raise ValueError(f"The models {list(names)} have more than {MAX_NODES} nodes")
    rows = sorted(trees_df.collect(), key=lambda row: row.tree_id)
    models = {
        name: TreeModel(
            tuple(
                tuple(Node(*node) for node in row.nodes)
                for row in rows
                if row.model_name == name
            )
        )
        for name in names
    }
    if missing_models := [name for name, model in models.items() if not model.trees]:
        raise ValueError(f"No trees are stored for {missing_models}")
    return models


def build_models_table(
    spark: SparkSession, models: Mapping[str, TreeModel]
) -> DataFrame:
    """Build the ``model_trees`` table that ``load_models`` reads."""
    trees = [(name, tree) for name, model in models.items() for tree in model.trees]
    nodes = pa.array(
        [tree for _, tree in trees],
        to_arrow_type(DataType.fromDDL(TABLE_SCHEMAS["model_trees"]["nodes"])),
    )
    columns = {
        "tree_id": range(1, len(trees) + 1),
        "model_name": [name for name, _ in trees],
        "nodes": nodes,
    }
    return spark.createDataFrame(
        pa.table(columns), to_ddl(TABLE_SCHEMAS["model_trees"])
    )


def with_margins(
    df: DataFrame,
    keep_cols: Sequence[str],
    models: Mapping[str, TreeModel],
    input_exprs: Mapping[str, Sql],
    max_compiled_nodes: int = MAX_COMPILED_NODES,
) -> DataFrame:
    """Select ``keep_cols`` and one log-odds column per model, named after its key in ``models``."""
    used_inputs = sorted(
        {
            name
            for model in models.values()
            for name in model.inputs
            if name in input_exprs
        }
    )
    input_cols = {name: f"_input{idx}" for idx, name in enumerate(used_inputs)}
    inputs_df = project(
        df, keep_cols, {input_cols[name]: input_exprs[name] for name in used_inputs}
    )

    def build_margin_column(model: TreeModel) -> Column:
        if model.size > max_compiled_nodes:
            return model.margin_udf(df.sparkSession, input_cols)
        return expr(model.margin_sql(input_cols))

    return inputs_df.select(
        *keep_cols,
        *(build_margin_column(model).alias(name) for name, model in models.items()),
    )
