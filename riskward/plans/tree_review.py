"""Per-node and per-tree diagnostics for the gradient-boosted mortality and kidney injury models.

Both jobs run the labelled backtest cases through all trees of a model in a single pass. Trees are numbered from 0,
with the intercept first and the rest ordered by id. Set ``split`` to ``train`` or ``test`` to use only those cases;
models trained on this registry should be evaluated on ``test``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.sql import Sql, double
from riskward.models.boosting import Boosting
from riskward.models.kernels import NODE_SUMS
from riskward.models.learners import with_label
from riskward.models.report import ReportScorer, load_model_name_map
from riskward.models.trees import TreeModel, build_models_table
from riskward.operators.columns import (
    aggregate,
    with_columns,
    project,
    rename,
    union_by_name,
)
from riskward.operators.sampling import with_train_test_split
from riskward.plans.cohort import read_registry
from riskward.profiles import registry
from riskward.sources.schemas import LABELS
from riskward.sources.storage import new_temp_path, materialize, save_table, scratch_dir
from riskward.sources.tables import Inputs

_TREE_KEY_COLUMNS = ["model_name", "tree_no"]


def tree_node_audit(
    spark: SparkSession,
    inputs: Inputs,
    split: str | None = None,
    penalty: float = Boosting.penalty,
) -> DataFrame:
    """Compute statistics on historical cases to validate every node of both models.

    Counts the ``cases`` that reach each node and their ``events``, and sums their ``gradient`` and ``cover`` given the
    preceding trees. Split nodes also report the ``nulls`` routed in the default direction, the split ``gain`` under
    the given ``penalty``, and the ``left_share`` of the cover. A share far from ``trained_left_share`` suggests that
    the feature's unit or encoding has changed. The share is null for nodes that no case reaches.
    """
    nodes = _aggregate_node_visits(spark, inputs, _load_scorer(spark, inputs), split)

    def select_child_stats(side: str) -> DataFrame:
        stat_columns = {
            f"{side}_{name}": name for name in ("gradient", "cover", "trained_cover")
        }
        return project(
            nodes, _TREE_KEY_COLUMNS, {f"{side}_child": "node", **stat_columns}
        )

    def gain_term(prefix: str) -> Sql:
        return f"coalesce(try_divide(pow({prefix}gradient, 2), {prefix}cover + {double(penalty)}), 0D)"

    with_left_child = nodes.join(
        select_child_stats("left"), [*_TREE_KEY_COLUMNS, "left_child"], "left"
    )
    return project(
        with_left_child.join(
            select_child_stats("right"), [*_TREE_KEY_COLUMNS, "right_child"], "left"
        ),
        [
            *_TREE_KEY_COLUMNS,
            "node",
            "input_name",
            "threshold",
            "leaf_value",
            "cases",
            "events",
            "gradient",
            "cover",
        ],
        {
            "nulls": "if(input_name IS NULL, NULL, nulls)",
            "gain": f"if(input_name IS NULL, NULL, {gain_term('left_')} + {gain_term('right_')} - {gain_term('')})",
            "left_share": "try_divide(left_cover, cover)",
            "trained_left_share": "try_divide(left_trained_cover, trained_cover)",
        },
    )


def tree_learning_curve(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    split: str | None = None,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Evaluate both models after each tree and drop the trailing trees that no longer reduce the loss.

    Returns the ``cases``, their ``events``, and the ``expected`` events, mean ``log_loss`` and ``brier`` score at each
    boosting stage. Trees are ``kept`` up to and including the first that brings the loss within ``tolerance`` of its
    minimum; if there are no cases, all are kept. Writes the ``curve``, and the kept trees as ``model_trees.parquet``,
    which any scoring job can load.
    """
    out_dir = out_dir or new_temp_path(spark, "curve")
    scorer = _load_scorer(spark, inputs)
    mean_metrics = {
        "log_loss": "try_divide(loss, cases)",
        "brier": "try_divide(squared_error, cases)",
    }
    roots = _aggregate_node_visits(spark, inputs, scorer, split).filter("node = 0")
    stages = project(
        roots, [*_TREE_KEY_COLUMNS, "cases", "events", "expected"], mean_metrics
    )
    model_window = "OVER (PARTITION BY model_name)"
    flagged = with_columns(
        stages,
        {"_enough": f"log_loss <= min(log_loss) {model_window} + {double(tolerance)}"},
    )
    is_kept = (
        f"coalesce(tree_no <= min(if(_enough, tree_no, NULL)) {model_window}, true)"
    )
    curve = save_table(
        project(flagged, stages.columns, {"kept": is_kept}), f"{out_dir}/curve"
    )

    tree_counts = dict(
        aggregate(curve, ["model_name"], {"trees": "count_if(kept)"}).collect()
    )
    truncated_models = {
        name: TreeModel(model.trees[: tree_counts[name]])
        for name, model in scorer.models.items()
    }
    build_models_table(spark, truncated_models).write.parquet(
        f"{out_dir}/model_trees.parquet"
    )
    if name_map := load_model_name_map(spark, inputs):
        name_map.save(spark, out_dir)
    return curve


def _load_scorer(spark: SparkSession, inputs: Inputs) -> ReportScorer:
    scorer = ReportScorer.load(spark, inputs)
    return replace(
        scorer,
        models={name: model.intercept_first() for name, model in scorer.models.items()},
    )


def _aggregate_node_visits(
    spark: SparkSession, inputs: Inputs, scorer: ReportScorer, split: str | None
) -> DataFrame:
    """Return every node with its ``NODE_SUMS``, which are 0 for nodes that no case reaches."""
    if split not in (None, "train", "test"):
        raise ValueError("split must be train or test, or left out for all cases")
    cases = registry.build_backtest_set(*read_registry(spark, inputs))
    if split:
        cases = with_train_test_split(cases, "caseid").filter(f"split = '{split}'")

    def compute_node_sums(name: str, model: TreeModel) -> DataFrame:
        trees = build_models_table(spark, {name: model})
        exploded = trees.selectExpr(
            "model_name",
            "int(tree_id - 1) AS tree_no",
            "posexplode(nodes) AS (node, _node)",
        )
        nodes = rename(
            exploded.select(*_TREE_KEY_COLUMNS, "node", "_node.*"),
            {"cover": "trained_cover"},
        )
        return nodes.join(
            model.node_sums(with_label(saved_cases, LABELS[name]), scorer.inputs),
            ["tree_no", "node"],
            "left",
        )

    with scratch_dir(spark) as temp_dir:
        saved_cases = save_table(cases, f"{temp_dir}/cases")
        return materialize(
            union_by_name(
                compute_node_sums(*item) for item in scorer.models.items()
            ).fillna(0, list(NODE_SUMS))
        )
