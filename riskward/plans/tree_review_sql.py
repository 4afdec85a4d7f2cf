"""DuckDB SQL reference queries for the ``tree_review`` jobs, run over all cases."""

from riskward.plans.backtest_sql import CASES_AND_OUTCOMES
from riskward.plans.common_sql import tree_traversal_cte
from riskward.plans.scoring_sql import unpivot_report_features

_MODELS = "'mortality', 'aki'"

# The ``chances`` CTE holds each labelled case's predicted probability before and after each tree.
_BOOSTING_STAGE_CTES = f"""
{CASES_AND_OUTCOMES}, trees AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY tree_id != intercept, tree_id) - 1 AS tree_no
    FROM (SELECT *, min(tree_id) FILTER (len(nodes) = 1) OVER (PARTITION BY model_name) AS intercept FROM model_trees)
    WHERE model_name IN ({_MODELS})
), visits AS MATERIALIZED (
    {tree_traversal_cte(unpivot_report_features("past_cases", "caseid"), _MODELS)}
    SELECT w.id AS caseid, tree_id, place AS node, leaf_value, val IS NULL AS lacking
    FROM walk w JOIN tree_nodes USING (tree_id, place) LEFT JOIN tree_inputs i ON i.id = w.id AND name = input_name
), chances AS (
    SELECT caseid, tree_id, label, 1 / (1 + exp(leaf_value - margin)) AS earlier, 1 / (1 + exp(-margin)) AS later
    FROM (
        SELECT *, sum(leaf_value) OVER (PARTITION BY model_name, caseid ORDER BY tree_no) AS margin
        FROM visits JOIN (SELECT model_name, tree_id, tree_no FROM trees) USING (tree_id)
        JOIN outcomes USING (caseid, model_name)
        WHERE leaf_value IS NOT NULL AND label IS NOT NULL
    )
)
"""

TREE_NODE_AUDIT = f"""
{_BOOSTING_STAGE_CTES}, arrivals AS (
    SELECT tree_id, node, label, earlier, lacking FROM visits JOIN chances USING (caseid, tree_id)
), summed AS MATERIALIZED (
    SELECT model_name, tree_no, node, input_name, threshold, leaf_value, left_child, right_child, cover AS trained,
           count(label) AS cases, count(label) FILTER (label = 1) AS events, count(label) FILTER (lacking) AS lacks,
           coalesce(fsum(earlier - label), 0) AS g, coalesce(fsum(earlier * (1 - earlier)), 0) AS h
    FROM (
        SELECT model_name, tree_id, tree_no, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM trees
    ) LEFT JOIN arrivals USING (tree_id, node)
    GROUP BY ALL
)
SELECT n.model_name, n.tree_no, n.node, n.input_name, n.threshold, n.leaf_value, n.cases, n.events,
       n.g AS gradient, n.h AS cover, CASE WHEN n.input_name IS NOT NULL THEN n.lacks END AS "nulls",
       l.g * l.g / (l.h + 1) + r.g * r.g / (r.h + 1) - n.g * n.g / (n.h + 1) AS gain,
       l.h / nullif(n.h, 0) AS left_share, l.trained / n.trained AS trained_left_share
FROM summed n
LEFT JOIN summed l ON l.model_name = n.model_name AND l.tree_no = n.tree_no AND l.node = n.left_child
LEFT JOIN summed r ON r.model_name = n.model_name AND r.tree_no = n.tree_no AND r.node = n.right_child
"""

TREE_LEARNING_CURVE = f"""
{_BOOSTING_STAGE_CTES}, curve AS MATERIALIZED (
    SELECT model_name, tree_no, count(label) AS cases, count(label) FILTER (label = 1) AS events,
           coalesce(fsum(later), 0) AS expected, -avg(ln(if(label = 1, later, 1 - later))) AS log_loss,
           avg(pow(later - label, 2)) AS brier
    FROM trees LEFT JOIN chances USING (tree_id) GROUP BY ALL
), stops AS (
    SELECT model_name, min(tree_no) AS last_kept
    FROM (SELECT * FROM curve QUALIFY log_loss <= min(log_loss) OVER (PARTITION BY model_name) + 1e-6) GROUP BY ALL
)
SELECT curve.*, coalesce(tree_no <= last_kept, true) AS kept FROM curve LEFT JOIN stops USING (model_name)
"""
