"""DuckDB reference queries for the ``backtest`` jobs."""

from riskward.plans.cohort_sql import TRAINING_FEATURES
from riskward.plans.scoring_sql import report_margins

CASES_AND_OUTCOMES = f"""
WITH past_cases AS MATERIALIZED (
    SELECT *, coalesce(
        (SELECT min(service) FROM service_map m WHERE m.surg_type IS NOT DISTINCT FROM c.surg_type), 'NA'
    ) AS service
    FROM ({TRAINING_FEATURES}) c
), outcomes AS (
    SELECT caseid, model_name, (max(outcome) FILTER (outcome IN (0, 1)))::INTEGER AS label
    FROM (
        SELECT caseid, unnest(['mortality', 'aki']) AS model_name, unnest([mortality_30d, aki]) AS outcome
        FROM case_outcomes
    )
    GROUP BY ALL
)
"""

COHORT_BACKTEST = f"""
{CASES_AND_OUTCOMES}
SELECT model_name, caseid, surg_type, label, margin, score
FROM past_cases JOIN ({report_margins("past_cases", "caseid")}) ON id = caseid JOIN outcomes USING (caseid, model_name)
"""

# ROC AUC via the Mann-Whitney rank-sum formula. Tied margins get their average rank.
BACKTEST_AUC = f"""
WITH scoped AS (
    SELECT model_name, unnest(['all', 'type']) AS scope, unnest([NULL, surg_type]) AS surg_type, label, margin
    FROM ({COHORT_BACKTEST}) WHERE label IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mean_rank
    FROM scoped WINDOW by_margin AS (PARTITION BY model_name, scope, surg_type ORDER BY margin)
)
SELECT model_name, scope, surg_type, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
       (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY model_name, scope, surg_type
"""
