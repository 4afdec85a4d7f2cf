"""DuckDB SQL reference queries for the ``scoring`` jobs."""

from riskward.plans import recodes_sql
from riskward.plans.common_sql import unpivot, tree_margins
from riskward.plans.procedures_sql import PROCEDURE_EMBEDDING
from riskward.plans.requests_sql import REQUESTS_AS_FEED
from riskward.sources.schemas import (
    REPORT_CATEGORICAL_FEATURES,
    REPORT_NUMERIC_FEATURES,
)

FEATURE_VALUES = f"""
WITH recoded AS (
    SELECT feed_id, COLUMNS(* EXCLUDE (feed_id, service_code))::DOUBLE
    FROM ({recodes_sql.RECODE_MEASUREMENTS})
    JOIN ({recodes_sql.RECODE_CODES}) USING (feed_id)
    JOIN ({recodes_sql.RECODE_SERVICE_GROUP}) USING (feed_id)
    JOIN ({recodes_sql.RECODE_SCREENINGS}) USING (feed_id)
    JOIN ({recodes_sql.RECODE_ASSESSMENT_TEXT}) USING (feed_id)
    JOIN ({recodes_sql.RECODE_COMBINED_FLAGS}) USING (feed_id)
), known AS (
    SELECT * FROM (UNPIVOT recoded ON COLUMNS(* EXCLUDE (feed_id)) INTO NAME feature VALUE val)
    UNION ALL SELECT feed_id, lab, level FROM ({recodes_sql.LAB_TEXT_LEVELS})
)
SELECT * FROM (SELECT feed_id, unnest((SELECT list(feature) FROM feature_spec)) AS feature FROM live_feed)
JOIN feature_spec USING (feature) LEFT JOIN known USING (feed_id, feature)
"""

_FEATURE_VECTOR_ELEMENTS = f"""
WITH features AS MATERIALIZED ({FEATURE_VALUES}), embedded AS MATERIALIZED ({PROCEDURE_EMBEDDING})
SELECT feed_id AS id, [0, slot] AS place, feature AS name,
       CASE kind WHEN 'binary' THEN coalesce(val, 0)
                 WHEN 'ordinal' THEN (coalesce(val, train_median) - train_mean) / train_std
                 ELSE (coalesce(val, train_mean) - train_mean) / train_std
       END AS val
FROM features WHERE kind <> 'categorical'
UNION ALL
SELECT feed_id, [0, slot, list_position(levels, level)], feature || '=' || level, (val IS NOT DISTINCT FROM level)::INT
FROM (SELECT *, unnest(levels) AS level FROM features WHERE kind = 'categorical')
UNION ALL
SELECT feed_id, [0, slot, len(levels) + 1], feature || '=nan', if(list_contains(levels::DOUBLE[], val), 0, 1)
FROM features WHERE kind = 'categorical'
UNION ALL
SELECT feed_id, [1, i], 'em_' || (i - 1), embedding[i]
FROM (SELECT *, generate_subscripts(embedding, 1) AS i FROM embedded)
UNION ALL
SELECT feed_id, [2], 'bow_na', bow_na FROM embedded
"""

ICU_FEATURE_MATRIX = f"SELECT id AS feed_id, list(val ORDER BY place) AS features FROM ({_FEATURE_VECTOR_ELEMENTS}) GROUP BY id"

ICU_FEED_SCORING = f"""
SELECT feed_id, csn, margin, score FROM live_feed JOIN ({tree_margins(_FEATURE_VECTOR_ELEMENTS, "'icu'")}) ON id = feed_id
"""

ICU_REQUEST_SCORING = f"""
WITH live_feed AS MATERIALIZED ({REQUESTS_AS_FEED})
SELECT log_row, pos, live_feed.csn, score FROM live_feed JOIN ({ICU_FEED_SCORING}) USING (feed_id)
"""


def unpivot_report_features(patients_table: str, key_column: str) -> str:
    """Return a query that unpivots report features into long-format tree inputs, one-hot encoding the categoricals."""
    return f"""
    SELECT * FROM {unpivot(patients_table, f"{key_column} AS id", REPORT_NUMERIC_FEATURES, "DOUBLE")}
    UNION ALL
    SELECT id, input_name, (input_name IS NOT DISTINCT FROM name || '=' || val)::INTEGER
    FROM {unpivot(patients_table, f"{key_column} AS id", REPORT_CATEGORICAL_FEATURES)}
    JOIN (SELECT DISTINCT unnest(nodes).input_name AS input_name FROM model_trees)
    ON split_part(input_name, '=', 1) = name
    """


def report_margins(patients_table: str, key_column: str) -> str:
    """Return the ``tree_margins`` query for the mortality and AKI models over a table of report features."""
    return tree_margins(
        unpivot_report_features(patients_table, key_column), "'mortality', 'aki'"
    )


def _build_export_scoring_query(model_name: str) -> str:
    return f"""
    WITH patients AS MATERIALIZED ({recodes_sql.RECODED_PATIENTS})
    SELECT row_id, export_id, mrn, excluded, margin, score
    FROM patients LEFT JOIN ({report_margins("patients", "row_id")})
    ON id = row_id AND model_name = '{model_name}' AND NOT excluded
    """


MORTALITY_SCORING = _build_export_scoring_query("mortality")

AKI_SCORING = _build_export_scoring_query("aki")

SAMPLE_REQUEST_SCORING = f"""
SELECT model_name, export_id, (row_number() OVER by_export - 1)::INTEGER AS pos, mrn, excluded, score
FROM (SELECT 'mortality' AS model_name, * FROM ({MORTALITY_SCORING}) UNION ALL SELECT 'aki', * FROM ({AKI_SCORING}))
WINDOW by_export AS (PARTITION BY model_name, export_id ORDER BY row_id)
QUALIFY pos < 8
"""
