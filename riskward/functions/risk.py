"""Risk calculations: log-odds, percentages and the comorbidity index."""

from __future__ import annotations

from riskward.functions.sql import Sql, case_when
from riskward.functions.values import finite_or_null

# Charlson index: points by minimum age, and the weight of each condition in the case registry.
AGE_POINTS = {80: 4, 70: 3, 60: 2, 50: 1}
CONDITION_WEIGHTS = {
    "chf": 1,
    "pad": 1,
    "tia_stroke": 1,
    "dementia": 1,
    "cirrhosis": 1,
    "dm": 1,
    "outpatient_insulin": 1,
    "copd": 1,
    "ckd": 2,
    "cancer_hx": 2,
}


def percent(margin: Sql) -> Sql:
    """Convert log-odds to a probability in percent."""
    return f"(100D / (1D + exp(-({margin}))))"


def log_odds(score: Sql) -> Sql:
    """Convert a percentage to log-odds, the inverse of ``percent``. Null at 0 and 100."""
    return f"(ln({score}) - ln(100D - {score}))"


def points(margin: Sql, contribution: Sql) -> Sql:
    """Convert a log-odds contribution to the resulting change in score, in percentage points."""
    return f"({percent(margin)} - {percent(f'{margin} - {contribution}')})"


def comorbidity_index() -> Sql:
    """Compute the Charlson index of a registry case; null if any condition is unknown."""
    age_points = case_when(
        (
            (f"{finite_or_null('age')} >= {min_age}", str(score))
            for min_age, score in AGE_POINTS.items()
        ),
        "0",
    )
    condition_points = (
        f"{weight} * {finite_or_null(name)}"
        for name, weight in CONDITION_WEIGHTS.items()
    )
    return f"({' + '.join([age_points, *condition_points])})"


def ten_year_survival(index: Sql) -> Sql:
    """Estimate the ten-year survival probability from a Charlson index."""
    return f"power(0.983D, exp(0.9D * {index}))"
