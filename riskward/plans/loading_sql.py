"""DuckDB reference queries for the ``loading`` jobs."""

from riskward.plans.common_sql import (
    parse_date,
    with_utc_timestamps,
    parse_timestamp,
    to_local_time,
    parse_measurement,
    is_missing,
    parse_number,
)
from riskward.sources.schemas import REPORT_FEATURES

LOG_REPORT_LOAD = f"""
SELECT log_row, error_id, nullif(log_message, '') AS log_message, nullif(instant_of_entry, '') AS instant_of_entry,
       {parse_date("record_creation_date")} AS record_date
FROM payload_log WHERE error_id IS NOT NULL
"""

DECODED_FILINGS = f"""
SELECT filing_id,
       {parse_timestamp("rule_filing_instant_utc")} AS rule_filed_at,
       {parse_timestamp("score_filing_instant_utc")} AS score_filed_at,
       {parse_timestamp("instant_of_entry")} AS entered_at,
       {to_local_time("entered_at")} AS entered_local,
       {parse_date("contact_date")} AS contact_date,
       {parse_date("patient_date")} AS patient_date,
       {parse_date("record_creation_date")} AS record_creation_date,
       {parse_number("acuity_rule_score")} AS score
FROM score_log
"""

SCORE_LOG_LOAD = with_utc_timestamps(
    f"SELECT DISTINCT * FROM ({DECODED_FILINGS})",
    "rule_filed_at",
    "score_filed_at",
    "entered_at",
)

_CELLS = ("mrn", *REPORT_FEATURES)
_RAW_VALUE_COLUMNS = ", ".join(
    f"regexp_extract({name}, '(?s)[{{](.*)[}}]', 1) AS {name}" for name in _CELLS
)
_TYPED_COLUMNS = ", ".join(
    (
        f"CASE WHEN NOT {is_missing(name)} THEN {name} END AS {name}"
        if name in ("mrn", "service", "anesthesia_type", "sex")
        else f"{parse_measurement(name)} AS {name}"
    )
    for name in _CELLS
)

REPORT_CELL_VALUES = f"SELECT row_id, export_id, {_TYPED_COLUMNS} FROM (SELECT row_id, export_id, {_RAW_VALUE_COLUMNS} FROM report_cells)"
