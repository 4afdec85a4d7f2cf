"""DuckDB reference queries for the ``archive`` jobs, assuming the entire log is archived."""

from riskward.plans.requests_sql import PARSED_REQUESTS, REPAIRED_PAYLOAD
from riskward.plans.scoring_sql import ICU_REQUEST_SCORING

PAYLOAD_ARCHIVE = f"""
SELECT log_row, row_number() OVER (ORDER BY log_row) AS batch_no,
       if(record_creation_date <> '', replace(record_creation_date, '/', '_'), 'NA') AS day_label,
       'row_' || day_label || '-' || log_row || '.json' AS entry_name, {REPAIRED_PAYLOAD} AS payload
FROM payload_log WHERE error_id IS NOT NULL
"""

ARCHIVE_REPLAY = f"""
SELECT log_row, pos, error_id, day_label, entry_name, status, csn, score
FROM ({PAYLOAD_ARCHIVE}) JOIN ({PARSED_REQUESTS}) USING (log_row) LEFT JOIN ({ICU_REQUEST_SCORING}) USING (log_row)
"""
