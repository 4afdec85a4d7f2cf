"""DuckDB SQL reference queries for the ``requests`` jobs."""

from riskward.plans.common_sql import (
    parse_date,
    parse_measurement,
    is_missing,
    parse_start_seconds,
)
from riskward.sources.schemas import FEED_FEATURES

# DuckDB regexes do not support lookaround, so apostrophes inside words are temporarily masked with a
# private-use character. This takes two passes because adjacent matches overlap.
_MASK_APOSTROPHE_ARGS = r"'([A-Za-z])''([A-Za-z])', '\1' || chr(57344) || '\2', 'g'"
REPAIRED_PAYLOAD = f"""replace(replace(
    regexp_replace(regexp_replace(log_message, {_MASK_APOSTROPHE_ARGS}), {_MASK_APOSTROPHE_ARGS}), '''', '"'), chr(57344), ''''
)"""

PARSED_REQUESTS = f"""
WITH repaired AS (SELECT *, {REPAIRED_PAYLOAD} AS payload FROM payload_log WHERE error_id IS NOT NULL),
documents AS (SELECT *, (CASE WHEN json_valid(payload) THEN payload END)::JSON AS doc FROM repaired),
opened AS (
    SELECT *, json_extract(doc, if(json_exists(doc, '$.modelInput'), '$.modelInput.Data', '$.Data')) AS body
    FROM documents
), listed AS (
    SELECT *, coalesce(json_array_length(body, '$.EntityId'), 0)::INTEGER AS entities,
           [{{'sent_key': k, 'cells': json_extract(body, '$."' || k || '"')}}
            FOR k IN json_keys(body) IF k NOT IN ('OutputType', 'PredictiveContext', 'EntityId')] AS lists
    FROM opened
)
SELECT log_row, error_id, instant_of_entry, record_creation_date, entities, lists,
       json_extract(body, '$.EntityId') AS entity_ids,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN entities = 0 THEN 'no_entities'
            WHEN len([1 FOR l IN lists IF json_array_length(l.cells) NOT IN (0, entities)]) > 0 THEN 'ragged'
            ELSE 'ok'
       END AS status,
       if(len([1 FOR l IN lists IF contains(l.sent_key, ' ')]) > 0, 'display', 'field') AS naming
FROM listed
"""

REQUEST_VALIDATION = f"""
SELECT log_row, error_id, status, if(readable, entities, NULL) AS entities,
       if(readable, len(lists), NULL)::INTEGER AS features, if(readable, naming, NULL) AS naming
FROM (SELECT *, status IN ('ok', 'ragged') AS readable FROM ({PARSED_REQUESTS}))
"""

ACCEPTED_REQUESTS = f"SELECT * FROM ({PARSED_REQUESTS}) WHERE status = 'ok'"

_KEYS = f"""
SELECT log_row, record_creation_date, entities, sent_key, cells,
       coalesce(m.field_name, sent_key) AS field_name, coalesce(dtype, 'str') AS dtype
FROM (
    SELECT log_row, record_creation_date, entities, naming, unnest(lists, recursive := true) FROM ({ACCEPTED_REQUESTS})
)
LEFT JOIN name_map m ON profile = 'feed' AND sent_key = if(naming = 'display', display_name, m.field_name)
QUALIFY row_number() OVER (PARTITION BY log_row, sent_key ORDER BY entry_no) = 1
"""

_RAW_CELLS = f"""
SELECT * EXCLUDE (cell), if(json_type(cell) = 'VARCHAR', cell ->> '$', NULL) AS val
FROM (
    SELECT log_row, sent_key, field_name, dtype, unnest(range(entities))::INTEGER AS pos,
           unnest(json_extract(cells, '$[*]')) AS cell
    FROM ({_KEYS})
)
"""

REQUEST_CELLS = f"""
SELECT log_row, pos, sent_key, field_name,
       CASE WHEN dtype = 'str' AND NOT {is_missing("val")} THEN val END AS text_value,
       CASE WHEN dtype <> 'str' THEN {parse_measurement("val")} END AS number_value,
       dtype <> 'str' AND NOT {is_missing("val")} AND number_value IS NULL AS bad_number
FROM ({_RAW_CELLS})
"""

_PIVOT = ", ".join(
    f"any_value(val) FILTER (field_name = '{name}') AS {name}" for name in FEED_FEATURES
)

LIVE_EXTRACT = f"""
SELECT error_id, pos, log_row,
       coalesce(entity ->> '$[0]', entity ->> '$.ID') AS csn,
       coalesce(entity ->> '$[1]', entity ->> '$.Type') AS id_type,
       {parse_date("record_creation_date")} AS record_date, record_date + to_seconds({parse_start_seconds("an_start")}) AS start_at,
       {", ".join(FEED_FEATURES)}
FROM (
    SELECT error_id, log_row, record_creation_date, unnest(range(entities))::INTEGER AS pos,
           unnest(json_extract(entity_ids, '$[*]')) AS entity
    FROM ({ACCEPTED_REQUESTS})
)
LEFT JOIN (SELECT log_row, pos, {_PIVOT} FROM ({_RAW_CELLS}) GROUP BY ALL) USING (log_row, pos)
"""

# Request patients in the feed's schema, substituted for ``live_feed`` in some queries.
REQUESTS_AS_FEED = f"""
SELECT row_number() OVER (ORDER BY log_row, pos) AS feed_id,
       * REPLACE (strftime(record_date, '%m/%d/%Y') AS record_date)
FROM ({LIVE_EXTRACT})
"""

REQUEST_LAYOUTS = f"""
SELECT coalesce(layout, '') AS layout, coalesce(features, 0)::INTEGER AS features, count(*) AS requests,
       sum(entities)::BIGINT AS entities, min(log_row) AS first_log_row,
       min(log_row) = min(min(log_row)) OVER () AS stackable
FROM ({ACCEPTED_REQUESTS}) LEFT JOIN (
    SELECT log_row, string_agg(DISTINCT field_name, '|' ORDER BY field_name) AS layout,
           count(DISTINCT field_name) AS features
    FROM ({_KEYS}) GROUP BY log_row
) USING (log_row)
GROUP BY 1, 2
"""

COLUMN_SET_DIFF = f"""
SELECT field_name, bool_or(place = 'feed') AS in_feed, bool_or(place = 'map') AS in_map,
       bool_or(place = 'request') AS in_requests, count(DISTINCT log_row) AS requests,
       min(sent_on) AS first_day, max(sent_on) AS last_day
FROM (
    SELECT 'feed' AS place, unnest({list(FEED_FEATURES)}) AS field_name
    UNION ALL BY NAME SELECT 'map' AS place, field_name FROM name_map WHERE profile = 'feed'
    UNION ALL BY NAME
    SELECT 'request' AS place, field_name, log_row, {parse_date("record_creation_date")} AS sent_on FROM ({_KEYS})
)
GROUP BY field_name
"""
