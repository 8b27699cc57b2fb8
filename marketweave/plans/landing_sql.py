"""DuckDB reference queries for the landing jobs."""

from marketweave.functions.wire import WIRE_SCHEMA
from marketweave.plans.inputs_sql import EVENT_COLUMNS, HISTORY, LANDED

PARSED_EVENTS = f"WITH {LANDED} SELECT file_name, line_no, {EVENT_COLUMNS} FROM landed"

STREAMED_EVENTS = f"WITH {LANDED} SELECT {EVENT_COLUMNS} FROM landed"

FOLDER_EVENTS = STREAMED_EVENTS

QUARANTINE_REPORT = f"""
WITH {LANDED}
SELECT CAST(modified_at AS DATE) AS landing_day,
       CASE WHEN object IS NULL THEN 'broken_json'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN (user_id || product_id || seller_id || action_type) IS NULL THEN 'missing_field'
            WHEN price IS NULL AND json_type(object, '$.price') <> 'NULL' THEN 'bad_price'
            ELSE 'ok' END AS verdict,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM landed
GROUP BY ALL
"""

KEY_PROFILE = f"""
WITH {LANDED},
entries AS (SELECT modified_at, key, type FROM objects, json_each(object))
SELECT CAST(modified_at AS DATE) AS landing_day, key,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'text' ELSE lower(type) END AS kind,
       count(*) AS value_count, key IN {tuple(WIRE_SCHEMA.names)} AS is_known_key
FROM entries
GROUP BY ALL
"""

INGEST_AND_RETIRE = f"""
WITH {LANDED},
ages AS (
    SELECT file_name, row_number() OVER (ORDER BY modified_at DESC, file_name DESC) AS age
    FROM event_files
)
SELECT file_name,
       CASE WHEN age IS NULL THEN 'ignored' WHEN age <= 300 THEN 'kept'
            ELSE 'retired' END AS status,
       count(line_no) AS event_count
FROM landing_files LEFT JOIN ages USING (file_name) LEFT JOIN landed USING (file_name)
GROUP BY ALL
"""

REMAINING_FILES = f"""
SELECT file_name, make_timestamp(epoch_us(modified_at)) AS modified_at, content
FROM landing_files JOIN ({INGEST_AND_RETIRE}) USING (file_name)
WHERE status <> 'retired'
"""

RELAYED_EVENTS = f"""
WITH {HISTORY}
SELECT * REPLACE (date_trunc('second', event_time) AS event_time)
FROM (SELECT {EVENT_COLUMNS} FROM history)
"""

PUBLISHED_EVENTS = f"""
WITH {HISTORY}
SELECT strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_text,
       user_id, user_city, product_id, product_cat, seller_id, action_type, price
FROM history
"""

WIRE_TIMES = f"""
WITH {HISTORY}
SELECT event_time, strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_text FROM history
"""

DISTINCT_EVENTS = f"WITH {HISTORY} SELECT DISTINCT {EVENT_COLUMNS} FROM history"
