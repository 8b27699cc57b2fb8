"""DuckDB reference queries for the output of the metrics streams and the service."""

from marketweave.plans.dashboard_sql import FIGURES_FROM_LANDING
from marketweave.plans.inputs_sql import HISTORY, LANDED, TOTAL_VALUE, windowed

SERVICE_RECONCILIATION = f"""
WITH {LANDED}, {windowed('landed')},
facts AS (
    SELECT action_type, count(*) AS actions FROM windowed
    GROUP BY window_start, product_cat, action_type
    UNION ALL
    SELECT action_type, NULL FROM landed WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT action_type, count(actions) AS metric_rows,
       CAST(coalesce(sum(actions), 0) AS BIGINT) AS window_actions,
       count(*) - count(actions) AS action_edges
FROM facts
GROUP BY ALL
"""

SERVICE_FIGURES = f"""
(
    WITH {LANDED}, {windowed('landed')}
    SELECT 'timeline' AS panel, action_type AS item, window_start, product_cat, count(*) AS value
    FROM windowed GROUP BY ALL
)
UNION ALL BY NAME ({FIGURES_FROM_LANDING})
"""

_TOTALS = f"""
SELECT window_start, window_end, product_cat, action_type, count(*) AS action_count,
       {TOTAL_VALUE} AS total_value
FROM windowed
GROUP BY ALL
"""

_RUNNING_TOTALS = """
SELECT batch_day, window_start, window_end, product_cat, action_type,
       CAST(sum(actions) OVER so_far AS BIGINT) AS action_count,
       CAST(sum(money) OVER so_far AS DOUBLE) AS total_value
FROM accepted
WINDOW so_far AS (PARTITION BY window_start, product_cat, action_type ORDER BY batch_day)
"""

NIGHTLY_TOTALS = f"WITH {LANDED}, {windowed('landed')} {_TOTALS}"

RETENTION_DRILL = f"""
WITH {LANDED},
stages (stage, graph_days_before) AS (
    SELECT 'lagging', CAST(max(modified_at) AS DATE) FROM event_files
    UNION ALL SELECT 'drained', DATE 'infinity'
),
aged AS (SELECT modified_at, row_number() OVER (ORDER BY modified_at DESC) AS age FROM event_files),
files AS (SELECT *, age <= 300 OR modified_at >= graph_days_before AS kept FROM stages, aged)
SELECT stage, count(*) FILTER (kept) AS kept_files, count(*) FILTER (NOT kept) AS retired_files,
       min(modified_at) FILTER (kept) AS oldest_kept,
       (SELECT 2 * count(event_time) FROM landed) AS window_actions,
       (SELECT count(user_id || product_id) FROM landed WHERE modified_at < s.graph_days_before)
           AS action_edges
FROM stages AS s LEFT JOIN files USING (stage)
GROUP BY stage, s.graph_days_before
"""

LANDING_UPDATES = f"""
WITH {LANDED}, {windowed('landed')},
accepted AS (
    SELECT CAST(modified_at AS DATE) AS batch_day, window_start, window_end, product_cat,
           action_type, count(*) AS actions, sum(money) AS money
    FROM windowed GROUP BY ALL
)
{_RUNNING_TOTALS}
"""

RESTARTED_METRICS = f"WITH {HISTORY}, {windowed('history')} {_TOTALS}"

CLOCKED_TOTALS = RESTARTED_METRICS

WATERMARKED_UPDATES = f"""
WITH {HISTORY}, {windowed('history')},
batches AS (
    SELECT CAST(landed_at AS DATE) AS batch_day,
           max(max(event_time)) OVER (
               ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) - INTERVAL 2 MINUTE AS watermark
    FROM history GROUP BY batch_day
),
accepted AS (
    SELECT batch_day, window_start, window_end, product_cat, action_type, count(*) AS actions,
           sum(money) AS money
    FROM windowed JOIN batches ON batch_day = CAST(landed_at AS DATE)
    WHERE watermark IS NULL OR window_end > watermark
    GROUP BY ALL
)
{_RUNNING_TOTALS}
"""

DAILY_WATERMARKS = f"""
WITH {HISTORY},
marks AS (
    SELECT CAST(landed_at AS DATE) AS batch_day,
           max(max(date_trunc('millisecond', event_time))) OVER (
               ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 2 MINUTE AS watermark
    FROM history GROUP BY batch_day
),
opened AS (
    SELECT min(batch_day) AS first_day, window_end FROM ({WATERMARKED_UPDATES})
    GROUP BY window_end, product_cat, action_type
)
SELECT batch_day, watermark, count(window_end) AS state_rows
FROM marks
LEFT JOIN opened ON first_day <= batch_day AND (watermark IS NULL OR window_end > watermark)
GROUP BY ALL
"""

WATERMARKED_TOTALS = f"""
SELECT * EXCLUDE (batch_day) FROM ({WATERMARKED_UPDATES})
QUALIFY batch_day = max(batch_day) OVER (PARTITION BY window_start, product_cat, action_type)
"""

CLOSED_MINUTES = f"""
WITH {HISTORY}, {windowed('history', slide=60)}
SELECT window_start, window_end, user_city, count(*) AS action_count,
       count(*) FILTER (action_type = 'ACHAT') AS purchase_count,
       CAST(sum(money) FILTER (action_type = 'ACHAT') AS DOUBLE) AS purchase_value
FROM windowed
WHERE window_end <= (SELECT max(event_time) FROM history) - INTERVAL 2 MINUTE
GROUP BY ALL
"""

_LOADS = """
files AS (
    SELECT date_trunc('hour', landed_at) AS hour, sum(events) AS events,
           (row_number() OVER (ORDER BY hour) - 1) // 20 AS batch_no
    FROM arrivals GROUP BY hour
)
SELECT batch_no, count(*) AS file_count, min(hour) AS first_hour, max(hour) AS last_hour,
       CAST(sum(events) AS BIGINT) AS event_count
FROM files
GROUP BY ALL"""

CATCHUP_LOADS = f"""
WITH {HISTORY}, arrivals AS (SELECT landed_at, 1 AS events FROM history), {_LOADS}
"""

THROTTLED_LOADS = f"""
WITH {LANDED},
arrivals (landed_at, events) AS (
    SELECT make_timestamp(epoch_us(modified_at)), 0 FROM landing_files
    UNION ALL SELECT modified_at, 1 FROM landed
), {_LOADS}
"""
