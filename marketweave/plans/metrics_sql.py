"""DuckDB reference queries for the window metrics batch jobs."""

from marketweave.plans.inputs_sql import (
    AVG_PRICE,
    HISTORY,
    TOTAL_VALUE,
    UPDATES,
    windowed,
)

_WINDOWED = f"{HISTORY}, {windowed('history')}"

_CURRENT = f"""{UPDATES},
current_metrics AS (
    SELECT * FROM updates
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY window_start, product_cat, action_type)
)"""

_WATERMARKED = f"""{HISTORY},
marked AS (
    SELECT *, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL 5 SECOND, landed_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 10 SECOND PRECEDING
    ) AS mark
    FROM history WHERE event_time IS NOT NULL
)"""

EXACT_METRICS = f"""
SELECT window_start, window_end, product_cat, action_type, count(*) AS action_count,
       {AVG_PRICE} AS avg_price, {TOTAL_VALUE} AS total_value,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT seller_id) AS active_sellers
FROM windowed
GROUP BY ALL
"""

BACKFILL = f"WITH {_WINDOWED} {EXACT_METRICS}"

ACTION_COUNTS = (
    f"SELECT window_start, product_cat, action_type, action_count FROM ({BACKFILL})"
)

AVERAGE_PRICES = (
    f"SELECT window_start, product_cat, action_type, avg_price FROM ({BACKFILL})"
)

TOTAL_VALUES = (
    f"SELECT window_start, product_cat, action_type, total_value FROM ({BACKFILL})"
)

WINDOWED_EVENTS = f"""
WITH {_WINDOWED}
SELECT window_start, window_end, event_time, user_id, product_id, action_type FROM windowed
"""

WINDOW_VOLUMES = f"""
WITH {_WINDOWED}
SELECT window_start, window_end, count(*) AS action_count FROM windowed GROUP BY ALL
"""

CATEGORY_PRICES = f"""
WITH {HISTORY}
SELECT product_cat, action_type, {AVG_PRICE} AS avg_price, {TOTAL_VALUE} AS total_value
FROM history
GROUP BY ALL
"""

STORED_METRICS = """
SELECT window_start, window_end, product_cat, action_type, action_count, avg_price, total_value,
       unique_users, active_sellers, batch_id
FROM metric_updates
"""

COMPACTED_LOG = f"""
WITH {_CURRENT},
counted (window_start, logged, versions, kept, actions, batch_id) AS (
    SELECT make_timestamp(epoch_us(window_start)), 1, 0, 0, 0, NULL FROM metric_updates
    UNION ALL SELECT window_start, 0, 1, 0, 0, NULL FROM updates
    UNION ALL SELECT window_start, 0, 0, 1, action_count, batch_id FROM current_metrics
),
days AS (
    SELECT CAST(window_start AS DATE) AS window_day, sum(logged) AS log_rows,
           sum(logged - versions) AS replayed_rows, sum(versions - kept) AS superseded_rows,
           sum(kept) AS kept_rows, sum(actions) AS window_actions, max(batch_id) AS last_batch_id
    FROM counted GROUP BY ALL
)
SELECT window_day, CAST(COLUMNS(* EXCLUDE (window_day)) AS BIGINT) FROM days
"""

UPSERTED_METRICS = f"WITH {_CURRENT} SELECT * FROM current_metrics"

TIMELINE = f"""
WITH {_CURRENT}
SELECT row_number() OVER (
           ORDER BY window_start, action_type NULLS FIRST, product_cat NULLS FIRST
       ) AS row_no, * EXCLUDE (batch_id)
FROM current_metrics
"""

HOURLY_ROLLUP = f"""
WITH {_CURRENT},
minutes AS (
    SELECT window_start, action_type, sum(action_count) AS actions,
           sum(CAST(total_value AS DECIMAL(18, 2))) AS money
    FROM current_metrics WHERE window_start = date_trunc('minute', window_start)
    GROUP BY ALL
)
SELECT date_trunc('hour', window_start) AS hour_start, action_type,
       CAST(sum(actions) AS BIGINT) AS action_count, {TOTAL_VALUE} AS total_value,
       count(*) AS active_minutes, CAST(max(actions) AS BIGINT) AS peak_minute_count
FROM minutes
GROUP BY ALL
"""

DELAY_SWEEP = f"""
WITH {_WATERMARKED},
trials AS (
    SELECT *, unnest([0, 30, 60, 120, 300, 600, 3600]) AS delay_seconds
    FROM (SELECT row_number() OVER () AS event_no, event_time, mark FROM marked)
), {windowed('trials')},
losses AS (
    SELECT delay_seconds, event_no,
           count(*) FILTER (window_end <= mark - to_seconds(delay_seconds)) AS lost
    FROM windowed GROUP BY ALL
)
SELECT delay_seconds, count(*) FILTER (lost = 0) AS kept_events,
       count(*) FILTER (lost = 1) AS partly_dropped_events,
       count(*) FILTER (lost = 2) AS dropped_events
FROM (SELECT unnest([0, 30, 60, 120, 300, 600, 3600]) AS delay_seconds)
LEFT JOIN losses USING (delay_seconds)
GROUP BY ALL
"""

LATE_CORRECTIONS = f"""
WITH {_WATERMARKED}, {windowed('marked')}
SELECT window_start, window_end, product_cat, action_type,
       count(*) FILTER (mark IS NULL OR window_end > mark - INTERVAL 2 MINUTE) AS live_count,
       count(*) AS true_count, {TOTAL_VALUE} AS true_value
FROM windowed
GROUP BY ALL
HAVING live_count < true_count
"""

MISSING_FILES = """
SELECT previous + 1 AS first_missing, file_no - 1 AS last_missing,
       file_no - previous - 1 AS missing_count
FROM (SELECT file_no, lag(file_no) OVER (ORDER BY file_no) AS previous FROM interactions)
WHERE file_no - previous > 1
"""

LOG_AUDIT = f"""
WITH {UPDATES},
versions AS (
    SELECT *, max(action_count) OVER (
        PARTITION BY window_start, product_cat, action_type ORDER BY batch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_count
    FROM updates
),
counts AS (
    SELECT (SELECT count(*) FROM metric_updates) - count(*) AS replayed_row,
           count(*) FILTER (action_count <= earlier_count) AS count_not_rising,
           count(*) FILTER (
               epoch_us(window_start) % 30000000 <> 0
               OR window_end <> window_start + INTERVAL 1 MINUTE
           ) AS misplaced_window,
           count(*) FILTER ((avg_price ISNULL) <> (total_value ISNULL)) AS mean_or_sum_alone,
           count(*) FILTER (
               greatest(unique_users, active_sellers) - action_count
               > 3 * greatest(0.15 * action_count, 2)
           ) AS audience_too_high
    FROM versions
)
UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations
"""

ARRIVAL_LAGS = f"""
WITH {HISTORY},
lags AS (
    SELECT date_trunc('hour', landed_at) AS hour_start,
           epoch_us(landed_at) - epoch_us(event_time) AS micros
    FROM history WHERE event_time IS NOT NULL
)
SELECT hour_start, count(*) AS event_count, count(*) FILTER (micros < 0) AS early_events,
       count(*) FILTER (micros > 120e6) AS late_events, max(micros) / 1e6 AS max_lag_seconds,
       median(micros) / 1e6 AS median_lag_seconds
FROM lags
GROUP BY ALL
"""
