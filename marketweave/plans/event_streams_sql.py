"""DuckDB reference queries for the user behaviour streaming jobs."""

from marketweave.plans.inputs_sql import EVENT_COLUMNS, HISTORY, windowed

UNIQUE_EVENTS = f"""
WITH {HISTORY} SELECT DISTINCT {EVENT_COLUMNS} FROM history WHERE event_time IS NOT NULL
"""

USER_SESSIONS = f"""
WITH {HISTORY},
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM history WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY user_id ORDER BY event_time
    ) AS session_no
    FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS action_count, count(DISTINCT product_id) AS products,
       count(*) FILTER (action_type = 'ACHAT') AS purchase_count
FROM numbered
GROUP BY user_id, session_no
"""

TRENDING_PRODUCTS = f"""
WITH {HISTORY}, {windowed('history', length=3600, slide=1800)}
SELECT window_start, window_end,
       CAST(row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, product_id
       ) AS INTEGER) AS rank,
       product_id, count(*) AS action_count,
       count(*) FILTER (action_type = 'ACHAT') AS purchase_count
FROM windowed
WHERE product_id IS NOT NULL
GROUP BY window_start, window_end, product_id
QUALIFY rank <= 10
"""

BURST_ALERTS = f"""
WITH {HISTORY}, {windowed('history')}
SELECT window_start, window_end, user_id, count(DISTINCT product_id) AS products,
       count(*) AS action_count
FROM windowed
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
HAVING products >= 5
"""

CONVERSIONS = f"""
WITH {HISTORY}
SELECT DISTINCT user_id, product_id, bought.event_time AS purchase_time,
       liked.event_time AS like_time,
       (epoch_us(bought.event_time) - epoch_us(liked.event_time)) / 1e6 AS lag_seconds
FROM (SELECT * FROM history WHERE action_type = 'ACHAT') AS bought
JOIN (SELECT * FROM history WHERE action_type = 'AIME') AS liked USING (user_id, product_id)
WHERE liked.event_time BETWEEN bought.event_time - INTERVAL 24 HOUR AND bought.event_time
"""

COMPLETED_EVENTS = f"""
WITH {HISTORY},
known AS (
    SELECT id, type, CASE WHEN count(DISTINCT label) = 1 THEN any_value(label) END AS label
    FROM snapshot_vertices GROUP BY id, type
)
SELECT file_no, event_time, user_id, coalesce(user_city, u.label) AS user_city, product_id,
       coalesce(product_cat, p.label) AS product_cat, seller_id, action_type, price,
       u.id IS NOT NULL AS known_user, p.id IS NOT NULL AS known_product
FROM history
LEFT JOIN known AS u ON u.id = user_id AND u.type = 'USER'
LEFT JOIN known AS p ON p.id = product_id AND p.type = 'PRODUCT'
"""
