"""DuckDB reference queries for the market reports."""

from marketweave.plans.inputs_sql import HISTORY

DAILY_TOP_CITIES = f"""
WITH {HISTORY},
counts AS (
    SELECT CAST(event_time AS DATE) AS event_day, user_city AS city,
           count(DISTINCT user_id) AS user_count
    FROM history WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND user_city IS NOT NULL
    GROUP BY ALL
)
SELECT event_day,
       CAST(row_number() OVER (
           PARTITION BY event_day ORDER BY user_count DESC, city
       ) AS INTEGER) AS rank,
       city, user_count
FROM counts
QUALIFY rank <= 10
"""

HOURLY_ACTION_MIX = f"""
WITH {HISTORY}
SELECT hour_start, action, count(*) FILTER (action_type = action) AS action_count,
       count(*) FILTER (action_type = action) / count(*) AS share
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, action_type,
           unnest(['AIME', 'VOUT', 'ACHAT']) AS action
    FROM history
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
      AND action_type IN ('AIME', 'VOUT', 'ACHAT')
)
GROUP BY hour_start, action
"""

DEMAND = """
SELECT CASE grouping(user_city, product_cat) WHEN 0 THEN 'city_category' WHEN 1 THEN 'city'
            WHEN 2 THEN 'category' ELSE 'total' END AS level,
       user_city, product_cat, count(*) AS action_count,
       count(*) FILTER (action_type = 'ACHAT') AS purchase_count,
       count(DISTINCT user_id) AS unique_users,
       CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) / count(price) AS avg_price
FROM interactions
GROUP BY CUBE (user_city, product_cat)
HAVING count(*) > 0
"""

ACTIVITY_SPIKES = f"""
WITH {HISTORY},
minutes AS (
    SELECT product_cat, date_trunc('minute', event_time) AS minute_start, count(*) AS action_count
    FROM history WHERE event_time IS NOT NULL AND product_cat IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, coalesce(sum(past.action_count), 0) / 60 AS baseline
FROM minutes AS now
LEFT JOIN minutes AS past
  ON past.product_cat = now.product_cat AND past.minute_start < now.minute_start
 AND past.minute_start >= now.minute_start - INTERVAL 1 HOUR
WHERE now.action_count >= 5
GROUP BY now.product_cat, now.minute_start, now.action_count
HAVING now.action_count * 12 > coalesce(sum(past.action_count), 0)
"""

USER_RETENTION = f"""
WITH {HISTORY},
active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
    FROM history WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_users
    FROM active GROUP BY user_id
)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort_day, day, cohort_users
"""

CATEGORY_FUNNEL = f"""
WITH {HISTORY},
likes AS (
    SELECT user_id, product_id, product_cat, event_time AS liked_at FROM history
    WHERE action_type = 'AIME' AND user_id NOTNULL AND product_id NOTNULL AND event_time NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id ORDER BY event_time, product_cat NULLS LAST
    ) = 1
),
vouts AS (
    SELECT *, (
        SELECT min(event_time) FROM history AS h
        WHERE h.user_id = likes.user_id AND h.product_id = likes.product_id
          AND action_type = 'VOUT' AND event_time >= liked_at
    ) AS vout_at FROM likes
),
purchases AS (
    SELECT *, (
        SELECT min(event_time) FROM history AS h
        WHERE h.user_id = vouts.user_id AND h.product_id = vouts.product_id
          AND action_type = 'ACHAT' AND event_time >= vout_at
    ) AS purchased_at FROM vouts
)
SELECT product_cat, count(*) AS journeys, count(vout_at) AS reached_vout,
       count(purchased_at) AS reached_purchase, count(purchased_at) / count(*) AS conversion,
       median(epoch_us(purchased_at) - epoch_us(liked_at)) / 1e6 AS median_seconds
FROM purchases
GROUP BY ALL
"""

SELLER_SCORECARD = f"""
WITH {HISTORY},
sellers AS (
    SELECT seller_id, count(DISTINCT product_id) AS products, count(DISTINCT user_id) AS users,
           count(*) AS action_count, count(*) FILTER (action_type = 'ACHAT') AS purchase_count,
           CAST(coalesce(sum(money) FILTER (action_type = 'ACHAT'), 0) AS DOUBLE) AS purchase_value
    FROM history WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, purchase_count / action_count AS purchase_rate,
       rank() OVER (ORDER BY purchase_value DESC) AS rank
FROM sellers
"""

SELLER_COMPETITORS = """
WITH offers AS (
    SELECT seller_id, product_id, min(price) FILTER (price > 0) AS price,
           count(*) OVER (PARTITION BY seller_id) AS size
    FROM interactions WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY seller_id, product_id
)
SELECT a.seller_id AS seller_a, b.seller_id AS seller_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) FILTER (a.price < b.price) AS a_cheaper,
       count(*) FILTER (b.price < a.price) AS b_cheaper
FROM offers AS a JOIN offers AS b ON a.product_id = b.product_id AND a.seller_id < b.seller_id
GROUP BY a.seller_id, b.seller_id, a.size, b.size
"""

PRICE_HISTORY = f"""
WITH {HISTORY},
quotes AS (
    SELECT product_id, event_time AS valid_from, min(price) AS price,
           lag(min(price)) OVER (PARTITION BY product_id ORDER BY event_time) AS previous_price
    FROM history WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id, event_time
)
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price, previous_price
FROM quotes
WHERE price IS DISTINCT FROM previous_price
"""

PRICE_OUTLIERS = f"""
WITH {HISTORY},
quotes AS (
    SELECT product_id, product_cat, price, CAST(money * 100 AS BIGINT) AS cents,
           count(*) AS event_count
    FROM history WHERE product_id IS NOT NULL AND product_cat IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
medians AS (SELECT product_cat, median(cents) AS middle FROM quotes WHERE cents > 0 GROUP BY ALL)
SELECT product_id, product_cat, price, middle / 100 AS category_median,
       CASE WHEN cents > middle THEN 'high' ELSE 'low' END AS side, event_count
FROM quotes JOIN medians USING (product_cat)
WHERE cents > 10 * middle OR 10 * cents < middle
"""

CITY_MOVES = f"""
WITH {HISTORY},
stays AS (
    SELECT user_id, max(user_city) AS to_city,
           lag(max(user_city)) OVER (PARTITION BY user_id ORDER BY event_time) AS from_city
    FROM history WHERE user_id NOTNULL AND event_time NOTNULL AND user_city NOTNULL
    GROUP BY user_id, event_time
)
SELECT from_city, to_city, count(*) AS moves, count(DISTINCT user_id) AS users
FROM stays
WHERE from_city <> to_city
GROUP BY ALL
"""

ACTION_TRANSITIONS = f"""
WITH {HISTORY},
steps AS (
    SELECT DISTINCT user_id, product_id, event_time, action_type AS action,
           list_position(['AIME', 'VOUT', 'ACHAT'], action_type) AS step
    FROM history WHERE user_id NOTNULL AND product_id NOTNULL AND event_time NOTNULL AND step > 0
),
followed AS (
    SELECT action, lead(action) OVER journey AS next_action,
           epoch_us(lead(event_time) OVER journey) - epoch_us(event_time) AS micros
    FROM steps WINDOW journey AS (PARTITION BY user_id, product_id ORDER BY event_time, step)
)
SELECT action, next_action, count(*) AS transitions, avg(micros) / 1e6 AS mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY action) AS share
FROM followed
GROUP BY action, next_action
"""

TIME_TO_SALE = f"""
WITH {HISTORY},
timed AS (SELECT * FROM history WHERE product_id NOTNULL AND event_time NOTNULL),
categories AS (
    SELECT product_id, product_cat FROM timed WHERE product_cat NOTNULL
    GROUP BY product_id, product_cat
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_cat) = 1
),
lives AS (
    SELECT product_id, min(event_time) FILTER (action_type = 'ACHAT') AS sold_at,
           min(event_time) AS listed_at, max(max(event_time)) OVER () AS history_end
    FROM timed GROUP BY product_id
),
exits AS (
    SELECT product_cat, date_sub('hour', listed_at, coalesce(sold_at, history_end)) AS age_hours,
           CAST(sum(count(*)) OVER (
               PARTITION BY product_cat ORDER BY age_hours DESC
           ) AS BIGINT) AS on_offer,
           count(sold_at) AS sold
    FROM lives LEFT JOIN categories USING (product_id)
    GROUP BY product_cat, age_hours
)
SELECT *, product(1 - sold / on_offer) OVER (
    PARTITION BY product_cat ORDER BY age_hours
) AS unsold_share
FROM exits
WHERE sold > 0
"""

SELLER_CONCENTRATION = f"""
WITH {HISTORY},
takings AS (
    SELECT product_cat, sum(money) AS taken,
           row_number() OVER (PARTITION BY product_cat ORDER BY taken) AS place,
           count(*) OVER category AS sellers, sum(taken) OVER category AS total
    FROM history WHERE action_type = 'ACHAT' AND seller_id NOTNULL AND price > 0
    GROUP BY product_cat, seller_id
    WINDOW category AS (PARTITION BY product_cat)
)
SELECT product_cat, sellers, CAST(total AS DOUBLE) AS turnover, max(taken / total) AS top_share,
       fsum((taken / total) ** 2) AS herfindahl,
       sum((2 * place - sellers - 1) * taken) / (sellers * total) AS gini
FROM takings
GROUP BY product_cat, sellers, total
"""

PRICE_INDEX = f"""
WITH {HISTORY},
quotes AS (
    SELECT product_id, product_cat, CAST(event_time AS DATE) AS event_day, min(money) AS money
    FROM history
    WHERE product_id NOTNULL AND product_cat NOTNULL AND event_time NOTNULL AND price > 0
    GROUP BY ALL
),
days AS (
    SELECT q.product_cat, q.event_day, count(*) AS listings, count(b.money) AS matched_listings,
           coalesce(geomean(q.money / b.money), 1) AS ratio
    FROM quotes AS q
    LEFT JOIN quotes AS b
      ON b.product_id = q.product_id AND b.product_cat = q.product_cat
     AND b.event_day = q.event_day - 1 AND q.money <= b.money * 10 AND b.money <= q.money * 10
    GROUP BY ALL
)
SELECT * EXCLUDE (ratio),
       100 * product(ratio) OVER (PARTITION BY product_cat ORDER BY event_day) AS price_index
FROM days
"""
