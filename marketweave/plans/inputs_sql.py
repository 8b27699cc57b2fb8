"""DuckDB SQL fragments shared by the reference queries.

Each table in the data directory must be registered as a view with the same name. All timestamps
are converted to naive UTC so that no query depends on the connection's time zone.
"""

from marketweave.model import EVENTS

HISTORY = """
history AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(landed_at)) AS landed_at,
        make_timestamp(epoch_us(event_time)) AS event_time
    ), CAST(price AS DECIMAL(18, 2)) AS money
    FROM interactions
)"""

LANDED = r"""
event_files AS (
    SELECT file_name, make_timestamp(epoch_us(modified_at)) AS modified_at,
           string_split(content, chr(10)) AS lines
    FROM landing_files
    WHERE ends_with(file_name, '.json') AND file_name[1] NOT IN ('.', '_')
),
objects AS (
    SELECT file_name, modified_at, CAST(line_no AS INTEGER) AS line_no,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM event_files
    )
    WHERE regexp_matches(line, '[^ \t\r]')
),
landed AS (
    SELECT file_name, modified_at, line_no, object,
           CASE WHEN regexp_full_match(
               object ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)'
           ) THEN make_timestamp(epoch_us(TRY_CAST(object ->> 'timestamp' AS TIMESTAMPTZ)))
           END AS event_time,
           object ->> 'user_id' AS user_id, object ->> 'user_city' AS user_city,
           object ->> 'product_id' AS product_id, object ->> 'product_cat' AS product_cat,
           object ->> 'seller_id' AS seller_id, object ->> 'action_type' AS action_type,
           CASE WHEN json_type(object, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(object ->> 'price' AS DOUBLE) END AS price,
           CAST(price AS DECIMAL(18, 2)) AS money
    FROM objects
)"""

UPDATES = """
updates AS (
    SELECT DISTINCT make_timestamp(epoch_us(window_start)) AS window_start,
           make_timestamp(epoch_us(window_end)) AS window_end, product_cat, action_type,
           action_count, avg_price, total_value, unique_users, active_sellers, batch_id
    FROM metric_updates
)"""

EVENT_COLUMNS = ", ".join(EVENTS.names)

TOTAL_VALUE = "CAST(sum(money) AS DOUBLE)"
AVG_PRICE = """CAST(sign(sum(money)) * (
    (CAST(abs(sum(money)) * 200 AS HUGEINT) + count(money)) // nullif(2 * count(money), 0)
) AS DOUBLE) / 100"""


def windowed(source: str, length: int = 60, slide: int = 30) -> str:
    """Build the ``windowed`` CTE, expanding each timestamped ``source`` row per sliding window."""
    return f"""
windowed AS (
    SELECT *, time_bucket(INTERVAL {slide} SECOND, event_time) - to_seconds(back) AS window_start,
           window_start + INTERVAL {length} SECOND AS window_end
    FROM (SELECT *, unnest(range(0, {length}, {slide})) AS back FROM {source})
    WHERE event_time IS NOT NULL
)"""


def build_graph_ctes(source: str, scope: str = "0") -> str:
    """Build the ``vertices`` and ``edges`` CTEs from ``source``, one graph per ``scope`` value."""
    return f"""
sightings AS (
    SELECT * FROM (
        SELECT {scope} AS scope, event_time, user_id AS id, 'USER' AS type, user_city AS label
        FROM {source}
        UNION ALL SELECT {scope}, event_time, seller_id, 'SELLER', seller_id FROM {source}
        UNION ALL SELECT {scope}, event_time, product_id, 'PRODUCT', product_cat FROM {source}
    ) WHERE id IS NOT NULL
),
vertices AS (SELECT DISTINCT scope, id, type, label FROM sightings),
edges AS (
    SELECT * FROM (
        SELECT {scope} AS scope, user_id AS src, product_id AS dst, action_type AS relationship,
               false AS is_offer
        FROM {source}
        UNION ALL SELECT DISTINCT {scope}, seller_id, product_id, 'PROPOSE', true FROM {source}
    ) WHERE src IS NOT NULL AND dst IS NOT NULL
)"""


SNAPSHOT = """
vertices AS (SELECT 0 AS scope, * FROM snapshot_vertices),
edges AS (SELECT 0 AS scope, * FROM snapshot_edges)"""

DEGREES = """
degrees AS (
    SELECT scope, id, count(*) FILTER (leaves) AS out_degree,
           count(*) FILTER (NOT leaves) AS in_degree, count(*) AS degree
    FROM (SELECT scope, unnest([src, dst]) AS id, unnest([true, false]) AS leaves FROM edges)
    WHERE id IS NOT NULL
    GROUP BY ALL
)"""

NEIGHBOURS = """
neighbours AS MATERIALIZED (
    SELECT DISTINCT scope, unnest([src, dst]) AS id, unnest([dst, src]) AS neighbour
    FROM edges WHERE src <> dst
)"""

# Requires WITH RECURSIVE. Propagates the minimum label between neighbours until convergence.
COMPONENTS = f"""{NEIGHBOURS},
components (scope, id, component) USING KEY (scope, id) AS (
    SELECT DISTINCT scope, id, id FROM vertices
    UNION ALL
    SELECT n.scope, n.neighbour, min(changed.component)
    FROM components AS changed
    JOIN neighbours AS n ON n.scope = changed.scope AND n.id = changed.id
    JOIN recurring.components AS held ON held.scope = n.scope AND held.id = n.neighbour
    WHERE changed.component < held.component
    GROUP BY n.scope, n.neighbour
)"""

VISITS = """
visits AS MATERIALIZED (
    SELECT DISTINCT user_id, product_id FROM interactions
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)"""
