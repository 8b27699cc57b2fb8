"""DuckDB reference queries for the graph streaming jobs."""

from marketweave.plans.inputs_sql import (
    COMPONENTS,
    DEGREES,
    HISTORY,
    LANDED,
    build_graph_ctes,
)

_DAILY_GRAPHS = f"{HISTORY}, {build_graph_ctes('history', 'CAST(landed_at AS DATE)')}"
_LANDED_GRAPHS = f"{LANDED}, {build_graph_ctes('landed', 'CAST(modified_at AS DATE)')}"

DAILY_SNAPSHOTS = f"""
WITH RECURSIVE {_LANDED_GRAPHS}, {DEGREES}, {COMPONENTS}
SELECT batch_day,
       (SELECT count(*) FROM vertices WHERE scope = batch_day) AS vertex_count,
       (SELECT count(*) FROM edges WHERE scope = batch_day) AS edge_count,
       (SELECT coalesce(max(degree), 0) FROM degrees WHERE scope = batch_day) AS max_degree,
       (SELECT count(DISTINCT component) FROM components WHERE scope = batch_day) AS component_count
FROM (SELECT DISTINCT CAST(modified_at AS DATE) AS batch_day FROM landed)
"""

CURRENT_INDICATORS = f"""
WITH RECURSIVE {LANDED}, {build_graph_ctes('landed')}, {DEGREES}, {COMPONENTS}
SELECT id, coalesce(degree, 0) AS degree, component,
       count(*) OVER (PARTITION BY component) AS component_size
FROM components LEFT JOIN degrees USING (id)
"""

DAILY_EDGES = f"WITH {_LANDED_GRAPHS} SELECT scope AS batch_day, src, dst, relationship FROM edges"

DAILY_COMPONENTS = f"""
WITH RECURSIVE {_LANDED_GRAPHS}, {COMPONENTS}
SELECT scope AS batch_day, id, type, label, component
FROM vertices JOIN components USING (scope, id)
"""

PURCHASE_SNAPSHOTS = f"""
WITH {HISTORY},
purchases AS (SELECT * FROM history WHERE action_type = 'ACHAT'),
{build_graph_ctes('purchases', 'CAST(landed_at AS DATE)')}
SELECT batch_day,
       (SELECT count(*) FROM vertices WHERE scope = batch_day) AS vertex_count,
       (SELECT count(*) FROM edges WHERE scope = batch_day) AS edge_count
FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS batch_day FROM purchases)
"""

DAILY_DEGREES = f"""
WITH {_DAILY_GRAPHS}, {DEGREES} SELECT scope AS batch_day, id, out_degree, in_degree FROM degrees
"""

RECOVERY_DRILL = f"""
WITH {_DAILY_GRAPHS}
SELECT batch_day,
       (SELECT count(*) FROM vertices WHERE scope = batch_day) AS vertex_count,
       (SELECT count(*) FROM edges WHERE scope = batch_day) AS edge_count,
       batch_day = max(batch_day) OVER () AS is_current
FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS batch_day FROM history)
"""

CUMULATIVE_EDGES = f"""
WITH {HISTORY},
support (src, dst, relationship, is_offer, event_time) AS (
    SELECT user_id, product_id, action_type, 0, event_time FROM history
    UNION ALL SELECT seller_id, product_id, 'PROPOSE', 1, event_time FROM history
)
SELECT src, dst, relationship, count(*) FILTER (is_offer = 0) + max(is_offer) AS weight,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM support
WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY ALL
"""

CURRENT_VERTICES = f"""
WITH {HISTORY}, {build_graph_ctes('history')}
SELECT id, type,
       first(label ORDER BY event_time DESC NULLS LAST, label DESC) FILTER (label NOTNULL) AS label,
       max(event_time) AS last_seen, count(*) AS event_count
FROM sightings
GROUP BY id, type
"""

GROWING_COMPONENTS = f"""
WITH RECURSIVE {HISTORY},
days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS batch_day FROM history),
so_far AS (SELECT * FROM days JOIN history ON CAST(landed_at AS DATE) <= batch_day),
{build_graph_ctes('so_far', 'batch_day')}, {COMPONENTS},
sizes AS (SELECT scope AS batch_day, count(*) AS size FROM components GROUP BY scope, component)
SELECT batch_day, CAST(coalesce(sum(size), 0) AS BIGINT) AS id_count,
       count(size) AS component_count, coalesce(max(size), 0) AS largest_size
FROM days LEFT JOIN sizes USING (batch_day)
GROUP BY ALL
"""
