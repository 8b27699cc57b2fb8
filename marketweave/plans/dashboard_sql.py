"""DuckDB reference queries for the dashboard jobs."""

from marketweave.plans.inputs_sql import (
    DEGREES,
    LANDED,
    SNAPSHOT,
    UPDATES,
    build_graph_ctes,
)

_VISIBLE_GRAPH = """
vertices AS (SELECT * FROM snapshot_vertices WHERE EXISTS (SELECT 1 FROM snapshot_edges)),
edges AS (SELECT * FROM snapshot_edges WHERE EXISTS (SELECT 1 FROM snapshot_vertices))"""

_PANEL_METRICS = """
figures (panel, item, value) AS (
    SELECT 'kpi', 'users', count(*) FROM vertices WHERE type = 'USER'
    UNION ALL SELECT 'kpi', 'sellers', count(*) FROM vertices WHERE type = 'SELLER'
    UNION ALL SELECT 'kpi', 'products', count(*) FROM vertices WHERE type = 'PRODUCT'
    UNION ALL SELECT 'kpi', 'edges', count(*) FROM edges
    UNION ALL SELECT 'actions', relationship, count(*) FROM edges
    WHERE relationship IN ('AIME', 'VOUT', 'ACHAT') GROUP BY relationship
    UNION ALL (
        SELECT 'cities', label, count(*) FROM vertices WHERE type = 'USER' AND label IS NOT NULL
        GROUP BY label ORDER BY count(*) DESC, label LIMIT 10
    )
)"""

_VERTEX_STYLE = """
CASE type WHEN 'USER' THEN '#4A90D9' WHEN 'SELLER' THEN '#E67E22' WHEN 'PRODUCT' THEN '#27AE60'
          ELSE '#888888' END AS color,
CASE type WHEN 'SELLER' THEN 26 WHEN 'PRODUCT' THEN 20 ELSE 14 END AS size"""

_EDGE_COLOR = """
CASE relationship WHEN 'AIME' THEN '#3498DB' WHEN 'VOUT' THEN '#F39C12' WHEN 'ACHAT' THEN '#E74C3C'
                  WHEN 'PROPOSE' THEN '#9B59B6' ELSE '#AAAAAA' END"""

REFRESH = f"""
WITH {_VISIBLE_GRAPH}, {_PANEL_METRICS}, {UPDATES}
SELECT 'timeline' AS panel, action_type AS item, window_start, product_cat, action_count AS value
FROM updates
WHERE batch_id = (SELECT max(batch_id) FROM updates) AND EXISTS (SELECT 1 FROM edges)
UNION ALL SELECT panel, item, NULL, NULL, value FROM figures
"""

FIGURES_FROM_LANDING = f"WITH {LANDED}, {build_graph_ctes('landed')}, {_PANEL_METRICS} SELECT * FROM figures"

TOTALS = f"""
WITH {_VISIBLE_GRAPH}
SELECT count(*) FILTER (type = 'USER') AS users, count(*) FILTER (type = 'SELLER') AS sellers,
       count(*) FILTER (type = 'PRODUCT') AS products, (SELECT count(*) FROM edges) AS edge_count
FROM vertices
"""

ACTION_MIX = """
SELECT relationship AS action, count(*) AS action_count, count(*) / sum(count(*)) OVER () AS share
FROM snapshot_edges
WHERE relationship IN ('AIME', 'VOUT', 'ACHAT')
GROUP BY relationship
"""

TOP_CITIES = """
SELECT label AS city, count(*) AS user_count
FROM snapshot_vertices
WHERE type = 'USER' AND label IS NOT NULL
GROUP BY label
ORDER BY user_count DESC, city
LIMIT 10
"""

GRAPH_VIEW = f"""
WITH {SNAPSHOT}, {DEGREES},
shown AS (
    SELECT id, type, label FROM vertices LEFT JOIN degrees USING (id) WHERE id IS NOT NULL
    ORDER BY coalesce(degree, 0) DESC, id, type, label NULLS FIRST LIMIT 100
)
SELECT 'node' AS kind, id, CAST(NULL AS VARCHAR) AS dst, left(coalesce(label, id), 18) AS label,
       type || ' — ' || id AS title, {_VERTEX_STYLE}
FROM shown
UNION ALL
SELECT 'edge', src, dst, NULL, relationship, {_EDGE_COLOR}, NULL
FROM edges
WHERE relationship IN ('AIME', 'VOUT', 'ACHAT', 'PROPOSE')
  AND src IN (SELECT id FROM shown) AND dst IN (SELECT id FROM shown)
"""

VERTEX_SAMPLE = """
SELECT id, type, label FROM snapshot_vertices WHERE id IS NOT NULL
ORDER BY md5(id), id, label NULLS FIRST, type
LIMIT 100
"""

CHOSEN_EDGES = """
SELECT src, dst, relationship FROM snapshot_edges WHERE relationship IN ('ACHAT', 'PROPOSE')
"""

CHOSEN_VERTICES = "SELECT id, type, label FROM snapshot_vertices WHERE type = 'USER'"

MAIN_MARKET = """
WITH largest AS (
    SELECT type, label, true AS is_large FROM snapshot_vertices WHERE label IS NOT NULL
    GROUP BY type, label
    QUALIFY row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, label)
        <= CASE type WHEN 'USER' THEN 10 WHEN 'PRODUCT' THEN 3 END
),
members AS (
    SELECT id FROM snapshot_vertices LEFT JOIN largest USING (type, label)
    WHERE type = 'SELLER' OR is_large
)
SELECT src, dst, relationship FROM snapshot_edges
WHERE src IN (SELECT id FROM members) AND dst IN (SELECT id FROM members)
"""

VERTEX_CAPTIONS = """
SELECT id, type, label, left(coalesce(label, id), 18) AS short_label FROM snapshot_vertices
"""

VERTEX_TITLES = (
    "SELECT id, type, label, concat_ws(' — ', type, id) AS title FROM snapshot_vertices"
)

GRAPH_STYLES = f"""
SELECT 'node' AS kind, id, CAST(NULL AS VARCHAR) AS dst, type, {_VERTEX_STYLE} FROM snapshot_vertices
UNION ALL SELECT 'edge', src, dst, relationship, {_EDGE_COLOR}, NULL FROM snapshot_edges
"""
