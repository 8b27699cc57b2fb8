"""DuckDB reference queries for the jobs that build, merge and validate graph tables."""

from marketweave.plans.inputs_sql import COMPONENTS, DEGREES, HISTORY, build_graph_ctes

_GRAPH = f"{HISTORY}, {build_graph_ctes('history')}"

VERTEX_TABLE = f"WITH {_GRAPH} SELECT id, type, label FROM vertices"

USER_VERTICES = f"{VERTEX_TABLE} WHERE type = 'USER'"

SELLER_VERTICES = f"{VERTEX_TABLE} WHERE type = 'SELLER'"

PRODUCT_VERTICES = f"{VERTEX_TABLE} WHERE type = 'PRODUCT'"

VERTEX_SIGHTINGS = f"WITH {_GRAPH} SELECT * EXCLUDE (scope) FROM sightings"

EDGE_TABLE = f"WITH {_GRAPH} SELECT src, dst, relationship FROM edges"

ACTION_EDGES = f"{EDGE_TABLE} WHERE NOT is_offer"

OFFER_EDGES = f"{EDGE_TABLE} WHERE is_offer"

DEGREE_TABLE = f"WITH {_GRAPH}, {DEGREES} SELECT * EXCLUDE (scope) FROM degrees"

HISTORY_SNAPSHOT = f"""
WITH RECURSIVE {_GRAPH}, {DEGREES}, {COMPONENTS}
SELECT (SELECT count(*) FROM vertices) AS vertex_count, (SELECT count(*) FROM edges) AS edge_count,
       (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree,
       (SELECT count(DISTINCT component) FROM components) AS component_count
WHERE EXISTS (FROM history)
"""

UNITED_VERTICES = VERTEX_TABLE

TAGGED_EDGES = f"WITH {_GRAPH} SELECT src, dst, relationship, is_offer FROM edges"

HISTORY_SIZE = f"""
WITH {_GRAPH}
SELECT (SELECT count(*) FROM vertices) AS vertex_count, (SELECT count(*) FROM edges) AS edge_count
"""

HISTORY_COMPOSITION = f"""
WITH {_GRAPH}
SELECT 'vertices' AS table_name, type AS kind, count(*) AS row_count FROM vertices GROUP BY type
UNION ALL SELECT 'edges', relationship, count(*) FROM edges GROUP BY relationship
"""

MERGED_DELIVERY = f"""
WITH {_GRAPH},
merged (table_name, kind, added) AS (
    SELECT 'vertices', type, false FROM snapshot_vertices
    UNION ALL SELECT 'edges', relationship, false FROM snapshot_edges
    UNION ALL SELECT 'vertices', type, true FROM (
        SELECT id, type, label FROM vertices EXCEPT SELECT id, type, label FROM snapshot_vertices
    )
    UNION ALL SELECT 'edges', relationship, true FROM edges AS e
    WHERE NOT is_offer OR NOT EXISTS (
        SELECT 1 FROM snapshot_edges AS s
        WHERE s.src = e.src AND s.dst = e.dst AND s.relationship = 'PROPOSE'
    )
)
SELECT table_name, kind, count(*) FILTER (NOT added) AS stored_rows,
       count(*) FILTER (added) AS added_rows, count(*) AS merged_rows
FROM merged
GROUP BY ALL
"""

EDGE_CHANGES = f"""
WITH {_GRAPH},
counts AS (
    SELECT src, dst, relationship, count(*) FILTER (side = 'old') AS old_count,
           count(*) FILTER (side = 'new') AS new_count
    FROM (
        SELECT src, dst, relationship, 'old' AS side FROM snapshot_edges
        UNION ALL SELECT src, dst, relationship, 'new' FROM edges
    )
    WHERE src IS NOT NULL AND dst IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed'
               ELSE 'changed' END AS change
FROM counts
WHERE old_count <> new_count
"""

INTEGRITY_AUDIT = """
WITH named AS (SELECT * FROM snapshot_vertices WHERE id IS NOT NULL)
SELECT 'null_vertex_id' AS check_name, count(*) AS violations
FROM snapshot_vertices WHERE id IS NULL
UNION ALL
SELECT 'multi_label_id', count(DISTINCT id)
FROM (SELECT id FROM named GROUP BY id, type HAVING count(DISTINCT [label]) > 1)
UNION ALL
SELECT 'multi_type_id', count(*)
FROM (SELECT id FROM named GROUP BY id HAVING count(DISTINCT type) > 1)
UNION ALL
SELECT 'isolated_id', count(*)
FROM (SELECT id FROM named EXCEPT SELECT unnest([src, dst]) FROM snapshot_edges)
UNION ALL
SELECT 'null_edge_end', count(*) FROM snapshot_edges WHERE src IS NULL OR dst IS NULL
UNION ALL
SELECT 'dangling_edge', count(*) FROM snapshot_edges
WHERE src IS NOT NULL AND dst IS NOT NULL
  AND (src NOT IN (SELECT id FROM named) OR dst NOT IN (SELECT id FROM named))
UNION ALL
SELECT 'unknown_relationship', count(*) FROM snapshot_edges
WHERE relationship IS NULL OR relationship NOT IN ('AIME', 'VOUT', 'ACHAT', 'PROPOSE')
UNION ALL
SELECT 'product_without_offer', count(*) FROM (
    SELECT id FROM named WHERE type = 'PRODUCT'
    EXCEPT SELECT dst FROM snapshot_edges WHERE relationship = 'PROPOSE' AND src IS NOT NULL
)
"""
