"""DuckDB reference queries for the moderation jobs."""

PURGE_ACCOUNTS = """
WITH abusive AS (
    SELECT account_id FROM account_reviews WHERE verdict IN ('crawler', 'self_dealer', 'like_ring')
),
edges AS (
    SELECT *, (src IN (FROM abusive) OR dst IN (FROM abusive)) IS TRUE AS removed
    FROM snapshot_edges
),
gone AS (
    (SELECT unnest([src, dst]) FROM edges WHERE removed
     EXCEPT SELECT unnest([src, dst]) FROM edges WHERE NOT removed)
    UNION FROM abusive
),
fates (table_name, kind, removed) AS (
    SELECT 'events', action_type, (user_id IN (FROM abusive) OR seller_id IN (FROM abusive)) IS TRUE
    FROM screened_events
    UNION ALL SELECT 'edges', relationship, removed FROM edges
    UNION ALL SELECT 'vertices', type, (id IN (FROM gone)) IS TRUE FROM snapshot_vertices
)
SELECT table_name, kind, count(*) FILTER (removed) AS removed_rows,
       count(*) FILTER (NOT removed) AS kept_rows
FROM fates
GROUP BY ALL
"""
