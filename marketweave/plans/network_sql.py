"""Brute-force DuckDB reference queries for the graph analytics jobs."""

from marketweave.plans.inputs_sql import (
    COMPONENTS,
    DEGREES,
    HISTORY,
    NEIGHBOURS,
    SNAPSHOT,
    TOTAL_VALUE,
    VISITS,
    build_graph_ctes,
)

_GRAPH = f"{HISTORY}, {build_graph_ctes('history')}"
_STORED_DEGREES = f"WITH {SNAPSHOT}, {DEGREES}"
_STORED_COMPONENTS = f"""
WITH RECURSIVE
vertices AS (SELECT 0 AS scope, id FROM snapshot_vertices WHERE id IS NOT NULL),
edges AS (
    SELECT 0 AS scope, src, dst FROM snapshot_edges
    WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)
), {COMPONENTS}"""

TOTAL_DEGREES = f"{_STORED_DEGREES} SELECT id, degree FROM degrees"

DIRECTED_DEGREES = f"{_STORED_DEGREES} SELECT id, out_degree, in_degree FROM degrees"

OUT_DEGREES = """
SELECT src AS id, count(*) AS out_degree FROM snapshot_edges WHERE src IS NOT NULL GROUP BY src
"""

IN_DEGREES = """
SELECT dst AS id, count(*) AS in_degree FROM snapshot_edges WHERE dst IS NOT NULL GROUP BY dst
"""

VERTICES_WITH_DEGREES = f"""
{_STORED_DEGREES}
SELECT id, type, label, coalesce(out_degree, 0) AS out_degree,
       coalesce(in_degree, 0) AS in_degree, coalesce(degree, 0) AS degree
FROM vertices LEFT JOIN degrees USING (id)
WHERE id IS NOT NULL
"""

DEGREE_DISTRIBUTION = f"""
SELECT type, degree, count(DISTINCT id) AS vertex_count,
       sum(vertex_count) OVER (PARTITION BY type ORDER BY degree DESC)
           / sum(vertex_count) OVER (PARTITION BY type) AS share_at_least
FROM ({VERTICES_WITH_DEGREES})
GROUP BY type, degree
"""

TOP_PRODUCTS = """
SELECT label AS product_cat,
       CAST(row_number() OVER (PARTITION BY label ORDER BY count(dst) DESC, id) AS INTEGER) AS rank,
       id AS product_id, count(dst) AS in_degree,
       count(*) FILTER (relationship = 'ACHAT') AS purchase_edges,
       count(*) FILTER (relationship = 'PROPOSE') AS offer_edges
FROM (SELECT DISTINCT * FROM snapshot_vertices) LEFT JOIN snapshot_edges ON dst = id
WHERE type = 'PRODUCT' AND id IS NOT NULL AND label IS NOT NULL
GROUP BY label, id
QUALIFY rank <= 10
"""

COMPONENT_TABLE = f"""
WITH RECURSIVE {_GRAPH}, {COMPONENTS}
SELECT id, type, label, component FROM vertices JOIN components USING (id)
"""

COMPONENT_COUNT = f"""
{_STORED_COMPONENTS} SELECT count(DISTINCT component) AS component_count FROM components
"""

COMPONENT_ORIGINS = f"""
SELECT now.component, count(*) AS id_count, count(*) - count(before.id) AS new_ids,
       count(DISTINCT before.component) AS old_components,
       CASE old_components WHEN 0 THEN 'new' WHEN 1 THEN 'continued' ELSE 'merged' END AS origin
FROM (SELECT DISTINCT id, component FROM ({COMPONENT_TABLE})) AS now
LEFT JOIN ({_STORED_COMPONENTS} SELECT id, component FROM components) AS before USING (id)
GROUP BY now.component
"""

COMPONENT_SIZES = f"""
{_STORED_COMPONENTS}
SELECT component_size, count(*) AS component_count
FROM (SELECT count(*) AS component_size FROM components GROUP BY component)
GROUP BY ALL
"""

SLOT_INDICATORS = f"""
WITH RECURSIVE {HISTORY},
slotted AS (SELECT *, time_bucket(INTERVAL 5 SECOND, landed_at) AS slot_start FROM history),
{build_graph_ctes('slotted', 'slot_start')}, {COMPONENTS}
SELECT slot_start, count(*) AS event_count,
       (SELECT count(*) FROM vertices WHERE scope = slot_start) AS vertex_count,
       (SELECT count(*) FROM edges WHERE scope = slot_start) AS edge_count,
       (SELECT count(DISTINCT component) FROM components WHERE scope = slot_start)
           AS component_count
FROM slotted
GROUP BY slot_start
"""

PURCHASE_NETWORKS = f"""
WITH RECURSIVE {HISTORY},
purchases AS (SELECT * FROM history WHERE action_type = 'ACHAT' AND product_id IS NOT NULL),
{build_graph_ctes('purchases')}, {COMPONENTS}
SELECT component, count(DISTINCT user_id) AS buyers, count(DISTINCT seller_id) AS sellers,
       count(DISTINCT product_id) AS products, count(*) AS purchase_count,
       {TOTAL_VALUE} AS purchase_value
FROM purchases JOIN components ON id = product_id
GROUP BY ALL
"""

PAGERANK = f"""
WITH RECURSIVE {_GRAPH}, {NEIGHBOURS},
scores (iteration, id, links, score) AS (
    SELECT 0, id, count(*), CAST(1 AS DOUBLE) FROM neighbours GROUP BY id
    UNION ALL
    SELECT iteration + 1, neighbour, count(*), 0.15 + 0.85 * sum(score / links)
    FROM scores JOIN neighbours USING (id)
    WHERE iteration < 20
    GROUP BY iteration, neighbour
)
SELECT id, links AS neighbours, score FROM scores WHERE iteration = 20
"""

COMMUNITIES = f"""
WITH RECURSIVE {VISITS},
votes (voter, voter_type, id, type) AS (
    SELECT product_id, 'PRODUCT', user_id, 'USER' FROM visits
    UNION ALL SELECT user_id, 'USER', product_id, 'PRODUCT' FROM visits
),
labels (turn, id, type, community) AS (
    SELECT DISTINCT 0, product_id, 'PRODUCT', product_id FROM visits
    UNION ALL
    SELECT turn + 1, votes.id, votes.type, community
    FROM labels JOIN votes ON voter = labels.id AND voter_type = labels.type
    WHERE turn < 10
    GROUP BY turn, votes.id, votes.type, community
    QUALIFY row_number() OVER (PARTITION BY votes.id ORDER BY count(*) DESC, community) = 1
)
SELECT id, type, community FROM labels WHERE turn >= 9
"""

DENSE_CORE = f"""
WITH RECURSIVE {_GRAPH}, {NEIGHBOURS},
peeled (id, core_degree, links) USING KEY (id) AS (
    SELECT id, count(*), count(*) FROM neighbours GROUP BY id
    UNION ALL
    SELECT held.id, held.core_degree - count(*), held.links
    FROM peeled AS changed
    JOIN neighbours ON neighbours.id = changed.id
    JOIN recurring.peeled AS held ON held.id = neighbour
    WHERE changed.core_degree < 3 AND held.core_degree >= 3
    GROUP BY held.id, held.core_degree, held.links
)
SELECT id, core_degree, links AS neighbours FROM peeled WHERE core_degree >= 3
"""

SELLER_NEIGHBOURHOOD = f"""
WITH RECURSIVE {_GRAPH}, {NEIGHBOURS},
origin AS (
    SELECT seller_id FROM history WHERE seller_id IS NOT NULL
    GROUP BY seller_id ORDER BY count(DISTINCT product_id) DESC, seller_id LIMIT 1
),
walks (id, hops, via) AS (
    SELECT seller_id, 0, CAST(NULL AS VARCHAR) FROM origin
    UNION ALL
    SELECT neighbour, hops + 1, min(id) FROM walks JOIN neighbours USING (id)
    WHERE hops < 4
    GROUP BY neighbour, hops
)
SELECT * FROM walks QUALIFY hops = min(hops) OVER (PARTITION BY id)
"""

RELATED_PRODUCTS = f"""
WITH {VISITS},
sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM visits),
scored AS (
    SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized AS a JOIN sized AS b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT product_id,
       CAST(row_number() OVER (
           PARTITION BY product_id ORDER BY jaccard DESC, related_id
       ) AS INTEGER) AS rank,
       related_id, shared_users, jaccard
FROM scored
QUALIFY rank <= 5
"""

SIMILAR_USERS = f"""
WITH {VISITS},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM visits QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
"""

COMMUNITY_PROFILES = f"""
WITH members AS MATERIALIZED ({COMMUNITIES}), {VISITS},
links AS (
    SELECT u.community AS of_user, p.community AS of_product
    FROM visits
    JOIN members AS u ON u.type = 'USER' AND u.id = user_id
    JOIN members AS p ON p.type = 'PRODUCT' AND p.id = product_id
),
profiles AS (
    SELECT community, count(*) FILTER (type = 'USER') AS users,
           count(*) FILTER (type = 'PRODUCT') AS products,
           (SELECT count(*) FROM links WHERE of_user = community) AS user_links,
           (SELECT count(*) FROM links WHERE of_product = community) AS product_links,
           (
               SELECT count(*) FROM links WHERE of_user = community AND of_product = of_user
           ) AS inner_links,
           (SELECT count(*) FROM links) AS total
    FROM members GROUP BY community
)
SELECT * EXCLUDE (total),
       inner_links / total - (user_links / total) * (product_links / total) AS modularity
FROM profiles
"""
