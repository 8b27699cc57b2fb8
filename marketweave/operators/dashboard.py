"""Metrics and graph visualization data for the dashboard.

Metrics count vertex rows, not distinct ids: a user seen in two cities counts in both.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions import styling
from marketweave.functions.columns import explode_structs, all_not_null, make_struct
from marketweave.functions.frames import union_all
from marketweave.model import ACTION_TYPES, PRODUCT, SELLER, USER, VERTICES
from marketweave.operators.graph import (
    Graph,
    filter_edges_by_vertices,
    filter_edges_by_action,
    filter_vertices_by_type,
    with_degrees,
)
from marketweave.operators.metrics import get_latest_batch
from marketweave.sources.scratch import materialize

TOP_CITIES_LIMIT = 10
MAX_DISPLAY_VERTICES = 100


def totals(graph: Graph) -> DataFrame:
    """Return one row with the counts of ``users``, ``sellers``, ``products`` and ``edges``."""
    vertex_types = graph.vertices.select("type", F.lit(False).alias("is_edge"))
    return vertex_types.union(graph.edges.select(F.lit(None), F.lit(True))).agg(
        F.count_if(F.col("type") == USER).alias("users"),
        F.count_if(F.col("type") == SELLER).alias("sellers"),
        F.count_if(F.col("type") == PRODUCT).alias("products"),
        F.count_if("is_edge").alias("edges"),
    )


def action_mix(edges: DataFrame) -> DataFrame:
    """Return the edge count of each known action that occurs, and its share of all such edges."""
    known_edges = edges.filter(F.col("relationship").isin(*ACTION_TYPES))
    return compute_action_shares(known_edges, "relationship").filter(
        F.col("action_count") > 0
    )


def compute_action_shares(
    df: DataFrame, action_col: str, group_cols: Iterable[str] = ()
) -> DataFrame:
    """Return the count and share of each known action in ``action_col``, per group."""
    counts = df.groupBy(*group_cols).agg(
        *(
            F.count_if(F.col(action_col) == action).alias(action)
            for action in ACTION_TYPES
        )
    )
    total = sum(F.col(action) for action in ACTION_TYPES)
    shares = (
        make_struct(
            action=action, action_count=F.col(action), share=F.try_divide(action, total)
        )
        for action in ACTION_TYPES
    )
    return counts.select(*group_cols, explode_structs(shares))


def get_top_labels(vertices: DataFrame, vertex_type: str, k: int) -> DataFrame:
    """Return the top ``k`` labels of a vertex type with their ``count``, breaking ties by label."""
    counts = (
        filter_vertices_by_type(vertices, vertex_type)
        .filter(all_not_null("label"))
        .groupBy("label")
        .count()
    )
    return counts.orderBy(F.desc("count"), "label").limit(k)


def has_data(graph: Graph) -> bool:
    """Return whether both tables have rows. The dashboard does not display a partial graph."""
    return not (graph.vertices.isEmpty() or graph.edges.isEmpty())


def blank(graph: Graph) -> Graph:
    """Return an empty graph with the same schemas."""
    return Graph(graph.vertices.limit(0), graph.edges.limit(0))


def compute_panel_metrics(graph: Graph) -> DataFrame:
    """Return (``panel``, ``item``, ``value``) rows for ``kpi``, ``actions`` and ``cities``."""
    kpis = totals(graph)
    panels = {
        "kpi": kpis.unpivot([], kpis.columns, "item", "value"),
        "actions": action_mix(graph.edges).select("action", "action_count"),
        "cities": get_top_labels(graph.vertices, USER, TOP_CITIES_LIMIT),
    }
    return union_all(
        df.select(F.lit(panel), "*").toDF("panel", "item", "value")
        for panel, df in panels.items()
    )


def figures(graph: Graph, metric_updates: DataFrame) -> DataFrame:
    """Return all metrics for one refresh: the graph panels and the latest batch's ``timeline``."""
    if not has_data(graph):
        graph = blank(graph)
        metric_updates = metric_updates.limit(0)
    timeline = get_latest_batch(metric_updates).select(
        F.lit("timeline").alias("panel"),
        F.col("action_type").alias("item"),
        "window_start",
        "product_cat",
        F.col("action_count").alias("value"),
    )
    return union_all([timeline, compute_panel_metrics(graph)])


def sample_vertices(
    vertices: DataFrame, limit: int = MAX_DISPLAY_VERTICES
) -> DataFrame:
    """Sample vertex rows deterministically, ordering by id hash to avoid bias towards any type."""
    return (
        vertices.filter(all_not_null("id"))
        .orderBy(F.md5("id"), "id", "label", "type")
        .limit(limit)
    )


def get_top_vertices_by_degree(
    graph: Graph, limit: int = MAX_DISPLAY_VERTICES
) -> DataFrame:
    """Return the vertex rows whose ids have the highest degree."""
    ranked = with_degrees(*graph).orderBy(F.desc("degree"), "id", "type", "label")
    return ranked.limit(limit).select(*VERTICES.names)


def build_graph_view(
    graph: Graph,
    actions: Iterable[str] = ACTION_TYPES,
    max_vertices: int = MAX_DISPLAY_VERTICES,
) -> DataFrame:
    """Label and style the highest-degree vertices and the selected edges between them."""
    top_vertices = materialize(
        get_top_vertices_by_degree(graph, max_vertices), "drawn-vertices"
    )
    nodes = top_vertices.select(
        F.lit("node").alias("kind"),
        "id",
        F.lit(None).cast("string").alias("dst"),
        styling.short_label().alias("label"),
        styling.vertex_title().alias("title"),
        styling.vertex_color().alias("color"),
        styling.vertex_size().alias("size"),
    )
    edges = filter_edges_by_vertices(
        filter_edges_by_action(graph.edges, actions), top_vertices
    ).select(
        F.lit("edge").alias("kind"),
        F.col("src").alias("id"),
        "dst",
        F.col("relationship").alias("title"),
        styling.edge_color().alias("color"),
    )
    return union_all([nodes, edges])


def filter_top_market_edges(
    graph: Graph, num_cities: int = TOP_CITIES_LIMIT, num_categories: int = 3
) -> DataFrame:
    """Keep edges among sellers, users in the top cities and products in the top categories."""
    vertices = graph.vertices
    members = filter_vertices_by_type(vertices, SELLER)
    for vertex_type, k in ((USER, num_cities), (PRODUCT, num_categories)):
        top_labels = F.broadcast(get_top_labels(vertices, vertex_type, k))
        members = members.unionByName(
            filter_vertices_by_type(vertices, vertex_type).join(
                top_labels, "label", "semi"
            )
        )
    return filter_edges_by_vertices(
        graph.edges, materialize(members.select("id"), "market-members")
    )
