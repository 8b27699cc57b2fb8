"""Jobs that compute dashboard data from the stored graph and metrics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions import styling
from marketweave.model import ACTION_TYPES, PURCHASE, USER
from marketweave.operators import dashboard, graph
from marketweave.plans.inputs import (
    read_landing_lines,
    metric_updates,
    resolve_output_dir,
    read_stored_graph,
)
from marketweave.sources.landing import parse_events
from marketweave.sources.scratch import materialize
from marketweave.sources.tables import freshness, table_path
from marketweave.streaming.graph import GraphStore

OUTPUT_TABLES = (
    "snapshot_vertices",
    "snapshot_edges",
    "metric_updates",
    "snapshot_degrees",
)


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for a dashboard refresh: totals, action mix, top cities and timeline."""
    return dashboard.figures(
        read_stored_graph(spark, data_dir), metric_updates(spark, data_dir)
    )


def figures_from_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: parse raw JSON, write the graph and compute its metrics."""
    store = GraphStore(
        spark, resolve_output_dir(spark, output_dir, "landed-graph"), indicators=()
    )
    events = parse_events(read_landing_lines(spark, data_dir)).select(
        *graph.GRAPH_COLUMNS
    )
    store.publish(materialize(events, "events"), store.next_batch())
    return dashboard.compute_panel_metrics(store.current())


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, sellers, products and edges, returning 0 if a table has no data."""
    snapshot = read_stored_graph(spark, data_dir)
    counts = dashboard.totals(
        snapshot if dashboard.has_data(snapshot) else dashboard.blank(snapshot)
    )
    return counts.withColumnRenamed("edges", "edge_count")


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's count and share of the stored edges, in descending order."""
    action_counts = dashboard.action_mix(read_stored_graph(spark, data_dir).edges)
    return action_counts.orderBy(F.desc("action_count"), "action")


def top_cities(
    spark: SparkSession, data_dir: str, k: int = dashboard.TOP_CITIES_LIMIT
) -> DataFrame:
    """Return the top cities by user row count in the stored graph, in descending order."""
    cities = dashboard.get_top_labels(
        read_stored_graph(spark, data_dir).vertices, USER, k
    )
    return cities.toDF("city", "user_count")


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and last write time of each output table, if it exists."""
    return freshness(
        spark, {name: table_path(data_dir, name) for name in OUTPUT_TABLES}
    )


def graph_view(
    spark: SparkSession, data_dir: str, actions: Iterable[str] = ACTION_TYPES
) -> DataFrame:
    """Build a labelled, styled view of the highest-degree vertex rows and their edges."""
    return dashboard.build_graph_view(read_stored_graph(spark, data_dir), actions)


def vertex_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of vertex rows, unbiased by type, to preview a large graph."""
    return dashboard.sample_vertices(read_stored_graph(spark, data_dir).vertices)


def chosen_edges(
    spark: SparkSession, data_dir: str, actions: Iterable[str] = (PURCHASE,)
) -> DataFrame:
    """Filter the stored edges by action, always keeping seller offer edges."""
    return graph.filter_edges_by_action(
        read_stored_graph(spark, data_dir).edges, actions
    )


def chosen_vertices(
    spark: SparkSession, data_dir: str, vertex_type: str = USER
) -> DataFrame:
    """Filter the stored vertex rows by type."""
    return graph.filter_vertices_by_type(
        read_stored_graph(spark, data_dir).vertices, vertex_type
    )


def main_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored edges among sellers, the top ten cities and the top three categories."""
    return dashboard.filter_top_market_edges(read_stored_graph(spark, data_dir))


def vertex_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a short display label to each stored vertex row."""
    return read_stored_graph(spark, data_dir).vertices.withColumn(
        "short_label", styling.short_label()
    )


def vertex_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a tooltip to each stored vertex row."""
    return read_stored_graph(spark, data_dir).vertices.withColumn(
        "title", styling.vertex_title()
    )


def graph_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colour and size of each stored vertex row and the colour of each stored edge."""
    vertices, edges = read_stored_graph(spark, data_dir)
    vertex_styles = vertices.select(
        F.lit("node"),
        "id",
        F.lit(None),
        "type",
        styling.vertex_color(),
        styling.vertex_size(),
    )
    edge_styles = edges.select(
        F.lit("edge"), *edges.columns, styling.edge_color(), F.lit(None)
    )
    return vertex_styles.union(edge_styles).toDF(
        "kind", "id", "dst", "type", "color", "size"
    )
