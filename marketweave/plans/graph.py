"""Jobs that build graph tables from the event history, and maintain and validate stored graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.frames import union_all
from marketweave.model import PRODUCT, SELLER, USER
from marketweave.operators import graph, graph_quality
from marketweave.plans.inputs import (
    interactions,
    resolve_output_dir,
    save,
    read_stored_graph,
)
from marketweave.streaming.graph import GraphStore, IncrementalGraph


def vertex_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled user, seller and product vertices from the event history."""
    vertices = graph.build_vertices(interactions(spark, data_dir))
    return save(vertices, output_dir, "snapshot_vertices")


def edge_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the user action and seller offer edges from the event history."""
    return save(
        graph.build_edges(interactions(spark, data_dir)), output_dir, "snapshot_edges"
    )


def degree_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the out-degree, in-degree and total degree per vertex of the event history graph."""
    edges = graph.build_edges(interactions(spark, data_dir))
    return save(graph.degrees(edges), output_dir, "snapshot_degrees")


def history_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full event history graph as the current snapshot and summarize its four tables."""
    store = GraphStore(spark, resolve_output_dir(spark, output_dir, "snapshot"))
    batch_id = store.next_batch()
    store.publish(interactions(spark, data_dir), batch_id)
    return store.summaries().filter(F.col("batch_id") == batch_id).drop("batch_id")


def united_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the distinct user, seller and product vertices from the event history."""
    # Each input is already deduplicated and has its own vertex type, so no extra shuffle is needed.
    vertex_builders = (user_vertices, seller_vertices, product_vertices)
    return union_all(builder(spark, data_dir) for builder in vertex_builders)


def tagged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action and offer edges from the event history, with an ``is_offer`` flag."""
    return graph.build_tagged_edges(interactions(spark, data_dir))


def user_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user vertices from the event history, labelled by city."""
    return graph.build_vertices(interactions(spark, data_dir), types=[USER])


def seller_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller vertices from the event history."""
    return graph.build_vertices(interactions(spark, data_dir), types=[SELLER])


def product_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product vertices from the event history, labelled by category."""
    return graph.build_vertices(interactions(spark, data_dir), types=[PRODUCT])


def vertex_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed vertex row, with event time, per user, seller or product occurrence."""
    return graph.sightings(interactions(spark, data_dir), ["event_time"])


def action_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one user-to-product edge per stored event."""
    return graph.action_edges(interactions(spark, data_dir))


def offer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per distinct seller-product pair in the event history."""
    return graph.offer_edges(interactions(spark, data_dir))


def history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertex rows and edges in the event history graph."""
    return graph.compute_graph_size(graph.build_graph(interactions(spark, data_dir)))


def history_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by type and edges by relationship in the event history graph."""
    row_kinds = graph.get_row_kinds(graph.build_graph(interactions(spark, data_dir)))
    return row_kinds.groupBy("table_name", "kind").agg(F.count("*").alias("row_count"))


def merged_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the events into a copy of the stored graph and count existing and added rows.

    Deliveries are tracked by source file: a rerun with the same ``output_dir`` merges only the
    event table's new files, and is a no-op if there are none.
    """
    store = IncrementalGraph(
        spark, resolve_output_dir(spark, output_dir, "merged-graph")
    )
    store.seed(read_stored_graph(spark, data_dir))
    store.merge_new_files(interactions(spark, data_dir))
    return (
        graph.get_row_kinds(store.tables(), ["batch_id"])
        .groupBy("table_name", "kind")
        .agg(
            F.count_if(F.col("batch_id") == 0).alias("stored_rows"),
            F.count_if(F.col("batch_id") > 0).alias("added_rows"),
            F.count("*").alias("merged_rows"),
        )
    )


def edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges added, removed or changed in count relative to the stored graph."""
    new_edges = graph.build_edges(interactions(spark, data_dir))
    return graph_quality.diff_edges(read_stored_graph(spark, data_dir).edges, new_edges)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run integrity checks on the stored vertices and edges."""
    return graph_quality.audit_integrity(read_stored_graph(spark, data_dir))
