"""Integrity checks, edge diffs and incremental deltas for a stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import explode_structs, all_not_null, make_struct
from marketweave.functions.frames import union_all
from marketweave.model import ACTION_TYPES, EDGES, OFFER, PRODUCT
from marketweave.operators.graph import (
    Graph,
    action_edges,
    build_vertices,
    filter_edges_by_vertices,
    offer_edges,
)


def audit_integrity(graph: Graph) -> DataFrame:
    """Run the integrity checks and return the number of ``violations`` per ``check_name``."""
    row_violations, id_violations = (
        counts.unpivot([], counts.columns, "check_name", "violations")
        for counts in (_count_row_violations(graph), _count_id_violations(graph))
    )
    return row_violations.union(id_violations)


def _count_row_violations(graph: Graph) -> DataFrame:
    vertices, edges = graph
    is_known_relationship = F.coalesce(
        F.col("relationship").isin(*ACTION_TYPES, OFFER), F.lit(False)
    )
    matched_edge_count = (
        filter_edges_by_vertices(edges, vertices).agg(F.count("*")).scalar()
    )
    return edges.agg(
        F.count_if(~all_not_null("src", "dst")).alias("null_edge_end"),
        F.count_if(all_not_null("src", "dst")).alias("whole"),
        F.count_if(~is_known_relationship).alias("unknown_relationship"),
    ).select(
        vertices.agg(F.count_if(~all_not_null("id"))).scalar().alias("null_vertex_id"),
        "null_edge_end",
        (F.col("whole") - matched_edge_count).alias("dangling_edge"),
        "unknown_relationship",
    )


def _count_id_violations(graph: Graph) -> DataFrame:
    """Count id-level violations, aggregating a union of both tables to avoid a skewed join."""
    vertex_types = (
        graph.vertices.distinct()
        .groupBy("id", "type")
        .agg(F.count("*").alias("labels"))
        .select("id", "labels", (F.col("type") == PRODUCT).alias("is_product"))
    )
    is_offer = (F.col("relationship") == OFFER) & all_not_null("src")
    endpoints = graph.edges.select(
        explode_structs(
            [
                make_struct(id=F.col("src"), offered=False),
                make_struct(id=F.col("dst"), offered=is_offer),
            ]
        )
    )
    id_stats = (
        union_all([vertex_types, endpoints])
        .filter(all_not_null("id"))
        .groupBy("id")
        .agg(
            F.count("labels").alias("types"),
            F.max("labels").alias("labels"),
            F.count_if(F.col("labels").isNull()).alias("edge_ends"),
            F.count_if("offered").alias("offers"),
            F.bool_or("is_product").alias("is_product"),
        )
    )
    return id_stats.agg(
        F.count_if(F.col("labels") > 1).alias("multi_label_id"),
        F.count_if(F.col("types") > 1).alias("multi_type_id"),
        F.count_if(F.col("edge_ends") == 0).alias("isolated_id"),
        F.count_if(F.col("is_product") & (F.col("offers") == 0)).alias(
            "product_without_offer"
        ),
    )


def diff_edges(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the edges whose row counts differ between two edge tables."""
    combined = union_all(
        [old_edges.withColumn("old", F.lit(1)), new_edges.withColumn("new", F.lit(1))]
    )
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    change_type = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return (
        combined.filter(all_not_null("src", "dst"))
        .groupBy(*EDGES.names)
        .agg(F.count("old").alias("old_count"), F.count("new").alias("new_count"))
        .filter(old_count != new_count)
        .withColumn("change", change_type)
    )


def compute_graph_delta(stored_graph: Graph, events: DataFrame) -> Graph:
    """Return the rows to append to a stored graph: new vertex rows, new offers and all actions."""
    existing_offers = stored_graph.edges.filter(F.col("relationship") == OFFER)
    return Graph(
        build_vertices(events).exceptAll(stored_graph.vertices),
        action_edges(events).unionByName(
            offer_edges(events).exceptAll(existing_offers)
        ),
    )
