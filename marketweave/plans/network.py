"""Graph analytics jobs: centrality, connected components, communities and similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.operators import (
    components,
    graph,
    graph_profiles,
    propagation,
    sales,
    similarity,
)
from marketweave.plans.inputs import interactions, save, read_stored_graph
from marketweave.sources.scratch import materialize


def total_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total degree of each id in the stored graph."""
    return graph.degrees(read_stored_graph(spark, data_dir).edges).select(
        "id", "degree"
    )


def directed_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree and in-degree of each id in the stored graph, defaulting to 0."""
    return graph.degrees(read_stored_graph(spark, data_dir).edges).drop("degree")


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each id with outgoing edges in the stored graph."""
    return (
        directed_degrees(spark, data_dir)
        .filter(F.col("out_degree") > 0)
        .drop("in_degree")
    )


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree of each id with incoming edges in the stored graph."""
    return (
        directed_degrees(spark, data_dir)
        .filter(F.col("in_degree") > 0)
        .drop("out_degree")
    )


def vertices_with_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vertex rows with their degrees, using 0 for isolated vertices."""
    return graph.with_degrees(*read_stored_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree distribution per vertex type in the stored graph, including hubs."""
    return graph_profiles.compute_degree_histogram(read_stored_graph(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by in-degree for each category in the stored graph."""
    return graph_profiles.get_top_products(read_stored_graph(spark, data_dir))


def component_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every vertex in the event history with its connected component label."""
    events = interactions(spark, data_dir)
    labelled_df = components.label_vertices(
        graph.build_vertices(events), graph.build_event_links(events)
    )
    return save(labelled_df, output_dir, "snapshot_components")


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connected components in the stored graph."""
    return components.count_components(
        components.label_stored_graph(read_stored_graph(spark, data_dir))
    )


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored graph's component size histogram, a measure of market fragmentation."""
    labels = components.label_stored_graph(read_stored_graph(spark, data_dir))
    return graph_profiles.compute_size_histogram(labels)


def component_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify components of the new events as new, continued or merged against the stored graph."""
    old_labels = components.label_stored_graph(read_stored_graph(spark, data_dir))
    new_labels = components.compute_connected_components(
        graph.build_event_links(interactions(spark, data_dir))
    )
    return graph_profiles.compute_component_lineage(old_labels, new_labels)


def slot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph metrics independently for each five-second batch of the event history."""
    return graph_profiles.compute_slot_metrics(interactions(spark, data_dir))


def purchase_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member counts and turnover for each connected component of the purchase graph."""
    return graph_profiles.summarize_purchase_networks(interactions(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of every user, seller and product."""
    return propagation.pagerank(
        graph.build_neighbour_pairs(interactions(spark, data_dir))
    )


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the user-product graph using label propagation."""
    return propagation.detect_communities(
        graph.get_user_product_pairs(interactions(spark, data_dir))
    )


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and modularity of each community."""
    edges = materialize(
        graph.get_user_product_pairs(interactions(spark, data_dir)), "links"
    )
    return graph_profiles.profile_communities(
        edges, propagation.detect_communities(edges)
    )


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-core: the maximal subgraph where every vertex has at least three neighbours."""
    return propagation.compute_k_core(
        graph.build_neighbour_pairs(interactions(spark, data_dir))
    )


def seller_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vertices within four hops of the largest seller, with shortest-path predecessors."""
    events = interactions(spark, data_dir)
    return propagation.find_k_hop_neighbours(
        graph.build_neighbour_pairs(events), sales.get_largest_seller(events)
    )


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five related products by Jaccard similarity of their user sets."""
    return similarity.find_similar_products(
        graph.get_user_product_pairs(interactions(spark, data_dir))
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with similar product sets, such as competing buyers or duplicate accounts."""
    return similarity.find_similar_users(
        graph.get_user_product_pairs(interactions(spark, data_dir))
    )
