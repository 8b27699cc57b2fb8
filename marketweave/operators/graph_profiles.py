"""Graph summary statistics: degree distributions, hubs and connected components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.columns import (
    explode_structs,
    is_action,
    all_not_null,
    make_struct,
)
from marketweave.functions.frames import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_num_partitions,
    union_all,
)
from marketweave.functions.money import money_sum
from marketweave.functions.times import period_index
from marketweave.model import OFFER, PRODUCT, PURCHASE, USER, VERTEX_TYPES
from marketweave.operators.components import (
    compute_connected_components,
    get_component_ids,
    compute_component_sizes,
    count_components_in_array,
)
from marketweave.operators.graph import (
    ID_COLUMNS,
    Graph,
    build_event_links,
    filter_vertices_by_type,
    vertex_record,
    with_degrees,
)
from marketweave.operators.ordering import top_k_per_group
from marketweave.operators.skew import HotKeys, lookup_join


def compute_degree_histogram(graph: Graph) -> DataFrame:
    """Count ids per vertex type and degree, along with the share having at least that degree."""
    vertex_degrees = with_degrees(
        graph.vertices.select("id", "type").distinct(), graph.edges
    )
    counts = vertex_degrees.groupBy("type", "degree").agg(
        F.count("*").alias("vertex_count")
    )
    # A graph with m edges has at most 2 * sqrt(m) distinct degrees, so these windows stay small.
    type_window = Window.partitionBy("type")
    cumulative_count = F.sum("vertex_count").over(type_window.orderBy(F.desc("degree")))
    return counts.withColumn(
        "share_at_least", cumulative_count / F.sum("vertex_count").over(type_window)
    )


def get_top_products(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per category by in-degree."""
    products = (
        filter_vertices_by_type(graph.vertices, PRODUCT)
        .filter(all_not_null("id", "label"))
        .distinct()
    )
    in_degrees = graph.edges.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("in_degree"),
        F.count_if(F.col("relationship") == PURCHASE).alias("purchase_edges"),
        F.count_if(F.col("relationship") == OFFER).alias("offer_edges"),
    )
    product_degrees = products.join(in_degrees, "id", "left").fillna(0)
    return top_k_per_group(
        product_degrees, ["label"], [F.desc("in_degree"), "id"], k
    ).select(
        F.col("label").alias("product_cat"),
        "rank",
        F.col("id").alias("product_id"),
        "in_degree",
        "purchase_edges",
        "offer_edges",
    )


def compute_size_histogram(labels: DataFrame) -> DataFrame:
    """Count components by size, given one labelled row per id."""
    sizes = compute_component_sizes(labels)
    return sizes.groupBy("component_size").agg(F.count("*").alias("component_count"))


def compute_component_lineage(
    old_labels: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Trace each component in ``new_labels`` back to the components of its ids in ``old_labels``.

    ``origin`` is ``new``, ``continued`` or ``merged`` when the ids come from zero, one or multiple
    old components, respectively.
    """
    source_count = F.col("old_components")
    origin = (
        F.when(source_count == 0, "new")
        .when(source_count == 1, "continued")
        .otherwise("merged")
    )
    return (
        new_labels.join(
            old_labels.withColumnRenamed("component", "old_component"), "id", "left"
        )
        .groupBy("component")
        .agg(
            F.count("*").alias("id_count"),
            F.count_if(~all_not_null("old_component")).alias("new_ids"),
            F.count_distinct("old_component").alias("old_components"),
        )
        .withColumn("origin", origin)
    )


def profile_communities(user_products: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the size and bipartite modularity of each community in ``members``.

    ``modularity`` is the share of all links inside the community minus the share expected by chance
    (Barber, "Modularity and Community Detection in Bipartite Networks", 2007). The closer the
    column's sum is to 1, the more clearly the marketplace splits into separate markets.
    """
    links = user_products
    for vertex_type, endpoint in ((USER, "user"), (PRODUCT, "product")):
        labels = (
            filter_vertices_by_type(members, vertex_type)
            .select("id", "community")
            .toDF(f"{endpoint}_id", endpoint)
        )
        links = lookup_join(links, labels, f"{endpoint}_id", keys_from=user_products)
    user_community = F.col("user")
    product_community = F.col("product")
    endpoints = [
        make_struct(
            community=user_community,
            side=USER,
            inside=user_community == product_community,
        ),
        make_struct(community=product_community, side=PRODUCT, inside=False),
    ]
    total_links = user_products.agg(F.count("*")).scalar()
    expected_share = (F.col("user_links") / total_links) * (
        F.col("product_links") / total_links
    )
    return (
        union_all(
            [
                members.select("community", "type"),
                links.select(explode_structs(endpoints)),
            ]
        )
        .groupBy("community")
        .agg(
            F.count_if(F.col("type") == USER).alias("users"),
            F.count_if(F.col("type") == PRODUCT).alias("products"),
            F.count_if(F.col("side") == USER).alias("user_links"),
            F.count_if(F.col("side") == PRODUCT).alias("product_links"),
            F.count_if("inside").alias("inner_links"),
        )
        .withColumn("modularity", F.col("inner_links") / total_links - expected_share)
    )


def summarize_purchase_networks(events: DataFrame) -> DataFrame:
    """Return member counts and purchase totals per connected component of the purchase graph."""
    purchases = events.filter(is_action(PURCHASE) & all_not_null("product_id"))
    components = compute_connected_components(
        build_event_links(purchases)
    ).withColumnRenamed("id", "product_id")
    return (
        lookup_join(purchases, components, "product_id")
        .groupBy("component")
        .agg(
            F.count_distinct("user_id").alias("buyers"),
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("product_id").alias("products"),
            F.count("*").alias("purchase_count"),
            money_sum(F.col("price")).alias("purchase_value"),
        )
    )


def compute_slot_metrics(events: DataFrame, slot_seconds: int = 5) -> DataFrame:
    """Compute the graph size and component count of each arrival time slot in a single job.

    Each small slot is processed in one task. Large slots (hot keys) stay distributed.
    """
    slot_events = events.withColumn("slot", period_index("landed_at", slot_seconds))
    if hot_keys := HotKeys.find(slot_events, ["slot"]):
        regular_events, hot_events = hot_keys.split(slot_events)
        metrics = _compute_small_slot_metrics(regular_events).unionByName(
            _compute_large_slot_metrics(hot_events)
        )
    else:
        metrics = _compute_small_slot_metrics(slot_events)
    slot_start = F.timestamp_seconds(F.col("slot") * slot_seconds)
    return metrics.withColumn("slot", slot_start).withColumnRenamed(
        "slot", "slot_start"
    )


def _compute_small_slot_metrics(slot_events: DataFrame) -> DataFrame:
    """Compute metrics for slots that each fit in one task, using a single shuffle."""
    spark = slot_events.sparkSession
    num_partitions = (
        get_shuffle_partitions(spark)
        if is_broadcastable(slot_events)
        else estimate_num_partitions(spark, 2 * slot_events.count())
    )
    user_count, seller_count, product_count = (
        F.size(F.collect_set(F.when(vertex["id"].isNotNull(), vertex))).cast("long")
        for vertex in map(vertex_record, VERTEX_TYPES)
    )
    user_links, seller_links = (
        F.collect_set(make_struct(src=F.col(src_col), dst=F.col("product_id")))
        for src_col in ("user_id", "seller_id")
    )
    offers = F.filter(
        seller_links, lambda link: link["src"].isNotNull() & link["dst"].isNotNull()
    )
    links = F.when(all_not_null("slot"), F.concat(user_links, seller_links))
    return (
        slot_events.repartition(num_partitions, "slot")
        .groupBy("slot")
        .agg(
            F.count("*").alias("event_count"),
            (user_count + seller_count + product_count).alias("vertex_count"),
            (F.count_if(all_not_null("user_id", "product_id")) + F.size(offers)).alias(
                "edge_count"
            ),
            links.alias("links"),
        )
        .withColumn("component_count", count_components_in_array(F.col("links")))
        .drop("links")
    )


def _compute_large_slot_metrics(slot_events: DataFrame) -> DataFrame:
    """Compute metrics for slots of any size."""
    # Prefix ids with their slot so the same id is a separate vertex in each slot.
    prefixed_ids = {name: F.concat("slot", F.lit("/"), name) for name in ID_COLUMNS}
    prefixed_events = slot_events.withColumns(prefixed_ids)
    components = get_component_ids(build_event_links(prefixed_events)).select(
        F.substring_index("component", "/", 1).cast("long").alias("slot"),
        F.lit("component").alias("type"),
    )
    # One more scan gives the other metrics: total events and actions, distinct vertices and offers.
    offer = make_struct(id=F.col("seller_id"), type=OFFER, label=F.col("product_id"))
    action, event = (
        make_struct(id="", type=record_type, label="")
        for record_type in ("action", "event")
    )
    structs = [
        *map(vertex_record, VERTEX_TYPES),
        F.when(all_not_null("product_id"), offer),
        F.when(all_not_null("user_id", "product_id"), action),
        event,
    ]
    records = slot_events.select("slot", explode_structs(structs)).filter(
        all_not_null("id")
    )
    record_type = F.col("type")
    row_count = F.col("count")
    edge_count = F.when(record_type == "action", row_count).otherwise(
        (record_type == OFFER).cast("long")
    )
    return (
        union_all([records.groupBy(*records.columns).count(), components])
        .groupBy("slot")
        .agg(
            F.sum(F.when(record_type == "event", row_count)).alias("event_count"),
            F.count_if(record_type.isin(*VERTEX_TYPES)).alias("vertex_count"),
            F.sum(edge_count).alias("edge_count"),
            F.count_if(record_type == "component").alias("component_count"),
        )
    )
