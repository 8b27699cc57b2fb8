"""The marketplace graph: users act on products, and sellers offer them.

Functions that take ``group_cols`` preserve those columns and treat each combination of their
values as a separate graph.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import explode_structs, all_not_null, make_struct
from marketweave.model import ACTION_TYPES, OFFER, PRODUCT, SELLER, USER, VERTEX_TYPES
from marketweave.operators.skew import lookup_join

# Event columns that hold vertex ids, and all columns required to build a graph.
ID_COLUMNS = ("user_id", "seller_id", "product_id")
GRAPH_COLUMNS = (*ID_COLUMNS, "user_city", "product_cat", "action_type")

# Event columns for each vertex type: (id, label).
_VERTEX_COLUMNS = {
    USER: ("user_id", "user_city"),
    SELLER: ("seller_id", "seller_id"),
    PRODUCT: ("product_id", "product_cat"),
}


class Graph(NamedTuple):
    """Vertex rows (``id``, ``type``, ``label``) and edges (``src``, ``dst``, ``relationship``)."""

    vertices: DataFrame
    edges: DataFrame


def sightings(
    events: DataFrame,
    keep_cols: Sequence[str] = (),
    types: Iterable[str] = VERTEX_TYPES,
) -> DataFrame:
    """Explode each event into one vertex row per user, seller and product it references."""
    return events.select(*keep_cols, explode_structs(map(vertex_record, types))).filter(
        all_not_null("id")
    )


def vertex_record(vertex_type: str) -> Column:
    """Return an event's vertex of the given type as a struct."""
    id_column, label_column = _VERTEX_COLUMNS[vertex_type]
    return make_struct(id=F.col(id_column), type=vertex_type, label=F.col(label_column))


def build_vertices(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    types: Iterable[str] = VERTEX_TYPES,
) -> DataFrame:
    """Return distinct vertex rows. An id with multiple labels or types has multiple rows."""
    return sightings(events, group_cols, types).distinct()


def action_edges(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one user-to-product edge per event, with the action type as its relationship."""
    return events.filter(all_not_null("user_id", "product_id")).select(
        *group_cols,
        F.col("user_id").alias("src"),
        F.col("product_id").alias("dst"),
        F.col("action_type").alias("relationship"),
    )


def offer_edges(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one seller-to-product edge per distinct pair."""
    pairs = events.select(
        *group_cols, F.col("seller_id").alias("src"), F.col("product_id").alias("dst")
    )
    return (
        pairs.filter(all_not_null("src", "dst"))
        .distinct()
        .withColumn("relationship", F.lit(OFFER))
    )


def build_tagged_edges(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Union action and offer edges with an ``is_offer`` flag, as action types can be any string."""
    actions = action_edges(events, group_cols).withColumn("is_offer", F.lit(False))
    return actions.unionByName(
        offer_edges(events, group_cols).withColumn("is_offer", F.lit(True))
    )


def build_edges(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the union of action and offer edges."""
    return build_tagged_edges(events, group_cols).drop("is_offer")


def build_graph(events: DataFrame, group_cols: Sequence[str] = ()) -> Graph:
    """Build a graph from events."""
    return Graph(build_vertices(events, group_cols), build_edges(events, group_cols))


def degrees(edges: DataFrame) -> DataFrame:
    """Return the out-, in- and total degree of each id with an edge, counting parallel edges."""
    endpoints = explode_structs(
        [
            make_struct(id=F.col("src"), leaves=True),
            make_struct(id=F.col("dst"), leaves=False),
        ]
    )
    return (
        edges.select(endpoints)
        .filter(all_not_null("id"))
        .groupBy("id")
        .agg(
            F.count_if("leaves").alias("out_degree"),
            F.count_if(~F.col("leaves")).alias("in_degree"),
            F.count("*").alias("degree"),
        )
    )


def with_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return vertex rows with a non-null id and their degrees, using 0 for isolated vertices."""
    joined = vertices.filter(all_not_null("id")).join(degrees(edges), "id", "left")
    return joined.fillna(0, ["out_degree", "in_degree", "degree"])


def get_row_kinds(graph: Graph, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the ``table_name`` and ``kind`` (type or relationship) of each vertex and edge row."""
    vertices = graph.vertices.select(*group_cols, F.lit("vertices"), "type")
    edges = graph.edges.select(*group_cols, F.lit("edges"), "relationship")
    return vertices.union(edges).toDF(*group_cols, "table_name", "kind")


def compute_graph_size(graph: Graph, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count vertex rows and edges."""
    is_vertex = F.col("table_name") == "vertices"
    counts = F.count_if(is_vertex).alias("vertex_count"), F.count_if(~is_vertex).alias(
        "edge_count"
    )
    return get_row_kinds(graph, group_cols).groupBy(*group_cols).agg(*counts)


def filter_vertices_by_type(vertices: DataFrame, vertex_type: str) -> DataFrame:
    """Keep vertex rows of the given type."""
    return vertices.filter(F.col("type") == vertex_type)


def filter_edges_by_action(
    edges: DataFrame, actions: Iterable[str] = ACTION_TYPES
) -> DataFrame:
    """Keep edges for the given actions. Offer edges are always kept."""
    return edges.filter(F.col("relationship").isin(*actions, OFFER))


def filter_edges_by_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep edges with both endpoints in ``vertices``, including parallel edges."""
    ids = vertices.select("id").distinct()
    filtered = edges
    for endpoint in ("dst", "src"):
        filtered = lookup_join(
            filtered, ids.toDF(endpoint), endpoint, "left_semi", keys_from=edges
        )
    return filtered.select(*edges.columns)


def build_event_links(events: DataFrame) -> DataFrame:
    """Link each event's user and seller (``src``) to its product (``dst``), keeping nulls."""
    product = F.col("product_id")
    return events.select(
        explode_structs(
            make_struct(src=F.col(src_col), dst=product)
            for src_col in ("user_id", "seller_id")
        )
    )


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Expand each link (``src``, ``dst``) into an (``id``, ``neighbour``) row per direction."""
    src, dst = F.col("src"), F.col("dst")
    return links.select(
        explode_structs(
            [make_struct(id=src, neighbour=dst), make_struct(id=dst, neighbour=src)]
        )
    )


def build_neighbour_pairs(events: DataFrame) -> DataFrame:
    """Build undirected (``id``, ``neighbour``) adjacency rows without duplicates or self-loops."""
    links = build_event_links(events).filter(F.col("src") != F.col("dst"))
    canonical = links.select(F.least("src", "dst"), F.greatest("src", "dst")).toDF(
        "src", "dst"
    )
    return symmetrize_links(canonical.distinct())


def get_user_product_pairs(events: DataFrame) -> DataFrame:
    """Return distinct non-null (``user_id``, ``product_id``) pairs."""
    return (
        events.select("user_id", "product_id")
        .filter(all_not_null("user_id", "product_id"))
        .distinct()
    )
