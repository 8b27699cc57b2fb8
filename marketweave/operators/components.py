"""Connected components by iterative graph contraction.

Two steps shrink the graph while preserving connectivity:

* *Local contraction* merges the links within each block of a partition. Like a combiner, it needs
  no shuffle, and it leaves at most one row per block for even the highest-degree vertex.
* *Hooking* merges each vertex into the member of its neighbourhood with the lowest hash. For any
  graph topology, this removes a quarter of the vertices in expectation, so long chains take
  a logarithmic number of passes (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
  Local Contractions", 2018).

The steps alternate until the remaining links between merged groups fit in a single block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketweave.functions.columns import all_not_null
from marketweave.operators.graph import (
    Graph,
    symmetrize_links,
    filter_edges_by_vertices,
)
from marketweave.operators.skew import lookup_join
from marketweave.settings import BLOCK_LINKS
from marketweave.sources.scratch import materialize

MAX_PASSES = 100


class ConvergenceError(RuntimeError):
    """The graph was not fully contracted within the allowed number of passes."""


def compute_connected_components(
    links: DataFrame, max_passes: int = MAX_PASSES, link_count: int | None = None
) -> DataFrame:
    """Label each id in ``links`` (``src``, ``dst``) with the smallest id in its component.

    Direction and duplicates are ignored. A link with one null endpoint only adds the other as a
    vertex. Passing ``link_count`` skips the first pass if the graph fits in a single block.
    """
    if link_count is not None and link_count <= BLOCK_LINKS.of(links.sparkSession):
        return _label_single_block(_normalize_null_endpoints(links))
    memberships = _compute_local_components(links)
    if _fits_one_block(memberships):
        return _label_single_block(memberships)
    groups, bridges = _build_groups_and_bridges(memberships)
    return _resolve_labels(groups, _label_bridges(bridges, max_passes))


def start_workers(spark: SparkSession) -> None:
    """Warm up a Python worker so the first graph does not incur seconds of startup latency."""
    self_loop = spark.range(1).selectExpr("string(id) AS src", "string(id) AS dst")
    compute_connected_components(self_loop, link_count=1).count()


def get_component_ids(links: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Return the distinct ``component`` ids without propagating labels to every vertex."""
    memberships = _compute_local_components(links)
    is_root = F.col("id") == F.col("component")
    if _fits_one_block(memberships):
        return _label_single_block(memberships).filter(is_root).select("component")
    _, bridges = _build_groups_and_bridges(memberships)
    non_roots = _label_bridges(bridges, max_passes).filter(~is_root)
    return (
        memberships.filter(is_root).select("component").subtract(non_roots.select("id"))
    )


def count_components_in_array(links: Column) -> Column:
    """Count the components of a graph stored in one row as an array of (``src``, ``dst``).

    A link with one null endpoint only adds the other as a vertex.
    """
    find_roots = _make_root_finder()

    def count_per_graph(graphs: pa.Array) -> pa.Array:
        graph_ids = np.repeat(
            np.arange(len(graphs)), graphs.value_lengths().fill_null(0).to_numpy()
        )
        src, dst = graphs.flatten().flatten()
        endpoints = pa.concat_arrays([pc.coalesce(src, dst), pc.coalesce(dst, src)])
        graph_ids = np.tile(graph_ids, 2)[
            endpoints.is_valid().to_numpy(zero_copy_only=False)
        ]
        codes = endpoints.drop_null().dictionary_encode().indices.to_numpy()
        vertices, indices = np.unique(graph_ids << 32 | codes, return_inverse=True)
        is_root = find_roots(len(vertices), *indices.reshape(2, -1)) == np.arange(
            len(vertices)
        )
        return pa.array(np.bincount(vertices[is_root] >> 32, minlength=len(graphs)))

    return F.arrow_udf(count_per_graph, "long")(links)


def label_vertices(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` to each vertex row. An isolated vertex is its own component."""
    return with_components(vertices, compute_connected_components(links))


def with_components(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component`` from ``labels`` to each vertex row, defaulting to the vertex id."""
    # Even a high-degree vertex has just one row per label, so this join needs no salting.
    labelled = vertices.join(labels, "id", "left")
    return labelled.select(
        *vertices.columns, F.coalesce("component", "id").alias("component")
    )


def label_stored_graph(graph: Graph) -> DataFrame:
    """Return the ``component`` of each vertex id, ignoring edges with an unknown endpoint."""
    ids = graph.vertices.select("id")
    self_loops = ids.select("id", "id").toDF("src", "dst")
    return compute_connected_components(
        filter_edges_by_vertices(graph.edges.select("src", "dst"), ids).union(
            self_loops
        )
    )


def count_components(labels: DataFrame) -> DataFrame:
    """Return one row with the ``component_count`` of labelled ids or vertex rows."""
    return labels.agg(F.count_distinct("component").alias("component_count"))


def compute_component_sizes(labels: DataFrame) -> DataFrame:
    """Count the rows per component in ``labels``."""
    return labels.groupBy("component").agg(F.count("*").alias("component_size"))


def _label_bridges(links: DataFrame, max_passes: int) -> DataFrame:
    mappings: list[DataFrame] = []
    passes = 0
    while not _fits_one_block(links):
        if passes == max_passes:
            raise ConvergenceError(
                f"components are unfinished after {max_passes} passes"
            )
        passes += 1
        parents, contracted = _contract_links(links, seed=passes)
        groups, links = _build_groups_and_bridges(_compute_local_components(contracted))
        mappings += [parents, groups]
    labels = _label_single_block(links)
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = materialize(_resolve_labels(mapping, labels), "labels")
    # Hooking picks an arbitrary representative, so relabel each component with its smallest id.
    min_ids = labels.groupBy("component").agg(F.min("id")).toDF("id", "component")
    return _resolve_labels(labels, min_ids)


def _normalize_null_endpoints(links: DataFrame) -> DataFrame:
    normalized = links.select(F.coalesce("src", "dst"), F.coalesce("dst", "src")).toDF(
        "src", "dst"
    )
    return normalized.filter(all_not_null("src"))


def _compute_local_components(links: DataFrame) -> DataFrame:
    """Return the local ``component`` of each ``id`` in every block that contains it."""
    # A retried task may produce different block boundaries, so materialize for consistent reads.
    return materialize(_label_blocks(_normalize_null_endpoints(links)), "memberships")


def _fits_one_block(links: DataFrame) -> bool:
    return links.count() <= BLOCK_LINKS.of(links.sparkSession)


def _label_single_block(links: DataFrame) -> DataFrame:
    return _label_blocks(links.toDF("src", "dst").coalesce(1))


def _build_groups_and_bridges(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one group per id, and the links between groups that share an id."""
    min_component = F.min("component").over(Window.partitionBy("id"))
    bridges = memberships.select(
        F.col("component").alias("src"), min_component.alias("dst")
    )
    return (
        memberships.groupBy("id").agg(F.min("component").alias("component")),
        materialize(bridges.filter(F.col("src") != F.col("dst")).distinct(), "bridges"),
    )


def _contract_links(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each id's parent after hooking, and the links with endpoints replaced by parents."""
    vertex, neighbour = (
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("priority"), F.col(name).alias("id")
        )
        for name in ("id", "neighbour")
    )
    parent = F.min(F.least(vertex, neighbour))["id"].alias("component")
    parents = materialize(symmetrize_links(links).groupBy("id").agg(parent), "hooks")
    contracted = links
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            contracted,
            parents.withColumnRenamed("id", endpoint),
            endpoint,
            keys_from=links,
        )
        contracted = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return parents, contracted.filter(F.col("src") != F.col("dst"))


def _resolve_labels(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each id's group with that group's label, if it has one."""
    joined = lookup_join(groups, labels.toDF("component", "label"), "component", "left")
    return joined.select("id", F.coalesce("label", "component").alias("component"))


def _make_root_finder() -> Callable[[int, np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps each vertex index to the lowest index in its component."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_roots(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        parent = np.arange(num_vertices)
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            unmerged = parent[src] != parent[dst]
            src = parent[src[unmerged]]
            dst = parent[dst[unmerged]]
        return parent

    return find_roots


def _label_blocks(links: DataFrame) -> DataFrame:
    """Label each id with the smallest id it is connected to within its block of links."""
    block_size = BLOCK_LINKS.of(links.sparkSession)
    find_roots = _make_root_finder()

    def label_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[name] for name in ("src", "dst") for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        ids = encoded.dictionary.take(order)
        ranks = np.argsort(order)
        src, dst = ranks[encoded.indices.to_numpy()].reshape(2, -1)
        roots = find_roots(len(ids), src, dst)
        return pa.record_batch([ids, ids.take(roots)], names=["id", "component"])

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, remaining = [], block_size
        for batch in batches:
            while len(batch) >= remaining:
                yield label_block([*block, batch[:remaining]])
                batch = batch[remaining:]
                block = []
                remaining = block_size
            block.append(batch)
            remaining -= len(batch)
        if remaining < block_size:
            yield label_block(block)

    id_type = links.schema["src"].dataType.simpleString()
    return links.mapInArrow(label_partition, f"id {id_type}, component {id_type}")
