"""Iterative graph algorithms based on message passing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.frames import get_shuffle_partitions, union_all
from marketweave.model import PRODUCT, USER
from marketweave.operators.components import compute_connected_components
from marketweave.operators.neighbour_sums import propagate
from marketweave.operators.ordering import mode_per_group
from marketweave.operators.skew import HotKeys, lookup_join
from marketweave.settings import BLOCK_LINKS
from marketweave.sources.scratch import IterationStateTable, materialize

# Vertices whose degree exceeds this multiple of k are excluded from block-local peeling.
_SAFE_MULTIPLE = 8
# The k-core search runs block-local peeling once per this many iterations.
_PASSES_PER_BLOCK_PASS = 6

MessageSender = Callable[[DataFrame], DataFrame]


@contextmanager
def messenger(pairs: DataFrame) -> Iterator[MessageSender]:
    """Cache the (``id``, ``neighbour``) edges and yield a function that sends messages along them.

    The function takes one row per ``id`` and returns a copy for each neighbour, with ``id`` set to
    the receiver. The edges stay cached, partitioned and sorted, so each iteration shuffles only the
    senders' rows. Edges of high-degree vertices are salted to spread them across partitions.
    """
    hot_keys = HotKeys.find(pairs, ["id"])
    join_key = hot_keys.join_columns
    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    edges = (
        hot_keys.scatter(pairs)
        .repartition(num_partitions, *join_key)
        .sortWithinPartitions(*join_key)
    )

    def send(senders: DataFrame) -> DataFrame:
        value_columns = [name for name in senders.columns if name != "id"]
        messages = edges.join(hot_keys.replicate(senders).hint("merge"), join_key)
        return messages.select(F.col("neighbour").alias("id"), *value_columns)

    edges.persist()
    try:
        yield send
    finally:
        edges.unpersist()


def count_neighbours(pairs: DataFrame) -> DataFrame:
    """Return the degree of each vertex as ``neighbours``."""
    return pairs.groupBy("id").agg(F.count("*").alias("neighbours"))


def pagerank(
    pairs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over a symmetric edge list. Scores start at 1 and keep a mean of 1."""
    scores = propagate(
        pairs,
        iterations,
        start=lambda vertex: F.array(F.lit(1.0)),
        speak=lambda scores, degree: scores / degree,
        listen=lambda contributions, neighbour_sum: 1
        - damping
        + damping * neighbour_sum,
    )
    return scores.select("id", "neighbours", F.col("vector")[0].alias("score"))


def detect_communities(user_products: DataFrame, iterations: int = 5) -> DataFrame:
    """Run label propagation on the user-product graph; each ``community`` label is a product id.

    Users and products are updated alternately, because synchronous updates make labels oscillate
    on a bipartite graph.
    """
    if iterations < 1:
        raise ValueError("label propagation needs at least one iteration")
    edges = materialize(user_products.select("user_id", "product_id"), "links")
    products = (
        edges.select("product_id", "product_id").toDF("id", "community").distinct()
    )
    state_table = IterationStateTable("users")
    with (
        messenger(edges.toDF("neighbour", "id")) as send_to_users,
        messenger(edges.toDF("id", "neighbour")) as send_to_products,
    ):
        for _ in range(iterations):
            users = state_table.replace(
                mode_per_group(send_to_users(products), ["id"], "community")
            )
            products = mode_per_group(send_to_products(users), ["id"], "community")
        products = materialize(products, "products")
    return users.select("id", F.lit(USER).alias("type"), "community").union(
        products.select("id", F.lit(PRODUCT), "community")
    )


def compute_k_core(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Return the vertices of the k-core, the maximal subgraph in which all degrees are >= ``k``.

    ``pairs`` is a symmetric edge list and is partitioned once. Each iteration removes the vertices
    with degree below ``k`` and traverses only their edges to decrement their neighbours' degrees.
    If convergence is slow, at-risk vertices are partitioned into blocks of bounded size. Each block
    is peeled locally to a fixed point, assuming all vertices outside it remain, so a long chain
    does not cost one iteration per edge. A vertex is at risk if its degree is at most ``k`` plus a
    margin, which starts small and doubles after each block pass, up to a cap.
    """
    pairs = materialize(pairs, "pairs")
    state_table = IterationStateTable("core")
    degree = F.col("core_degree")
    initial_degrees = count_neighbours(pairs).select("id", "neighbours", "neighbours")
    active = state_table.replace(
        initial_degrees.toDF("id", "core_degree", "neighbours")
    )
    iteration, margin = 0, 1
    with messenger(pairs) as send:
        while not (removed := active.filter(degree < k).select("id")).isEmpty():
            iteration += 1
            remaining = active.filter(degree >= k)
            if iteration % _PASSES_PER_BLOCK_PASS == 0:
                at_risk = active.filter(degree <= k + margin).select(
                    "id", "core_degree"
                )
                peeled = _peel(_partition_at_risk_pairs(send, at_risk), k)
                removed = materialize(removed.union(peeled).distinct(), "peeled")
                remaining = remaining.join(removed, "id", "left_anti")
                margin = min(2 * margin, (_SAFE_MULTIPLE - 1) * k)
            decrements = send(removed).groupBy("id").agg(F.count("*").alias("lost"))
            new_degree = (degree - F.coalesce("lost", F.lit(0))).alias("core_degree")
            with_decrements = remaining.join(decrements, "id", "left")
            active = state_table.replace(
                with_decrements.select("id", new_degree, "neighbours")
            )
    return active


def _partition_at_risk_pairs(send: MessageSender, at_risk: DataFrame) -> DataFrame:
    """Partition the edges between at-risk vertices, co-locating connected vertices where possible.

    Each edge carries the ``core_degree`` of its ``id``.
    """
    messages = send(at_risk.select("id", F.col("id").alias("sender"), "core_degree"))
    out_edges = materialize(messages.toDF("neighbour", "id", "core_degree"), "at-risk")
    subgraph = lookup_join(
        out_edges, at_risk.select("id").toDF("neighbour"), "neighbour", "left_semi"
    )
    subgraph = materialize(subgraph, "inner")
    num_blocks = ceil(subgraph.count() / BLOCK_LINKS.of(at_risk.sparkSession))
    if num_blocks <= 1:
        return subgraph.repartition(1)
    undirected_edges = subgraph.filter(F.col("id") < F.col("neighbour")).select(
        "id", "neighbour"
    )
    components = compute_connected_components(undirected_edges.toDF("src", "dst"))
    labelled_edges = materialize(subgraph.join(components, "id", "left"), "labelled")
    return labelled_edges.repartitionByRange(num_blocks, "component", "id").drop(
        "component"
    )


def _peel(blocks: DataFrame, k: int) -> DataFrame:
    # Nested functions are serialized by value, so executors do not need this package installed.
    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        block = pa.Table.from_batches(batches)
        ids = pc.unique(block["id"])
        src_indices = pc.index_in(block["id"], ids).to_numpy()
        dst_indices = pc.index_in(block["neighbour"], ids).fill_null(-1).to_numpy()
        degrees = np.zeros(len(ids), np.int64)
        degrees[src_indices] = block["core_degree"].to_numpy()
        dst_indices = dst_indices[np.argsort(src_indices)].tolist()
        offsets = [0, *np.cumsum(np.bincount(src_indices)).tolist()]
        residual_degrees = degrees.tolist()
        removed = np.flatnonzero(degrees < k).tolist()
        # The list is also the work queue: a vertex is appended as soon as its degree drops below k.
        for src in removed:
            for dst in dst_indices[offsets[src] : offsets[src + 1]]:
                if dst >= 0:
                    residual_degrees[dst] -= 1
                    if residual_degrees[dst] == k - 1:
                        removed.append(dst)
        yield pa.record_batch([ids.take(pa.array(removed, pa.int64()))], names=["id"])

    return blocks.mapInArrow(peel, blocks.select("id").schema)


def find_k_hop_neighbours(
    pairs: DataFrame, sources: DataFrame, max_hops: int = 4
) -> DataFrame:
    """Find the vertices within ``max_hops`` of ``sources``; ``via`` is the smallest BFS parent id."""
    initial = sources.select(
        "id", F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via")
    )
    frontiers = [materialize(initial, "ring")]
    with messenger(materialize(pairs, "pairs")) as send:
        for hops in range(1, max_hops + 1):
            messages = send(frontiers[-1].select("id", F.col("id").alias("via")))
            reached = messages.groupBy("id").agg(
                F.lit(hops).alias("hops"), F.min("via").alias("via")
            )
            # Edges are undirected, so only vertices in the last two frontiers can be revisited.
            visited = union_all(frontiers[-2:])
            frontiers.append(
                materialize(reached.join(visited, "id", "left_anti"), "ring")
            )
    return union_all(frontiers)
