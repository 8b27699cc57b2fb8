"""Iterative neighbour sums, implemented as block-partitioned sparse matrix multiplication.

Vertices are partitioned into blocks of about ``BLOCK_LINKS`` links, co-locating nearby vertices.
Each link is assigned to the block of its lower-degree endpoint, which spreads a hub's links across
all blocks. If the other endpoint is in a different block, both blocks get a *port* for it: a slot
in the message buffer. The vertex's own block sends its value, and the other block sends the partial
sum over the neighbours it holds. Both blocks order their shared ports identically, so an iteration
shuffles only values, without vertex ids, and only for cross-block links.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.frames import estimate_num_partitions
from marketweave.operators.graph import symmetrize_links
from marketweave.operators.ordering import mode_per_group
from marketweave.operators.skew import lookup_join
from marketweave.settings import BLOCK_LINKS
from marketweave.sources.scratch import IterationStateTable, materialize

# Number of iterations on cached blocks between checkpoints.
_ITERATIONS_PER_STORE = 20
# Minimum number of links that justifies another block, even if cores are idle.
_WORTHWHILE_LINKS = 50_000
# Label propagation rounds for finding nearby vertices, and the maximum degree to participate.
_VOTES, _HUB_NEIGHBOURS = 4, 1000
_PACKED = "block long, arrays binary"

Block = dict[str, np.ndarray | pa.Array]


def propagate(
    pairs: DataFrame,
    iterations: int,
    start: Callable[[Column], Column],
    speak: Callable[[np.ndarray, np.ndarray], np.ndarray],
    listen: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Run synchronous message passing over symmetric vertex pairs.

    Return each ``id`` with its degree (``neighbours``) and final ``vector``.

    ``start`` maps an id to its initial array of doubles. In each iteration,
    ``speak(vectors, degrees)`` computes the outgoing messages and ``listen(messages, sums)``
    computes the new vectors, where ``sums`` is the sum of each vertex's incoming messages. These
    matrices have one column per vertex.
    """
    spark = pairs.sparkSession

    # Nested functions are pickled by value, so executors do not need this package installed.
    def scatter_add(
        values: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [np.bincount(targets, component.take(sources)) for component in values]
        )

    def send_messages(
        keyed_block: tuple[int, Block],
    ) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
        block_id, block = keyed_block
        messages = speak(block["vectors"], block["neighbours"])
        port_sums = scatter_add(messages, block["owners"], block["others"])
        payloads = np.split(port_sums, np.cumsum(block["ports"]), axis=1)
        return (
            (peer, (block_id, payload))
            for peer, payload in zip(block["peers"].tolist(), payloads)
        )

    def apply_messages(
        cogrouped: tuple[Iterable[Block], Iterable[tuple[int, np.ndarray]]],
    ) -> Block:
        (block,), payloads = cogrouped[0], dict(cogrouped[1])
        messages = speak(block["vectors"], block["neighbours"])
        incoming = np.hstack([*(payloads[peer] for peer in block["peers"]), messages])
        return {
            **block,
            "vectors": listen(
                messages, scatter_add(incoming, block["others"], block["owners"])
            ),
        }

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids = pa.concat_arrays([row["id"].values])
            numeric_cols = (name for name in row if name not in ("block", "id"))
            block = {
                "id": ids,
                **{name: row[name].values.to_numpy() for name in numeric_cols},
            }
            block["vectors"] = block["vectors"].reshape(len(ids), -1).T.copy()
            yield pa.record_batch(
                {"block": [row["block"]], "arrays": [pickle.dumps(block)]}
            )

    def deserialize_vertices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for serialized in (
            serialized for batch in batches for serialized in batch["arrays"]
        ):
            block = pickle.loads(serialized.as_buffer())
            flat_values = block["vectors"].T.ravel()
            offsets = np.arange(
                0, len(flat_values) + 1, len(block["vectors"]), dtype=np.int32
            )
            columns = [
                block["id"],
                block["neighbours"],
                pa.ListArray.from_arrays(offsets, flat_values),
            ]
            yield pa.record_batch(columns, names=["id", "neighbours", "vector"])

    # Unlike a DataFrame, an RDD keeps its partitioning through Python, so blocks are not reshuffled.
    def load_blocks(serialized_df: DataFrame) -> RDD:
        blocks = serialized_df.rdd.mapValues(pickle.loads).partitionBy(block_count)
        return blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def to_dataframe(blocks: RDD) -> DataFrame:
        return spark.createDataFrame(blocks.mapValues(pickle.dumps), _PACKED)

    links = pairs.filter(F.col("id") < F.col("neighbour")).select("id", "neighbour")
    layout, block_count = _lay_out(materialize(links.toDF("src", "dst"), "links"))
    initial_state = layout.withColumn("vectors", F.flatten(F.transform("id", start)))
    blocks = previous_blocks = load_blocks(
        initial_state.mapInArrow(serialize_blocks, _PACKED)
    )
    checkpoint = IterationStateTable("blocks")
    try:
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_STORE == 0:
                previous_blocks, blocks = blocks, load_blocks(
                    checkpoint.replace(to_dataframe(blocks))
                )
                previous_blocks.unpersist()
            block_messages = blocks.flatMap(send_messages).partitionBy(block_count)
            previous_blocks, blocks = blocks, blocks.cogroup(
                block_messages, block_count
            ).mapValues(apply_messages)
            blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
            previous_blocks.unpersist()
        output_schema = (
            f"id {dict(pairs.dtypes)['id']}, neighbours long, vector array<double>"
        )
        return materialize(
            to_dataframe(blocks).mapInArrow(deserialize_vertices, output_schema),
            "vectors",
        )
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()


def _compute_locality_labels(
    links: DataFrame, vertices: DataFrame, tasks: int
) -> DataFrame:
    """Cluster nearby vertices by label propagation, returning a ``label`` per id hash (``key``).

    Labels only affect block assignment, so hash collisions are harmless.
    """
    hubs = vertices.filter(F.col("neighbours") > _HUB_NEIGHBOURS).select("id")
    hubs = materialize(hubs, "hubs")
    non_hub_links = links
    for endpoint in ("src", "dst"):
        non_hub_links = lookup_join(
            non_hub_links, hubs.toDF(endpoint), endpoint, "left_anti", links
        )
    pairs = symmetrize_links(
        non_hub_links.select(F.hash("src").alias("src"), F.hash("dst").alias("dst"))
    )
    neighbour_list = F.collect_list("neighbour").alias("near")
    adjacency = (
        pairs.repartition(tasks, "id").groupBy("id").agg(neighbour_list).persist()
    )

    def propagate_labels(labels: DataFrame) -> DataFrame:
        votes = adjacency.join(labels.hint("merge"), "id").select(
            F.explode("near"), "label"
        )
        return mode_per_group(
            votes.toDF("id", "label").repartition(tasks, "id"), ["id"], "label"
        )

    try:
        labels = adjacency.select("id", F.array_min("near").alias("label"))
        for _ in range(_VOTES - 1):
            labels = propagate_labels(labels)
        labels = materialize(labels, "labels")
        # Labels oscillate on a bipartite graph, but both sides share the minimum over two rounds.
        stable_labels = (
            labels.union(propagate_labels(labels)).groupBy("id").agg(F.min("label"))
        )
        return materialize(stable_labels.toDF("key", "label"), "labels")
    finally:
        adjacency.unpersist()


def _assign_blocks(links: DataFrame, link_count: int, block_count: int) -> DataFrame:
    """Return each ``id`` with its degree (``neighbours``) and assigned ``block``."""
    spark = links.sparkSession
    vertices = (
        symmetrize_links(links).groupBy("id").agg(F.count("*").alias("neighbours"))
    )
    partition_hash = F.xxhash64("id")
    if link_count > BLOCK_LINKS.of(spark):
        vertices = materialize(vertices, "neighbours")
        labels = _compute_locality_labels(
            links, vertices, estimate_num_partitions(spark, 2 * link_count)
        )
        labelled = vertices.join(labels, F.hash("id") == F.col("key"), "left").drop(
            "key"
        )
        labelled = materialize(labelled, "labelled")
        # Salt labels larger than a quarter of a block. There are at most four of them per block.
        salt_buckets = F.ceil(F.sum("neighbours") * 2 * block_count / link_count).alias(
            "pieces"
        )
        large_labels = (
            labelled.groupBy("label").agg(salt_buckets).filter(F.col("pieces") > 1)
        )
        vertices = labelled.join(F.broadcast(large_labels), "label", "left")
        salted_label_hash = F.xxhash64("label", F.pmod(partition_hash, F.col("pieces")))
        partition_hash = F.when(F.col("label").isNull(), partition_hash).otherwise(
            salted_label_hash
        )
    block_id = F.pmod(partition_hash, F.lit(block_count)).alias("block")
    return materialize(vertices.select("id", "neighbours", block_id), "places")


def _build_routing_table(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Map each ``id`` in a ``block`` to its linked ``hub`` and the ``peer`` block to route through.

    A link's hub is its higher-degree endpoint. Each hub has one row per block that links to it.
    """
    joined = links
    for endpoint in ("src", "dst"):
        vertex_attrs = vertices.select("id", "neighbours", "block")
        vertex_attrs = vertex_attrs.toDF(
            endpoint, f"{endpoint}_neighbours", f"{endpoint}_block"
        )
        joined = lookup_join(joined, vertex_attrs, endpoint, keys_from=links)
    dst_is_hub = F.col("src_neighbours") <= F.col("dst_neighbours")
    columns = (
        F.when(dst_is_hub, F.col(f"{endpoint}{suffix}")).otherwise(
            F.col(f"{other}{suffix}")
        )
        for endpoint, other in (("src", "dst"), ("dst", "src"))
        for suffix in ("", "_block")
    )
    routes = materialize(
        joined.select(*columns).toDF("id", "block", "hub", "peer"), "kept-links"
    )
    remote_routes = routes.filter(F.col("block") != F.col("peer"))
    return routes.union(
        remote_routes.select("hub", "peer", "hub", "block")
        .toDF(*routes.columns)
        .distinct()
    )


def _lay_out(links: DataFrame) -> tuple[DataFrame, int]:
    """Build the block layout, returning one row of arrays per block and the block count.

    ``id`` and ``neighbours`` hold the block's vertex ids and degrees. ``ports`` holds the port
    count for each block in ``peers``. ``owners`` and ``others`` store the links in coordinate (COO)
    format: ``owners`` indexes the vertices, and ``others`` the ports followed by the vertices.
    """
    spark = links.sparkSession
    link_count = links.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, link_count // _WORTHWHILE_LINKS + 1
    )
    block_count = max(parallelism, ceil(link_count / BLOCK_LINKS.of(spark)))

    def build_block_index(vertices: pa.Table, routes: pa.Table) -> pa.Table:
        block_id = vertices["block"][0].as_py()
        ids = vertices["id"].combine_chunks()
        owner_idx = pc.index_in(routes["id"], ids).to_numpy()
        hub_idx = pc.index_in(routes["hub"], ids).fill_null(-1).to_numpy()
        hub_ranks = pc.rank(routes["hub"].combine_chunks(), tiebreaker="dense").cast(
            pa.int64()
        )
        is_remote = routes["peer"].to_numpy() != block_id
        is_local = ~is_remote
        port_keys = routes["peer"].to_numpy() << 32 | hub_ranks.to_numpy()
        ports, port_idx = np.unique(port_keys[is_remote], return_inverse=True)
        peers, port_counts = np.unique(ports >> 32, return_counts=True)
        other_idx = [
            port_idx,
            len(ports) + hub_idx[is_local],
            len(ports) + owner_idx[is_local],
        ]
        arrays = {
            "id": ids,
            "neighbours": vertices["neighbours"].combine_chunks(),
            "peers": peers,
            "ports": port_counts,
            "owners": np.concatenate(
                [owner_idx[is_remote], owner_idx[is_local], hub_idx[is_local]],
                dtype=np.int32,
            ),
            "others": np.concatenate(other_idx, dtype=np.int32),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table({"block": [block_id], **row})

    vertices = _assign_blocks(links, link_count, block_count)
    vertices_by_block, routes_by_block = (
        df.repartition(block_count, "block").groupBy("block")
        for df in (vertices, _build_routing_table(links, vertices))
    )
    schema = (
        f"block long, id array<{dict(links.dtypes)['src']}>, neighbours array<long>,"
        " peers array<long>, ports array<long>, owners array<int>, others array<int>"
    )
    return (
        vertices_by_block.cogroup(routes_by_block).applyInArrow(
            build_block_index, schema
        ),
        block_count,
    )
