"""Nearest-neighbour search for products that share heavy (very active) users.

A self-join on a heavy user's products would produce a quadratic number of rows. Instead, each
product is represented by its ``crowd``, the set of heavy users in its audience. Products with equal
sets are deduplicated into one query, and distinct sets are intersected by tiled matrix
multiplication, with each task emitting only the top candidates per product.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.frames import get_shuffle_partitions
from marketweave.operators.ordering import top_k_per_group
from marketweave.operators.skew import lookup_join
from marketweave.settings import TILE_ROWS
from marketweave.sources.scratch import materialize

# Matrix multiplication is much cheaper than a join, so its tiles are wider by this factor.
_WIDENING_FACTOR = 8


def find_candidates_by_heavy_users(
    products: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return candidates that include each query product's top ``k`` by heavy-user overlap alone.

    Input rows have a ``product``, its total audience ``size``, its sorted heavy users (``crowd``)
    and a ``seeks`` flag marking query products. Among products with the same heavy users, a smaller
    audience means a higher Jaccard index, so only the ``k`` smallest can be candidates, plus one
    that may be the query product itself.
    """
    hashed = products.withColumn(
        "crowd_id", F.unhex(F.sha2(F.col("crowd").cast("string"), 256))
    )
    hashed = materialize(hashed, "crowds")
    query_products = hashed.filter("seeks").select(
        "product", "size", "crowd", "crowd_id"
    )
    queries = query_products.drop("product").dropDuplicates(["crowd_id", "size"])
    smallest = top_k_per_group(hashed, ["crowd_id"], ["size", "product"], k + 1)
    candidates = materialize(smallest.select("product", "size", "crowd"), "partners")
    matches = _top_k_per_tile(
        _tiles(materialize(queries, "seekers"), candidates), k + 1, min_shared
    )
    order = [F.desc("jaccard"), "related_id"]
    top_matches = top_k_per_group(
        matches.distinct(), ["crowd_id", "size"], order, k + 1
    )
    return (
        lookup_join(
            query_products, materialize(top_matches, "shortlists"), ["crowd_id", "size"]
        )
        .filter(F.col("product") != F.col("related_id"))
        .select(
            F.col("product").alias("product_id"),
            "related_id",
            "shared_users",
            "jaccard",
        )
    )


def _choose_join_key(candidates: DataFrame) -> Column:
    """Return the heavy user as the join key, or a constant if a cross join is no more expensive."""
    user = F.explode("crowd").alias("place")
    pair_count = (
        candidates.select(user).groupBy("place").count().agg(F.sum(F.pow("count", 2)))
    )
    return (
        user
        if (pair_count.first()[0] or 0) < candidates.count() ** 2
        else F.lit(0).alias("place")
    )


def _tiles(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build tiles pairing a bounded array of queries with one of candidates sorted by id."""
    spark = queries.sparkSession
    join_key = _choose_join_key(candidates)

    def collect_buckets(df: DataFrame, name: str) -> DataFrame:
        keyed = df.select(F.struct("*").alias("member"), join_key)
        with_counts = lookup_join(keyed, keyed.groupBy("place").count(), "place")
        num_buckets = F.ceil(F.col("count") / (TILE_ROWS.of(spark) * _WIDENING_FACTOR))
        bucket_id = F.pmod(F.xxhash64("member"), num_buckets).alias(f"{name}_list")
        members = F.sort_array(F.collect_list("member")).alias(name)
        return materialize(with_counts.groupBy("place", bucket_id).agg(members), name)

    left = collect_buckets(queries, "seekers")
    right = collect_buckets(candidates, "partners")
    tile_keys = ["place", "seekers_list", "partners_list"]
    query_tiles = left.join(right.drop("partners"), "place").repartition(
        get_shuffle_partitions(spark), *tile_keys
    )
    candidate_tiles = right.join(left.drop("seekers"), "place").repartition(
        get_shuffle_partitions(spark), *tile_keys
    )
    return query_tiles.join(candidate_tiles, tile_keys).select("seekers", "partners")


def _top_k_per_tile(tiles: DataFrame, k: int, min_shared: int) -> DataFrame:
    user_chunk_size = 4096

    # Nested functions are pickled by value, so executors do not need this package installed.
    def count_shared_users(*sides: pa.StructArray) -> np.ndarray:
        user_lists = [side.field("crowd") for side in sides]
        users = [lists.flatten().to_numpy() for lists in user_lists]
        row_indices = [
            np.repeat(np.arange(len(lists)), lists.value_lengths())
            for lists in user_lists
        ]
        common_users = np.intersect1d(*users)
        shared_counts = np.zeros([*map(len, sides)], np.float32)
        for start in range(0, len(common_users), user_chunk_size):
            chunk = common_users[start : start + user_chunk_size]
            left, right = (
                np.zeros((len(side), len(chunk)), np.float32) for side in sides
            )
            for matrix, user_ids, rows in zip((left, right), users, row_indices):
                in_chunk = np.isin(user_ids, chunk)
                matrix[rows[in_chunk], np.searchsorted(chunk, user_ids[in_chunk])] = 1
            shared_counts += left @ right.T
        return shared_counts

    def find_top_matches(
        queries: pa.StructArray, candidates: pa.StructArray
    ) -> Iterator[pa.RecordBatch]:
        shared_counts = count_shared_users(queries, candidates)
        rows = np.arange(len(queries))
        union_sizes = np.add.outer(
            *(side.field("size").to_numpy() * 1.0 for side in (queries, candidates))
        )
        union_sizes -= shared_counts
        jaccard = np.divide(
            shared_counts * (shared_counts >= min_shared), union_sizes, out=union_sizes
        )
        for _ in range(k):
            # Candidates are sorted by id, so argmax breaks ties by the smallest id.
            columns = jaccard.argmax(axis=1)
            matches = {
                "crowd_id": queries.field("crowd_id"),
                "size": queries.field("size"),
                "related_id": candidates.field("product").take(columns),
                "shared_users": shared_counts[rows, columns].astype(np.int64),
                "jaccard": jaccard[rows, columns],
            }
            yield pa.record_batch(matches).filter(matches["jaccard"] > 0)
            jaccard[rows, columns] = 0

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(batch["seekers"], batch["partners"]):
                yield from find_top_matches(queries.values, candidates.values)

    schema = "crowd_id binary, size long, related_id string, shared_users long, jaccard double"
    return tiles.mapInArrow(search_partition, schema)
