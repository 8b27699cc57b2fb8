"""Range-partition records into shards of nearly equal byte size, using only built-in expressions.

A record's key is a hash of its text followed by a hash of its id, which randomizes the order and
co-locates duplicate texts. Keys are sampled with probability proportional to record size, and the
sample quantiles become range boundaries. Exact range sizes are then computed, and oversized ranges
are resampled and split again. Each shard consists of consecutive ranges.
"""

from dataclasses import dataclass
from itertools import accumulate, groupby
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketweave.functions.frames import get_shuffle_partitions
from marketweave.llm.columns import (
    long_array,
    bucket_index,
    deterministic_uniform,
    unique_column_name,
)
from marketweave.sources.scratch import materialize

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8

_ID_BITS = 24
_RANGES_PER_SHARD = 64
_MAX_RANGE_BYTES = 8 << 30
_SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class KeyRange:
    """Statistics for a key range; ``low`` and ``high`` are its actual minimum and maximum keys."""

    low: int
    high: int
    rows: int
    size: int
    largest: int

    @property
    def is_one_text(self) -> bool:
        """Whether all records in the range have the same text hash."""
        return self.low >> _ID_BITS == self.high >> _ID_BITS


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus ``RECORD_OVERHEAD``."""
    return F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + RECORD_OVERHEAD


def _record_key() -> Column:
    text_hash = F.shiftleft(F.xxhash64("text"), _ID_BITS)
    return text_hash.bitwiseOR(F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS)))


def assign_shards(
    documents: DataFrame, n_shards: int, max_duplicate_ratio: float = 0.1
) -> DataFrame:
    """Range-partition rows and add ``size``, ``shard`` and ``slot``, a gapless index per shard.

    Duplicate texts share a shard unless their total size exceeds both ``max_duplicate_ratio`` of a
    shard and the largest record. Rows with the same text and id always share a shard and get
    consecutive slots. Null texts and ids are treated as ordinary values, and long texts are never
    split. With fewer rows than shards, some shards stay empty. The result is independent of the
    input order and partitioning.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keys = documents.select(_record_key().alias("key"), record_size().alias("size"))
    ranges = plan_ranges(materialize(keys, "keys"), n_shards, max_duplicate_ratio)
    shard_ids = _assign_ranges(ranges, n_shards)
    task_ids = _assign_ranges(
        ranges, n_tasks := max(n_shards, get_shuffle_partitions(documents.sparkSession))
    )
    slot_offsets = [
        slot
        for _, group in groupby(zip(shard_ids, ranges), key=lambda pair: pair[0])
        for slot in list(
            accumulate((key_range.rows for _, key_range in group), initial=0)
        )[:-1]
    ]

    key_col, range_col, task_col = (
        unique_column_name(documents, name) for name in ("key", "range", "task")
    )
    partitioned = (
        documents.withColumns({key_col: _record_key(), "size": record_size()})
        .withColumn(
            range_col,
            bucket_index(F.col(key_col), [key_range.low for key_range in ranges[1:]]),
        )
        .withColumn("shard", F.get(long_array(shard_ids), range_col).cast("int"))
        .withColumn(task_col, F.get(long_array(task_ids), range_col).cast("int"))
        .repartitionById(n_tasks, task_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", task_col, range_col).orderBy(key_col, "doc_id")
    )
    slot = F.get(long_array(slot_offsets), range_col) + row_number - 1
    return partitioned.withColumn("slot", slot).drop(key_col, range_col, task_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as a new Parquet table partitioned by ``shard``."""
    sharded.write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a sharded Parquet table. Filters on ``shard`` use partition pruning."""
    return spark.read.schema(schema).parquet(path)


def plan_ranges(
    keys: DataFrame, n_shards: int, max_duplicate_ratio: float = 0.1
) -> list[KeyRange]:
    """Split (``key``, ``size``) rows into ranges that are much smaller than a shard or indivisible.

    Produces about 130 ranges per shard, or one per 4 GB if that is more.
    """
    ranges = _measure(keys, [])
    if not ranges:
        return []
    shard_bytes = ranges[0].size / n_shards
    max_bytes = min(shard_bytes / _RANGES_PER_SHARD, _MAX_RANGE_BYTES)
    max_duplicate_bytes = max(
        shard_bytes * max_duplicate_ratio, ranges[0].largest, max_bytes
    )

    def is_oversized(key_range: KeyRange) -> bool:
        limit = (
            min(max_duplicate_bytes, _MAX_RANGE_BYTES)
            if key_range.is_one_text
            else max_bytes
        )
        return key_range.size > limit and key_range.low < key_range.high

    while oversized := {
        range_id: key_range
        for range_id, key_range in enumerate(ranges)
        if is_oversized(key_range)
    }:
        split_points = [key_range.low for key_range in ranges[1:]]
        samples = _sample_keys(
            keys, split_points, list(oversized), max_bytes / 2 / _SAMPLES_PER_RANGE
        )
        for range_id, key_range in oversized.items():
            split_points += _compute_split_points(
                key_range,
                samples.get(range_id, []),
                ceil(2 * key_range.size / max_bytes),
            )
        ranges = _measure(keys, sorted(split_points))
    return ranges


def _measure(keys: DataFrame, split_points: list[int]) -> list[KeyRange]:
    by_range = keys.groupBy(bucket_index(F.col("key"), split_points))
    stats = by_range.agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size")
    )
    return [KeyRange(*row[1:]) for row in sorted(stats.collect())]


def _sample_keys(
    keys: DataFrame,
    split_points: list[int],
    range_ids: list[int],
    bytes_per_sample: float,
) -> dict[int, list[tuple[int, float]]]:
    """Return sorted (key, weight in bytes) samples by range, about one per ``bytes_per_sample``."""
    sampled = keys.filter(
        deterministic_uniform("splitter", "key") * bytes_per_sample < F.col("size")
    )
    bucketed = sampled.withColumn("number", bucket_index(F.col("key"), split_points))
    selected_ids = set(range_ids)
    all_ids = range(len(split_points) + 1)
    is_selected = (
        F.get(
            long_array([int(range_id in selected_ids) for range_id in all_ids]),
            "number",
        )
        == 1
    )
    weight = F.sum(F.greatest("size", F.lit(bytes_per_sample)))
    rows = sorted(
        bucketed.filter(is_selected).groupBy("number", "key").agg(weight).collect()
    )
    return {
        range_id: [row[1:] for row in group]
        for range_id, group in groupby(rows, lambda row: row[0])
    }


def _compute_split_points(
    key_range: KeyRange, sample: list[tuple[int, float]], n_subranges: int
) -> set[int]:
    """Return split points at the sample's weighted quantiles. At least one divides the range."""
    # Split duplicates of a text only once they are isolated in their own range.
    granularity = 1 if key_range.is_one_text else 1 << _ID_BITS
    target_weight, running_weight, split_points = (
        sum(weight for _, weight in sample) / n_subranges,
        0.0,
        set(),
    )
    for start, group in groupby(
        sample, lambda entry: entry[0] // granularity * granularity
    ):
        weight = sum(weight for _, weight in group)
        if running_weight + weight / 2 > target_weight:
            split_points.add(start)
            running_weight = 0.0
        if weight > target_weight:
            split_points |= {start, start + granularity}
        running_weight = 0.0 if weight > target_weight else running_weight + weight
    midpoint = (
        (key_range.low // granularity + key_range.high // granularity + 1)
        // 2
        * granularity
    )
    return {key for key in split_points if key_range.low < key <= key_range.high} or {
        midpoint
    }


def _assign_ranges(ranges: list[KeyRange], n_partitions: int) -> list[int]:
    """Assign each range to the equal-sized partition that contains its byte midpoint."""
    ends = list(accumulate(key_range.size for key_range in ranges))
    return [
        (2 * end - key_range.size) * n_partitions // (2 * ends[-1])
        for end, key_range in zip(ends, ranges)
    ]
