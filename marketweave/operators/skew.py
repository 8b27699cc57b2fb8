"""Skew-aware joins and aggregations, for data in which one key has a large share of the rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketweave.functions.frames import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from marketweave.settings import HOT_KEY_ROWS, TASK_ROWS
from marketweave.sources.scratch import materialize

SALT = "_salt"
_PIECES = "_pieces"
# Maximum number of hot keys inlined in the query plan, largest first. Any other key has less than
# 1 / _LISTED_KEYS of the rows and is looked up with a join.
_LISTED_KEYS = 1000
# Rows sampled per salt bucket, which estimates key sizes to within about 10%.
_PROBES_PER_PIECE = 100
# Values of these types are deterministic across task retries; a sum of doubles may not be.
_REPEATABLE_TYPES = ("string", "int", "bigint", "date", "timestamp")


class KeySkewProfiler:
    """Estimates value frequencies for several ``keys`` in one lazy sampling pass over ``rows``."""

    def __init__(self, rows: DataFrame, keys: Sequence[Sequence[str]]) -> None:
        self._rows = rows
        self._keys = [tuple(key) for key in keys]

    def sizes(self, key: Sequence[str]) -> tuple[dict[int, int], DataFrame | None]:
        """Return the ``pieces`` and ``table`` fields of the ``HotKeys`` for ``key``."""
        key_index, (top_keys, table) = self._keys.index(tuple(key)), self._estimates
        if table is not None:
            table = table.filter(F.col("key_no") == key_index)
            top_keys = _collect_top_hot_keys(table)
        bucket_counts = {
            row["_key"]: row[_PIECES] for row in top_keys if row["key_no"] == key_index
        }
        return bucket_counts, (
            None if len(bucket_counts) < _LISTED_KEYS else table.select("_key", _PIECES)
        )

    @cached_property
    def _estimates(self) -> tuple[list[Row], DataFrame | None]:
        """The top hot values across all keys and, if that list may be truncated, the full table."""
        if is_broadcastable(self._rows):
            return [], None
        rows_per_bucket = HOT_KEY_ROWS.of(self._rows.sparkSession)
        samples_per_bucket = min(rows_per_bucket, _PROBES_PER_PIECE)
        columns = dict.fromkeys(name for key in self._keys for name in key)
        sample = self._rows.select(*columns).sample(
            samples_per_bucket / rows_per_bucket, seed=0
        )
        hashes = F.posexplode(F.array(*(F.xxhash64(*key) for key in self._keys)))
        sampled_keys = sample.select(hashes.alias("key_no", "_key"))
        counts = (
            sampled_keys.groupBy("key_no", "_key")
            .count()
            .filter(F.col("count") > samples_per_bucket)
        )
        hot_keys = counts.withColumn(
            _PIECES, F.ceil(F.col("count") / samples_per_bucket)
        )
        top_keys = _collect_top_hot_keys(hot_keys)
        return top_keys, (
            None if len(top_keys) < _LISTED_KEYS else materialize(hot_keys, "hot-keys")
        )


def _collect_top_hot_keys(hot_keys: DataFrame) -> list[Row]:
    return hot_keys.orderBy(F.desc("count")).take(_LISTED_KEYS)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets for each, by key hash.

    ``pieces`` holds the bucket counts of the largest keys. If there are more, the materialized
    ``table`` holds them all. They only affect partitioning: every row is processed regardless of
    which keys are detected.
    """

    columns: tuple[str, ...]
    pieces: Mapping[int, int]
    table: DataFrame | None = None

    @classmethod
    def find(
        cls, rows: DataFrame | KeySkewProfiler, columns: Sequence[str]
    ) -> "HotKeys":
        """Detect the hot keys of ``rows`` in a sampling pass with minimal shuffle."""
        profiler = (
            rows
            if isinstance(rows, KeySkewProfiler)
            else KeySkewProfiler(rows, [columns])
        )
        return cls(tuple(columns), *profiler.sizes(columns))

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def join_columns(self) -> list[str]:
        """The join key between the salted and replicated sides."""
        return [*self.columns, SALT] if self else list(self.columns)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a regular key and those with a hot key."""
        tagged = self._with_pieces(rows)
        is_hot = F.col(_PIECES) > 1
        return tagged.filter(~is_hot).drop(_PIECES), tagged.filter(is_hot).drop(_PIECES)

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(*self.columns)
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.pieces.items()
        )
        inlined_buckets = F.when(
            key_hash.isin(*self.pieces),
            F.element_at(F.expr(f"map({entries})"), key_hash),
        )
        if self.table is None:
            return rows.withColumn(_PIECES, F.coalesce(inlined_buckets, F.lit(1)))
        # Salt this join too: inlined keys use their own bucket count, and other keys use just
        # enough salts for their maximum share of the rows.
        num_salts = ceil(get_shuffle_partitions(rows.sparkSession) / _LISTED_KEYS)
        replicated = self.table.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        salt = _salt(rows, F.coalesce(inlined_buckets, F.lit(num_salts)))
        salted = rows.withColumns({"_key": key_hash, "_lane": salt})
        joined = salted.join(replicated, ["_key", "_lane"], "left")
        num_buckets = F.coalesce(inlined_buckets, F.col(_PIECES).cast("int"), F.lit(1))
        return joined.select(*rows.columns, num_buckets.alias(_PIECES))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of that key's salt buckets.

        The salt depends on a row's values and partition id but not on row order, so it is
        deterministic across task retries and still spreads duplicates from different partitions.
        """
        if not self:
            return rows
        salted = self._with_pieces(rows).withColumn(SALT, _salt(rows, F.col(_PIECES)))
        return salted.drop(_PIECES)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt value."""
        if not self:
            return rows
        salts = F.explode(F.sequence(F.lit(0), F.col(_PIECES) - 1))
        return self._with_pieces(rows).withColumn(SALT, salts).drop(_PIECES)


def _salt(rows: DataFrame, choices: Column) -> Column:
    hash_columns = (name for name, dtype in rows.dtypes if dtype in _REPEATABLE_TYPES)
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), choices).cast(
        "int"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | KeySkewProfiler | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with a ``lookup`` that has fewer rows per key.

    A lookup within the broadcast threshold uses a plain join, which Spark runs without shuffling
    ``rows``. Otherwise, the hot keys of ``rows`` are salted. Detecting them takes an extra pass, for
    which ``keys_from`` can supply a cheaper table with the same keys, or a ``KeySkewProfiler``
    shared by several joins. If the join makes rows much wider, set ``tasks`` to force a shuffle
    into that many partitions, regardless of the lookup's size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated rows of the lookup")
    join_key = [on] if isinstance(on, str) else list(on)
    if tasks is None and is_broadcastable(lookup):
        return rows.join(lookup, join_key, how)
    hot_keys = HotKeys.find(rows if keys_from is None else keys_from, join_key)
    left, right = hot_keys.scatter(rows), hot_keys.replicate(lookup)
    if tasks is not None:
        left, right = (
            side.repartition(tasks, *hot_keys.join_columns) for side in (left, right)
        )
    return left.join(right, hot_keys.join_columns, how).drop(SALT)


def aggregate_in_bounded_tasks(
    rows: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    entries_per_row: int = 1,
) -> DataFrame:
    """Apply an ``aggregate`` that groups by at least ``key``, with bounded memory per task.

    By default, Spark holds all groups of an input split in memory, which is nearly one per row for
    high-cardinality keys. Here, rows with regular keys are first repartitioned, with the partition
    count based on the row count. Hot keys are few and still get map-side partial aggregation.
    ``rows`` is scanned several times.

    ``entries_per_row`` scales the partition count for aggregates that hold several entries per row.
    """
    spark = rows.sparkSession
    if is_broadcastable(rows) or (
        num_entries := rows.count() * entries_per_row
    ) <= TASK_ROWS.of(spark):
        return aggregate(rows)
    hot_keys = HotKeys.find(rows, key)
    num_partitions = estimate_num_partitions(spark, num_entries)
    if not hot_keys:
        return aggregate(rows.repartition(num_partitions, *key))
    regular_rows, hot_rows = hot_keys.split(rows)
    return aggregate(regular_rows.repartition(num_partitions, *key)).unionByName(
        aggregate(hot_rows)
    )
