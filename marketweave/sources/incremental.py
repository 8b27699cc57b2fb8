"""Tables that are updated incrementally, one batch at a time, without a full rewrite."""

from collections import deque
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketweave.functions.frames import (
    estimate_size_bytes,
    is_broadcastable,
    union_all,
)
from marketweave.functions.times import utc_day
from marketweave.sources.locations import Location
from marketweave.sources.snapshots import SnapshotStore
from marketweave.sources.tables import empty_table, table_writer

# Retain superseded parts for this many batches so that in-flight reads can finish.
_READABLE_STATES = 16
# Compact a day partition when it exceeds this file count and its mean file size is below this size.
_MOST_SMALL_FILES, _SMALL_FILE_BYTES = 64, 4 << 20


class _Part(NamedTuple):
    """The files written by one batch, and the number of batches merged into them."""

    batch_id: int
    batches: int


class MergedTable:
    """A keyed, merge-on-read table maintained by upserts.

    ``merge`` reduces rows to one version per key and must be associative. The table is stored as a
    few parts. An incoming batch is merged with the newest parts as long as the next part contains
    no more batches than have been merged so far. After n batches, both the part count and the
    writes per row are therefore at most log2(n) + 1. Upserts are idempotent per batch id.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._store = SnapshotStore(spark, root)
        self._schema = schema
        self._merge = merge
        self._recent_states: deque[list[_Part]] = deque(maxlen=_READABLE_STATES)

    def _parts(self) -> list[_Part]:
        latest_batch_id = self._store.latest_batch()
        part_entries = (
            []
            if latest_batch_id is None
            else self._store.note(latest_batch_id)["parts"]
        )
        return [_Part(*part) for part in part_entries]

    def _scan(self, parts: Iterable[_Part]) -> DataFrame:
        return self._store.read("rows", self._schema, (part.batch_id for part in parts))

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return self._store.latest_batch() is None

    def next_batch(self) -> int:
        """Return the lowest valid id for the next batch."""
        return self._store.next_batch()

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self._store.is_committed(batch_id)

    def versions(self) -> DataFrame:
        """Scan all parts without merging. The result may contain duplicate keys."""
        return self._scan(self._parts())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current rows, applying ``key_filter`` before versions are merged."""
        parts = self._parts()
        rows = key_filter(self._scan(parts))
        return (self._merge(rows) if len(parts) > 1 else rows).select(
            *self._schema.names
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge one batch into the table. Batch ids must be monotonically increasing."""
        if self.has_applied(batch_id):
            return
        parts = self._parts()
        if parts and batch_id < parts[-1].batch_id:
            raise ValueError(
                f"batch {batch_id} is older than the applied {parts[-1].batch_id}"
            )
        parts_to_merge, batch_count = [], 1
        while parts and parts[-1].batches <= batch_count:
            parts_to_merge.append(parts.pop())
            batch_count += parts_to_merge[-1].batches
        merged_df = self._merge(self._scan(parts_to_merge).unionByName(updates_df))
        columns = (F.col(field.name).cast(field.dataType) for field in self._schema)
        self._store.write("rows", batch_id, merged_df.select(*columns))
        parts.append(_Part(batch_id, batch_count))
        self._store.commit(batch_id, parts=parts)
        self._recent_states.append(parts)
        if len(self._recent_states) == _READABLE_STATES:
            retained_batch_ids = {
                part.batch_id for state in self._recent_states for part in state
            }
            self._store.withdraw_all("rows", keep=retained_batch_ids)


class DistinctTable:
    """A deduplicated, append-only table partitioned by the UTC day of a timestamp column.

    Duplicates share a timestamp, so new rows are compared only with their own day partitions.
    Appends are idempotent, so replaying a batch adds nothing. Assumes a single writer.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time: str
    ) -> None:
        self._folder = Location(spark, path)
        self._compacted = self._folder / "_compacted"
        self._schema = schema
        self._time = time
        self._created: set[str] = set()

    def days_of(self, rows: DataFrame) -> set[date]:
        """Collect the distinct UTC days in ``rows``. The date range bounds the result size."""
        return {day for (day,) in rows.select(utc_day(self._time)).distinct().collect()}

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all partitions by default."""
        compacted = set(self._compacted.names())
        partitions = compacted | set(self._folder.names())
        if days is not None:
            partitions &= {f"day={day}" for day in days}
        if not partitions:
            return empty_table(self._folder.spark, self._schema)
        paths = (
            (self._compacted if name in compacted else self._folder) / name
            for name in partitions
        )
        return self._folder.spark.read.schema(self._schema).parquet(
            *sorted(map(str, paths))
        )

    def add(self, rows: DataFrame, days: Iterable[date] | None = None) -> None:
        """Append rows not already in the table. ``days``, if given, must cover every input row."""
        self._put_compacted_in_place()
        rows = rows.select(*self._schema.names)
        existing_partitions = set(self._folder.names())
        existing_df = self.read(self.days_of(rows) if days is None else days)
        if is_broadcastable(rows) and not is_broadcastable(existing_df):
            # Prefilter so that only existing rows matching the batch's timestamps are shuffled.
            existing_df = existing_df.join(
                F.broadcast(rows.select(self._time)), self._time, "left_semi"
            )
        new_df = (
            union_all([rows, existing_df.withColumn("stored", F.lit(True))])
            .groupBy(*self._schema.names)
            .agg(F.count("stored").alias("stored"))
            .filter(F.col("stored") == 0)
            .select(*self._schema.names, utc_day(self._time).alias("day"))
        )
        # Each batch writes one file per day partition, unless it is large enough to be split.
        rebalanced_df = new_df.hint("rebalance", "day")
        table_writer(rebalanced_df).save(
            str(self._folder), mode="append", partitionBy="day"
        )
        self._created |= set(self._folder.names()) - existing_partitions

    def compact(self, days: Iterable[date]) -> None:
        """Compact the partitions for ``days`` that have many small files, invalidating older scans.

        A compacted partition becomes visible only once fully written, so a crash cannot lose or
        duplicate rows. The replaced directory is deleted if this instance created it, and is
        otherwise moved under ``_retired``.
        """
        self._put_compacted_in_place()
        for day in days:
            partition = f"day={day}"
            if (
                file_count := len((self._folder / partition).names())
            ) <= _MOST_SMALL_FILES:
                continue
            if (
                estimate_size_bytes(rows := self.read([day]))
                < file_count * _SMALL_FILE_BYTES
            ):
                staging_dir = (self._compacted / partition).new_draft()
                table_writer(rows.hint("rebalance")).save(str(staging_dir))
                staging_dir.move_to(self._compacted / partition)
                self._put_compacted_in_place()
                self._created.add(partition)

    def _put_compacted_in_place(self) -> None:
        for partition in self._compacted.names():
            partition_dir = self._folder / partition
            if partition in self._created:
                partition_dir.remove()
            elif partition_dir.exists():
                (retired_dir := self._folder / "_retired").create_folder()
                partition_dir.move_to(retired_dir / f"{partition}-{uuid4().hex}")
            (self._compacted / partition).move_to(partition_dir)
