"""Parquet tables that are written per batch and committed together atomically.

::

    <root>/<table>/batch_id=<n>/     rows written to a table by batch n
    <root>/commits/<n // 1000>/<n>   commit file, created once all tables of batch n are complete
    <root>/retired/                  archived output of previous runs; never read or deleted

Readers only see committed batches, so a crash between two table writes leaves the previous
snapshot intact, and the replayed batch overwrites its own partial output. Each root supports a
single writer.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketweave.model import LONG, build_schema
from marketweave.session import run_concurrently
from marketweave.sources.locations import Location
from marketweave.sources.tables import empty_table, table_writer, write_table

# A stream commits thousands of batches a day. Sharding the commit log keeps the listing needed to
# find the latest commit small.
_COMMITS_PER_FOLDER = 1000


class SnapshotStore:
    """Batch-versioned tables that share a root directory and a commit log."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = Location(spark, root)
        self._commits = self._root / "commits"
        self._created: dict[int, list[Location]] = defaultdict(list)

    def _commit_file(self, batch_id: int) -> Location:
        return self._commits / f"{batch_id // _COMMITS_PER_FOLDER}/{batch_id}"

    def latest_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if there are no commits."""
        for shard in sorted(self._commits.names(), key=int, reverse=True):
            if commit_names := (self._commits / shard).names():
                return max(map(int, commit_names))
        return None

    def next_batch(self) -> int:
        """Return the next available batch ID."""
        latest_id = self.latest_batch()
        return 0 if latest_id is None else latest_id + 1

    def is_committed(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, in which case a replay is a no-op."""
        return self._commit_file(batch_id).exists()

    def note(self, batch_id: int) -> dict:
        """Return the commit metadata for a batch."""
        return json.loads(self._commit_file(batch_id).read_text())

    def notes(self, schema: StructType = StructType()) -> DataFrame:
        """Return one row per commit, with ``batch_id`` and the metadata fields in ``schema``."""
        schema = build_schema(build_schema(batch_id=LONG), schema)
        if not self._commits.exists():
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).json(
            str(self._commits), recursiveFileLookup=True
        )

    def path(self, table: str, batch_id: int) -> str:
        """Return the partition directory for one batch of a table."""
        return str(self._root / table / f"batch_id={batch_id}")

    def written(self, table: str) -> list[int]:
        """List the batch IDs written to a table, committed or not, in ascending order."""
        return sorted(
            int(name.removeprefix("batch_id=")) for name in (self._root / table).names()
        )

    def write(
        self, table: str, batch_id: int, df: DataFrame, **options: object
    ) -> DataFrame:
        """Write one table of a batch and read it back. Readers do not see it until commit."""
        path = self.path(table, batch_id)
        written_df = write_table(df, path, **options)
        self._created[batch_id].append(Location(self.spark, path))
        return written_df

    def write_all(
        self, batch_id: int, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Call ``write`` concurrently for several tables of a batch."""
        writes = (
            partial(self.write, name, batch_id, df) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def write_unless_empty(self, table: str, batch_id: int, df: DataFrame) -> bool:
        """Write a table in one pass without creating empty files. Return whether it had rows."""
        writer = table_writer(df.withColumn("batch_id", F.lit(batch_id))).partitionBy(
            "batch_id"
        )
        writer.save(
            str(self._root / table), mode="overwrite", partitionOverwriteMode="dynamic"
        )
        batch_dir = Location(self.spark, self.path(table, batch_id))
        if has_rows := batch_dir.exists():
            self._created[batch_id].append(batch_dir)
        return has_rows

    def commit(self, batch_id: int, **note: object) -> None:
        """Atomically publish all tables of a batch, storing ``note`` as commit metadata."""
        commit_file = self._commit_file(batch_id)
        commit_file.publish_text(json.dumps({"batch_id": batch_id, **note}))
        self._created[batch_id].append(commit_file)

    def read(
        self, table: str, schema: StructType, batch_ids: Iterable[int | None]
    ) -> DataFrame:
        """Read the given batches of a table, ignoring ``None`` entries in ``batch_ids``."""
        paths = [
            self.path(table, batch_id) for batch_id in batch_ids if batch_id is not None
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def history(self, table: str, schema: StructType) -> DataFrame:
        """Read all committed batches of a table, including the ``batch_id`` column."""
        return self.history_through(self.latest_batch(), table, schema)

    def history_through(
        self, batch_id: int | None, table: str, schema: StructType
    ) -> DataFrame:
        """Read a table's history as of ``batch_id``, for consistent reads across tables."""
        schema = build_schema(schema, batch_id=LONG)
        if batch_id is None:
            return empty_table(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(str(self._root / table))
        return df.filter(F.col("batch_id") <= batch_id)

    def expire(self, keep: Collection[int]) -> None:
        """Delete the batches written by this instance, except those in ``keep``."""
        for batch_id in [
            batch_id for batch_id in self._created if batch_id not in keep
        ]:
            for location in reversed(self._created.pop(batch_id)):
                location.remove()

    def withdraw_all(self, table: str, keep: Collection[int]) -> None:
        """Call ``withdraw`` on each batch of a table not in ``keep``, whichever run wrote it."""
        for batch_id in self.written(table):
            if batch_id not in keep:
                self.withdraw(table, batch_id)

    def withdraw(self, table: str, batch_id: int, partition: str = "") -> None:
        """Remove a superseded batch of a table, or one of its partitions, from the store.

        Output written by this instance is deleted; output from previous runs is archived under
        ``retired``. The latest commit file is always retained because it tracks writer progress.
        """
        superseded = [Location(self.spark, self.path(table, batch_id)) / partition]
        if (
            not partition
            and batch_id != self.latest_batch()
            and self.is_committed(batch_id)
        ):
            superseded.insert(0, self._commit_file(batch_id))
        for location in superseded:
            if batch_id in self._created:
                location.remove()
            else:
                (archive_dir := self._root / "retired").create_folder()
                location.move_to(archive_dir / f"{table}-{batch_id}-{uuid4().hex}")
        if not partition:
            self._created.pop(batch_id, None)
