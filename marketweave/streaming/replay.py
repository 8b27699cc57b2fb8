"""Replay stored rows as a file stream, for backfills and for testing queries on historical data."""

import json
import time
from collections import deque
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketweave.functions.columns import lookup
from marketweave.functions.frames import get_shuffle_partitions
from marketweave.functions.times import DAY, HOUR, period_index
from marketweave.session import run_concurrently
from marketweave.settings import StreamSettings
from marketweave.sources.arrivals import (
    filter_by_source_files,
    source_files,
    find_unprocessed_files,
)
from marketweave.sources.landing import (
    is_event_file,
    rename_as_event_files,
    split_lines,
    stream_lines,
)
from marketweave.sources.locations import Location, move_all
from marketweave.sources.scratch import WORKING_FILES
from marketweave.sources.tables import stream_folder, table_writer
from marketweave.streaming.runner import (
    BatchHandler,
    QueryStarter,
    start_foreach_batch,
    start_with_options,
)

# Process each ``Replay.play`` delivery as one micro-batch, as soon as it arrives.
PER_DELIVERY = StreamSettings(max_files=None, trigger_seconds=0)
# Process an existing backlog, with one task per file, and then terminate.
BACKLOG = StreamSettings(max_files=10_000, drain=True)
# Process the backlog in a single batch. There is no watermark yet, so no rows count as late.
SINGLE_BATCH = StreamSettings(max_files=None, drain=True)

# No-data batches would shift the batch IDs and advance the watermark sooner than in a busy stream.
_SKIP_EMPTY_BATCHES_OPTIONS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}
_SOURCES = "_sources"


def _numbers(directory: Location, prefix: str = "") -> list[int]:
    return sorted(int(name.removeprefix(prefix)) for name in directory.names())


def _lay_out(
    rows: DataFrame, root: Location, write: Callable[[DataFrame, Location], None]
) -> None:
    """Use ``write`` to stage rows from unprocessed source files in a new subdirectory of ``root``.

    Increments are numbered from 0. Each is published atomically with a manifest of its source files.
    """
    increments = _numbers(root)
    target = root / str(len(increments))
    staging = target.new_draft()
    if increments:
        manifests = (
            json.loads((root / f"{number}/{_SOURCES}").read_text())
            for number in increments
        )
        files = find_unprocessed_files(
            rows, {path: size for m in manifests for path, size in m.items()}
        )
        if not files:
            return
        write(filter_by_source_files(rows, files), staging)
    else:
        tasks = partial(source_files, rows), partial(write, rows, staging)
        files, _ = run_concurrently(rows.sparkSession, *tasks)
    (staging / _SOURCES).publish_text(json.dumps(files))
    staging.move_to(target)


class Replay:
    """Rows partitioned into numbered deliveries that are moved into an inbox directory in order.

    All deliveries are staged under ``root`` in one parallel write, each with as many files as its
    size requires, and each is delivered with a single rename. If an earlier run already populated
    ``root``, the replay resumes where that run stopped. Rows from source files added since then are
    appended as new deliveries, which may reuse earlier delivery IDs.
    """

    def __init__(
        self,
        rows: DataFrame,
        delivery: Column,
        root: str,
        columns: Sequence[str] = ("*",),
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.select(*columns).schema
        self._delivery = delivery.alias("delivery")
        self._waiting = Location(self._spark, root) / "waiting"
        self.inbox = Location(self._spark, root) / "inbox"
        _lay_out(rows, self._waiting, self._write)
        self.inbox.create_folder()
        self._pending = deque(
            (increment_id, delivery_id)
            for increment_id in _numbers(self._waiting)
            for delivery_id in _numbers(self._waiting / str(increment_id), "delivery=")
        )
        delivered = sorted(
            tuple(map(int, name.split("_")[1:])) for name in self.inbox.names()
        )
        self.deliveries = [
            delivery_id for _, delivery_id in [*delivered, *self._pending]
        ]

    def _write(self, rows: DataFrame, output_dir: Location) -> None:
        deliveries_df = rows.select(*self._schema.names, self._delivery)
        table_writer(deliveries_df).save(
            str(output_dir), partitionBy="delivery", **WORKING_FILES
        )

    def stream(self, settings: StreamSettings = PER_DELIVERY) -> DataFrame:
        """Return a streaming DataFrame of the rows delivered to the inbox."""
        return stream_folder(self._spark, str(self.inbox), self._schema, settings)

    def deliver(self, through: int | None = None) -> None:
        """Move pending deliveries to the inbox, up to and including ID ``through`` if given."""
        while self._pending and (through is None or self._pending[0][1] <= through):
            self._deliver_next()

    def _deliver_next(self) -> None:
        increment_id, delivery_id = self._pending.popleft()
        source = self._waiting / f"{increment_id}/delivery={delivery_id}"
        source.move_to(self.inbox / f"delivery_{increment_id}_{delivery_id}")

    def play(
        self,
        starter: QueryStarter,
        after_batch: Callable[[StreamingQuery], None] = lambda query: None,
    ) -> None:
        """Start a query, process each pending delivery as one micro-batch, then stop the query."""
        resuming = len(self._pending) < len(self.deliveries)
        query = start_with_options(self._spark, _SKIP_EMPTY_BATCHES_OPTIONS, starter)
        try:
            if resuming:
                query.processAllAvailable()
                after_batch(query)
            while self._pending:
                self._deliver_next()
                query.processAllAvailable()
                after_batch(query)
        finally:
            query.stop()

    def feed(self, handler: BatchHandler, checkpoint_dir: str) -> None:
        """Stream the pending deliveries through ``handler``, one micro-batch per delivery."""
        self.play(
            lambda: start_foreach_batch(
                self.stream(), handler, checkpoint_dir, PER_DELIVERY
            )
        )

    def batch_day(self) -> Column:
        """Return a column mapping ``batch_id`` to its date, for a daily replay run by ``play``."""
        epoch_days = F.lit(self.deliveries).cast("array<int>")
        return F.date_from_unix_date(epoch_days[F.col("batch_id").cast("int")]).alias(
            "batch_day"
        )


class LandingReplay(Replay):
    """A replay of a landing table's event files as JSON Lines, with one delivery per UTC day."""

    def __init__(self, files: DataFrame, root: str) -> None:
        super().__init__(files, period_index("modified_at", DAY), root)

    def _write(self, rows: DataFrame, output_dir: Location) -> None:
        lines = split_lines(rows).select("line", self._delivery)
        lines.write.partitionBy("delivery").text(str(output_dir))
        rename_as_event_files(output_dir)

    def stream(self, settings: StreamSettings = PER_DELIVERY) -> DataFrame:
        """Stream the delivered lines, reading the inbox as a regular landing directory."""
        return stream_lines(self._spark, str(self.inbox), settings)


class RetentionReplay(LandingReplay):
    """A landing replay for simulating retention without writing one file per source row.

    The ``num_unmerged`` most recent event files are written individually and the rest are merged by
    day. Each file name encodes the modification time range and the count of its source rows.
    """

    def __init__(self, files: DataFrame, root: str, num_unmerged: int) -> None:
        self._singles = num_unmerged
        super().__init__(files, root)

    def _write(self, rows: DataFrame, output_dir: Location) -> None:
        files = rows.filter(is_event_file())
        modified_micros = F.unix_micros("modified_at")
        newest_first = files.orderBy(F.desc("modified_at"), "file_name").select(
            "file_name"
        )
        ranks = {
            name: rank
            for rank, (name,) in enumerate(newest_first.take(self._singles), 1)
        }
        rank_col = lookup(F.col("file_name"), ranks, 0) if ranks else F.lit(0)
        ranked = files.select(
            "content", "modified_at", self._delivery, rank_col.alias("single")
        )
        partition_stats = ranked.groupBy("delivery", "single").agg(
            F.max(modified_micros), F.min(modified_micros), F.count("*")
        )
        staging = output_dir / "_parts"
        contents = ranked.drop("modified_at")
        unmerged = contents.filter("single > 0").repartition(
            get_shuffle_partitions(self._spark), "single"
        )
        writer = unmerged.union(contents.filter("single = 0")).write
        writer.partitionBy("delivery", "single").text(str(staging))
        moves = []
        for day, rank, max_ts, min_ts, count in partition_stats.collect():
            source = staging / f"delivery={day}/single={rank}"
            target = output_dir / f"delivery={day}"
            target.create_folder()
            for index, name in enumerate(source.names()):
                (source / name).set_modified(max_ts // 1000)
                # Names sort by timestamp, with merged files first on ties. Only a partition's
                # first part file carries the row count, to avoid double counting.
                file_name = f"{max_ts:020d}_{rank}_{index}_{min_ts}_{0 if index else count}.json"
                moves.append((source / name, target / file_name))
        move_all(moves)
        staging.remove()

    @staticmethod
    def census(directory: Location) -> tuple[int, int | None]:
        """Return the source row count and earliest timestamp (microseconds) under ``directory``."""
        parsed_names = [
            file.name.removesuffix(".json").split("_") for file in directory.walk()
        ]
        min_ts = min((int(fields[-2]) for fields in parsed_names), default=None)
        return sum(int(fields[-1]) for fields in parsed_names), min_ts


def build_daily_replay(
    rows: DataFrame, root: str, columns: Sequence[str] = ("*",)
) -> Replay:
    """Build a replay with one delivery per UTC day of ``landed_at``."""
    return Replay(rows, period_index("landed_at", DAY), root, columns)


def build_sliced_replay(
    rows: DataFrame,
    num_slices: int,
    root: str,
    columns: Sequence[str] = ("*",),
    arrival: str = "landed_at",
) -> Replay:
    """Build a replay whose deliveries, numbered from 0, cover equal intervals of arrival time."""
    return Replay(
        rows,
        equal_width_bucket(rows, F.unix_micros(arrival), num_slices),
        root,
        columns,
    )


def write_landing_backlog(files: DataFrame, root: str) -> str:
    """Write all event lines to a landing directory under ``root`` and return its path."""
    replay = LandingReplay(files, root)
    replay.deliver()
    return str(replay.inbox)


def equal_width_bucket(rows: DataFrame, value: Column, num_buckets: int) -> Column:
    """Assign an integer ``value`` to one of ``num_buckets`` equal-width buckets over its range."""
    lower, upper = rows.agg(F.min(value), F.max(value)).first()
    if lower == upper:
        return F.lit(num_buckets - 1)
    # Compute the boundaries, rounded up, in Python to avoid integer overflow.
    boundaries = (
        upper - (upper - lower) * i // num_buckets for i in range(1, num_buckets)
    )
    return sum(((value >= boundary).cast("int") for boundary in boundaries), F.lit(0))


def write_hourly_backlog(rows: DataFrame, root: str, arrival: str = "landed_at") -> str:
    """Write one Parquet file per UTC hour of ``arrival`` under ``root`` and return the directory.

    Earlier hours get earlier modification times, which determine the stream's read order. Each file
    is written by a single task; ``Replay`` has no such limit and is better for very large hourly
    volumes. Subsequent calls append files for rows added to the source table.
    """

    def write_hourly_files(new_rows: DataFrame, output_dir: Location) -> None:
        staging = output_dir / "_hours"
        hourly = new_rows.withColumn("hour", period_index(arrival, HOUR)).repartition(
            "hour"
        )
        table_writer(hourly).save(str(staging), partitionBy="hour", maxRecordsPerFile=0)
        hours = _numbers(staging, "hour=")
        for mtime_seconds, hour in enumerate(
            hours, start=int(time.time()) - len(hours)
        ):
            partition_dir = staging / f"hour={hour}"
            target = output_dir / f"hour-{hour}.parquet"
            (name,) = partition_dir.names()
            (partition_dir / name).move_to(target)
            target.set_modified(mtime_seconds * 1000)
        staging.remove()

    backlog_dir = Location(rows.sparkSession, root) / "backlog"
    _lay_out(rows, backlog_dir, write_hourly_files)
    return str(backlog_dir)
