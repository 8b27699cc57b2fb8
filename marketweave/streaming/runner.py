"""Start streaming queries with shared settings and await their termination."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from threading import Event, RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketweave.functions import wire
from marketweave.functions.frames import SHUFFLE_PARTITIONS, get_shuffle_partitions
from marketweave.session import session_options
from marketweave.settings import StreamSettings
from marketweave.sources.landing import parse_events
from marketweave.sources.locations import Location
from marketweave.sources.scratch import materialize, scratch_scope

BatchHandler = Callable[[DataFrame, int], None]
QueryStarter = Callable[[], StreamingQuery]

_POLL_SECONDS = 0.05
_start_lock = RLock()

# On a local filesystem, renames are atomic and Hadoop already writes a checksum for every file.
# The defaults target remote storage and would only spawn several extra subprocesses per file.
_LOCAL_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def start_with_options(
    spark: SparkSession, options: Mapping[str, str], starter: QueryStarter
) -> StreamingQuery:
    """Start a streaming query with session options that apply only to that query."""
    # A query clones its session on start, so no other query may start while the options are set.
    with _start_lock, session_options(spark, options):
        return starter()


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    options = {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
    if Location(spark, checkpoint_dir).is_local():
        options |= _LOCAL_CHECKPOINT_OPTIONS
    writer = writer.trigger(**settings.trigger).option(
        "checkpointLocation", checkpoint_dir
    )
    with _start_lock:
        unset = {
            key: value
            for key, value in options.items()
            if spark.conf.get(key, None) is None
        }
        return start_with_options(spark, unset, writer.start)


def start_parquet_sink(
    stream: DataFrame, path: str, checkpoint_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each row of a stream exactly once to the Parquet table at ``path``."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start(stream.sparkSession, writer, checkpoint_dir, settings)


def start_json_sink(
    events: DataFrame, output_dir: str, checkpoint_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Write each event of a stream exactly once to a dedicated landing directory as JSON Lines."""
    records = events.select(*wire.wire_columns())
    writer = records.writeStream.format("json").options(
        path=output_dir, **wire.WRITE_OPTIONS
    )
    return _start(events.sparkSession, writer, checkpoint_dir, settings)


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new rows, or its updated groups in ``update`` mode.

    Spark retries a failed batch with the same ID, so handlers must be idempotent. Scratch tables
    created by a handler are removed when it returns.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start(stream.sparkSession, writer, checkpoint_dir, settings)


def start_event_batches(
    lines: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``handler`` with the events parsed from each micro-batch of landed lines.

    There is no watermark, so each event is processed once, however late it arrives. Each batch is
    materialized after parsing because handlers read it several times and parsing is expensive.
    """

    def process_batch(events: DataFrame, batch_id: int) -> None:
        handler(materialize(events, "events"), batch_id)

    return start_foreach_batch(
        parse_events(lines), process_batch, checkpoint_dir, settings
    )


def check_resumable(spark: SparkSession, output_dir: str, checkpoint_dir: str) -> None:
    """Raise ``ValueError`` if a query has existing output but no checkpoint.

    Batch IDs would restart from 0, so new batches would be treated as replays and silently skipped.
    """
    if (
        Location(spark, output_dir).names()
        and not Location(spark, checkpoint_dir).names()
    ):
        raise ValueError(
            f"{output_dir} is in use, but {checkpoint_dir} holds no checkpoint for it"
        )


def save_state(batch_df: DataFrame) -> None:
    """Write a replayed aggregation batch to the noop sink, as state is only saved on execution."""
    batch_df.write.format("noop").mode("append").save()


class LiveTable(ABC):
    """A persisted table that is updated incrementally from an event stream."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest processed batch."""

    def follow(
        self,
        events: DataFrame,
        checkpoint_dir: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start updating the table from a stream of events."""
        return start_foreach_batch(events, self.update, checkpoint_dir, settings)


def drain(query: StreamingQuery) -> None:
    """Wait for a query to process all available input, regardless of its trigger, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


class MaintenanceTask(NamedTuple):
    """A task that runs periodically while queries are active, and once more after they finish."""

    action: Callable[[], object]
    every_seconds: float


def run_streams(
    starters: Sequence[QueryStarter],
    stop_event: Event | None = None,
    task: MaintenanceTask | None = None,
) -> None:
    """Run queries concurrently until all terminate, ``stop_event`` is set or one of them fails.

    All queries are always stopped on exit, and a query failure is re-raised.
    """
    stop_event = stop_event or Event()
    last_task_time = time.monotonic()
    queries: list[StreamingQuery] = []
    try:
        for starter in starters:
            queries.append(starter())
        while any(query.isActive for query in queries) and not _first_failure(queries):
            if stop_event.wait(_POLL_SECONDS):
                break
            if task and time.monotonic() - last_task_time >= task.every_seconds:
                task.action()
                last_task_time = time.monotonic()
        if failure := _first_failure(queries):
            raise failure
    finally:
        for query in queries:
            query.stop()
    if task:
        task.action()


def _first_failure(queries: Sequence[StreamingQuery]) -> Exception | None:
    return next((failure for query in queries if (failure := query.exception())), None)
