"""Per-batch streaming progress metrics, with a warning when a query lags behind its producer."""

import logging
from collections.abc import Callable
from datetime import datetime
from threading import Event
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import BooleanType

from marketweave.functions.times import MICROS_PER_SECOND
from marketweave.model import DOUBLE, LONG, TIME, build_schema
from marketweave.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

PROGRESS = build_schema(
    started_at=TIME,
    duration_seconds=DOUBLE,
    watermark=TIME,
    state_rows=LONG,
    state_bytes=LONG,
    dropped_rows=LONG,
)
HEALTH = build_schema(
    PROGRESS,
    input_rows=LONG,
    read_rows_per_second=DOUBLE,
    landed_rows_per_second=DOUBLE,
    backlog_files=LONG,
    backlog_seconds=DOUBLE,
    falling_behind=BooleanType(),
)
_POLL_SECONDS = 1


class ProgressLog:
    """Per-batch progress metrics for one streaming query, persisted across Spark sessions."""

    schema = PROGRESS

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = SnapshotStore(spark, root)
        self._next_batch = self._store.next_batch()

    def watch(self, query: StreamingQuery, stop_event: Event | None = None) -> None:
        """Record progress until the query terminates or ``stop_event`` is set, then stop it."""
        stop_event, running = stop_event or Event(), True
        try:
            while running:
                running = not (
                    stop_event.is_set() or query.awaitTermination(_POLL_SECONDS)
                )
                self.record_new_batches(query)
        finally:
            query.stop()

    def record_new_batches(self, query: StreamingQuery) -> None:
        """Record progress for the batches completed since the last call."""
        latest = query.lastProgress
        if latest is None or latest.batchId < self._next_batch:
            return
        is_next_batch = latest.batchId == self._next_batch and _has_executed_batch(
            latest
        )
        for progress in [latest] if is_next_batch else query.recentProgress:
            if progress.batchId >= self._next_batch and _has_executed_batch(progress):
                self._store.commit(progress.batchId, **self._measure(progress))
                self._next_batch = progress.batchId + 1

    def read(self) -> DataFrame:
        """Return the recorded metrics, one row per ``batch_id``."""
        return self._store.notes(self.schema)

    def _measure(self, progress: StreamingQueryProgress) -> dict[str, object]:
        operators = progress.stateOperators
        return {
            "started_at": progress.timestamp,
            "duration_seconds": progress.batchDuration / 1000,
            "watermark": _get_watermark(progress),
            "state_rows": sum(operator.numRowsTotal for operator in operators),
            "state_bytes": sum(operator.memoryUsedBytes for operator in operators),
            "dropped_rows": sum(
                operator.numRowsDroppedByWatermark for operator in operators
            ),
        }


class HealthMonitor(ProgressLog):
    """A progress log that also tracks throughput and backlog for a stream of landed lines.

    ``list_landed_files`` returns the ``modified_at`` of the files currently in the landing
    directory. A batch is flagged ``falling_behind`` if the newest unread file landed more than
    ``max_backlog_seconds`` after the batch's newest file, or if there are unread files and the
    read rate is below the arrival rate. Empty batches report neither throughput nor backlog.
    """

    schema = HEALTH

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        list_landed_files: Callable[[], DataFrame],
        max_backlog_seconds: float = 60,
    ) -> None:
        super().__init__(spark, root)
        self._landed_files = list_landed_files
        self._max_backlog_seconds = max_backlog_seconds
        self._metric = f"arrivals_{uuid4().hex}"

    def observe(self, lines: DataFrame) -> DataFrame:
        """Attach observed metrics for each batch's row count and range of file arrival times."""
        modified_micros = F.unix_micros("modified_at")
        return lines.observe(
            self._metric,
            F.count("*").alias("rows"),
            F.min(modified_micros).alias("oldest"),
            F.max(modified_micros).alias("newest"),
        )

    def _measure(self, progress: StreamingQueryProgress) -> dict[str, object]:
        metrics = super()._measure(progress)
        row_count, min_ts, max_ts = progress.observedMetrics.get(
            self._metric, (0, None, None)
        )
        if not row_count:
            return {**metrics, "input_rows": 0}
        read_rate = _rate(row_count, metrics["duration_seconds"])
        arrival_rate = _rate(row_count, (max_ts - min_ts) / MICROS_PER_SECOND)
        backlog_files, backlog_seconds = self._backlog(max_ts)
        is_slow = bool(
            backlog_files and read_rate and arrival_rate and read_rate < arrival_rate
        )
        if is_lagging := is_slow or backlog_seconds > self._max_backlog_seconds:
            log.warning(
                "batch %d is behind the producer: %d files and %.0f seconds of input are waiting",
                progress.batchId,
                backlog_files,
                backlog_seconds,
            )
        return {
            **metrics,
            "input_rows": row_count,
            "read_rows_per_second": read_rate,
            "landed_rows_per_second": arrival_rate,
            "backlog_files": backlog_files,
            "backlog_seconds": backlog_seconds,
            "falling_behind": is_lagging,
        }

    def _backlog(self, read_until_micros: int) -> tuple[int, float]:
        lag = (F.unix_micros("modified_at") - read_until_micros) / MICROS_PER_SECOND
        count, max_lag = (
            self._landed_files().filter(lag > 0).agg(F.count("*"), F.max(lag)).first()
        )
        return count, max_lag or 0.0


def read_health(spark: SparkSession, root: str) -> DataFrame:
    """Read the metrics a ``HealthMonitor`` stored under ``root``, one row per ``batch_id``."""
    return SnapshotStore(spark, root).notes(HEALTH)


def _has_executed_batch(progress: StreamingQueryProgress) -> bool:
    # An idle query also reports progress, using the ID of the batch it is waiting for.
    return "addBatch" in progress.durationMs


def _get_watermark(progress: StreamingQueryProgress) -> str | None:
    # Spark reports the Unix epoch as the watermark until the query has seen an event time.
    watermark = progress.eventTime.get("watermark")
    return (
        watermark
        if watermark and datetime.fromisoformat(watermark).timestamp()
        else None
    )


def _rate(row_count: int, seconds: float) -> float | None:
    return row_count / seconds if seconds else None
