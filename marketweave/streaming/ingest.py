"""Ingest landed events into tables with validation, deduplication and rate limiting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.columns import all_not_null
from marketweave.functions.frames import spread
from marketweave.functions.times import HOUR, period_start, utc_day
from marketweave.functions.wire import VALID
from marketweave.model import EVENTS, LONG, TEXT, TIME, build_schema
from marketweave.operators.enrichment import ENRICHED_EVENTS, enrich_events
from marketweave.sources.incremental import DistinctTable
from marketweave.sources.landing import (
    validate_lines,
    is_event_file,
    parse_events,
    split_lines,
)
from marketweave.sources.scratch import materialize
from marketweave.sources.snapshots import SnapshotStore
from marketweave.streaming.retention import KEPT_FILES
from marketweave.streaming.runner import LiveTable

_FILES_SCHEMA = build_schema(file_name=TEXT, modified_at=TIME)


class EventArchive(SnapshotStore):
    """Parsed events, committed together with a log of the files they were ingested from."""

    def update(self, files: DataFrame, batch_id: int) -> None:
        """Parse and store the events in a batch of landing table rows."""
        if not self.is_committed(batch_id):
            events = parse_events(spread(split_lines(files)), "file_name")
            consumed = files.filter(is_event_file()).select(*_FILES_SCHEMA.names)
            self.write_all(batch_id, {"events": events, "consumed": consumed})
            self.commit(batch_id)

    def events(self) -> DataFrame:
        """Return the stored events with their source ``file_name``."""
        return self.history("events", build_schema(EVENTS, file_name=TEXT)).drop(
            "batch_id"
        )

    def manifest(self, files: DataFrame, keep_files: int = KEPT_FILES) -> DataFrame:
        """Return the retention ``status`` and stored event count of each landed file.

        The ``keep_files`` most recent consumed files are ``kept`` and older ones are ``retired``.
        Files not logged as consumed are ``ignored``, so none is retired before its events are
        stored.
        """
        consumed = self.history("consumed", _FILES_SCHEMA)
        retained = consumed.orderBy(F.desc("modified_at"), F.desc("file_name")).limit(
            keep_files
        )
        sort_key = F.struct("modified_at", "file_name")
        status = F.when(
            sort_key >= retained.agg(F.min(sort_key)).scalar(), "kept"
        ).otherwise("retired")
        event_counts = (
            self.events().groupBy("file_name").agg(F.count("*").alias("event_count"))
        )
        return (
            files.select("file_name")
            .join(
                consumed.select("file_name", status.alias("status")),
                "file_name",
                "left",
            )
            .join(event_counts, "file_name", "left")
            .fillna({"status": "ignored", "event_count": 0})
        )


def exclude_retired_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the landing table rows whose manifest status is not ``retired``."""
    # Materialize the few remaining names so Spark knows they are small enough to broadcast,
    # which avoids shuffling the file contents.
    retained_names = manifest.filter(F.col("status") != "retired").select("file_name")
    return files.join(materialize(retained_names, "staying"), "file_name", "left_semi")


class ValidatedLanding(SnapshotStore):
    """Landed lines, split into valid parsed events and a quarantine table of raw rejected lines."""

    def update(self, lines: DataFrame, batch_id: int) -> None:
        """Validate a batch of lines and commit the events and quarantine tables."""
        if self.is_committed(batch_id):
            return
        is_valid = F.col("verdict") == VALID
        checked = validate_lines(spread(lines)).withColumn(
            "line", F.when(~is_valid, F.col("line"))
        )
        checked = materialize(checked, "checked-lines")
        valid_df = checked.filter(is_valid).select(*_FILES_SCHEMA.names, *EVENTS.names)
        rejected_df = checked.filter(~is_valid).select(
            *_FILES_SCHEMA.names, "line", "verdict"
        )
        self.write_all(batch_id, {"events": valid_df, "quarantine": rejected_df})
        self.commit(batch_id)

    def events(self) -> DataFrame:
        """Return the valid events with their source file metadata."""
        return self.history("events", build_schema(_FILES_SCHEMA, EVENTS))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file metadata and ``verdict``."""
        return self.history(
            "quarantine", build_schema(_FILES_SCHEMA, line=TEXT, verdict=TEXT)
        )

    def daily_verdicts(self) -> DataFrame:
        """Count lines and distinct files by landing day and ``verdict``."""
        valid_df = self.events().select(
            *_FILES_SCHEMA.names, F.lit(VALID).alias("verdict")
        )
        return (
            valid_df.union(self.quarantine().select(*valid_df.columns))
            .groupBy(utc_day("modified_at").alias("landing_day"), "verdict")
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct("file_name").alias("file_count"),
            )
        )


class UniqueEvents(LiveTable):
    """Events with a non-null ``event_time``, deduplicated however late the duplicates arrive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DistinctTable(spark, path, EVENTS, "event_time")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the events in a batch that are not already stored."""
        timestamped_events = batch_df.filter(all_not_null("event_time"))
        days = self._table.days_of(timestamped_events)
        self._table.compact(days)
        self._table.add(timestamped_events, days)

    def read(self) -> DataFrame:
        """Return the deduplicated events."""
        return self._table.read()


class EnrichedEvents(SnapshotStore, LiveTable):
    """Events written once, with missing values filled from a stored ``build_label_lookup`` table."""

    def __init__(self, spark: SparkSession, root: str, labels: DataFrame) -> None:
        super().__init__(spark, root)
        self._labels = labels

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enrich and append a batch of events."""
        if not self.is_committed(batch_id):
            self.write("events", batch_id, enrich_events(batch_df, self._labels))
            self.commit(batch_id)

    def read(self) -> DataFrame:
        """Return the enriched events."""
        return self.history("events", ENRICHED_EVENTS).drop("batch_id")


class LoadLog(SnapshotStore):
    """A log of the file count, hour range and event count of each backfill batch."""

    _SCHEMA = build_schema(
        file_count=LONG, first_hour=TIME, last_hour=TIME, event_count=LONG
    )

    def update(
        self, batch_df: DataFrame, batch_id: int, event_count: int | None = None
    ) -> None:
        """Record load statistics for a batch with ``landed_at`` and ``file_path`` columns.

        ``event_count`` defaults to the batch's row count.
        """
        if not self.is_committed(batch_id):
            hour = F.unix_seconds(period_start("landed_at", HOUR))
            # The set size is bounded by the stream's limit on files per batch.
            file_count = F.size(F.collect_set("file_path"))
            event_count_col = (
                F.count("*") if event_count is None else F.lit(event_count)
            )
            load_stats = batch_df.agg(
                file_count, F.min(hour), F.max(hour), event_count_col
            )
            self.commit(batch_id, **dict(zip(self._SCHEMA.names, load_stats.first())))

    def loads(self) -> DataFrame:
        """Return one row of load statistics per batch, with a zero-based ``batch_no``."""
        return self.notes(self._SCHEMA).withColumnRenamed("batch_id", "batch_no")
