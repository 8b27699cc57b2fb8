"""Jobs that write, read, validate and clean up the landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions import wire
from marketweave.functions.frames import spread
from marketweave.functions.times import format_utc
from marketweave.model import EVENTS, LANDING_FILES
from marketweave.plans.inputs import (
    interactions,
    read_landing_lines,
    landing_files,
    resolve_output_dir,
    resolve_work_dirs,
)
from marketweave.sources import landing
from marketweave.sources.tables import read_or_empty, stream_input, write_table
from marketweave.streaming.ingest import (
    EventArchive,
    ValidatedLanding,
    exclude_retired_files,
)
from marketweave.streaming.replay import BACKLOG, write_landing_backlog
from marketweave.streaming.retention import KEPT_FILES
from marketweave.streaming.runner import (
    drain,
    start_parquet_sink,
    start_foreach_batch,
    start_json_sink,
)


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON lines into typed events; invalid values become null instead of failing."""
    return landing.parse_events(
        read_landing_lines(spark, data_dir), "file_name", "line_no"
    )


def folder_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the landing table out as JSON files and read them back as typed events."""
    root = resolve_output_dir(spark, output_dir, "landing")
    landing_dir = write_landing_backlog(landing_files(spark, data_dir), root)
    return landing.parse_events(landing.read_lines(spark, landing_dir))


def streamed_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed JSON files into a Parquet table of typed events."""
    work_dirs = resolve_work_dirs(spark, output_dir, "events")
    landing_dir = write_landing_backlog(
        landing_files(spark, data_dir), work_dirs.replay
    )
    events = landing.parse_events(landing.stream_lines(spark, landing_dir, BACKLOG))
    drain(start_parquet_sink(events, work_dirs.tables, work_dirs.checkpoint, BACKLOG))
    return read_or_empty(spark, work_dirs.tables, EVENTS)


def quarantine_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid events, quarantine invalid lines, and count both by day and validation result."""
    work_dirs = resolve_work_dirs(spark, output_dir, "validated")
    tables = ValidatedLanding(spark, work_dirs.tables)
    lines = landing.split_lines(stream_input(spark, data_dir, "landing_files", BACKLOG))
    drain(start_foreach_batch(lines, tables.update, work_dirs.checkpoint, BACKLOG))
    return tables.daily_verdicts()


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types received each day to detect schema drift."""
    return landing.profile_json_keys(read_landing_lines(spark, data_dir))


def ingest_and_retire(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: int = KEPT_FILES,
) -> DataFrame:
    """Ingest landed files, retire all but the newest ``keep`` ingested, and return the manifest.

    ``output_dir`` holds the event table, the manifest, the checkpoint and ``landing``, a copy of
    the landing area without the retired files. Reruns with the same directory are idempotent.
    """
    root = resolve_output_dir(spark, output_dir, "ingest")
    archive = EventArchive(spark, f"{root}/archive")
    file_stream = stream_input(spark, data_dir, "landing_files", BACKLOG)
    drain(
        start_foreach_batch(file_stream, archive.update, f"{root}/checkpoint", BACKLOG)
    )
    files = landing_files(spark, data_dir)
    manifest = write_table(archive.manifest(files, keep), f"{root}/manifest")
    write_table(exclude_retired_files(files, manifest), f"{root}/landing")
    return manifest


def remaining_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed files, apply the retention policy, and return the remaining files."""
    root = resolve_output_dir(spark, output_dir, "ingest")
    ingest_and_retire(spark, data_dir, root)
    return read_or_empty(spark, f"{root}/landing", LANDING_FILES)


def published_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the event history to a landing directory as JSON Lines and read the directory back."""
    landing_dir = resolve_output_dir(spark, output_dir, "published")
    landing.publish_events(spread(interactions(spark, data_dir)), landing_dir)
    return landing.read_published(spark, landing_dir)


def relayed_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the event history to a JSON Lines sink and parse the output as a consumer would."""
    work_dirs = resolve_work_dirs(spark, output_dir, "relay")
    events = stream_input(spark, data_dir, "interactions", BACKLOG)
    drain(start_json_sink(events, work_dirs.tables, work_dirs.checkpoint, BACKLOG))
    return landing.parse_events(landing.read_lines(spark, work_dirs.tables))


def wire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored event as one JSON line in the wire format."""
    return interactions(spark, data_dir).select(wire.encode_event().alias("json"))


def wire_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's timestamp alongside its wire format string."""
    timestamp_text = format_utc(F.col("event_time"), wire.TIME_FORMAT)
    return interactions(spark, data_dir).select(
        "event_time", timestamp_text.alias("timestamp_text")
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored events that were read or sent more than once."""
    return interactions(spark, data_dir).select(*EVENTS.names).distinct()
