"""Read and write the landing zone, where producers deliver events as JSON Lines files.

The input is either a directory of files or a table with one row per file (``file_name``,
``modified_at``, ``content``). Both are converted to rows with a ``line`` column and share a parser.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions import wire
from marketweave.functions.times import utc_day
from marketweave.settings import StreamSettings
from marketweave.sources.locations import Location, move_all

_EVENT_FILE_GLOB = "*.json"
_NON_BLANK_PATTERN = r"[^ \t\r]"


def is_event_file() -> Column:
    """Return a predicate for non-hidden ``*.json`` files, excluding staging and backup files."""
    file_name = F.col("file_name")
    return (
        file_name.endswith(".json")
        & ~file_name.startswith(".")
        & ~file_name.startswith("_")
    )


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode a landing table's event files into non-blank lines, numbered from 1 per file."""
    exploded_lines = F.posexplode(F.split("content", "\n")).alias("position", "line")
    return (
        files_df.filter(is_event_file())
        .select("file_name", "modified_at", exploded_lines)
        .filter(F.col("line").rlike(_NON_BLANK_PATTERN))
        .select(
            "file_name", "modified_at", (F.col("position") + 1).alias("line_no"), "line"
        )
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    settings: StreamSettings = StreamSettings(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream non-blank lines from files arriving in a landing directory, oldest file first.

    If ``archive_dir`` is set, Spark moves each file there once its batch is committed. Archiving is
    safe only when a single stream reads the directory.
    """
    reader = spark.readStream.options(
        lineSep="\n", pathGlobFilter=_EVENT_FILE_GLOB, **settings.source_options
    )
    if archive_dir is not None:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
    return _select_lines(reader.text(folder))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-blank lines from the files currently in a landing directory."""
    reader = spark.read.options(
        lineSep="\n", pathGlobFilter=_EVENT_FILE_GLOB, recursiveFileLookup=True
    )
    return _select_lines(reader.text(folder))


def _select_lines(text_df: DataFrame) -> DataFrame:
    return text_df.filter(F.col("value").rlike(_NON_BLANK_PATTERN)).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("line"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and ``modified_at`` for non-empty event files in a landing directory."""
    return (
        spark.read.format("binaryFile")
        .options(
            pathGlobFilter=_EVENT_FILE_GLOB,
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
        )
        .load(folder)
        .select("_metadata.file_name", F.col("modificationTime").alias("modified_at"))
    )


def _decode(lines: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, so each line is parsed once instead of per reference.
    return lines.withColumn(
        "fields", F.explode(F.array(wire.decode_line(F.col("line"))))
    )


def parse_events(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each line into a typed event, after ``passthrough_cols``. Invalid values become null."""
    return _decode(lines).select(
        *passthrough_cols, *wire.event_columns(F.col("fields"))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the typed event columns and a ``verdict`` column with each line's validation result."""
    fields = F.col("fields")
    verdict = wire.verdict(F.col("line"), fields).alias("verdict")
    return _decode(lines).select(*lines.columns, *wire.event_columns(fields), verdict)


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count JSON entries by landing day, key and value type.

    This exposes schema drift: unknown keys and type mismatches that the parser silently ignores.
    """
    entries = lines.select(
        "modified_at", F.explode(wire.parse_json_entries(F.col("line")))
    )
    value_type = wire.json_type(F.col("value")).alias("kind")
    return (
        entries.groupBy(utc_day("modified_at").alias("landing_day"), "key", value_type)
        .agg(F.count("*").alias("value_count"))
        .withColumn("is_known_key", F.col("key").isin(*wire.WIRE_SCHEMA.names))
    )


def publish_events(events: DataFrame, folder: str) -> None:
    """Write typed events to a landing directory in the wire format, one ``*.json`` file per task.

    Files are staged in a unique hidden subdirectory and published with a single rename, so readers
    never see a partial write and multiple producers can publish concurrently.
    """
    target_dir = Location(events.sparkSession, folder) / f"events_{uuid4().hex}"
    staging_dir = target_dir.new_draft()
    events.select(*wire.wire_columns()).write.options(**wire.WRITE_OPTIONS).json(
        str(staging_dir)
    )
    staging_dir.move_to(target_dir)


def rename_as_event_files(output_dir: Location) -> None:
    """Rename Spark's text output under ``output_dir`` to ``*.json`` so that streams pick it up."""
    names = [file.name for file in output_dir.walk()]
    move_all(
        (output_dir / name, output_dir / f"{name.removesuffix('.txt')}.json")
        for name in names
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of well-formed event files, keeping timestamps as raw strings."""
    return (
        spark.read.schema(wire.WIRE_SCHEMA)
        .json(
            folder,
            mode="FAILFAST",
            pathGlobFilter=_EVENT_FILE_GLOB,
            recursiveFileLookup=True,
        )
        .withColumnRenamed("timestamp", "timestamp_text")
    )
