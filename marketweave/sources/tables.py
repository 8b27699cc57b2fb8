"""Parquet table I/O. A table is a single file or a directory, read with an explicit schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketweave import model
from marketweave.functions.frames import union_all
from marketweave.functions.times import format_utc, period_start
from marketweave.settings import StreamSettings
from marketweave.sources.locations import Location

SCHEMAS = {
    "interactions": model.INTERACTIONS,
    "landing_files": model.LANDING_FILES,
    "snapshot_vertices": model.VERTICES,
    "snapshot_edges": model.EDGES,
    "snapshot_degrees": model.DEGREES,
    "metric_updates": model.METRIC_UPDATES,
    "screened_events": model.INTERACTIONS,
    "account_reviews": model.ACCOUNT_REVIEWS,
}

# Display format for a table's last-modified time, and the placeholder if it was never written.
CLOCK_FORMAT = "HH:mm:ss"
NEVER_WRITTEN = "—"

# Dictionary-encode only low-cardinality columns. For IDs and timestamps, Parquet spends a third of
# the write time building a dictionary that exceeds its size limit and is discarded.
_DICTIONARY_COLUMNS = (
    "user_city",
    "product_cat",
    "action_type",
    "type",
    "relationship",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a required input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_output_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read another job's output table. A missing table reads as empty; a corrupt one raises."""
    return read_or_empty(spark, table_path(data_dir, name), SCHEMAS[name])


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist."""
    if Location(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, settings: StreamSettings
) -> DataFrame:
    """Read an input table as a file stream."""
    # The file stream source treats a plain path as a directory; a glob can also match one file.
    return stream_folder(
        spark, table_path(data_dir, f"{{{name}}}"), SCHEMAS[name], settings
    )


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType, settings: StreamSettings
) -> DataFrame:
    """Stream Parquet files as they arrive under ``folder``, oldest first and rate-limited."""
    return (
        spark.readStream.schema(schema)
        .options(**settings.source_options)
        .parquet(folder)
    )


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that dictionary-encodes only the known low-cardinality columns."""
    option = "parquet.enable.dictionary"
    overrides = {
        f"{option}#{name}": True for name in rows.columns if name in _DICTIONARY_COLUMNS
    }
    return rows.write.format("parquet").options(**{option: False}, **overrides)


def write_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    table_writer(rows).save(path, mode="overwrite", **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def freshness(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return the row count and last-modified time of each table in ``paths``."""
    stats = union_all(
        _read_table_stats(spark, name, path) for name, path in paths.items()
    )
    display_time = F.coalesce(
        format_utc(F.col("last_modified"), CLOCK_FORMAT), F.lit(NEVER_WRITTEN)
    )
    return (
        stats.groupBy("table_name")
        .agg(
            F.count_if("is_row").alias("row_count"),
            period_start(F.max("modified"), 1).alias("last_modified"),
        )
        .withColumn("clock", display_time)
    )


def _read_table_stats(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Return a record per table row and per file, reading only footers and file listings."""
    null_time = F.lit(None).cast("timestamp").alias("modified")
    stats = spark.range(1, numPartitions=1).select(
        F.lit(False).alias("is_row"), null_time
    )
    if Location(spark, path).exists():
        read_files = partial(_read_parquet_files, spark, path)
        row_markers = read_files("parquet", StructType()).select(F.lit(True), null_time)
        file_times = read_files("binaryFile").select(F.lit(False), "modificationTime")
        stats = stats.union(row_markers).union(file_times)
    return stats.withColumn("table_name", F.lit(name))


def _read_parquet_files(
    spark: SparkSession, path: str, read_as: str, schema: StructType | None = None
) -> DataFrame:
    return spark.read.load(path, read_as, schema, pathGlobFilter="*.parquet")
