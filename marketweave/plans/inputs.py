"""Input table readers and output path helpers shared by the jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketweave.functions.frames import spread
from marketweave.operators.graph import Graph
from marketweave.sources.landing import split_lines
from marketweave.sources.scratch import new_scratch_path
from marketweave.sources.tables import (
    read_input,
    read_output_or_empty,
    table_path,
    write_table,
)


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event history."""
    return read_input(spark, data_dir, "interactions")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table, which has one row per file."""
    return read_input(spark, data_dir, "landing_files")


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed event files as one row per line, ready for parsing."""
    return spread(split_lines(landing_files(spark, data_dir)))


def read_stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the stored graph, treating missing tables as empty."""
    return Graph(
        read_output_or_empty(spark, data_dir, "snapshot_vertices"),
        read_output_or_empty(spark, data_dir, "snapshot_edges"),
    )


def metric_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the window metrics changelog, or return an empty DataFrame if it is missing."""
    return read_output_or_empty(spark, data_dir, "metric_updates")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, scratch_name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, scratch_name)


def save(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` in the output directory and read it back.

    The output uses the data directory layout, so other jobs can use it as their ``data_dir``.
    """
    return write_table(
        rows, table_path(resolve_output_dir(rows.sparkSession, output_dir, name), name)
    )


class WorkDirs(NamedTuple):
    """Directories for a streaming job's output tables, checkpoint and replay input."""

    tables: str
    checkpoint: str
    replay: str


def resolve_work_dirs(
    spark: SparkSession, output_dir: str | None, scratch_name: str
) -> WorkDirs:
    """Return the working directories under a streaming job's output directory."""
    root = resolve_output_dir(spark, output_dir, scratch_name)
    return WorkDirs(f"{root}/tables", f"{root}/checkpoint", f"{root}/replay")
