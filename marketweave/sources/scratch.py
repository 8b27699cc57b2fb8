"""Scratch directories on durable storage.

Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor only
requires recomputing the step that was running.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketweave.functions.frames import is_local_mode
from marketweave.sources.locations import Location
from marketweave.sources.tables import write_table

# Each row group is read by one task, so small row groups let the next step read with more
# parallelism than the writer had.
WORKING_FILES = {"parquet.block.size": 4 << 20}

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="marketweave-")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path and register it with the active ``scratch_scope``, if any."""
    scratch_dir = (
        Location(spark, get_scratch_root(spark))
        / "marketweave"
        / f"{purpose}-{uuid4().hex}"
    )
    if (scoped_dirs := _scoped_folders.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return str(scratch_dir)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives the optimizer the actual data size instead of an
    estimate that compounds with every join.
    """
    return IterationStateTable(purpose).replace(rows)


class IterationStateTable:
    """Checkpoints an iterative algorithm's state at each step, retaining the latest version only."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._stored: Location | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back. Invalidates DataFrames over the previous version."""
        spark = rows.sparkSession
        previous_dir = self._stored
        path = new_scratch_path(spark, self._purpose)
        written_df = write_table(rows, path, **WORKING_FILES)
        self._stored = Location(spark, path)
        if previous_dir is not None:
            previous_dir.remove()
        return written_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    DataFrames are lazy and may read from those directories, so consume them within the block.
    """
    scoped_dirs: list[Location] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()
