"""Executor-side file I/O for formats that Spark has no writer for.

Folders must be on a file system that PyArrow supports and that all executors can access.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from marketweave.sources.locations import Location


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raise if it is not empty; never clear it."""
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    folder.create_folder()
    return folder.uri()


@contextmanager
def publish(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``name`` on success.

    A failed task leaves no visible partial output, and a retried task overwrites its own file.
    """
    filesystem, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)
