"""List and move files without holding the full listing in driver memory.

On a mounted file system, both operations run on the executors, which must all have access to it.
Other file systems require the Hadoop client, which is unavailable in Python workers, so the driver
processes their file names in batches.
"""

import os
import shutil
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row

from marketweave.functions.frames import get_shuffle_partitions
from marketweave.model import LONG, TEXT, build_schema
from marketweave.sources.locations import Location, move_all
from marketweave.sources.scratch import new_scratch_path

_LISTING_SCHEMA = build_schema(name=TEXT, timestamp=LONG)
_FILES_PER_BATCH = 10_000


def list_files(directory: Location, suffix: str) -> DataFrame:
    """Recursively list the non-hidden files under ``directory`` that end with ``suffix``.

    ``name`` is the relative path and ``timestamp`` is the modification time in epoch milliseconds.
    Unlike Spark's ``binaryFile`` source, this includes empty files.
    """
    if not directory.is_local():
        return _list_in_batches(directory, suffix)
    spark = directory.spark
    root = _mounted_path(directory)

    def list_entries(prefix: str) -> Iterator[str]:
        if os.path.isdir(f"{root}/{prefix}"):
            with os.scandir(f"{root}/{prefix}") as entries:
                yield from (
                    prefix + e.name
                    for e in entries
                    if not e.name.startswith((".", "_"))
                )

    def walk_files(name: str) -> Iterator[tuple[str, int]]:
        if os.path.isdir(path := f"{root}/{name}"):
            for entry in list_entries(f"{name}/"):
                yield from walk_files(entry)
        elif name.endswith(suffix):
            try:
                yield name, os.stat(path).st_mtime_ns // 1_000_000
            except FileNotFoundError:
                return

    root_entries_rdd = spark.sparkContext.parallelize([""], 1).flatMap(list_entries)
    files_rdd = root_entries_rdd.repartition(
        spark.sparkContext.defaultParallelism
    ).flatMap(walk_files)
    return spark.createDataFrame(files_rdd, _LISTING_SCHEMA)


def move_files(files_df: DataFrame, source: Location, target: Location) -> int:
    """Move the files in the ``name`` column that are not in ``target``, and return the number moved.

    A retried task skips the files it already moved and excludes them from its count.
    """
    if not (source.is_local() and target.is_local()):
        return _move_in_batches(files_df, source, target)
    source_root = _mounted_path(source)
    target_root = _mounted_path(target)

    def move_file(file: Row) -> int:
        source_path = f"{source_root}/{file.name}"
        target_path = f"{target_root}/{file.name}"
        if os.path.lexists(target_path):
            return 0
        os.makedirs(os.path.dirname(target_path), exist_ok=True)
        shutil.move(source_path, target_path)
        # Hadoop writes a hidden .crc checksum file alongside each data file.
        source_crc, target_crc = (
            "{}/.{}.crc".format(*os.path.split(path))
            for path in (source_path, target_path)
        )
        if os.path.exists(source_crc) and not os.path.lexists(target_crc):
            shutil.move(source_crc, target_crc)
        return 1

    num_partitions = source.spark.sparkContext.defaultParallelism
    return files_df.select("name").repartition(num_partitions).rdd.map(move_file).sum()


def _mounted_path(directory: Location) -> str:
    return unquote(urlsplit(directory.uri(ascii_only=False)).path)


def _iter_batches(items: Iterable) -> Iterator[list]:
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, _FILES_PER_BATCH)), [])


def _list_in_batches(directory: Location, suffix: str) -> DataFrame:
    spark = directory.spark
    listing_path = new_scratch_path(directory.spark, "listing")
    Location(spark, listing_path).create_folder()
    files = (
        (f.name, f.modified_millis) for f in directory.walk() if f.name.endswith(suffix)
    )
    for batch in _iter_batches(files):
        spark.createDataFrame(batch, _LISTING_SCHEMA).coalesce(1).write.parquet(
            listing_path, mode="append"
        )
    return spark.read.schema(_LISTING_SCHEMA).parquet(listing_path)


def _move_in_batches(files_df: DataFrame, source: Location, target: Location) -> int:
    moved_count = 0
    names_df = files_df.select("name").repartition(get_shuffle_partitions(source.spark))
    for batch in _iter_batches(names_df.toLocalIterator()):
        names = [file.name for file in batch if not (target / file.name).exists()]
        for parent_dir in {name.rpartition("/")[0] for name in names}:
            (target / parent_dir).create_folder()
        move_all((source / name, target / name) for name in names)
        moved_count += len(names)
    return moved_count
