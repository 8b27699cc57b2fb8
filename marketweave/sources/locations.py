"""Path operations on any file system available to the session, via the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_PARALLEL_MOVES = 16


class FileInfo(NamedTuple):
    """A file's path relative to the listed directory, its full URI and its modification time."""

    name: str
    uri: str
    modified_millis: int


class Location:
    """A local or remote path, used for file management and marker files, never for row data."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self, ascii_only: bool = True) -> str:
        """Return the fully qualified URI, resolved using the session's Hadoop configuration."""
        fs, path = self._resolve()
        qualified_uri = fs.makeQualified(path).toUri()
        return qualified_uri.toASCIIString() if ascii_only else qualified_uri.toString()

    def is_local(self) -> bool:
        """Return whether this path is on the local file system."""
        fs, _ = self._resolve()
        return fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def create_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """List the names of non-hidden entries, or return ``[]`` if the directory is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return [name for name in names if not name.startswith((".", "_"))]

    def walk(self) -> Iterator[FileInfo]:
        """Recursively yield non-hidden files, including empty ones, if this directory exists."""
        fs, path = self._resolve()
        for status in fs.listStatus(path) if fs.exists(path) else ():
            entry = status.getPath()
            if (name := entry.getName()).startswith((".", "_")):
                continue
            if status.isDirectory():
                yield from (
                    f._replace(name=f"{name}/{f.name}") for f in (self / name).walk()
                )
            else:
                yield FileInfo(
                    name, entry.toUri().toString(), status.getModificationTime()
                )

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``."""
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self} to {target}")

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, which file streams use to order their input."""
        fs, path = self._resolve()
        fs.setTimes(path, epoch_millis, -1)

    def read_text(self) -> str:
        """Read this file as UTF-8 text. Intended for small files."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def new_draft(self) -> Location:
        """Return a unique hidden sibling path for staging output before renaming it to this path."""
        parent_dir, _, name = self._text.rpartition("/")
        return Location(self.spark, parent_dir) / f".{name}.{uuid4().hex}"

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 text file at this path."""
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Atomically create a small file at this path by writing and renaming a staging file."""
        staging_file = self.new_draft()
        fs, path = staging_file._resolve()
        with closing(fs.create(path)) as stream:
            stream.write(content)
        staging_file.move_to(self)

    def remove(self) -> None:
        """Recursively delete this path. Callers must only delete paths they created in this run."""
        fs, path = self._resolve()
        fs.delete(path, True)


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    """Rename files concurrently, since each rename blocks on file system I/O."""
    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        list(pool.map(lambda move: Location.move_to(*move), moves))
