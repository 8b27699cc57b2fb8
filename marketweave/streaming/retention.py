"""File retention that bounds the size of a landing directory read by multiple streams."""

from collections.abc import Sequence
from dataclasses import dataclass
from json import loads

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.columns import make_struct
from marketweave.model import LONG, TEXT, build_schema
from marketweave.sources.folders import list_files, move_files
from marketweave.sources.locations import Location
from marketweave.sources.scratch import materialize, scratch_scope
from marketweave.sources.tables import empty_table

KEPT_FILES = 300

_SOURCE_LOG = build_schema(path=TEXT, timestamp=LONG)


@dataclass(frozen=True)
class Retention:
    """Retention settings: archive directory, number of recent files to keep and check interval."""

    archive_dir: str
    keep_files: int = KEPT_FILES
    every_seconds: float = 60

    def __post_init__(self) -> None:
        if self.keep_files < 0:
            raise ValueError("the number of files to keep cannot be negative")

    def apply(
        self, spark: SparkSession, landing_dir: str, checkpoint_dirs: Sequence[str]
    ) -> int:
        """Archive event files committed by every stream, except the ``keep_files`` most recent.

        This is idempotent and never deletes or overwrites files. Returns the number of files moved.
        """
        landing = Location(spark, landing_dir)
        archive = Location(spark, self.archive_dir)
        if f"{archive.uri()}/".startswith(f"{landing.uri()}/"):
            raise ValueError(
                "the archive cannot lie in the landing folder, where it would be read"
            )
        with scratch_scope():
            landed_files = materialize(list_files(landing, ".json"), "landed")
            newest_first = landed_files.orderBy(F.desc("timestamp"), F.desc("name"))
            if (cutoff := newest_first.offset(self.keep_files).first()) is None:
                return 0
            path_prefix = _decode_uri(
                _normalize_uri(F.lit(f"{landing.uri(ascii_only=False)}/"))
            )
            cutoff_key = make_struct(timestamp=cutoff.timestamp, name=cutoff.name)
            to_archive = landed_files.filter(
                F.struct("timestamp", "name") <= cutoff_key
            )
            to_archive = to_archive.withColumn("path", F.concat(path_prefix, "name"))
            for checkpoint_dir in checkpoint_dirs:
                committed = committed_files(spark, checkpoint_dir).withColumn(
                    "path", _decode_uri("path")
                )
                to_archive = to_archive.join(committed, _SOURCE_LOG.names, "left_semi")
            return move_files(to_archive, landing, archive)


def committed_files(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Return the ``path`` and ``timestamp`` of every file in a file stream's committed batches.

    These must be read from the checkpoint because batch handlers never see files with no rows.
    """
    checkpoint = Location(spark, checkpoint_dir)
    batch_ids = (checkpoint / "commits").names()
    if not batch_ids:
        return empty_table(spark, _SOURCE_LOG)
    offsets = (checkpoint / "offsets" / max(batch_ids, key=int)).read_text()
    source_log = checkpoint / "sources/0"
    end = loads(offsets.splitlines()[-1])["logOffset"]
    log_files = {
        int(name.removesuffix(".compact")): name for name in source_log.names()
    }
    # A compacted log file includes all earlier entries.
    start = max(
        (n for n, name in log_files.items() if n <= end and name != str(n)), default=0
    )
    paths = [str(source_log / log_files[offset]) for offset in range(start, end + 1)]
    return (
        spark.read.schema(_SOURCE_LOG)
        .json(paths)
        .withColumn("path", _normalize_uri("path"))
    )


def _normalize_uri(uri: Column | str) -> Column:
    return F.regexp_replace(uri, "^([^:/]+):/+", "$1:/")


def _decode_uri(uri: Column | str) -> Column:
    # A plus sign is literal in a path, so escape it to prevent it being decoded as a space.
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
