"""Settings for windowing, streaming and skew handling."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Spark's file source always has a maxFileAge (seven days by default), so use a very large value.
_UNBOUNDED_LATENESS_DAYS = 10_000 * 365


@dataclass(frozen=True)
class WindowSettings:
    """Settings for sliding event-time windows and their allowed lateness.

    ``lateness_seconds`` bounds window state. ``None`` keeps windows open indefinitely, which suits
    a finite backlog where no events should be treated as late.
    """

    length_seconds: int = 60
    slide_seconds: int = 30
    lateness_seconds: int | None = 120

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.length_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.lateness_seconds is not None and self.lateness_seconds < 0:
            raise ValueError("the allowed lateness cannot be negative")


@dataclass(frozen=True)
class StreamSettings:
    """Rate limit and trigger settings for a file stream.

    ``max_files`` limits the files per micro-batch (``None`` for no limit). With ``drain``, the
    stream processes the files available at startup without pausing and then terminates; otherwise
    it polls for new files every ``trigger_seconds`` until stopped.

    By default, files are read regardless of age. With ``max_file_age_days``, files that exceed that
    age relative to the newest file are skipped and can be evicted from the stream's seen-files map.
    """

    max_files: int | None = 20
    trigger_seconds: float = 5
    drain: bool = False
    max_file_age_days: int | None = None

    def __post_init__(self) -> None:
        if self.max_files is not None and self.max_files < 1:
            raise ValueError("a batch must be allowed at least one file")
        if self.trigger_seconds < 0:
            raise ValueError("the trigger interval cannot be negative")
        if self.max_file_age_days is not None and self.max_file_age_days < 1:
            raise ValueError("files must be allowed an age of at least a day")

    @property
    def source_options(self) -> dict[str, object]:
        """The file source options for these settings."""
        rate_limit = (
            {} if self.max_files is None else {"maxFilesPerTrigger": self.max_files}
        )
        max_age = f"{self.max_file_age_days or _UNBOUNDED_LATENESS_DAYS}d"
        return {"recursiveFileLookup": True, "maxFileAge": max_age, **rate_limit}

    @property
    def trigger(self) -> dict[str, object]:
        """The ``DataStreamWriter.trigger`` keyword arguments for these settings."""
        if self.drain:
            return {"availableNow": True}
        return {"processingTime": f"{round(self.trigger_seconds * 1000)} milliseconds"}


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold at which an operator switches execution strategy. Results are unaffected."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the threshold from the session config, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = SizeThreshold("spark.marketweave.hotKeyRows", 50_000)
# Maximum number of edges a task holds in memory when computing connected components.
BLOCK_LINKS = SizeThreshold("spark.marketweave.blockLinks", 500_000)
# Groups are split into tiles of roughly this many rows before pairwise matching.
TILE_ROWS = SizeThreshold("spark.marketweave.tileRows", 256)
# Target row count for tasks that group or sort their rows in memory.
TASK_ROWS = SizeThreshold("spark.marketweave.taskRows", 1_000_000)
