"""Time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketweave.settings import WindowSettings

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its period of ``seconds``."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC. Avoids ``date_format``, which uses the session time zone."""
    formatted = F.to_csv(
        F.struct(timestamp),
        {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"},
    )
    return F.when(timestamp.isNotNull(), formatted)


def sliding_window(windows: WindowSettings) -> Column:
    """Return a ``window`` struct for each sliding window containing the row's ``event_time``."""
    return F.window(
        "event_time",
        f"{windows.length_seconds} seconds",
        f"{windows.slide_seconds} seconds",
    )


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end`` columns."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
