"""Streaming queries that aggregate events into event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketweave.operators.metrics import (
    aggregate_city_activity,
    window_metrics,
    compute_window_partials,
)
from marketweave.settings import StreamSettings, WindowSettings
from marketweave.streaming.metrics_log import MetricsStore
from marketweave.streaming.runner import (
    start_parquet_sink,
    start_foreach_batch,
    start_with_options,
)

TUMBLING_MINUTE_WINDOWS = WindowSettings(length_seconds=60, slide_seconds=60)

_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_metrics(
    events: DataFrame,
    store: MetricsStore,
    checkpoint_dir: str,
    settings: StreamSettings = StreamSettings(),
    windows: WindowSettings = WindowSettings(),
) -> StreamingQuery:
    """Start a query for sliding-window metrics per category and action, with bounded state.

    If an allowed lateness is set, the state store holds the open windows: late events update open
    windows and are dropped from closed ones. Otherwise no window could ever be evicted, so the
    query runs statelessly and merges each batch into the affected groups' stored partial aggregates.
    """
    if windows.lateness_seconds is not None:
        return start_stateful_metrics(events, store, checkpoint_dir, settings, windows)

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.accumulate(
            compute_window_partials(batch_df, windows, store.measures), batch_id
        )

    return start_foreach_batch(events, accumulate_batch, checkpoint_dir, settings)


def start_stateful_metrics(
    events: DataFrame,
    store: MetricsStore,
    checkpoint_dir: str,
    settings: StreamSettings = StreamSettings(),
    windows: WindowSettings = WindowSettings(),
) -> StreamingQuery:
    """Start a metrics query that checkpoints all open windows, using RocksDB if none ever close."""
    metrics = window_metrics(events, windows, measures=store.measures)
    return start_with_options(
        events.sparkSession,
        _ROCKSDB_STATE_OPTIONS if windows.lateness_seconds is None else {},
        lambda: start_foreach_batch(
            metrics, store.publish, checkpoint_dir, settings, mode="update"
        ),
    )


def start_closed_windows(
    events: DataFrame,
    path: str,
    checkpoint_dir: str,
    settings: StreamSettings = StreamSettings(),
    windows: WindowSettings = TUMBLING_MINUTE_WINDOWS,
) -> StreamingQuery:
    """Append per-city activity for each window exactly once, when the watermark closes it."""
    return start_parquet_sink(
        aggregate_city_activity(events, windows), path, checkpoint_dir, settings
    )
