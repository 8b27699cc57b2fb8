"""Batch jobs for the window metrics: backfills, upserts, rollups and late data analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.money import money_mean, money_sum
from marketweave.functions.times import sliding_window
from marketweave.model import METRIC_UPDATES
from marketweave.operators import lateness, metrics
from marketweave.plans.inputs import (
    interactions,
    metric_updates,
    resolve_output_dir,
    save,
    resolve_work_dirs,
)
from marketweave.settings import WindowSettings
from marketweave.sources.incremental import MergedTable
from marketweave.streaming.metrics_log import MetricsStore
from marketweave.streaming.replay import Replay, equal_width_bucket


def activity_metrics(
    spark: SparkSession, data_dir: str, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Aggregate events, prices and approximate distinct counts per window, category and action."""
    return metrics.window_metrics(interactions(spark, data_dir), windows)


def backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Recompute the metrics table from all stored events, with exact distinct counts."""
    metrics_df = metrics.window_metrics(
        interactions(spark, data_dir), windows, exact_counts=True
    )
    return save(metrics_df, output_dir, "window_metrics")


def _select_metric_series(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    return activity_metrics(spark, data_dir).select(*metrics.METRIC_KEY, measure)


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count per window, category and action."""
    return _select_metric_series(spark, data_dir, "action_count")


def average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per window, category and action."""
    return _select_metric_series(spark, data_dir, "avg_price")


def total_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of prices per window, category and action."""
    return _select_metric_series(spark, data_dir, "total_value")


def user_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count per window, category and action."""
    return _select_metric_series(spark, data_dir, "unique_users")


def seller_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct seller count per window, category and action."""
    return _select_metric_series(spark, data_dir, "active_sellers")


def windowed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each timestamped event into one row per sliding window that contains it."""
    columns = ["event_time", "user_id", "product_id", "action_type"]
    events = interactions(spark, data_dir).select(
        sliding_window(WindowSettings()), *columns
    )
    return metrics.flatten_window(events)


def window_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and event count of each non-empty sliding window."""
    by_window = interactions(spark, data_dir).groupBy(sliding_window(WindowSettings()))
    return metrics.flatten_window(by_window.agg(F.count("*").alias("action_count")))


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sum of prices per category and action, exact to the cent."""
    price = F.col("price")
    groups = interactions(spark, data_dir).groupBy("product_cat", "action_type")
    return groups.agg(
        money_mean(price).alias("avg_price"), money_sum(price).alias("total_value")
    )


def stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full metrics changelog; the result is empty if it has not been written yet."""
    return metric_updates(spark, data_dir)


def compacted_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 4,
) -> DataFrame:
    """Copy the metrics changelog in several batches, compacting it by day after each.

    Return the number of replayed, superseded and retained rows per day.
    """
    work = resolve_work_dirs(spark, output_dir, "compacted-log")
    changelog = metric_updates(spark, data_dir)
    store = MetricsStore(spark, work.tables, compact_every=1)
    replay = Replay(
        changelog,
        equal_width_bucket(changelog, F.col("batch_id"), deliveries),
        work.replay,
    )
    replay.feed(store.publish, work.checkpoint)
    store.compact()
    return store.compaction_report()


def upserted_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert the metrics changelog in several batches, keeping the latest version of each key."""
    changelog = metric_updates(spark, data_dir)
    table_dir = resolve_output_dir(spark, output_dir, "current-metrics")
    table = MergedTable(spark, table_dir, METRIC_UPDATES, metrics.latest_versions)
    bucket = equal_width_bucket(changelog, F.col("batch_id"), deliveries)
    for bucket_id in range(deliveries):
        table.upsert(changelog.filter(bucket == bucket_id), table.next_batch())
    return table.read()


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest window metrics as an ordered time series for the activity chart."""
    return metrics.timeline(metrics.latest_versions(metric_updates(spark, data_dir)))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored metrics by hour, excluding overlapping windows and superseded versions."""
    return metrics.roll_up_hourly(
        metrics.latest_versions(metric_updates(spark, data_dir))
    )


def log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the metrics changelog for replayed rows, state loss and misaligned windows."""
    return metrics.audit_updates(metric_updates(spark, data_dir))


def arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival lag and count the events that exceed the allowed lateness."""
    return lateness.compute_arrival_lags(interactions(spark, data_dir))


def delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events each candidate watermark delay would drop, to tune it on real lateness."""
    return lateness.evaluate_watermark_delays(interactions(spark, data_dir))


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window metrics that a live run undercounts, with their corrected values."""
    return lateness.find_undercounted_windows(interactions(spark, data_dir))


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sequence number ranges of event files that were never ingested."""
    return lateness.find_missing_ranges(interactions(spark, data_dir))
