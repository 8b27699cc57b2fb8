"""Jobs that run the metrics streams and the service on stored input and return their output."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.model import INTERACTIONS, LANDING_FILES
from marketweave.operators.metrics import CITY_ACTIVITY
from marketweave.plans.inputs import (
    WorkDirs,
    interactions,
    landing_files,
    resolve_work_dirs,
)
from marketweave.settings import StreamSettings, WindowSettings
from marketweave.sources.landing import (
    is_event_file,
    parse_events,
    split_lines,
    stream_lines,
)
from marketweave.sources.locations import Location
from marketweave.sources.scratch import materialize
from marketweave.sources.tables import read_or_empty, stream_folder, stream_input
from marketweave.streaming.health import HealthMonitor, ProgressLog
from marketweave.streaming.ingest import LoadLog
from marketweave.streaming.metrics import (
    start_closed_windows,
    start_metrics,
    start_stateful_metrics,
)
from marketweave.streaming.metrics_log import MetricsStore
from marketweave.streaming.replay import (
    SINGLE_BATCH,
    BACKLOG,
    PER_DELIVERY,
    RetentionReplay,
    LandingReplay,
    Replay,
    build_daily_replay,
    write_hourly_backlog,
    write_landing_backlog,
    build_sliced_replay,
)
from marketweave.streaming.retention import KEPT_FILES, Retention
from marketweave.streaming.runner import drain, start_foreach_batch
from marketweave.streaming.service import STREAMS, run_service

NOTHING_LATE = WindowSettings(lateness_seconds=None)
CATCH_UP = StreamSettings(drain=True)

# Measures that do not require a sketch, and the event columns used to compute them.
_TOTALS = ("action_count", "total_value")
_TOTALLED = ("event_time", "product_cat", "action_type", "price")


def landing_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
    windows: WindowSettings = NOTHING_LATE,
) -> DataFrame:
    """Stream the landed JSON events into sliding-window metrics and return the latest versions.

    The defaults process a backlog at 20 files per batch, with unbounded lateness and no streaming
    state. Pass ``StreamSettings()`` and ``WindowSettings()`` for the live configuration: a 5-second
    trigger interval and windows that close after 2 minutes.
    """
    work = resolve_work_dirs(spark, output_dir, "metrics")
    store = MetricsStore(spark, work.tables)
    input_dir = write_landing_backlog(landing_files(spark, data_dir), work.replay)
    events = parse_events(stream_lines(spark, input_dir, settings))
    drain(start_metrics(events, store, work.checkpoint, settings, windows))
    return store.current()


def throttled_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Ingest hourly bundles of landing files with a per-batch file limit; return the load log."""
    work = resolve_work_dirs(spark, output_dir, "throttled")
    load_log = LoadLog(spark, work.tables)
    backlog_dir = write_hourly_backlog(
        landing_files(spark, data_dir), work.replay, "modified_at"
    )
    bundles = stream_folder(spark, backlog_dir, LANDING_FILES, settings)

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        if not load_log.is_committed(batch_id):
            events = load_log.write(
                "events", batch_id, parse_events(split_lines(files))
            )
            arrivals = files.withColumnRenamed("modified_at", "landed_at")
            load_log.update(arrivals, batch_id, events.count())

    bundles_with_path = bundles.select("*", "_metadata.file_path")
    drain(
        start_foreach_batch(bundles_with_path, ingest_batch, work.checkpoint, settings)
    )
    return load_log.loads()


def landing_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landing area in daily batches and return each batch's updated group totals."""
    work = resolve_work_dirs(spark, output_dir, "metric-updates")
    store = MetricsStore(spark, work.tables, _TOTALS, compact_every=None)
    replay = LandingReplay(landing_files(spark, data_dir), work.replay)
    start = partial(
        start_stateful_metrics, parse_events(replay.stream()), store, work.checkpoint
    )
    replay.play(partial(start, PER_DELIVERY, NOTHING_LATE))
    return store.updates().select(replay.batch_day(), *store.schema.names)


def nightly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stream from its checkpoint once per landing day and return the window totals."""
    work = resolve_work_dirs(spark, output_dir, "nightly-metrics")
    store = MetricsStore(spark, work.tables, _TOTALS)
    replay = LandingReplay(landing_files(spark, data_dir), work.replay)
    events = parse_events(replay.stream(BACKLOG))
    for day in replay.deliveries:
        replay.deliver(through=day)
        drain(
            start_stateful_metrics(
                events, store, work.checkpoint, BACKLOG, NOTHING_LATE
            )
        )
    return store.current()


def service_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the metrics and graph streams concurrently until drained and reconcile their outputs."""
    work = resolve_work_dirs(spark, output_dir, "service")
    input_dir = write_landing_backlog(landing_files(spark, data_dir), work.replay)
    output = run_service(
        spark, input_dir, work.tables, work.checkpoint, NOTHING_LATE, BACKLOG
    )
    return output.reconciliation()


def service_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run both streams on the landing area in a single batch and return the dashboard metrics."""
    work = resolve_work_dirs(spark, output_dir, "service")
    input_dir = write_landing_backlog(landing_files(spark, data_dir), work.replay)
    output = run_service(
        spark, input_dir, work.tables, work.checkpoint, NOTHING_LATE, SINGLE_BATCH
    )
    return output.figures()


def retention_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_files: int = KEPT_FILES,
) -> DataFrame:
    """Run the service day by day with retention, pausing the graph stream for the last day.

    Return two rows of landing directory and output statistics: ``lagging``, while the graph stream
    is paused, and ``drained``, after it has resumed and both streams have caught up.
    """
    work = resolve_work_dirs(spark, output_dir, "retention")
    replay = RetentionReplay(landing_files(spark, data_dir), work.replay, keep_files)
    retention = Retention(f"{work.replay}/archive", keep_files)
    dirs = str(replay.inbox), work.tables, work.checkpoint
    serve = partial(
        run_service, spark, *dirs, NOTHING_LATE, SINGLE_BATCH, retention=retention
    )

    def run_stage(name: str, streams: tuple[str, ...]) -> DataFrame:
        reconciliation = serve(streams=streams).reconciliation()
        retained_count, oldest_micros = replay.census(replay.inbox)
        archived_count, _ = replay.census(Location(spark, retention.archive_dir))
        summary = reconciliation.select(
            F.lit(name).alias("stage"),
            F.lit(retained_count).cast("long").alias("kept_files"),
            F.lit(archived_count).cast("long").alias("retired_files"),
            F.timestamp_micros(F.lit(oldest_micros).cast("long")).alias("oldest_kept"),
            *(
                F.coalesce(F.sum(c), F.lit(0)).alias(c)
                for c in ("window_actions", "action_edges")
            ),
        )
        return materialize(summary, name)

    for day in replay.deliveries[:-1]:
        replay.deliver(through=day)
        serve()
    replay.deliver()
    return run_stage("lagging", ("metrics",)).union(run_stage("drained", STREAMS))


def restarted_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the metrics stream halfway through the history and resume it from its checkpoint.

    A third run has no new input and leaves the table unchanged.
    """
    work = resolve_work_dirs(spark, output_dir, "restarted-metrics")
    store = MetricsStore(spark, work.tables, _TOTALS)
    replay = build_sliced_replay(
        interactions(spark, data_dir), 2, work.replay, _TOTALLED
    )
    events = replay.stream(BACKLOG)
    for run_index in range(3):
        replay.deliver(through=run_index)
        drain(
            start_stateful_metrics(
                events, store, work.checkpoint, BACKLOG, NOTHING_LATE
            )
        )
    return store.current()


def _run_daily_replay(
    spark: SparkSession, data_dir: str, work: WorkDirs
) -> tuple[Replay, MetricsStore, ProgressLog]:
    store = MetricsStore(spark, f"{work.tables}/metrics", _TOTALS, compact_every=None)
    progress = ProgressLog(spark, f"{work.tables}/progress")
    replay = build_daily_replay(interactions(spark, data_dir), work.replay, _TOTALLED)
    start = partial(
        start_metrics, replay.stream(), store, work.checkpoint, PER_DELIVERY
    )
    replay.play(start, progress.record_new_batches)
    return replay, store, progress


def watermarked_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the history in daily batches with the live watermark and return all updates."""
    replay, store, _ = _run_daily_replay(
        spark, data_dir, resolve_work_dirs(spark, output_dir, "late")
    )
    return store.updates().select(replay.batch_day(), *store.schema.names)


def watermarked_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the final totals of a daily replay, excluding events dropped by the live watermark."""
    _, store, _ = _run_daily_replay(
        spark, data_dir, resolve_work_dirs(spark, output_dir, "late")
    )
    return store.current()


def daily_watermarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the watermark and state row count for each batch of a daily replay."""
    replay, _, progress = _run_daily_replay(
        spark, data_dir, resolve_work_dirs(spark, output_dir, "late")
    )
    return progress.read().select(replay.batch_day(), "watermark", "state_rows")


def clocked_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_seconds: float = 1,
) -> DataFrame:
    """Replay the history with a processing-time trigger and return the final totals."""
    work = resolve_work_dirs(spark, output_dir, "clocked-metrics")
    store = MetricsStore(spark, work.tables, _TOTALS)
    settings = replace(PER_DELIVERY, trigger_seconds=trigger_seconds)
    replay = build_sliced_replay(
        interactions(spark, data_dir), 2, work.replay, _TOTALLED
    )
    events = replay.stream()
    replay.play(
        partial(start_metrics, events, store, work.checkpoint, settings, NOTHING_LATE)
    )
    return store.current()


def closed_minutes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append per-city activity for each one-minute window once the window is finalized."""
    work = resolve_work_dirs(spark, output_dir, "closed-minutes")
    events = stream_input(spark, data_dir, "interactions", SINGLE_BATCH)
    drain(start_closed_windows(events, work.tables, work.checkpoint, SINGLE_BATCH))
    return read_or_empty(spark, work.tables, CITY_ACTIVITY)


def catchup_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Process hourly backlog files in bounded batches, oldest first, and return the load log."""
    work = resolve_work_dirs(spark, output_dir, "catch-up")
    load_log = LoadLog(spark, work.tables)
    backlog_dir = write_hourly_backlog(interactions(spark, data_dir), work.replay)
    events = stream_folder(spark, backlog_dir, INTERACTIONS, settings)
    arrivals = events.select("landed_at", "_metadata.file_path")
    drain(start_foreach_batch(arrivals, load_log.update, work.checkpoint, settings))
    return load_log.loads()


def stream_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Run the metrics stream on the landing area; report rates, backlog, state and dropped rows."""
    work = resolve_work_dirs(spark, output_dir, "health")
    files = landing_files(spark, data_dir).filter(is_event_file())
    store = MetricsStore(spark, f"{work.tables}/metrics")
    monitor = HealthMonitor(spark, f"{work.tables}/health", lambda: files)
    replay = build_sliced_replay(files, batches, work.replay, arrival="modified_at")
    events = parse_events(monitor.observe(split_lines(replay.stream())))
    start = partial(start_metrics, events, store, work.checkpoint, PER_DELIVERY)
    replay.play(start, monitor.record_new_batches)
    return monitor.read()
