"""Streaming jobs that build user behaviour tables from the event history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketweave.model import EVENTS
from marketweave.operators.behaviour import TREND_WINDOWS
from marketweave.operators.enrichment import build_label_lookup
from marketweave.plans.inputs import interactions, read_stored_graph, resolve_work_dirs
from marketweave.sources.scratch import materialize
from marketweave.sources.tables import stream_input
from marketweave.streaming.behaviour import (
    BurstAlerts,
    ConversionLog,
    Sessions,
    TrendBoard,
)
from marketweave.streaming.ingest import EnrichedEvents, UniqueEvents
from marketweave.streaming.replay import BACKLOG, build_sliced_replay
from marketweave.streaming.runner import drain


def _read_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    # Spark cannot prune columns through foreachBatch, so select them up front.
    events = stream_input(spark, data_dir, "interactions", BACKLOG)
    return events.select("event_time", "user_id", "product_id", "action_type")


def unique_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Deduplicate and store streamed events so duplicates do not inflate counts and degrees."""
    work_dirs = resolve_work_dirs(spark, output_dir, "unique-events")
    table = UniqueEvents(spark, work_dirs.tables)
    replay = build_sliced_replay(
        interactions(spark, data_dir), batches, work_dirs.replay, EVENTS.names
    )
    replay.feed(table.update, work_dirs.checkpoint)
    return table.read()


def completed_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Store streamed events, filling missing cities and categories from the stored graph."""
    work_dirs = resolve_work_dirs(spark, output_dir, "completed-events")
    labels = materialize(
        build_label_lookup(read_stored_graph(spark, data_dir).vertices), "labels"
    )
    table = EnrichedEvents(spark, work_dirs.tables, labels)
    columns = ["file_no", *EVENTS.names]
    replay = build_sliced_replay(
        interactions(spark, data_dir), batches, work_dirs.replay, columns
    )
    replay.feed(table.update, work_dirs.checkpoint)
    return table.read()


def user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's streamed actions with a 30-minute inactivity gap."""
    work_dirs = resolve_work_dirs(spark, output_dir, "sessions")
    sessions = Sessions(spark, work_dirs.tables)
    drain(
        sessions.follow(
            _read_user_actions(spark, data_dir), work_dirs.checkpoint, BACKLOG
        )
    )
    return sessions.read()


def trending_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten products by action count per one-hour sliding window."""
    work_dirs = resolve_work_dirs(spark, output_dir, "trends")
    leaderboard = TrendBoard(
        spark, work_dirs.tables, replace(TREND_WINDOWS, lateness_seconds=None)
    )
    drain(
        leaderboard.follow(
            _read_user_actions(spark, data_dir), work_dirs.checkpoint, BACKLOG
        )
    )
    return leaderboard.read()


def burst_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag possible crawlers: users who interact with many products within one minute."""
    work_dirs = resolve_work_dirs(spark, output_dir, "bursts")
    alerts = BurstAlerts(spark, work_dirs.tables)
    drain(
        alerts.follow(
            _read_user_actions(spark, data_dir), work_dirs.checkpoint, BACKLOG
        )
    )
    return alerts.read()


def conversions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streamed purchases to likes from the preceding 24 hours on user and product."""
    work_dirs = resolve_work_dirs(spark, output_dir, "conversions")
    conversion_log = ConversionLog(spark, work_dirs.tables)
    drain(
        conversion_log.follow(
            _read_user_actions(spark, data_dir), work_dirs.checkpoint, BACKLOG
        )
    )
    return conversion_log.read()
