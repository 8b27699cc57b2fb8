"""Test that live tables reach the same state regardless of batching, order, replays or crashes."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from marketweave import cli
from marketweave.model import METRIC_UPDATES
from marketweave.operators.behaviour import TREND_WINDOWS
from marketweave.operators.metrics import latest_versions
from marketweave.plans import (
    event_streams_sql,
    graph_streams_sql,
    metrics_sql,
    network_sql,
)
from marketweave.plans.inputs import interactions, metric_updates
from marketweave.sources.incremental import MergedTable
from marketweave.sources.snapshots import SnapshotStore
from marketweave.streaming.behaviour import TrendBoard
from marketweave.streaming.replay import SINGLE_BATCH, PER_DELIVERY, Replay
from marketweave.streaming.runner import drain
from tests.support import assert_same_table, at, event, frame, rows, run_sql

UNBOUNDED_LATENESS_WINDOWS = replace(TREND_WINDOWS, lateness_seconds=None)
LIVE_TABLES = {
    **cli.LIVE_TABLES,
    "trends": partial(TrendBoard, windows=UNBOUNDED_LATENESS_WINDOWS),
}
FINAL_STATE_SQL = {
    "events": event_streams_sql.UNIQUE_EVENTS,
    "edges": graph_streams_sql.CUMULATIVE_EDGES,
    "vertices": graph_streams_sql.CURRENT_VERTICES,
    "components": f"SELECT DISTINCT id, component FROM ({network_sql.COMPONENT_TABLE})",
    "sessions": event_streams_sql.USER_SESSIONS,
    "trends": event_streams_sql.TRENDING_PRODUCTS,
    "bursts": event_streams_sql.BURST_ALERTS,
    "conversions": event_streams_sql.CONVERSIONS,
}


def build_shuffled_replay(spark, data_dir, work_dir, batches):
    """Build a replay that hash-partitions the events into batches, ignoring time order."""
    batch_id = F.pmod(F.hash("file_no", "landed_at"), F.lit(batches))
    return Replay(interactions(spark, data_dir), batch_id, str(work_dir / "replay"))


def restart(spark, name, replay, work_dir):
    """Reopen a live table and process all available input from its checkpoint."""
    table = LIVE_TABLES[name](spark, str(work_dir / "table"))
    drain(table.follow(replay.stream(), str(work_dir / "checkpoint"), SINGLE_BATCH))
    return table


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_shuffled_and_replayed_batches(at_scale, awkward_data, tmp_path, name):
    replay = build_shuffled_replay(at_scale, awkward_data, tmp_path, batches=3)
    for batch_id in (0, 1, 1, 2):
        # Delete the commit log entry so Spark treats a completed batch as failed and reruns it.
        for filename in (f"{batch_id}", f".{batch_id}.crc"):
            (tmp_path / "checkpoint/commits" / filename).unlink(missing_ok=True)
        replay.deliver(through=batch_id)
        table = restart(at_scale, name, replay, tmp_path)
    assert_same_table(table.read(), run_sql(awkward_data, FINAL_STATE_SQL[name]))


@pytest.mark.parametrize("name", ["sessions", "trends", "bursts"])
def test_many_small_batches(spark, awkward_data, tmp_path, name):
    replay = build_shuffled_replay(spark, awkward_data, tmp_path, batches=7)
    table = LIVE_TABLES[name](spark, str(tmp_path / "table"))
    replay.play(
        partial(
            table.follow, replay.stream(), str(tmp_path / "checkpoint"), PER_DELIVERY
        )
    )
    assert_same_table(table.read(), run_sql(awkward_data, FINAL_STATE_SQL[name]))


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_empty_batches_are_no_ops(spark, awkward_data, tmp_path, name):
    events_df = interactions(spark, awkward_data)
    replicated_df = events_df.withColumn("copy", F.explode(F.lit([0, 1, 2])))
    replay = Replay(replicated_df, F.col("copy"), str(tmp_path / "replay"))
    table = LIVE_TABLES[name](spark, str(tmp_path / "table"))
    stream_df = replay.stream()
    checkpoint = str(tmp_path / "checkpoint")
    replay.play(
        partial(table.follow, stream_df.filter("copy = 1"), checkpoint, PER_DELIVERY)
    )
    assert_same_table(table.read(), run_sql(awkward_data, FINAL_STATE_SQL[name]))


@pytest.mark.parametrize("name", ["components", "sessions", "bursts"])
def test_recovers_from_partially_committed_batch(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    events_df = interactions(spark, awkward_data)
    is_early = F.col("landed_at") < at(100_000)
    table = LIVE_TABLES[name](spark, str(tmp_path))
    table.update(events_df.filter(is_early), 0)
    commits = iter([SnapshotStore.commit])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            SnapshotStore,
            "commit",
            lambda *args, **kwargs: next(commits)(*args, **kwargs),
        )
        table.update(events_df.filter(~is_early), 1)
    restarted = LIVE_TABLES[name](spark, str(tmp_path))
    restarted.update(events_df.filter(~is_early), 1)
    assert_same_table(restarted.read(), run_sql(awkward_data, FINAL_STATE_SQL[name]))


def test_late_event_merges_two_sessions(spark, tmp_path):
    table = LIVE_TABLES["sessions"](spark, str(tmp_path))
    table.update(frame(spark, [event(0), event(3600, product="p2"), event(9000)]), 0)
    assert table.read().count() == 3
    table.update(frame(spark, [event(1800, action="ACHAT")]), 1)
    assert rows(table.read()) == [
        ("u1", at(0), at(3600), 3, 2, 1),
        ("u1", at(9000), at(9000), 1, 1, 0),
    ]


def test_older_metrics_never_overwrite_newer_ones(spark, awkward_data, tmp_path):
    updates_df = metric_updates(spark, awkward_data)
    is_newer = F.col("batch_id") > 2**33 + 4
    table = MergedTable(spark, tmp_path, METRIC_UPDATES, latest_versions)
    for batch_id, predicate in enumerate([is_newer, ~is_newer, ~is_newer]):
        table.upsert(updates_df.filter(predicate), batch_id)
    assert_same_table(table.read(), run_sql(awkward_data, metrics_sql.UPSERTED_METRICS))
