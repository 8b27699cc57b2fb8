"""Test that compaction limits the number of directories read without changing query results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketweave.operators.metrics import audit_updates, window_metrics
from marketweave.sources.snapshots import SnapshotStore
from marketweave.streaming.metrics_log import MetricsStore
from tests.datasets import DAY
from tests.support import at, event, frame, rows


def change(spark, day, count):
    window_start = f"TIMESTAMP '{at(day * DAY).isoformat()}'"
    return spark.sql(f"SELECT {window_start} AS window_start, {count}L AS action_count")


def counts(store):
    return [
        count
        for _, count in rows(store.current().select("window_start", "action_count"))
    ]


def get_input_folders(store):
    return {Path(path).parent for path in store.current().inputFiles()}


def test_compaction_bounds_input_folders_across_restart(spark, tmp_path):
    for batch_ids in (range(55), range(55, 103)):
        store = MetricsStore(spark, tmp_path, ["action_count"], compact_every=25)
        for batch_id in batch_ids:
            store.publish(change(spark, batch_id // 40, batch_id), batch_id)
    assert counts(store) == [39, 79, 102]
    assert len(get_input_folders(store)) == 3 + 3
    assert store.written("updates") == list(range(75, 103))
    # The first run wrote batches 25 to 54, their commits and two day-partition versions.
    assert len(list((tmp_path / "retired").glob("updates-*"))) == 2 * 30
    assert len(list((tmp_path / "compacted/days").glob("*/window_day=*"))) == 3 + 1


def test_compaction_rewrites_only_changed_partitions_without_breaking_readers(
    spark, tmp_path
):
    store = MetricsStore(spark, tmp_path, ["action_count"], compact_every=None)
    store.publish(change(spark, 0, 1).union(change(spark, 1, 2)), 0)
    store.compact()
    initial_folders = get_input_folders(store)
    store.publish(change(spark, 1, 3), 1)
    pre_compaction_df = store.current()
    store.compact()
    assert [folder.name for folder in initial_folders & get_input_folders(store)] == [
        "window_day=2025-03-29"
    ]
    assert rows(pre_compaction_df) == rows(store.current())
    store.compact()
    assert (counts(store), store.written("updates"), store.latest_batch()) == (
        [1, 3],
        [],
        1,
    )
    assert rows(store.newest_changes().select("action_count")) == [(3,)]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    store = MetricsStore(spark, tmp_path, ["action_count"], compact_every=None)
    store.publish(change(spark, 0, 1), 0)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(SnapshotStore, "commit", None)
        store.compact()
    restarted = MetricsStore(spark, tmp_path, ["action_count"], compact_every=1)
    assert counts(restarted) == [1]
    for _ in range(2):
        restarted.publish(change(spark, 0, 2), 1)
    assert rows(restarted.compaction_report().drop("window_day")) == [
        (2, 0, 1, 1, 2, 1)
    ]


def test_audit_tolerates_estimation_error_for_large_audiences(spark):
    user_numbers = F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    events_df = (
        frame(spark, [event()])
        .withColumn("number", user_numbers)
        .withColumns(
            {
                "user_id": F.col("number").cast("string"),
                "product_cat": F.expr("string(number % 30)"),
            }
        )
    )
    updates_df = window_metrics(events_df).withColumn("batch_id", F.lit(0))
    assert not updates_df.filter("unique_users > action_count").isEmpty()
    assert {violations for _, violations in rows(audit_updates(updates_df))} == {0}
