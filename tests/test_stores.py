"""Tests for snapshot stores, merged and distinct tables, output tables and scratch storage."""

import os
from functools import partial
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketweave.model import LONG, TEXT, TIME, build_schema
from marketweave.plans import dashboard, graph, landing, metrics, models
from marketweave.sources import incremental
from marketweave.sources.incremental import DistinctTable, MergedTable
from marketweave.sources.locations import Location
from marketweave.sources.scratch import (
    IterationStateTable,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from marketweave.sources.snapshots import SnapshotStore
from marketweave.sources.tables import read_output_or_empty
from marketweave.streaming.graph import GraphStore, IncrementalGraph
from tests import datasets
from tests.support import at, event, frame, rows

COUNTS_SCHEMA = build_schema(key=TEXT, total=LONG)


def add_up(counts):
    return counts.groupBy("key").agg(F.sum("total").alias("total"))


def test_readers_see_only_committed_batches(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    assert rows(store.history("counts", COUNTS_SCHEMA)) == []
    store.write("counts", 0, frame(spark, [("a", 1)], COUNTS_SCHEMA))
    store.commit(0)
    store.write("counts", 1, frame(spark, [("half-written", 2)], COUNTS_SCHEMA))
    assert rows(store.history("counts", COUNTS_SCHEMA)) == [("a", 1, 0)]
    store.write("counts", 1, frame(spark, [("b", 2)], COUNTS_SCHEMA))
    store.commit(1)
    assert rows(store.history("counts", COUNTS_SCHEMA)) == [("a", 1, 0), ("b", 2, 1)]


def test_latest_commit_is_found_across_directories(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    for batch_id in (999, 9_999, 10_000, 11_000):
        store.commit(batch_id)
        assert store.latest_batch() == batch_id
    store.expire(keep={999, 10_000})
    assert store.latest_batch() == 10_000
    assert rows(store.notes()) == [(999,), (10_000,)]


def test_expire_preserves_snapshots_from_previous_runs(spark, tmp_path):
    for batch_ids in ([0], [1, 2]):
        store = SnapshotStore(spark, tmp_path)
        for batch_id in batch_ids:
            store.write(
                "counts", batch_id, frame(spark, [("a", batch_id)], COUNTS_SCHEMA)
            )
            store.commit(batch_id)
    store.expire(keep={2})
    assert rows(store.history("counts", COUNTS_SCHEMA).select("batch_id")) == [
        (0,),
        (2,),
    ]


def test_merged_table_compacts_partitions_and_ignores_replayed_batches(spark, tmp_path):
    for batch_id in range(7):
        table = MergedTable(spark, tmp_path, COUNTS_SCHEMA, add_up)
        for _ in range(2):
            table.upsert(
                frame(spark, [("all", 1), (f"only {batch_id}", 5)], COUNTS_SCHEMA),
                batch_id,
            )
    assert rows(table.read()) == [("all", 7)] + [(f"only {n}", 5) for n in range(7)]
    partitions = {
        Path(file_path).parent.name for file_path in table.read().inputFiles()
    }
    assert partitions == {"batch_id=3", "batch_id=5", "batch_id=6"}


def test_superseded_partitions_from_previous_run_are_archived(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "_READABLE_STATES", 1)
    for batch_ids in ([0], [1, 2, 3]):
        table = MergedTable(spark, tmp_path, COUNTS_SCHEMA, add_up)
        for batch_id in batch_ids:
            table.upsert(frame(spark, [("all", 1)], COUNTS_SCHEMA), batch_id)
    assert rows(table.read()) == [("all", 4)]
    assert os.listdir(tmp_path / "rows") == ["batch_id=3"]
    assert len(list(tmp_path.glob("retired/rows-0-*/_SUCCESS"))) == 1


def test_merged_table_rejects_out_of_order_batches(spark, tmp_path):
    table = MergedTable(spark, tmp_path, COUNTS_SCHEMA, add_up)
    table.upsert(frame(spark, [("a", 1)], COUNTS_SCHEMA), 5)
    with pytest.raises(ValueError, match="older"):
        table.upsert(frame(spark, [("a", 1)], COUNTS_SCHEMA), 4)


def test_incremental_graph_rejects_out_of_order_deliveries(spark, tmp_path):
    store = IncrementalGraph(spark, tmp_path)
    events = frame(spark, [event()])
    store.merge(events, delivery=5)
    with pytest.raises(ValueError, match="older"):
        store.merge(events, delivery=4)


def test_snapshot_stats_and_indicators_are_visible_to_other_readers(spark, tmp_path):
    reader = GraphStore(spark, tmp_path)
    assert rows(reader.current_indicators()) == []
    events = [
        event(),
        event(city="Southby"),
        event(user="alone", product=None, seller=None),
    ]
    GraphStore(spark, tmp_path).publish(frame(spark, events), 4)
    expected_stats = {
        "vertex_count": 5,
        "edge_count": 3,
        "max_degree": 3,
        "component_count": 2,
    }
    assert reader.note(4) == {"batch_id": 4, **expected_stats}
    expected_indicators = [
        ("alone", 0, "alone", 1),
        ("p1", 3, "p1", 3),
        ("s1", 1, "p1", 3),
        ("u1", 2, "p1", 3),
    ]
    assert rows(reader.current_indicators()) == expected_indicators
    GraphStore(spark, tmp_path, indicators=()).publish(frame(spark, events), 5)
    assert rows(reader.current_table("degrees")) == []


def test_model_scoring_works_after_publishing_graph_in_same_session(spark, small_data):
    graph.history_snapshot(spark, small_data)
    assert rows(models.purchase_propensity(spark, small_data).select("score"))


def test_distinct_table_appends_only_new_rows(spark, tmp_path):
    schema = build_schema(time=TIME, name=TEXT)
    first_batch = [(at(0), None), (at(0), None), (at(86_400), "a")]
    second_batch = [(at(0), None), (at(0), "")]
    for batch in (first_batch, second_batch, second_batch):
        DistinctTable(spark, tmp_path / "table", schema, "time").add(
            frame(spark, batch, schema)
        )
    stored_df = DistinctTable(spark, tmp_path / "table", schema, "time").read()
    assert rows(stored_df) == [(at(0), None), (at(0), ""), (at(86_400), "a")]


def test_distinct_table_compacts_and_deletes_only_current_run_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "_MOST_SMALL_FILES", 2)
    schema = build_schema(time=TIME)
    days = [at(0).date()]
    for run_seconds in (range(4), range(4, 9)):
        existing_files = {path.name for path in tmp_path.glob("day=*/*.parquet")}
        table = DistinctTable(spark, tmp_path, schema, "time")
        for second in run_seconds:
            table.compact(days)
            table.add(frame(spark, [(at(0),), (at(second),)], schema), days)
            assert len(list(tmp_path.glob("day=*/*.parquet"))) <= 3
        assert {
            path.name for path in tmp_path.glob("_retired/*/*.parquet")
        } >= existing_files
        assert len(list(tmp_path.glob("_retired/*"))) == (1 if existing_files else 0)
    expected = [(at(second),) for second in range(9)]
    assert (
        rows(table.read())
        == rows(spark.read.parquet(str(tmp_path)).drop("day"))
        == expected
    )


@pytest.mark.parametrize("finished_moves", range(3))
def test_crash_during_partition_compaction_leaves_rows_unchanged(
    spark, tmp_path, monkeypatch, finished_moves
):
    monkeypatch.setattr(incremental, "_MOST_SMALL_FILES", 0)
    schema = build_schema(time=TIME)
    move_counter = count()
    original_move_to = Location.move_to
    open_table = partial(DistinctTable, spark, tmp_path, schema, "time")
    open_table().add(frame(spark, [(at(0),)], schema))

    def move_until_crash(source, target):
        if next(move_counter) == finished_moves:
            raise OSError("made-up crash")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_until_crash)
    with pytest.raises(OSError, match="made-up crash"):
        open_table().compact([at(0).date()])
    assert rows(open_table().read()) == [(at(0),)]
    open_table().add(frame(spark, [(at(0),), (at(1),)], schema))
    assert rows(open_table().read()) == [(at(0),), (at(1),)]


def test_missing_table_reads_as_empty_and_corrupt_table_raises(spark, tmp_path):
    dashboard_df = dashboard.refresh(spark, str(tmp_path))
    assert rows(dashboard_df.select("panel", "value")) == [("kpi", 0)] * 4
    # Simulate corruption with a file that is not valid Parquet.
    (tmp_path / "snapshot_edges.parquet").write_text("half a file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_output_or_empty(spark, str(tmp_path), "snapshot_edges").count()


def test_unknown_types_and_relationships_use_default_style(spark, tmp_path):
    vertices = [{"id": "a", "type": kind} for kind in ("SELLER", "AGENCY")]
    edges = [
        {"src": "a", "dst": "p", "relationship": kind}
        for kind in ("ACHAT", "achat", None)
    ]
    data_dir = datasets.write_tables(
        tmp_path, snapshot_vertices=vertices, snapshot_edges=edges
    )
    assert rows(
        dashboard.graph_styles(spark, data_dir).select("kind", "type", "color", "size")
    ) == [
        ("edge", None, "#AAAAAA", None),
        ("edge", "ACHAT", "#E74C3C", None),
        ("edge", "achat", "#AAAAAA", None),
        ("node", "AGENCY", "#888888", 14),
        ("node", "SELLER", "#E67E22", 26),
    ]


def test_table_freshness_uses_data_file_modification_times(at_scale, tmp_path):
    edge = {"src": "u", "dst": "p", "relationship": None}
    datasets.write_tables(tmp_path, files=2, snapshot_edges=[edge] * 3)
    for table_dir in tmp_path.iterdir():
        for index, part_file in enumerate(sorted(table_dir.iterdir())):
            os.utime(part_file, (0, at(9.9 + 60 * index).timestamp()))
        for non_data_file in ("_SUCCESS", "README.txt"):
            (table_dir / non_data_file).write_text("newer, but no data")
    assert rows(dashboard.table_freshness(at_scale, str(tmp_path))) == [
        ("metric_updates", 0, at(69), "10:01:09"),
        ("snapshot_degrees", 0, None, "—"),
        ("snapshot_edges", 3, at(69), "10:01:09"),
        ("snapshot_vertices", 0, at(69), "10:01:09"),
    ]


@pytest.mark.parametrize("job", [graph.edge_table, metrics.backfill])
def test_rerun_overwrites_output_table(spark, awkward_data, small_data, tmp_path, job):
    job(spark, small_data, str(tmp_path / "table"))
    assert rows(job(spark, awkward_data, str(tmp_path / "table"))) == rows(
        job(spark, awkward_data)
    )


@pytest.mark.parametrize(
    "job", [graph.merged_delivery, landing.ingest_and_retire, landing.quarantine_report]
)
def test_rerun_is_idempotent(spark, awkward_data, tmp_path, job):
    first_run_rows = rows(job(spark, awkward_data, str(tmp_path)))
    assert rows(job(spark, awkward_data, str(tmp_path))) == first_run_rows


def test_landing_cleanup_retains_kept_and_ignored_files(spark, awkward_data, tmp_path):
    manifest_df = landing.ingest_and_retire(spark, awkward_data, str(tmp_path), keep=5)
    remaining_df = spark.read.parquet(str(tmp_path / "landing")).select("file_name")
    assert manifest_df.filter("status = 'kept'").count() == 5
    assert rows(remaining_df) == rows(
        manifest_df.filter("status <> 'retired'").select("file_name")
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        (inner_file,) = materialize(spark.range(3).coalesce(1), "inner").inputFiles()
    assert not Location(spark, inner_file).exists()
    assert outer_df.count() == 3


def test_iteration_state_table_retains_only_latest_state(spark):
    state = IterationStateTable("counter")
    initial_df = state.replace(spark.range(2).coalesce(1))
    (initial_file,) = initial_df.inputFiles()
    assert rows(state.replace(initial_df.withColumn("id", F.col("id") + 1))) == [
        (1,),
        (2,),
    ]
    assert not Location(spark, initial_file).exists()


def fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert get_scratch_root(fake_cluster_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(fake_cluster_session(None))
