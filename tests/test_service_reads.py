"""The service avoids redundant table scans within a batch."""

import os
from unittest.mock import patch

import pytest

from marketweave.operators.metrics import window_metrics, compute_window_partials
from marketweave.session import session_options
from marketweave.settings import BLOCK_LINKS, WindowSettings
from marketweave.sources.scratch import materialize
from marketweave.streaming import metrics_log, retention
from marketweave.streaming.graph import GraphStore
from tests.support import with_read_counter, event, frame, rows

TOTALS = ("action_count", "total_value")


def tallies(spark, events):
    return compute_window_partials(frame(spark, events), WindowSettings(), TOTALS)


def test_components_scan_vertices_and_edges_once(spark, tmp_path):
    read_counters = {
        name: spark.sparkContext.accumulator(0) for name in ("vertices", "edges")
    }

    class CountingStore(GraphStore):
        def write_all(self, batch_id, tables):
            written_tables = super().write_all(batch_id, tables)
            return {
                name: with_read_counter(df, read_counters[name])
                for name, df in written_tables.items()
            }

    store = CountingStore(spark, tmp_path, indicators=("components",))
    store.publish(frame(spark, [event(user=f"u{n}") for n in range(10)]), 0)
    # One additional scan computes the row counts for the commit.
    assert (read_counters["vertices"].value, read_counters["edges"].value) == (
        2 * 12,
        2 * 11,
    )


@pytest.mark.parametrize("block_links", [2, BLOCK_LINKS.default])
def test_isolated_vertices_form_singleton_components(spark, tmp_path, block_links):
    null_event = event(None, None, None, None, None, None)
    isolated_events = [
        event(0, user, None, None, city=city)
        for user in ("", "x")
        for city in (None, "A")
    ]
    connected_events = [
        event(),
        event(),
        event(0, "loop", "loop", None),
        event(0, "s1", "p2", ""),
    ]
    store = GraphStore(spark, tmp_path)
    with session_options(spark, {BLOCK_LINKS.key: str(block_links)}):
        for batch_id, events in enumerate(
            [
                [null_event],
                isolated_events,
                [null_event, *isolated_events, *connected_events],
                [],
            ]
        ):
            store.publish(frame(spark, events).repartition(5), batch_id)
    assert rows(store.summaries()) == [
        (0, 0, 0, 0, 0),
        (1, 4, 0, 0, 2),
        (2, 12, 6, 3, 3),
    ]
    component_by_id = dict(
        rows(store.current_table("components").select("id", "component"))
    )
    assert component_by_id == dict.fromkeys(["", "p1", "p2", "s1", "u1"], "") | {
        "loop": "loop",
        "x": "x",
    }


def test_new_partial_aggregates_are_scanned_only_for_key_lookup_and_merge(
    spark, tmp_path
):
    store = metrics_log.MetricsStore(spark, tmp_path, TOTALS)
    read_counter = spark.sparkContext.accumulator(0)
    store.accumulate(tallies(spark, [event(0)]), 0)
    with patch.object(
        metrics_log,
        "materialize",
        lambda *args: with_read_counter(materialize(*args), read_counter),
    ):
        store.accumulate(tallies(spark, [event(1), event(31)]), 1)
    assert read_counter.value == 2 * 3


@pytest.mark.parametrize("compact_every", [None, 1, 2])
def test_edge_case_partial_aggregates_merge_with_and_without_compaction(
    spark, tmp_path, compact_every
):
    edge_cases = [
        event(0, cat=None, action=None, price=None),
        event(0, cat=""),
        event(None),
        event(0),
    ]
    batches = [edge_cases, [event(500_000)], [], edge_cases + edge_cases]
    store = metrics_log.MetricsStore(spark, tmp_path, TOTALS, compact_every)
    for batch_id, events in enumerate(batches):
        store.accumulate(tallies(spark, events), batch_id)
    expected_df = window_metrics(frame(spark, sum(batches, [])), measures=TOTALS)
    assert rows(store.current()) == rows(expected_df)


def test_retention_breaks_ties_by_name_and_skips_checkpoint_log_when_within_limit(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    file_names = ["B.json", "a.json", "Ａ.json", "🏠.json"]
    landing_dir.mkdir()
    for name in file_names:
        (landing_dir / name).touch()
        os.utime(landing_dir / name, (0, 1))
    policy = retention.Retention(str(tmp_path / "old"), keep_files=1)
    assert policy.apply(spark, str(landing_dir), []) == 3
    assert os.listdir(landing_dir) == file_names[-1:]
    with patch.object(
        retention, "committed_files", wraps=retention.committed_files
    ) as committed_files_spy:
        assert (
            policy.apply(spark, str(landing_dir), [str(tmp_path / "checkpoint")]) == 0
        )
    committed_files_spy.assert_not_called()
