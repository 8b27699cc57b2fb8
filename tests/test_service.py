"""Test streams on a real landing directory: triggers, late data, restarts, failures and health."""

import logging
import os
import time
from functools import partial
from itertools import count
from pathlib import Path
from threading import Event, Thread
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from marketweave.operators.metrics import window_metrics
from marketweave.plans import metric_streams
from marketweave.session import session_options
from marketweave.settings import StreamSettings, WindowSettings
from marketweave.sources.landing import list_files, parse_events, stream_lines
from marketweave.sources.locations import Location
from marketweave.streaming.graph import GraphStore
from marketweave.streaming.health import HealthMonitor
from marketweave.streaming.metrics import start_closed_windows, start_metrics
from marketweave.streaming.metrics_log import MetricsStore
from marketweave.streaming.retention import Retention
from marketweave.streaming.runner import drain, start_foreach_batch, start_event_batches
from marketweave.streaming.service import ServiceOutput, run_service
from tests import datasets
from tests.support import at, event, json_line, to_records, rows

ONE_FILE_PER_BATCH = StreamSettings(max_files=1, drain=True)


class ServiceHarness:
    """Run streams against sibling landing, output and checkpoint directories."""

    def __init__(self, spark, root):
        self.spark = spark
        self.landing = root / "landing"
        self.output = str(root / "output")
        self.checkpoint = str(root / "checkpoint")
        self.landing.mkdir()
        self._numbers = count()

    def land(self, *events, name="events_{}.json", days_old=0):
        file_index = next(self._numbers)
        path = self.landing / name.format(file_index)
        path.write_text("".join(json_line(row) + "\n" for row in events) or " \n")
        os.utime(path, (0, at(100 * file_index - 86_400 * days_old).timestamp()))

    def lines(self, archive_dir=None):
        return stream_lines(
            self.spark, str(self.landing), ONE_FILE_PER_BATCH, archive_dir
        )

    def events(self):
        return parse_events(self.lines())

    def serve(self, settings=ONE_FILE_PER_BATCH, **options):
        directories = str(self.landing), self.output, self.checkpoint
        return run_service(self.spark, *directories, settings=settings, **options)

    def drain_metrics(self):
        store = MetricsStore(self.spark, self.output)
        query = start_metrics(self.events(), store, self.checkpoint, ONE_FILE_PER_BATCH)
        query.awaitTermination()
        return store, query


@pytest.fixture
def site(spark, tmp_path):
    with session_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield ServiceHarness(spark, tmp_path)
    assert not spark.streams.active


def test_settings_defaults_and_slide_validation():
    assert StreamSettings() == StreamSettings(20, 5, drain=False)
    assert WindowSettings() == WindowSettings(60, 30, 120)
    with pytest.raises(ValueError, match="slide"):
        WindowSettings(length_seconds=10)


def test_late_events_count_only_in_open_windows(site):
    site.land(event(10))
    site.land(event(300))
    site.land(event(305))
    site.land(event(215), event(170), event(20))
    store, query = site.drain_metrics()
    assert rows(store.updates().select("batch_id", "window_start", "action_count")) == [
        (0, at(-30), 1),
        (0, at(0), 1),
        (1, at(270), 1),
        (1, at(300), 1),
        (2, at(270), 2),
        (2, at(300), 2),
        (3, at(150), 1),
        (3, at(180), 1),
        (3, at(210), 1),
    ]
    state = query.lastProgress.stateOperators[0]
    assert (state.numRowsDroppedByWatermark, state.numRowsTotal) == (3, 5)


def test_starting_stream_preserves_session_config(site):
    original_conf = site.spark.conf.getAll
    site.drain_metrics()
    assert site.spark.conf.getAll == original_conf


def test_exact_distinct_counts_reject_streaming_input(site):
    with pytest.raises(ValueError, match="stream"):
        window_metrics(site.events(), exact_counts=True)


def test_batch_replayed_after_publish_preserves_state(site, monkeypatch):
    site.land(event(0))
    original_publish = MetricsStore.publish

    def publish_then_crash(*args):
        original_publish(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(MetricsStore, "publish", publish_then_crash)
        site.drain_metrics()
    site.land(event(1))
    store, _ = site.drain_metrics()
    assert rows(store.current().select("action_count")) == [(2,), (2,)]


def test_service_resumes_and_skips_temp_files_and_empty_batches(site, caplog):
    site.land(event(0, user="first"))
    for name in ("{}.tmp", "{}.json.bak", ".{}.json", "_{}.json"):
        site.land(event(0, user="never read"), name=name)
    with caplog.at_level(logging.INFO, "marketweave"):
        site.serve()
    expected_counts = {
        "vertex_count": 3,
        "edge_count": 2,
        "max_degree": 2,
        "component_count": 1,
    }
    assert str(expected_counts) in caplog.text
    site.land(event(1, user="second"))
    site.land()
    output = site.serve()
    assert output.graph.latest_batch() == 1
    # Metrics batch 1 only advanced the watermark, and batch 3 read the blank file.
    assert sorted(os.listdir(f"{site.output}/metrics/updates")) == [
        "batch_id=0",
        "batch_id=2",
    ]
    assert rows(output.graph.current().edges) == [
        ("s1", "p1", "PROPOSE"),
        ("second", "p1", "AIME"),
    ]
    assert rows(output.reconciliation()) == [("AIME", 2, 4, 2)]
    assert rows(output.figures().filter("panel = 'timeline'").select("value")) == [
        (2,),
        (2,),
    ]
    assert output.freshness().filter("row_count > 0 AND clock <> '—'").count() == 5


def test_restored_file_is_ingested_regardless_of_age(site):
    site.land(event(0))
    site.serve(indicators=())
    site.land(event(1, action="ACHAT"), days_old=30)
    assert rows(site.serve(indicators=()).reconciliation()) == [
        ("ACHAT", 2, 2, 1),
        ("AIME", 2, 2, 1),
    ]


def test_backlog_with_unbounded_lateness_uses_no_streaming_state(site):
    site.land(event(0, price=1.0), event(200_000))
    site.land(event(400_000))
    site.land()
    site.land(event(1, "u2", price=0.01), event(2, price=None))
    store = MetricsStore(site.spark, site.output, compact_every=2)
    window_settings = metric_streams.NOTHING_LATE
    query = start_metrics(
        site.events(), store, site.checkpoint, ONE_FILE_PER_BATCH, window_settings
    )
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 4
    expected_totals = [
        (at(start), at(start + 60), "House", "AIME", 3, 0.51, 1.01, 2, 1)
        for start in (-30, 0)
    ]
    assert rows(store.newest_changes().drop("batch_id")) == expected_totals
    assert rows(store.current())[:2] == expected_totals


def test_clocked_totals_uses_configured_trigger_interval(site, tmp_path):
    data_dir = datasets.write_tables(tmp_path, interactions=[event(0)])
    original_trigger = DataStreamWriter.trigger
    with patch.object(
        DataStreamWriter, "trigger", autospec=True, side_effect=original_trigger
    ) as trigger_spy:
        assert (
            metric_streams.clocked_totals(
                site.spark, data_dir, trigger_seconds=0.7
            ).count()
            == 2
        )
    assert trigger_spy.call_args.kwargs == {"processingTime": "700 milliseconds"}


def test_batches_respect_trigger_interval(site):
    for second in range(4):
        site.land(event(second))
    settings = StreamSettings(max_files=1, trigger_seconds=2)
    start_times = []
    lines_df = stream_lines(site.spark, str(site.landing), settings)
    drain(
        start_foreach_batch(
            lines_df,
            lambda *_: start_times.append(time.time()),
            site.checkpoint,
            settings,
        )
    )
    assert len(start_times) == 4
    assert start_times[3] - start_times[0] > 3


def test_max_files_limits_batch_size(site, tmp_path):
    content = f"{json_line(event())}\n" * 2
    files = [(f"{hour}.json", at(3600 * hour), content) for hour in range(45)]
    landing_files = [
        dict(zip(("file_name", "modified_at", "content"), file)) for file in files
    ]
    data_dir = datasets.write_tables(tmp_path, landing_files=landing_files)
    loads_df = metric_streams.throttled_loads(site.spark, data_dir).drop(
        "first_hour", "last_hour"
    )
    assert rows(loads_df) == [(0, 20, 40), (1, 20, 40), (2, 5, 10)]


def test_retention_waits_for_lagging_stream_without_data_loss(site, tmp_path):
    serve = partial(
        site.serve, indicators=(), retention=Retention(str(tmp_path / "old"), 1)
    )

    def list_landing_files():
        return sorted(path.name for path in site.landing.iterdir())

    site.land(event(0), name="é {}.json")
    site.land(event(9), name="draft.tmp")
    site.land(event(2))
    (site.landing / "empty.json").touch()
    os.utime(site.landing / "empty.json", (0, at(0).timestamp()))
    serve()
    assert list_landing_files() == ["draft.tmp", "events_2.json"]
    site.land(event(3))
    site.land(event(4))
    serve(streams=["metrics"])
    assert list_landing_files() == ["draft.tmp", "events_3.json", "events_4.json"]
    for _ in range(2):
        assert rows(serve().reconciliation()) == [("AIME", 2, 8, 4)]
        assert list_landing_files() == ["draft.tmp", "events_4.json"]
    assert len(list((tmp_path / "old").iterdir())) == 4
    with pytest.raises(ValueError, match="archive"):
        Retention(str(site.landing / "old")).apply(site.spark, str(site.landing), [])


def test_retention_lists_and_archives_backlog_on_executors(spark, tmp_path):
    landing_dir = tmp_path / "in é+"
    archive_dir = tmp_path / "old"
    checkpoint_dir = str(tmp_path / "state")
    file_names = [
        "taken.json",
        "a+b %41.json",
        "day 1/e\u0301.json",
        *map("{}.json".format, range(340)),
    ]
    ignored_names = ["_draft/a.json", ".a.json", "a.json.bak"]
    for index, name in enumerate(ignored_names + file_names):
        (landing_dir / name).parent.mkdir(exist_ok=True, parents=True)
        (landing_dir / name).write_text("{}" * (index % 2))
        os.utime(landing_dir / name, (0, at(index).timestamp() + 0.1234))
    lines_df = stream_lines(spark, str(landing_dir), StreamSettings(max_files=None))
    writer = lines_df.writeStream.format("noop").trigger(availableNow=True)
    writer.start(checkpointLocation=checkpoint_dir).awaitTermination()
    archive_dir.mkdir()
    (archive_dir / "taken.json").write_text("earlier")

    def list_relative_paths(directory):
        return {
            str(path.relative_to(directory))
            for path in directory.rglob("*")
            if path.is_file()
        }

    apply_retention = partial(
        Retention(str(archive_dir)).apply, spark, str(landing_dir), [checkpoint_dir]
    )
    with patch.multiple(Location, walk=None, move_to=None):
        assert [apply_retention(), apply_retention()] == [42, 0]
    assert list_relative_paths(archive_dir) == set(file_names[:-300])
    assert list_relative_paths(landing_dir) == {
        "taken.json",
        *ignored_names,
        *file_names[-300:],
    }
    assert (archive_dir / "taken.json").read_text() == "earlier"


def test_retention_supports_non_local_hadoop_filesystems(site, tmp_path):
    for second in range(3):
        site.land(event(second))
    apply_retention = partial(
        Retention(str(tmp_path / "old"), 1).apply, site.spark, str(site.landing), []
    )
    with patch.object(Location, "is_local", return_value=False):
        assert [apply_retention(), apply_retention()] == [2, 0]
    assert [path.name for path in site.landing.iterdir()] == ["events_2.json"]


def test_retention_archives_files_while_service_runs(site, tmp_path):
    site.land(event(0))
    stop_event = Event()
    archived_path = tmp_path / "old/events_0.json"
    archived_before_stop = []

    def stop_once_archived():
        deadline = time.monotonic() + 90
        while not archived_path.exists() and time.monotonic() < deadline:
            time.sleep(0.1)
        archived_before_stop.append(archived_path.exists())
        stop_event.set()

    Thread(target=stop_once_archived).start()
    retention = Retention(str(archived_path.parent), keep_files=0, every_seconds=0.5)
    site.serve(
        StreamSettings(trigger_seconds=0.5),
        stop=stop_event,
        indicators=(),
        retention=retention,
    )
    assert archived_before_stop == [True]


def test_failure_stops_both_streams_and_preserves_last_complete_snapshot(
    site, monkeypatch
):
    site.land(event(0, user="first"))
    site.land(event(1, user="second"))
    original_write = GraphStore.write

    def fail_on_second_edges_write(store, table, batch_id, df):
        if (table, batch_id) == ("edges", 1):
            raise OSError("made-up disk failure")
        return original_write(store, table, batch_id, df)

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patcher.setattr(GraphStore, "write", fail_on_second_edges_write)
        site.serve(StreamSettings(max_files=1, trigger_seconds=0), indicators=())
    assert not site.spark.streams.active
    vertices_df, edges_df = ServiceOutput.at(site.spark, site.output).graph.current()
    assert ("first",) in set(rows(vertices_df.select("id"))) & set(
        rows(edges_df.select("src"))
    )
    recovered_store = site.serve(indicators=()).graph
    assert rows(recovered_store.summaries()) == [(0, 3, 2), (1, 3, 2)]


def test_service_stops_on_request(site):
    stop_event = Event()
    stop_event.set()
    output = site.serve(StreamSettings(), stop=stop_event)
    assert os.path.isdir(site.output)
    assert rows(output.figures().select("value")) == [(0,)] * 4


def test_snapshots_beyond_retention_limit_expire(site):
    for second in range(3):
        site.land(event(second))
    store = GraphStore(site.spark, site.output, indicators=(), keep_snapshots=2)
    start_event_batches(
        site.lines(), store.publish, site.checkpoint, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert rows(store.summaries()) == [(1, 3, 2), (2, 3, 2)]
    site.land(event(3))
    store = GraphStore(site.spark, site.output, indicators=(), keep_snapshots=1)
    start_event_batches(
        site.lines(), store.publish, site.checkpoint, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert rows(store.summaries()) == [(3, 3, 2)]
    assert len(list(Path(site.output).glob("retired/*/_SUCCESS"))) == 2 * 2


def test_open_windows_are_restored_from_checkpoint(site):
    def collect_closed_windows():
        query = start_closed_windows(
            site.events(), site.output, site.checkpoint, ONE_FILE_PER_BATCH
        )
        query.awaitTermination()
        return rows(
            site.spark.read.parquet(site.output).select("window_start", "action_count")
        )

    site.land(event(0), event(60), event(180))
    assert collect_closed_windows() == [(at(0), 1)]
    site.land(event(61), event(240))
    assert collect_closed_windows() == [(at(0), 1), (at(60), 2)]


def test_only_consumed_files_are_archived(site, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    site.land(event(0))
    site.land(event(1), name="draft.tmp")
    site.land(event(2))
    lines_df = site.lines(str(archive_dir))
    start_foreach_batch(
        lines_df, lambda *_: None, site.checkpoint, ONE_FILE_PER_BATCH
    ).awaitTermination()
    deadline = time.monotonic() + 30
    while not list(archive_dir.rglob("events_0.json")) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list(archive_dir.rglob("events_0.json"))
    assert (site.landing / "draft.tmp").exists()


def test_monitor_records_backlog_state_size_and_dropped_rows(site, tmp_path, caplog):
    for event_times in ([0, 1], [600], [601], [2]):
        site.land(*map(event, event_times))
    list_landing_files = partial(list_files, site.spark, str(site.landing))
    monitor = HealthMonitor(
        site.spark,
        str(tmp_path / "health"),
        list_landing_files,
        max_backlog_seconds=150,
    )
    events_df = parse_events(monitor.observe(site.lines()))
    store = MetricsStore(site.spark, site.output)
    monitor.watch(start_metrics(events_df, store, site.checkpoint, ONE_FILE_PER_BATCH))
    health_columns = [
        "input_rows",
        "backlog_files",
        "backlog_seconds",
        "dropped_rows",
        "falling_behind",
    ]
    assert rows(monitor.read().select("batch_id", "state_rows", *health_columns)) == [
        (0, 2, 2, 3, 300, 0, True),
        (1, 4, 1, 2, 200, 0, True),
        (2, 2, 1, 1, 100, 0, False),
        (3, 2, 1, 0, 0, 2, False),
    ]
    assert all(row["read_rows_per_second"] > 0 for row in to_records(monitor.read()))
    assert caplog.text.count("behind the producer") == 2
