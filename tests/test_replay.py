"""Replays split stored rows at exact batch boundaries; jobs resume from their output directory."""

import shutil
from pathlib import Path
from tempfile import mkdtemp

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketweave.plans import (
    event_streams,
    graph,
    graph_streams,
    landing,
    metric_streams,
    metrics,
)
from marketweave.sources.scratch import scratch_scope
from marketweave.streaming.replay import build_daily_replay, equal_width_bucket
from tests import datasets
from tests.datasets import DAY
from tests.support import event, frame, json_line, rows, side_by_side


@pytest.mark.parametrize(
    ("positions", "slices", "expected"),
    [
        ([0, 1, 2, 3, 4], 2, [0, 0, 1, 1, 1]),
        ([0, 1, 2, 3], 2, [0, 0, 1, 1]),
        ([-5, -3, -2, 0, 1, 4], 3, [0, 0, 1, 1, 2, 2]),
        ([-(2**63), -1, 0, 2**63 - 1], 2, [0, 0, 1, 1]),
        ([7, 7], 2, [1, 1]),
        ([1, 9], 1, [0, 0]),
    ],
)
def test_boundary_value_is_assigned_to_upper_bucket(spark, positions, slices, expected):
    df = frame(spark, zip(positions), "position long")
    bucketed_df = df.withColumn(
        "slice", equal_width_bucket(df, F.col("position"), slices)
    )
    assert rows(bucketed_df) == list(zip(positions, expected))


def test_replay_resumes_from_checkpoint_after_failure(spark, tmp_path):
    events_df = frame(
        spark, [event(day * DAY, user=f"day {day}") for day in (0, 1, 1, 5)]
    )
    batches = []

    def run_replay(failing_batch=None):
        def process_batch(batch_df, batch_id):
            batches.append((batch_id, [user for (user,) in rows(batch_df)]))
            if batch_id == failing_batch:
                raise OSError("made-up crash")

        replay = build_daily_replay(events_df, str(tmp_path / "replay"), ["user_id"])
        replay.feed(process_batch, str(tmp_path / "checkpoint"))

    with pytest.raises(StreamingQueryException):
        run_replay(failing_batch=1)
    run_replay()
    run_replay()
    retried_batch = (1, ["day 1", "day 1"])
    assert batches == [(0, ["day 0"]), retried_batch, retried_batch, (2, ["day 5"])]


@pytest.mark.parametrize(
    "job",
    [
        metric_streams.landing_metrics,
        metric_streams.restarted_metrics,
        metric_streams.catchup_loads,
        metric_streams.stream_health,
        graph_streams.recovery_drill,
        graph_streams.cumulative_edges,
        event_streams.trending_products,
        metrics.upserted_metrics,
        graph.history_snapshot,
    ],
)
def test_rerun_in_same_directory_is_idempotent(spark, awkward_data, tmp_path, job):
    first_result = rows(job(spark, awkward_data, str(tmp_path)))
    assert first_result
    assert rows(job(spark, awkward_data, str(tmp_path))) == first_result


def test_rerun_ingests_appended_files(spark, tmp_path):
    data_dir = datasets.write_tables(
        tmp_path, files=2, interactions=[event(0), event(1)]
    )

    def get_session_sizes():
        sessions_df = event_streams.user_sessions(
            spark, data_dir, str(tmp_path / "output")
        )
        return rows(sessions_df.select("action_count"))

    assert get_session_sizes() == [(2,)]
    frame(spark, [event(2), event(DAY)]).write.parquet(
        f"{data_dir}/interactions.parquet", "append"
    )
    assert get_session_sizes() == [(1,), (3,)]


def build_replay_tables(events, day):
    """Build the rows of every replay source table for events that land on the given day."""
    landed_events = [
        {**row, "landed_at": event(day * DAY)["landed_at"]} for row in events
    ]
    content = "\n".join(map(json_line, events))
    files = [
        {
            "file_name": f"{day}.json",
            "modified_at": landed_events[0]["landed_at"],
            "content": content,
        }
    ]
    updates = [
        {"window_start": events[0]["event_time"], "action_count": day, "batch_id": day}
    ]
    return {
        "interactions": landed_events,
        "landing_files": files,
        "metric_updates": updates,
    }


@pytest.fixture(scope="module")
def runs_around_new_input(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def run_before_and_after_append(job):
        data_dir, new_data_dir, output_dir = (Path(mkdtemp(dir=root)) for _ in range(3))
        datasets.write_tables(
            data_dir, files=2, **build_replay_tables([event(0), event(1, "u2")], day=0)
        )
        new_events = [event(0), event(2, "u3", "p2"), event(DAY, "u4", seller="s2")]
        datasets.write_tables(new_data_dir, **build_replay_tables(new_events, day=1))
        with scratch_scope():
            first_result = rows(job(spark, str(data_dir), str(output_dir)))
            for table_path in new_data_dir.iterdir():
                shutil.copy(table_path, data_dir / table_path.name / "added.parquet")
            return first_result, *(
                rows(job(spark, str(data_dir), path))
                for path in (str(output_dir), str(output_dir), None)
            )

    with side_by_side(request, run_before_and_after_append) as futures:
        yield futures


@pytest.mark.parametrize(
    "job",
    [
        event_streams.unique_events,
        event_streams.completed_events,
        event_streams.trending_products,
        graph_streams.cumulative_edges,
        graph_streams.current_vertices,
        graph_streams.daily_snapshots,
        graph_streams.growing_components,
        metric_streams.landing_metrics,
        metric_streams.restarted_metrics,
        metric_streams.service_reconciliation,
        landing.streamed_events,
        metrics.compacted_log,
        graph.merged_delivery,
    ],
)
def test_rerun_after_append_matches_fresh_run(request, runs_around_new_input, job):
    first, rerun, repeated, fresh = runs_around_new_input[request.node.nodeid].result()
    assert first != rerun == repeated == fresh


def test_catchup_accepts_appended_files_but_rejects_rewritten_table(spark, tmp_path):
    data_dir = datasets.write_tables(
        tmp_path, files=2, interactions=[event(0), event(1)]
    )

    def get_batch_sizes():
        loads_df = metric_streams.catchup_loads(
            spark, data_dir, str(tmp_path / "output")
        )
        return rows(loads_df.select("batch_no", "event_count"))

    assert get_batch_sizes() == [(0, 2)]
    frame(spark, [event(2)]).write.parquet(f"{data_dir}/interactions.parquet", "append")
    assert get_batch_sizes() == [(0, 2), (1, 1)]
    (replacement_dir := tmp_path / "other").mkdir()
    datasets.write_tables(
        replacement_dir, interactions=[event(second) for second in range(9)]
    )
    shutil.copy(
        replacement_dir / "interactions.parquet",
        f"{data_dir}/interactions.parquet/part-0.parquet",
    )
    with pytest.raises(ValueError, match="changed"):
        get_batch_sizes()
