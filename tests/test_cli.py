"""End-to-end CLI tests, from publishing events to reading the dashboard."""

import logging

import pytest

from marketweave.cli import main
from marketweave.plans import dashboard, graph, metrics
from marketweave.plans.catalog import get_all_jobs
from tests.support import event, frame, rows


@pytest.fixture(autouse=True)
def restored_log_level(caplog):
    caplog.set_level(logging.WARNING, "marketweave")


@pytest.fixture
def folders(spark, tmp_path):
    """Publish three events and return the CLI options for a stream that drains them."""
    events_df = frame(
        spark, [event(0), event(1, user="u2", action="ACHAT"), event(600)]
    )
    events_df.coalesce(1).write.parquet(str(tmp_path / "events"))
    main(["publish", f"--events={tmp_path}/events", f"--landing={tmp_path}/landing"])
    dir_names = {"input": "landing", "output": "output", "checkpoint": "checkpoint"}
    return [f"--{option}={tmp_path}/{name}" for option, name in dir_names.items()] + [
        "--drain"
    ]


def test_serve_then_dashboard(spark, folders, tmp_path, capsys):
    main(["serve", *folders, "--window=60", "--slide=60", "--indicators", "degrees"])
    main(["dashboard", "degrees", folders[1], f"--save={tmp_path}/degrees"])
    degrees_df = spark.read.parquet(str(tmp_path / "degrees")).select("id", "degree")
    assert rows(degrees_df) == [("p1", 4), ("s1", 1), ("u1", 2), ("u2", 1)]
    main(["dashboard", "figures", folders[1], f"--save={tmp_path}/figures"])
    figures_df = spark.read.parquet(str(tmp_path / "figures"))
    totals = rows(figures_df.groupBy("panel").sum("value"))
    assert totals == [("actions", 3), ("cities", 2), ("kpi", 8), ("timeline", 3)]
    main(["dashboard", "timeline", folders[1], f"--save={tmp_path}/timeline"])
    timeline_df = spark.read.parquet(str(tmp_path / "timeline")).select(
        "row_no", "action_type"
    )
    assert rows(timeline_df) == [(1, "ACHAT"), (2, "AIME"), (3, "AIME")]
    main(["dashboard", "graph", folders[1], "--actions", "ACHAT"])
    stdout = capsys.readouterr().out
    assert "PROPOSE" in stdout and "ACHAT" in stdout and "AIME" not in stdout


def test_serve_archives_processed_files(folders, tmp_path):
    main(
        [
            "serve",
            *folders,
            "--indicators",
            f"--archive={tmp_path}/archive",
            "--keep-files=0",
        ]
    )
    assert [
        path.relative_to(tmp_path).parts[0] for path in tmp_path.rglob("*.json")
    ] == ["archive"]


def test_follow_then_show(spark, folders, tmp_path):
    main(["follow", "edges", *folders])
    main(["show", "edges", folders[1], f"--save={tmp_path}/edges"])
    edges_df = spark.read.parquet(str(tmp_path / "edges")).select("src", "weight")
    assert rows(edges_df) == [("s1", 1), ("u1", 2), ("u2", 1)]


def test_close_appends_finalized_minute_windows(spark, folders, tmp_path):
    main(["close", *folders])
    assert rows(
        spark.read.parquet(str(tmp_path / "output")).select("action_count")
    ) == [(2,)]


def test_monitor_records_batch_progress(spark, folders, tmp_path):
    main(["monitor", *folders])
    main(["dashboard", "health", folders[1], f"--save={tmp_path}/health"])
    health_df = spark.read.parquet(str(tmp_path / "health"))
    # The second batch only advances the watermark.
    expected = [(0, 3, False), (1, 0, None)]
    assert (
        rows(health_df.select("batch_id", "input_rows", "falling_behind")) == expected
    )


def test_jobs_are_listed_with_descriptions_and_can_be_run(spark, small_data, capsys):
    main(["jobs"])
    listing = capsys.readouterr().out.splitlines()
    assert len(listing) == len(get_all_jobs())
    assert all(line.endswith(".") for line in listing)
    main(["run", "dashboard.action_mix", "--data", small_data])
    assert "ACHAT" in capsys.readouterr().out


def test_job_output_is_readable_by_downstream_jobs(spark, small_data, tmp_path):
    options = ["--data", small_data, f"--output={tmp_path}"]
    main(["run", "graph.vertex_table", *options])
    main(["run", "graph.edge_table", *options])
    ((*vertex_counts, edge_count),) = rows(dashboard.totals(spark, str(tmp_path)))
    assert [(sum(vertex_counts), edge_count)] == rows(
        graph.history_size(spark, small_data)
    )
    with pytest.raises(SystemExit, match="writes no tables"):
        main(["run", "dashboard.totals", *options])


@pytest.mark.parametrize("command", [["serve"], ["follow", "edges"]])
def test_stream_rejects_existing_output_with_new_checkpoint(folders, tmp_path, command):
    main([*command, *folders])
    with pytest.raises(ValueError, match="checkpoint"):
        main([*command, *folders, f"--checkpoint={tmp_path}/another"])


def test_ranked_reports_are_sorted(spark, awkward_data):
    row_numbers = [
        row.row_no for row in metrics.timeline(spark, awkward_data).collect()
    ]
    assert row_numbers == list(range(1, len(row_numbers) + 1))
    cities = [
        (-n, city) for city, n in dashboard.top_cities(spark, awkward_data).collect()
    ]
    assert cities == sorted(cities)
