"""Test that aggregation parallelism scales with batch size without changing the results."""

import pyarrow.parquet as pq
import pytest

from marketweave.operators import behaviour
from marketweave.plans import event_streams
from marketweave.plans.inputs import interactions
from marketweave.session import session_options
from tests import datasets
from tests.support import event, rows

SMALL_TASK_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "2",
    "spark.marketweave.taskRows": "400",
    "spark.marketweave.hotKeyRows": "100",
}


@pytest.fixture
def backlog(tmp_path_factory):
    """Write a dataset with high-cardinality keys and one heavily duplicated event."""
    events = [event(n, f"u{n // 7}", f"p{n % 1400}") for n in range(1500)]
    events += [event(5, "u0", "p0", action="ACHAT")] * 300
    return datasets.write_tables(
        tmp_path_factory.mktemp("backlog"), interactions=events
    )


def max_rows_per_task(output_dir):
    return max(
        pq.read_metadata(path).num_rows for path in output_dir.rglob("part-*.parquet")
    )


def test_trending_products_limits_rows_per_task(spark, backlog, tmp_path):
    expected_df = behaviour.rank_trending_products(
        behaviour.aggregate_product_activity(interactions(spark, backlog))
    )
    with session_options(spark, SMALL_TASK_OPTIONS):
        actual = rows(event_streams.trending_products(spark, backlog, str(tmp_path)))
    assert actual == rows(expected_df)
    assert max_rows_per_task(tmp_path / "tables/counts") <= 400


def test_burst_alerts_limits_rows_per_task(spark, backlog, tmp_path):
    counts_df = behaviour.merge_tallies(
        behaviour.burst_tallies(interactions(spark, backlog))
    )
    with session_options(spark, SMALL_TASK_OPTIONS):
        actual = rows(event_streams.burst_alerts(spark, backlog, str(tmp_path)))
    assert actual == rows(behaviour.burst_alerts(counts_df)) != []
    assert max_rows_per_task(tmp_path / "tables/tallies") <= 400
