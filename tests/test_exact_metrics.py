"""Test that exact window metrics bound the rows per task without changing the results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketweave.functions.money import money_mean, money_sum
from marketweave.functions.times import DAY, sliding_window
from marketweave.operators.metrics import flatten_window
from marketweave.plans import metrics, metrics_sql
from marketweave.plans.inputs import interactions
from marketweave.session import session_options
from marketweave.settings import HOT_KEY_ROWS, TASK_ROWS, WindowSettings
from tests import datasets
from tests.support import LARGE_SCALE_OPTIONS, assert_same_table, event, rows, run_sql

SMALL_TASK_OPTIONS = LARGE_SCALE_OPTIONS | {
    TASK_ROWS.key: "400",
    HOT_KEY_ROWS.key: "50",
}


@pytest.mark.parametrize("count", [500, 2000])
def test_events_per_task_stay_bounded_as_input_grows(
    spark, tmp_path_factory, tmp_path, count
):
    events = [event(7 * n, f"u{n}", seller=f"s{n}") for n in range(count)]
    data_dir = datasets.write_tables(
        tmp_path_factory.mktemp("history"), interactions=events
    )
    with session_options(spark, SMALL_TASK_OPTIONS):
        actual_df = metrics.backfill(spark, data_dir, str(tmp_path))
    assert_same_table(actual_df, run_sql(data_dir, metrics_sql.BACKFILL))
    task_outputs = (pq.read_table(path) for path in tmp_path.rglob("part-*.parquet"))
    assert max(sum(table["action_count"].to_pylist()) for table in task_outputs) <= 200


@pytest.mark.parametrize(
    "windows",
    [WindowSettings(), WindowSettings(50, 20), WindowSettings(10 * DAY, 10 * DAY)],
)
def test_metrics_are_exact_with_hot_keys_nulls_and_duplicates(spark, tmp_path, windows):
    strings = [None, "", " ", "a", "A"]
    prices = [None, 0.0, -0.01, 100.0, 100.01, 7.5]
    events = [
        event(
            n,
            strings[n % 5],
            seller=strings[n % 4],
            price=prices[n % 6],
            cat=strings[n % 3],
        )
        for n in range(300)
    ]
    events += [event(5, f"u{n % 90}", action=None, cat=None) for n in range(200)]
    events += [event(None), event(9000, None, None, None, None, None), *events[:40]]
    data_dir = datasets.write_tables(tmp_path, interactions=events)
    price = F.col("price")
    expected_df = (
        interactions(spark, data_dir)
        .groupBy(sliding_window(windows), "product_cat", "action_type")
        .agg(
            F.count("*"),
            money_mean(price).alias("avg_price"),
            money_sum(price).alias("total_value"),
            F.count_distinct("user_id"),
            F.count_distinct("seller_id"),
        )
    )
    with session_options(spark, SMALL_TASK_OPTIONS):
        actual_df = metrics.backfill(spark, data_dir, windows=windows)
    assert rows(actual_df) == rows(flatten_window(expected_df))
