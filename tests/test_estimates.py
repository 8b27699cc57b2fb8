"""Test that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketweave.operators import audience as sketches
from marketweave.operators.prices import QUANTILES
from marketweave.plans import audience, market, metric_streams, metrics
from marketweave.plans.inputs_sql import LANDED, windowed
from marketweave.plans.metrics_sql import BACKFILL, EXACT_METRICS
from tests.support import assert_same_table, to_records, rows, run_sql

ESTIMATED_COLUMNS = ["unique_users", "active_sellers"]
ID_COLUMNS = {"USER": "user_id", "SELLER": "seller_id", "PRODUCT": "product_id"}


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    if request.param == "awkward_data":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def history(data_dir, *non_null_columns):
    events = to_records(run_sql(data_dir, "SELECT * FROM interactions"))
    return [
        row
        for row in events
        if all(row[column] is not None for column in non_null_columns)
    ]


def assert_close(estimates, exact, share=0.05, scale=None):
    """Assert that 99% of errors are within ``max(2, share * scale)`` and all are within 3x that."""
    assert estimates.keys() == exact.keys()
    scale = scale or exact
    errors = [
        abs(estimates[key] - exact[key]) / max(2, share * scale[key]) for key in exact
    ]
    assert sum(error > 1 for error in errors) <= 0.01 * len(errors)
    assert max(errors, default=0) <= 3


def sizes(sets_by_key):
    return {key: len(members - {None}) for key, members in sets_by_key.items()}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (metrics.activity_metrics, BACKFILL),
        (
            metric_streams.landing_metrics,
            f"WITH {LANDED}, {windowed('landed')} {EXACT_METRICS}",
        ),
    ],
    ids=["table", "stream"],
)
def test_window_metrics(spark, data, job, statement):
    actual = job(spark, data).toArrow()
    exact = run_sql(data, statement)
    assert_same_table(
        actual.drop_columns(ESTIMATED_COLUMNS), exact.drop_columns(ESTIMATED_COLUMNS)
    )
    for index in (-2, -1):
        estimates, counts = (
            {row[:4]: row[index] for row in rows(t)} for t in (actual, exact)
        )
        assert_close(estimates, counts, share=0.15)


def test_user_and_seller_estimates_match_activity_metrics(spark, awkward_data):
    metrics_df = metrics.activity_metrics(spark, awkward_data)
    for job in (metrics.user_estimates, metrics.seller_estimates):
        actual_df = job(spark, awkward_data)
        assert rows(actual_df) == rows(metrics_df.select(*actual_df.columns))


def test_sketch_rollup(spark, data):
    users = defaultdict(set)
    for row in history(data, "event_time", "user_id"):
        day = row["event_time"].date()
        category = row["product_cat"]
        users["day_category", day, category].add(row["user_id"])
        users["day", day, None].add(row["user_id"])
        users["category", None, category].add(row["user_id"])
        users["total", None, None].add(row["user_id"])
    actual = {row[:3]: row[3] for row in rows(audience.sketch_rollup(spark, data))}
    assert_close(actual, sizes(users))


def test_rolling_audience(spark, data):
    events_by_hour = defaultdict(list)
    for row in history(data, "event_time"):
        events_by_hour[
            row["event_time"].replace(minute=0, second=0, microsecond=0)
        ].append(row)
    windows = {
        hour: [
            row
            for lag in range(24)
            for row in events_by_hour.get(hour - timedelta(hours=lag), [])
        ]
        for hour in events_by_hour
    }
    actual = rows(audience.rolling_audience(spark, data))
    assert [row[:2] for row in actual] == sorted(
        (hour, len(events)) for hour, events in windows.items()
    )
    for index, column in enumerate(ID_COLUMNS.values(), start=2):
        exact = sizes(
            {hour: {row[column] for row in events} for hour, events in windows.items()}
        )
        assert_close({row[0]: row[index] for row in actual}, exact)


def test_seller_reach(spark, data):
    seller_products = defaultdict(set)
    product_users = defaultdict(set)
    for row in history(data, "product_id"):
        product_users[row["product_id"]].add(row["user_id"])
        seller_products[row["seller_id"]].add(row["product_id"])
    seller_products.pop(None, None)
    reach = {
        seller: set().union(*map(product_users.get, products))
        for seller, products in seller_products.items()
    }
    actual = rows(audience.seller_reach(spark, data))
    assert [row[:2] for row in actual] == sorted(sizes(seller_products).items())
    assert_close({row[0]: row[2] for row in actual}, sizes(reach))


def test_category_overlap(spark, data):
    users = defaultdict(set)
    for row in history(data, "user_id", "product_cat"):
        users[row["product_cat"]].add(row["user_id"])
    pairs = list(combinations(sorted(users), 2))
    intersection_sizes = {(a, b): len(users[a] & users[b]) for a, b in pairs}
    union_sizes = {(a, b): len(users[a] | users[b]) for a, b in pairs}
    actual = rows(audience.category_overlap(spark, data))
    assert_close(
        {row[:2]: row[2] for row in actual}, intersection_sizes, scale=union_sizes
    )
    assert_close({row[:2]: row[3] for row in actual}, union_sizes)
    assert all(0 <= row[2] <= row[3] for row in actual)


def assert_heavy_hitters(estimates, counts):
    total = sum(counts.values())
    assert {
        key for key, count in counts.items() if count * 1000 >= total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.0008 * total
        assert abs(estimate - counts[key]) <= 0.0002 * total


def test_heavy_hitters(spark, data):
    actual = rows(audience.heavy_hitters(spark, data))
    for entity_type, column in ID_COLUMNS.items():
        counts = Counter(row[column] for row in history(data, column))
        assert_heavy_hitters(
            {key: n for row_type, key, n in actual if row_type == entity_type}, counts
        )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user_id = F.when(row_id % 3 == 0, F.floor(F.sqrt(row_id) / 4)).otherwise(
        row_id + 1000
    )
    events_df = spark.range(900_000, numPartitions=6).select(
        user_id.cast("string").alias("user_id"),
        (row_id % 2).cast("string").alias("product_cat"),
        F.lit(None).cast("string").alias("user_city"),
        F.lit(None).cast("string").alias("seller_id"),
        F.lit(None).cast("string").alias("product_id"),
    )
    counts = Counter(events_df.select("user_id").toArrow()["user_id"].to_pylist())
    estimates = {
        key: count for _, key, count in rows(sketches.find_heavy_hitters(events_df))
    }
    assert len(estimates) > 100
    assert_heavy_hitters(estimates, counts)
    ((_, _, intersection_size, union_size),) = rows(
        sketches.estimate_category_overlap(events_df)
    )
    assert union_size == pytest.approx(len(counts), rel=0.05)
    assert intersection_size < 0.05 * len(counts)


def test_price_quantiles(spark, data):
    prices = defaultdict(list)
    for row in history(data, "event_time", "price"):
        group_key = row["event_time"].date(), row["product_cat"], row["action_type"]
        prices[group_key].append(row["price"])
    actual = {row[:3]: row[3:] for row in rows(market.price_quantiles(spark, data))}
    assert actual.keys() == prices.keys()
    for key, (count, *estimates) in actual.items():
        sorted_prices = sorted(prices[key])
        assert count == len(sorted_prices)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in sorted_prices
            assert bisect_left(sorted_prices, estimate) <= (quantile + 0.005) * count
            assert bisect_right(sorted_prices, estimate) >= (quantile - 0.005) * count


def test_health_records_account_for_every_landed_event(spark, data):
    health_records = sorted(
        to_records(metric_streams.stream_health(spark, data)),
        key=lambda r: r["batch_id"],
    )
    ((landed_count,),) = rows(
        run_sql(data, f"WITH {LANDED} SELECT count(*) FROM landed")
    )
    assert sum(row["input_rows"] for row in health_records) == landed_count
    backlog = [row["backlog_files"] for row in health_records]
    assert backlog == sorted(backlog, reverse=True)
    assert not any(backlog[-1:])
