"""Test price sums and means against exact decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from marketweave.functions.money import money_mean, money_sum
from tests.support import frame, rows


def sum_and_mean(prices):
    return rows(prices.agg(money_sum(F.col("price")), money_mean(F.col("price"))))


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [[10_000, 10_001], [-10_000, -10_001], [1, -1], [-1, 0, 0], [10, 20]]
    for _ in range(300):
        bound = 10 ** rng.randrange(1, 15)
        groups.append([rng.randint(-bound, bound) for _ in range(rng.randint(1, 6))])
    prices = [(key, cents / 100) for key, group in enumerate(groups) for cents in group]
    grouped_prices = frame(spark, prices, "key int, price double").groupBy("key")
    expected = []
    for key, group in enumerate(groups):
        mean = (Decimal(sum(group)) / len(group)).quantize(1, ROUND_HALF_UP)
        expected.append((key, sum(group) / 100, int(mean) / 100))
    assert sum_and_mean(grouped_prices) == expected


def test_mean_just_below_half_cent_avoids_double_rounding(spark):
    prices_df = spark.range(2_000_001).select(
        F.when(F.col("id") < 1_000_000, 0.01).otherwise(0.0)
    )
    assert sum_and_mean(prices_df.toDF("price")) == [(10_000.0, 0.0)]


def test_sum_exceeding_int64_cents_does_not_overflow(spark):
    prices_df = spark.range(100_000).select(F.lit(1e13).alias("price"))
    assert sum_and_mean(prices_df) == [(1e18, 1e13)]


def test_all_null_prices_return_null(spark):
    prices_df = frame(spark, [(None,)], "price double")
    assert sum_and_mean(prices_df) == [(None, None)]
