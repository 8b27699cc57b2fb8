"""Salted joins and range-partitioned running aggregates match their naive equivalents."""

import random
import statistics
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from marketweave.operators import ordering
from marketweave.operators.overlap import (
    self_join_on_key,
    generate_unique_pairs,
    tiled_join,
)
from marketweave.operators.skew import HotKeys, lookup_join
from marketweave.session import session_options
from marketweave.settings import HOT_KEY_ROWS
from tests.support import frame, rows

KEYS = ["hot"] * 40 + [None] * 15 + ["warm"] * 6 + ["a", "a", "b", "unknown"]


@pytest.fixture
def facts(at_scale):
    rng = random.Random(3)
    records = [
        (key, step, rng.choice([None, 1, 2, 5, 9])) for step, key in enumerate(KEYS)
    ]
    return frame(at_scale, records, "key string, step int, value long").repartition(3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(at_scale, facts, how):
    lookup_rows = [("hot", "x"), ("hot", "y"), ("a", "z"), (None, "n"), ("unused", "u")]
    lookup_df = frame(at_scale, lookup_rows, "key string, name string")
    assert len(HotKeys.find(facts, ["key"]).pieces) == 3
    assert rows(lookup_join(facts, lookup_df, "key", how)) == rows(
        facts.join(lookup_df, "key", how)
    )


def test_salted_join_rejects_unsupported_join_type(facts):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, facts, "key", "full")


def test_salting_distributes_duplicate_hot_key_rows(at_scale):
    duplicates_df = at_scale.range(3000, numPartitions=30).select(
        F.lit("hot").alias("key")
    )
    hot_keys = HotKeys.find(duplicates_df, ["key"])
    bucket_sizes = [
        size
        for *_, size in rows(
            hot_keys.scatter(duplicates_df).groupBy(hot_keys.join_columns).count()
        )
    ]
    assert len(bucket_sizes) > 20
    assert max(bucket_sizes) <= 300


def test_salt_bucket_count_is_proportional_to_key_frequency(at_scale):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).when(row_id % 30 == 1, -2).otherwise(row_id)
    skewed_df = at_scale.range(600_000).withColumn("key", key)
    with session_options(at_scale, {HOT_KEY_ROWS.key: "5000"}):
        hot_keys = HotKeys.find(skewed_df, ["key"])
    assert list(hot_keys.pieces.values()) == [
        pytest.approx(40, abs=4),
        pytest.approx(4, abs=1),
    ]
    bucket_sizes_df = hot_keys.scatter(skewed_df).groupBy(hot_keys.join_columns).count()
    assert bucket_sizes_df.agg(F.sum("count"), F.max("count") < 7500).first() == (
        600_000,
        True,
    )


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_running_aggregates_carry_across_range_partitions(facts, partition_by):
    value_col = F.col("value")
    result_df = ordering.with_running_aggregates(
        facts,
        ["step"],
        partition_by,
        sum_before=ordering.sum_before(value_col),
        sum_after=ordering.sum_after(value_col),
        max_before=ordering.max_before(value_col),
        min_after=ordering.min_after(value_col),
    )
    input_rows, expected = rows(facts), []
    for key, step, value in input_rows:
        group = [
            (s, v)
            for k, s, v in input_rows
            if v is not None and (k == key or not partition_by)
        ]
        preceding = [v for s, v in group if s < step]
        following = [v for s, v in group if s > step]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append((key, step, value, sum(preceding), sum(following), *extremes))
    assert rows(result_df) == expected


def test_medians_are_exact_for_skewed_and_small_groups(at_scale):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(size + 3) for _ in range(size)] for size in range(1, 40)
    }
    records = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ]
    medians_df = ordering.exact_median(
        frame(at_scale, records, "key int, v int"), ["key"], F.col("v")
    )
    assert rows(medians_df) == [
        (key, statistics.median(group)) for key, group in groups.items()
    ]


def test_tiled_self_join_emits_each_pair_once_per_direction(facts):
    input_rows = rows(facts.select("key", "step"))
    expected = [
        (key, a, b)
        for (key, a), (other_key, b) in permutations(input_rows, 2)
        if key and key == other_key
    ]
    assert (
        rows(self_join_on_key(facts.select("key", "step"), "key", "step")) == expected
    )
    unique_pairs = [pair for pair in expected if pair[1] < pair[2]]
    assert (
        rows(generate_unique_pairs(facts.select("key", "step"), "key", "step"))
        == unique_pairs
    )


def test_tiled_join_matches_plain_join(facts):
    left_df = facts.select("key", "step")
    right_df = facts.select("key", "value")
    assert rows(tiled_join(left_df, right_df, ["key"])) == rows(
        left_df.join(right_df, "key")
    )
