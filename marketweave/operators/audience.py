"""Audience estimates from mergeable sketches whose size is independent of the user count."""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import cube_level, all_not_null
from marketweave.functions.frames import get_shuffle_partitions
from marketweave.functions.times import HOUR, period_index, utc_day
from marketweave.operators.graph import offer_edges, sightings
from marketweave.operators.overlap import generate_unique_pairs
from marketweave.operators.skew import lookup_join
from marketweave.sources.scratch import materialize

# Sketches have 2 ** 14 buckets, giving a standard error of 0.8%.
SKETCH_LG_K = 14
# Number of counters per frequent-items sketch. Bounds the count error at 0.011% of all rows.
_MAX_ITEMS_TRACKED = 24_000


def _hash_for_sketch(id_col: str) -> Column:
    # Hash the ids first because sketches skip empty strings, which are valid ids.
    return F.when(all_not_null(id_col), F.xxhash64(id_col))


def build_hll_sketch(id_col: str) -> Column:
    """Aggregate a column's non-null ids into a HyperLogLog sketch."""
    return F.hll_sketch_agg(_hash_for_sketch(id_col), SKETCH_LG_K)


def estimate_union_cardinality(sketch_col: str) -> Column:
    """Aggregate a column of HyperLogLog sketches into the estimated distinct count of their union."""
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketch_col, allowDifferentLgConfigK=True)
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build one ``users`` sketch per day and category."""
    return (
        events.filter(all_not_null("event_time", "user_id"))
        .groupBy(utc_day("event_time").alias("event_day"), "product_cat")
        .agg(build_hll_sketch("user_id").alias("users"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users by day and category, by day, by category and overall."""
    level = cube_level("day_category", "day", "category", "total").alias("level")
    unique_users = estimate_union_cardinality("users").alias("unique_users")
    cube = sketches.cube("event_day", "product_cat").agg(level, unique_users)
    return cube.select("level", "event_day", "product_cat", "unique_users")


def compute_rolling_audience(events: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute activity over the trailing ``window_hours`` hours for each hour with events.

    Events are pre-aggregated by hour, so only the hourly aggregates are replicated per window.
    """
    metric_cols = {
        "unique_users": "user_id",
        "active_sellers": "seller_id",
        "active_products": "product_id",
    }
    sketches = (
        build_hll_sketch(column).alias(name) for name, column in metric_cols.items()
    )
    hourly = (
        events.filter(all_not_null("event_time"))
        .groupBy(period_index("event_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("actions"), *sketches)
    )
    return (
        hourly.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_hours - 1)))
        )
        .groupBy(
            F.timestamp_seconds((F.col("hour") + F.col("age")) * HOUR).alias(
                "hour_start"
            )
        )
        .agg(
            F.min("age").alias("age"),
            F.sum("actions").alias("action_count"),
            *(estimate_union_cardinality(name).alias(name) for name in metric_cols),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )


def estimate_seller_reach(events: DataFrame) -> DataFrame:
    """Estimate the distinct users who interacted with each seller's products, through any seller."""
    product_sketches = (
        events.filter(all_not_null("product_id"))
        .groupBy(F.col("product_id").alias("dst"))
        .agg(build_hll_sketch("user_id").alias("users"))
    )
    return (
        lookup_join(offer_edges(events), product_sketches, "dst")
        .groupBy(F.col("src").alias("seller_id"))
        .agg(
            F.count("*").alias("products"),
            estimate_union_cardinality("users").alias("reached_users"),
        )
    )


def estimate_category_overlap(events: DataFrame) -> DataFrame:
    """Estimate audience intersection and union sizes for each category pair with theta sketches."""
    sketches = (
        events.filter(all_not_null("user_id", "product_cat"))
        .groupBy(F.col("product_cat").alias("cat"))
        .agg(
            F.theta_sketch_agg(_hash_for_sketch("user_id"), SKETCH_LG_K).alias("users")
        )
    )
    # Every category pair is needed, so a constant key puts all categories in one tiled group.
    sketches = materialize(sketches.withColumn("matrix", F.lit(0)), "sketches")
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", SKETCH_LG_K)
    )
    return (
        generate_unique_pairs(sketches, "matrix", "cat")
        .select(
            "cat_a",
            "cat_b",
            intersection_size.alias("shared_users"),
            union_size.alias("either_users"),
        )
        .withColumn("shared_users", F.least("shared_users", "either_users"))
    )


def find_heavy_hitters(events: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find users, sellers and products making up at least ``1 / inverse_support`` of their column.

    A frequent-items sketch never underestimates, so there are no false negatives. Per-task sketches
    are merged in a two-level tree, so each task receives about the square root of their number.
    """
    branch = (
        F.spark_partition_id() % isqrt(get_shuffle_partitions(events.sparkSession))
    ).alias("branch")
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("id"), F.lit(_MAX_ITEMS_TRACKED)
    )
    partial_sketches = (
        sightings(events)
        .select("type", "id", branch)
        .groupBy("type", "branch")
        .agg(F.count("*").alias("total"), sketch.alias("sketch"))
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_ITEMS_TRACKED)
    )
    sketches_by_type = partial_sketches.groupBy("type").agg(
        F.sum("total").alias("total"), merged.alias("sketch")
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(_MAX_ITEMS_TRACKED)
    )
    return (
        sketches_by_type.select("type", "total", F.inline(top_items))
        .filter(F.col("count") * inverse_support >= F.col("total"))
        .select("type", F.col("item").alias("id"), F.col("count").alias("event_count"))
    )
