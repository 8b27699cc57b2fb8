"""Marketplace activity by time and location, and user retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.columns import cube_level, is_action, all_not_null
from marketweave.functions.money import cents_sum, cents_to_euros
from marketweave.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
    period_start,
    utc_day,
)
from marketweave.model import ACTION_TYPES, PURCHASE
from marketweave.operators.dashboard import compute_action_shares
from marketweave.operators.ordering import (
    max_before,
    min_after,
    top_k_per_group,
    with_running_aggregates,
)


def get_top_cities_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities per day by distinct user count."""
    counts = (
        events.filter(all_not_null("event_time", "user_id", "user_city"))
        .groupBy(
            utc_day("event_time").alias("event_day"), F.col("user_city").alias("city")
        )
        .agg(F.count_distinct("user_id").alias("user_count"))
    )
    ranked = top_k_per_group(counts, ["event_day"], [F.desc("user_count"), "city"], k)
    return ranked.select("event_day", "rank", "city", "user_count")


def compute_hourly_action_mix(events: DataFrame) -> DataFrame:
    """Compute each known action type's count and share of action edges per hour."""
    is_valid = all_not_null("event_time", "user_id", "product_id") & F.col(
        "action_type"
    ).isin(*ACTION_TYPES)
    hourly = events.filter(is_valid).withColumn(
        "hour_start", period_start("event_time", HOUR)
    )
    return compute_action_shares(hourly, "action_type", ["hour_start"])


def build_demand_cube(events: DataFrame) -> DataFrame:
    """Aggregate demand by city and category, by city, by category and overall."""
    # Pre-aggregate per user because the cube expands every input row into four.
    user_totals = events.groupBy("user_city", "product_cat", "user_id").agg(
        F.count("*").alias("actions"),
        F.count_if(is_action(PURCHASE)).alias("purchases"),
        cents_sum(F.col("price")).alias("cents"),
        F.count("price").alias("prices"),
    )
    cube = user_totals.cube("user_city", "product_cat").agg(
        cube_level("city_category", "city", "category", "total").alias("level"),
        F.sum("actions").alias("action_count"),
        F.sum("purchases").alias("purchase_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.try_divide(cents_to_euros(F.sum("cents")), F.sum("prices")).alias(
            "avg_price"
        ),
    )
    return cube.select("level", *(name for name in cube.columns if name != "level"))


def detect_spikes(
    events: DataFrame, baseline_minutes: int = 60, factor: int = 5, min_actions: int = 5
) -> DataFrame:
    """Find minutes where a category's action count exceeds ``factor`` times its trailing mean."""
    minute_counts = (
        events.filter(all_not_null("event_time", "product_cat"))
        .groupBy("product_cat", period_index("event_time", MINUTE).alias("minute"))
        .agg(F.count("*").alias("action_count"))
    )
    # Each window partition has at most one row per minute, regardless of the category's volume.
    baseline_window = (
        Window.partitionBy("product_cat")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes, -1)
    )
    count = F.col("action_count")
    trailing_count = F.col("earlier")
    return (
        minute_counts.withColumn(
            "earlier", F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
        )
        .filter(
            (count >= min_actions)
            & (count * baseline_minutes > trailing_count * factor)
        )
        .select(
            "product_cat",
            F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start"),
            "action_count",
            (trailing_count / baseline_minutes).alias("baseline"),
        )
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by their first active day."""
    user_days = (
        events.filter(all_not_null("user_id", "event_time"))
        .select("user_id", utc_day("event_time").alias("day"))
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    )
    return (
        user_days.groupBy(
            "cohort_day", F.datediff("day", "cohort_day").alias("day_offset")
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def count_city_transitions(events: DataFrame) -> DataFrame:
    """Count city changes between a user's consecutive events, with distinct users per city pair.

    City changes are why a user can have multiple vertex rows. If a user has several cities at the
    same timestamp, the lexicographically greatest is used.
    """
    user_cities = (
        events.filter(all_not_null("user_id", "event_time", "user_city"))
        .groupBy("user_id", "event_time")
        .agg(F.max("user_city").alias("city"))
    )
    previous_event = max_before(F.struct("event_time", "city"))
    return (
        with_running_aggregates(
            user_cities, ["event_time"], ["user_id"], previous=previous_event
        )
        .filter(F.col("previous.city") != F.col("city"))
        .groupBy(
            F.col("previous.city").alias("from_city"), F.col("city").alias("to_city")
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def compute_action_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean duration of transitions between known action types.

    A transition links consecutive actions by one user on one product. ``next_action`` is null if
    no action follows. Events are deduplicated, and timestamp ties are ordered like, VOUT, purchase.
    """
    key_cols = ["user_id", "product_id"]
    action_type = F.col("action_type")
    actions = (
        events.filter(
            all_not_null(*key_cols, "event_time") & action_type.isin(*ACTION_TYPES)
        )
        .select(*key_cols, "event_time", action_type.alias("action"))
        .distinct()
        .withColumn(
            "step", F.array_position(F.lit(list(ACTION_TYPES)), F.col("action"))
        )
    )
    next_event = min_after(F.struct("event_time", "step", "action"))
    gap_micros = micros_between("event_time", "following.event_time").cast(
        "decimal(20, 0)"
    )
    counts = (
        with_running_aggregates(
            actions, ["event_time", "step"], key_cols, following=next_event
        )
        .groupBy("action", F.col("following.action").alias("next_action"))
        .agg(
            F.count("*").alias("transitions"),
            (F.sum(gap_micros).cast("double") / F.count("*") / MICROS_PER_SECOND).alias(
                "mean_seconds"
            ),
        )
    )
    total = F.sum("transitions").over(Window.partitionBy("action"))
    return counts.withColumn("share", F.col("transitions") / total)
