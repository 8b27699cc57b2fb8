"""Sessionization, trending products, burst detection and conversion attribution.

Sessions and bursts are computed in two steps to support incremental updates: *partial aggregates*
that can be merged regardless of arrival order, and a final result derived from those partials.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.columns import is_action, all_not_null
from marketweave.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
    sliding_window,
)
from marketweave.model import DOUBLE, LIKE, LONG, PURCHASE, TEXT, TIME, build_schema
from marketweave.operators.metrics import flatten_window, with_watermark
from marketweave.operators.ordering import top_k_per_group
from marketweave.operators.overlap import tiled_join
from marketweave.operators.skew import lookup_join
from marketweave.settings import WindowSettings

SESSION_GAP_SECONDS = 30 * MINUTE
TREND_WINDOWS = WindowSettings(length_seconds=HOUR, slide_seconds=30 * MINUTE)

SESSIONS = build_schema(
    user_id=TEXT,
    session_start=TIME,
    session_end=TIME,
    action_count=LONG,
    products=LONG,
    purchase_count=LONG,
)
CONVERSIONS = build_schema(
    user_id=TEXT,
    product_id=TEXT,
    purchase_time=TIME,
    like_time=TIME,
    lag_seconds=DOUBLE,
)

# Merge function for each measure of a partial aggregate. All other columns form the grouping key.
_MERGE_FUNCTIONS = {
    "action_count": F.sum,
    "purchase_count": F.sum,
    "first_time": F.min,
    "last_time": F.max,
}


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per key."""
    key_cols = [name for name in tallies.columns if name not in _MERGE_FUNCTIONS]
    agg_exprs = (
        _MERGE_FUNCTIONS[name](name).alias(name)
        for name in tallies.columns
        if name in _MERGE_FUNCTIONS
    )
    return tallies.groupBy(*key_cols).agg(*agg_exprs)


def highest(versions: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the maximum of each measure, grouped by all other columns.

    This is the latest version of each row, provided that ``measures`` never decrease.
    """
    key_cols = (name for name in versions.columns if name not in measures)
    return versions.groupBy(*key_cols).agg(
        *(F.max(name).alias(name) for name in measures)
    )


def _with_count_columns(events: DataFrame) -> DataFrame:
    purchase_flag = F.when(is_action(PURCHASE), 1).otherwise(0)
    return events.withColumns(
        {
            "action_count": F.lit(1).cast("long"),
            "purchase_count": purchase_flag.cast("long"),
        }
    )


def build_session_partials(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Key events by user, product and a time slot too short to contain two sessions."""
    return _with_count_columns(
        events.filter(all_not_null("user_id", "event_time"))
    ).select(
        "user_id",
        period_index("event_time", gap_seconds).alias("slot"),
        "product_id",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        "action_count",
        "purchase_count",
    )


def sessions(tallies: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return each user's sessions, separated by more than ``gap_seconds`` of inactivity.

    Only time slots are sorted, so the time range bounds the window size for even the busiest user.
    """
    slots = merge_tallies(tallies.select("user_id", "slot", "first_time", "last_time"))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = micros_between(F.lag("last_time").over(user_window), "first_time")
    is_new_session = F.coalesce(
        idle_micros > gap_seconds * MICROS_PER_SECOND, F.lit(True)
    )
    session_starts = slots.withColumn(
        "opened", F.when(is_new_session, F.col("first_time"))
    ).select(
        "user_id", "slot", F.max("opened").over(user_window).alias("session_start")
    )
    return (
        lookup_join(tallies, session_starts, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            F.sum("action_count").alias("action_count"),
            F.count_distinct("product_id").alias("products"),
            F.sum("purchase_count").alias("purchase_count"),
        )
    )


def aggregate_product_activity(
    events: DataFrame, windows: WindowSettings = TREND_WINDOWS
) -> DataFrame:
    """Count actions and purchases per window and product, from batch or streaming events."""
    return flatten_window(
        with_watermark(events.filter(all_not_null("product_id")), windows)
        .groupBy(sliding_window(windows), "product_id")
        .agg(
            F.count("*").alias("action_count"),
            F.count_if(is_action(PURCHASE)).alias("purchase_count"),
        )
    )


def build_trend_partials(
    events: DataFrame, windows: WindowSettings = TREND_WINDOWS
) -> DataFrame:
    """Key events by window and product. Once merged, they match ``aggregate_product_activity``."""
    with_counts = _with_count_columns(events.filter(all_not_null("product_id")))
    return flatten_window(
        with_counts.select(
            sliding_window(windows), "product_id", "action_count", "purchase_count"
        )
    )


def rank_trending_products(activity: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most active products per window from ``aggregate_product_activity``."""
    ranked = top_k_per_group(
        activity, ["window_start"], [F.desc("action_count"), "product_id"], k
    )
    return ranked.select(
        "window_start",
        "window_end",
        "rank",
        "product_id",
        "action_count",
        "purchase_count",
    )


def burst_tallies(
    events: DataFrame, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Build partial aggregates for burst detection, keyed by window, user and product."""
    with_counts = _with_count_columns(
        events.filter(all_not_null("user_id", "product_id"))
    )
    return flatten_window(
        with_counts.select(
            sliding_window(windows), "user_id", "product_id", "action_count"
        )
    )


def burst_alerts(tallies: DataFrame, min_products: int = 5) -> DataFrame:
    """Find users acting on at least ``min_products`` products in a window, from merged partials."""
    return (
        tallies.groupBy("window_start", "window_end", "user_id")
        .agg(
            F.count("*").alias("products"), F.sum("action_count").alias("action_count")
        )
        .filter(F.col("products") >= min_products)
    )


def get_likes_and_purchases(events: DataFrame) -> DataFrame:
    """Return distinct likes and purchases with a non-null user, product and event time."""
    key_cols = ["user_id", "product_id", "event_time"]
    is_relevant = all_not_null(*key_cols) & F.col("action_type").isin(LIKE, PURCHASE)
    return events.filter(is_relevant).select(*key_cols, "action_type").distinct()


def conversions(
    liking: DataFrame, buying: DataFrame, horizon_seconds: int = DAY
) -> DataFrame:
    """Join purchases in ``buying`` to the likes in ``liking`` that precede them within the horizon.

    The join key includes a time bucket of ``horizon_seconds``, so a purchase is only compared with
    likes in the same or the previous bucket. Keys with many likes or purchases are tiled.
    """
    key_cols = ["user_id", "product_id"]
    time_bucket = period_index("event_time", horizon_seconds)
    likes = liking.filter(is_action(LIKE)).select(
        *key_cols, F.col("event_time").alias("like_time"), time_bucket.alias("span")
    )
    purchases = buying.filter(is_action(PURCHASE)).select(
        *key_cols,
        F.col("event_time").alias("purchase_time"),
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("span"),
    )
    lag = micros_between("like_time", "purchase_time")
    return (
        tiled_join(likes, purchases, [*key_cols, "span"])
        .filter(lag.between(0, horizon_seconds * MICROS_PER_SECOND))
        .select(
            *key_cols,
            "purchase_time",
            "like_time",
            (lag / MICROS_PER_SECOND).alias("lag_seconds"),
        )
    )
