"""Sliding-window activity metrics, and reports over their stored versions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType

from marketweave.functions.columns import (
    explode_structs,
    is_action,
    all_not_null,
    make_struct,
)
from marketweave.functions.money import (
    cents,
    cents_sum,
    cents_to_euros,
    mean_of_cents,
    money_mean,
    money_sum,
)
from marketweave.functions.times import (
    HOUR,
    MINUTE,
    period_start,
    sliding_window,
    window_bounds,
)
from marketweave.model import DOUBLE, LONG, METRICS, PURCHASE, TEXT, TIME, build_schema
from marketweave.operators.ordering import (
    max_before,
    sum_before,
    with_running_aggregates,
)
from marketweave.operators.skew import aggregate_in_bounded_tasks
from marketweave.settings import WindowSettings

METRIC_KEY = ("window_start", "product_cat", "action_type")
MEASURES = (
    "action_count",
    "avg_price",
    "total_value",
    "unique_users",
    "active_sellers",
)
# State stored per group, in addition to its count, so that later events can be merged in.
PARTIAL_AGGREGATES = build_schema(
    cents=DecimalType(30), priced=LONG, users=BinaryType(), sellers=BinaryType()
)
CITY_ACTIVITY = build_schema(
    window_start=TIME,
    window_end=TIME,
    user_city=TEXT,
    action_count=LONG,
    purchase_count=LONG,
    purchase_value=DOUBLE,
)

# Approximate distinct counts are usually within the larger of these errors, and always within 3x it.
_ESTIMATE_PERCENT, _ESTIMATE_IDS = 15, 2
# Exact counts store each row's user and seller in both the partial and the final aggregate.
_EXACT_ENTRIES_PER_ROW = 4


def with_watermark(events: DataFrame, windows: WindowSettings) -> DataFrame:
    """Apply an event-time watermark if the input is streaming and an allowed lateness is set."""
    if not events.isStreaming or windows.lateness_seconds is None:
        return events
    return events.withWatermark("event_time", f"{windows.lateness_seconds} seconds")


def flatten_window(rows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    return rows.select(
        *window_bounds(), *(name for name in rows.columns if name != "window")
    )


def window_metrics(
    events: DataFrame,
    windows: WindowSettings = WindowSettings(),
    exact_counts: bool = False,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute ``measures`` per window, category and action from batch or streaming events.

    Distinct users and sellers are estimated with fixed-size sketches, so window state does not
    grow with cardinality. ``exact_counts`` counts them exactly and requires batch input; for a
    large input it eagerly measures the data to size the tasks.
    """
    if exact_counts and events.isStreaming:
        raise ValueError(
            "exact distinct counts need a table; a stream can only estimate them"
        )
    if exact_counts:
        return _compute_exact_metrics(events, windows, measures)
    aggregates = {
        "action_count": F.count("*"),
        "avg_price": money_mean(F.col("price")),
        "total_value": money_sum(F.col("price")),
        "unique_users": F.approx_count_distinct("user_id"),
        "active_sellers": F.approx_count_distinct("seller_id"),
    }
    return flatten_window(
        with_watermark(events, windows)
        .groupBy(sliding_window(windows), "product_cat", "action_type")
        .agg(*(aggregates[name].alias(name) for name in measures))
    )


def _compute_exact_metrics(
    events: DataFrame, windows: WindowSettings, measures: Sequence[str]
) -> DataFrame:
    """Partition the groups into tasks of bounded size and aggregate after the shuffle.

    Ids rarely repeat within a window, so map-side aggregation would hold nearly every row of a
    file split in memory while barely reducing the shuffle.
    """
    columns = ("product_cat", "action_type", "user_id", "seller_id", "price")
    windowed_events = flatten_window(
        events.select(sliding_window(windows), *columns)
    ).drop("window_end")
    aggregate_fn = partial(_aggregate_exact_measures, measures=measures)
    metrics = aggregate_in_bounded_tasks(
        windowed_events, METRIC_KEY, aggregate_fn, _EXACT_ENTRIES_PER_ROW
    )
    window_end = F.timestamp_seconds(
        F.unix_seconds("window_start") + windows.length_seconds
    )
    return metrics.select(
        "window_start", window_end.alias("window_end"), *METRIC_KEY[1:], *measures
    )


def _aggregate_exact_measures(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate windowed events in two stages: per group and id, then per group.

    Event counts and prices are aggregated on the user rows. Spark's own plan for two distinct
    counts would expand each event into a third row to hold them.
    """
    is_user, price = F.col("is_user"), F.col("price")
    user_row = make_struct(is_user=True, id=F.col("user_id"), price=price)
    seller_row = make_struct(is_user=False, id=F.col("seller_id"), price=None)
    per_id = (
        rows.select(*METRIC_KEY, explode_structs([user_row, seller_row]))
        .groupBy(*METRIC_KEY, "is_user", "id")
        .agg(
            F.count_if(is_user).alias("actions"),
            cents_sum(price).alias("cents"),
            F.count(cents(price)).alias("priced"),
        )
    )
    aggregates = {
        "action_count": F.sum("actions"),
        "avg_price": mean_of_cents(
            F.sum("cents").cast(PARTIAL_AGGREGATES["cents"].dataType), F.sum("priced")
        ),
        "total_value": cents_to_euros(
            F.sum("cents").cast(PARTIAL_AGGREGATES["cents"].dataType)
        ),
        "unique_users": F.count_if(is_user & all_not_null("id")),
        "active_sellers": F.count_if(~is_user & all_not_null("id")),
    }
    agg_exprs = (aggregates[name].alias(name) for name in measures)
    return per_id.groupBy(*METRIC_KEY).agg(*agg_exprs)


def compute_window_partials(
    events: DataFrame, windows: WindowSettings, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the count and the required ``PARTIAL_AGGREGATES`` per window, category and action."""

    def build_sketch(col_name: str) -> Column:
        # Hash the ids first: HLL sketches skip empty strings, which are valid ids.
        return F.hll_sketch_agg(
            F.when(all_not_null(col_name), F.xxhash64(col_name)), 10
        )

    price = F.col("price")
    partials_by_measure = {
        "action_count": {},
        "avg_price": {"cents": cents_sum(price), "priced": F.count(cents(price))},
        "total_value": {"cents": cents_sum(price)},
        "unique_users": {"users": build_sketch("user_id")},
        "active_sellers": {"sellers": build_sketch("seller_id")},
    }
    partials = {
        name: expr
        for measure in measures
        for name, expr in partials_by_measure[measure].items()
    }
    agg_exprs = (
        expr.alias(name)
        for name, expr in {"action_count": F.count("*"), **partials}.items()
    )
    groups = events.groupBy(sliding_window(windows), "product_cat", "action_type")
    return flatten_window(groups.agg(*agg_exprs))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge ``compute_window_partials`` results for disjoint events into one row per group."""
    merge_exprs = {
        "action_count": F.sum("action_count"),
        "cents": F.sum("cents").cast(PARTIAL_AGGREGATES["cents"].dataType),
        "priced": F.sum("priced"),
        "users": F.hll_union_agg("users", allowDifferentLgConfigK=True),
        "sellers": F.hll_union_agg("sellers", allowDifferentLgConfigK=True),
    }
    groups = partials.groupBy(
        *(name for name in partials.columns if name not in merge_exprs)
    )
    return groups.agg(
        *(
            merge_exprs[name].alias(name)
            for name in partials.columns
            if name in merge_exprs
        )
    )


def with_measures(partials: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add the final ``measures`` to the output of ``compute_window_partials``."""
    measure_exprs = {
        "action_count": F.col("action_count"),
        "avg_price": mean_of_cents(F.col("cents"), F.col("priced")),
        "total_value": cents_to_euros(F.col("cents")),
        "unique_users": F.hll_sketch_estimate("users"),
        "active_sellers": F.hll_sketch_estimate("sellers"),
    }
    return partials.withColumns({name: measure_exprs[name] for name in measures})


def aggregate_city_activity(events: DataFrame, windows: WindowSettings) -> DataFrame:
    """Compute action count, purchase count and purchase value per window and user city."""
    return flatten_window(
        with_watermark(events, windows)
        .groupBy(sliding_window(windows), "user_city")
        .agg(
            F.count("*").alias("action_count"),
            F.count_if(is_action(PURCHASE)).alias("purchase_count"),
            money_sum(F.when(is_action(PURCHASE), F.col("price"))).alias(
                "purchase_value"
            ),
        )
    )


def latest_versions(updates: DataFrame) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each window, category and action."""
    # A group has one version per batch, so every max_by picks the same row. Separate numeric
    # columns allow a hash aggregate, whereas a struct would require two sorts.
    value_cols = (name for name in updates.columns if name not in METRIC_KEY)
    latest_values = (F.max_by(name, "batch_id").alias(name) for name in value_cols)
    return updates.groupBy(*METRIC_KEY).agg(*latest_values).select(*updates.columns)


def get_latest_batch(updates: DataFrame) -> DataFrame:
    """Return the groups updated by the latest batch, deduplicated in case it was replayed."""
    latest_batch_id = updates.agg(F.max("batch_id")).scalar()
    return updates.filter(F.col("batch_id") == latest_batch_id).distinct()


def timeline(metrics: DataFrame) -> DataFrame:
    """Sort current metrics for the activity chart and add a 1-based ``row_no``."""
    order_by = ["window_start", "action_type", "product_cat"]
    numbered = with_running_aggregates(
        metrics.select(*METRICS.names), order_by, earlier=sum_before(F.lit(1))
    )
    return numbered.select(
        (F.col("earlier") + 1).alias("row_no"), *METRICS.names
    ).orderBy("row_no")


def roll_up_hourly(metrics: DataFrame) -> DataFrame:
    """Roll up current one-minute metrics by hour and action.

    Only windows that start on a whole minute are used. They cover the hour without overlapping,
    so no event is double-counted.
    """
    per_minute = (
        metrics.filter(F.col("window_start") == period_start("window_start", MINUTE))
        .groupBy("window_start", "action_type")
        .agg(
            F.sum("action_count").alias("actions"),
            cents_sum(F.col("total_value")).alias("cents"),
        )
    )
    hour_start = period_start("window_start", HOUR).alias("hour_start")
    return per_minute.groupBy(hour_start, "action_type").agg(
        F.sum("actions").alias("action_count"),
        cents_to_euros(F.sum("cents")).alias("total_value"),
        F.count("*").alias("active_minutes"),
        F.max("actions").alias("peak_minute_count"),
    )


def audit_updates(
    updates: DataFrame, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Validate a metrics changelog and return the number of ``violations`` per ``check_name``.

    A count that does not increase between versions means the stream lost its state. A misaligned
    window means it ran with different settings. A distinct user or seller count is flagged if it
    exceeds the action count by more than the sketch's error bound.
    """
    versions = updates.groupBy(*updates.columns).agg(F.count("*").alias("copies"))
    action_count = F.col("action_count")
    ordered = with_running_aggregates(
        versions, ["batch_id"], METRIC_KEY, earlier_count=max_before(action_count)
    )
    start = F.col("window_start")
    end = F.col("window_end")
    is_misaligned = (start != period_start(start, windows.slide_seconds)) | (
        F.unix_seconds(end) - F.unix_seconds(start) != windows.length_seconds
    )
    excess = F.greatest("unique_users", "active_sellers") - action_count
    exceeds_tolerance = (excess > 3 * _ESTIMATE_IDS) & (
        100 * excess > 3 * _ESTIMATE_PERCENT * action_count
    )
    counts = ordered.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("replayed_row"),
        F.count_if(action_count <= F.col("earlier_count")).alias("count_not_rising"),
        F.count_if(is_misaligned).alias("misplaced_window"),
        F.count_if(all_not_null("avg_price") != all_not_null("total_value")).alias(
            "mean_or_sum_alone"
        ),
        F.count_if(exceeds_tolerance).alias("audience_too_high"),
    )
    return counts.unpivot([], counts.columns, "check_name", "violations")
