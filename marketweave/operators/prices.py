"""Asking price history, distribution and outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.columns import all_not_null
from marketweave.functions.money import cents
from marketweave.functions.times import utc_day
from marketweave.operators.ordering import (
    exact_median,
    max_before,
    min_after,
    with_running_aggregates,
)
from marketweave.operators.skew import lookup_join
from marketweave.sources.scratch import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_price_history(events: DataFrame) -> DataFrame:
    """Build each product's asking price history with validity intervals (SCD Type 2)."""
    quotes = (
        events.filter(all_not_null("product_id", "event_time", "price"))
        .groupBy("product_id", F.col("event_time").alias("valid_from"))
        .agg(F.min("price").alias("price"))
    )
    previous_quote = max_before(F.struct("valid_from", "price"))
    price_changes = (
        with_running_aggregates(
            quotes, ["valid_from"], ["product_id"], previous=previous_quote
        )
        .select(*quotes.columns, F.col("previous.price").alias("previous_price"))
        .filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    )
    intervals = with_running_aggregates(
        price_changes,
        ["valid_from"],
        ["product_id"],
        valid_to=min_after(F.col("valid_from")),
    )
    return intervals.select(
        "product_id", "valid_from", "valid_to", "price", "previous_price"
    )


def find_price_outliers(events: DataFrame, factor: int = 10) -> DataFrame:
    """Return the quotes more than ``factor`` times above or below their category median."""
    quote_key = ["product_id", "product_cat", "price"]
    counts = (
        events.filter(all_not_null(*quote_key))
        .groupBy(*quote_key)
        .agg(F.count("*").alias("event_count"))
    )
    quotes = materialize(counts, "quotes")
    price = cents(F.col("price"))
    median = F.col("median")
    medians = exact_median(quotes.filter(price > 0), ["product_cat"], price)
    side = F.when(price > median * factor, "high").when(price * factor < median, "low")
    return (
        lookup_join(quotes, materialize(medians, "medians"), "product_cat")
        .select(
            *quote_key,
            (median / 100).alias("category_median"),
            side.alias("side"),
            "event_count"
        )
        .filter(all_not_null("side"))
    )


def estimate_price_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate price quantiles per day, category and action, with rank error <= 1 / accuracy."""
    estimates = F.percentile_approx("price", list(QUANTILES.values()), accuracy)
    return (
        events.filter(all_not_null("event_time", "price"))
        .groupBy(utc_day("event_time").alias("event_day"), "product_cat", "action_type")
        .agg(F.count("*").alias("price_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def price_index(events: DataFrame, factor: int = 10) -> DataFrame:
    """Compute a daily chained index of asking prices per category, with a base of 100.

    A plain average would move whenever traffic shifts between listings. The index instead compares
    each listing's lowest positive price with its previous-day value and chains the geometric means
    of those ratios. Ratios beyond ``factor`` in either direction are excluded as data entry errors.
    """
    price, day = F.col("price"), F.col("event_day")
    daily_prices = (
        events.filter(
            all_not_null("product_id", "product_cat", "event_time") & (price > 0)
        )
        .groupBy("product_id", "product_cat", utc_day("event_time").alias("event_day"))
        .agg(F.min(cents(price)).alias("price"))
    )
    # Both windows have one row per day in each partition, regardless of event volume.
    listing_window = Window.partitionBy("product_id", "product_cat").orderBy(day)
    cumulative_window = Window.partitionBy("product_cat").orderBy(day)
    prev_price = F.when(
        F.lag(day).over(listing_window) == day - 1, F.lag(price).over(listing_window)
    )
    is_plausible = (price <= prev_price * factor) & (prev_price <= price * factor)
    return (
        daily_prices.withColumn(
            "change", F.when(is_plausible, F.log(price / prev_price))
        )
        .groupBy("product_cat", day)
        .agg(
            F.count("*").alias("listings"),
            F.count("change").alias("matched_listings"),
            F.coalesce(F.avg("change"), F.lit(0.0)).alias("change"),
        )
        .withColumn("price_index", 100 * F.exp(F.sum("change").over(cumulative_window)))
        .drop("change")
    )
