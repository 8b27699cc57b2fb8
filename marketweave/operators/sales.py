"""Purchase conversion, seller performance and competition metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.columns import is_action, all_not_null
from marketweave.functions.frames import union_all
from marketweave.functions.money import cents_sum, cents_to_euros, money_sum
from marketweave.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from marketweave.model import LIKE, PURCHASE, VOUT
from marketweave.operators.ordering import (
    exact_median,
    mode_per_group,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from marketweave.operators.overlap import enrich_pairs, jaccard, generate_unique_pairs
from marketweave.operators.skew import lookup_join
from marketweave.sources.scratch import materialize

_JOURNEY_KEY = ("user_id", "product_id")


def _get_first_likes(events: DataFrame) -> DataFrame:
    """Return the first like per user and product, with the category recorded on that event."""
    first_like = F.min(F.struct("event_time", F.isnull("product_cat"), "product_cat"))
    likes = (
        events.filter(is_action(LIKE))
        .groupBy(*_JOURNEY_KEY)
        .agg(first_like.alias("like"))
    )
    liked_at = F.col("like.event_time")
    journeys = likes.select(
        *_JOURNEY_KEY,
        "like.product_cat",
        liked_at.alias("started"),
        liked_at.alias("since"),
    )
    return materialize(journeys, "journeys")


def _advance_funnel(journeys: DataFrame, events: DataFrame, action: str) -> DataFrame:
    """Keep journeys with ``action`` at or after ``since``, advancing it to the first such event."""
    step_events = events.filter(is_action(action)).select(*_JOURNEY_KEY, "event_time")
    advanced = (
        lookup_join(step_events, journeys, _JOURNEY_KEY)
        .filter(F.col("event_time") >= F.col("since"))
        .groupBy(*_JOURNEY_KEY, "product_cat", "started")
        .agg(F.min("event_time").alias("since"))
    )
    return materialize(advanced, "journeys")


def compute_funnel(events: DataFrame) -> DataFrame:
    """Compute funnel step counts, conversion rate and median time to purchase per category.

    A user-product journey starts at the first like, continues with the first VOUT at or after that
    like, and ends with the first purchase at or after that VOUT.
    """
    valid_events = events.filter(all_not_null(*_JOURNEY_KEY, "event_time"))
    liked = _get_first_likes(valid_events)
    reached_vout = _advance_funnel(liked, valid_events, VOUT)
    purchased = _advance_funnel(reached_vout, valid_events, PURCHASE)
    steps = {
        "journeys": liked,
        "reached_vout": reached_vout,
        "reached_purchase": purchased,
    }
    step_flags = [
        df.select("product_cat", F.lit(1).alias(name)) for name, df in steps.items()
    ]
    medians = exact_median(
        purchased, ["product_cat"], micros_between("started", "since")
    )
    return (
        union_all([*step_flags, medians])
        .groupBy("product_cat")
        .agg(
            *(F.count(name).alias(name) for name in steps),
            (F.count("reached_purchase") / F.count("journeys")).alias("conversion"),
            (F.max("median") / MICROS_PER_SECOND).alias("median_seconds"),
        )
    )


def compute_time_to_sale(events: DataFrame) -> DataFrame:
    """Compute the share of listings still unsold per category, by hours since their first event.

    This is a Kaplan-Meier survival curve. Listings unsold at the end of the history are
    right-censored: they count as on offer only while observed, so new listings do not inflate the
    time to sale.
    """
    valid_events = events.filter(all_not_null("product_id", "event_time"))
    listings = valid_events.groupBy("product_id").agg(
        F.min("event_time").alias("listed_at"),
        F.min(F.when(is_action(PURCHASE), F.col("event_time"))).alias("sold_at"),
    )
    observed_until = F.coalesce(
        "sold_at", valid_events.agg(F.max("event_time")).scalar()
    )
    age_hours = F.floor(
        micros_between("listed_at", observed_until) / (HOUR * MICROS_PER_SECOND)
    )
    exit_counts = (
        listings.join(
            mode_per_group(valid_events, ["product_id"], "product_cat"),
            "product_id",
            "left",
        )
        .withColumn("age_hours", age_hours)
        .groupBy("product_cat", "age_hours")
        .agg(F.count("*").alias("exits"), F.count("sold_at").alias("sold"))
    )
    # Each window partition has at most one row per hour of history, regardless of listing count.
    category_window = Window.partitionBy("product_cat")
    survival_rate = 1 - F.col("sold") / F.col("on_offer")
    return (
        exit_counts.withColumn(
            "on_offer",
            F.sum("exits").over(category_window.orderBy(F.desc("age_hours"))),
        )
        .filter(F.col("sold") > 0)
        .select("product_cat", "age_hours", "on_offer", "sold")
        .withColumn(
            "unsold_share",
            F.product(survival_rate).over(category_window.orderBy("age_hours")),
        )
    )


def compute_seller_concentration(events: DataFrame) -> DataFrame:
    """Measure turnover concentration across sellers per category, using positive prices only.

    ``top_share`` is the largest seller's share and ``herfindahl`` is the sum of squared shares.
    ``gini`` is 0 if all sellers have equal turnover and near 1 if one seller accounts for all of it.
    """
    price = F.col("price")
    turnover = F.col("cents")
    seller_count = F.col("count")
    histogram = (
        events.filter(is_action(PURCHASE) & all_not_null("seller_id") & (price > 0))
        .groupBy("product_cat", "seller_id")
        .agg(cents_sum(price).alias("cents"))
        .groupBy("product_cat", "cents")
        .count()
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        ["cents"],
        ["product_cat"],
        below=sum_before(seller_count),
        above=sum_after(seller_count),
    )
    total = F.sum(turnover * seller_count).cast("double")
    pairwise_diff_sum = F.sum(
        turnover * seller_count * (F.col("below") - F.col("above"))
    )
    return cumulative_counts.groupBy("product_cat").agg(
        F.sum(seller_count).alias("sellers"),
        cents_to_euros(F.sum(turnover * seller_count)).alias("turnover"),
        (F.max(turnover) / total).alias("top_share"),
        (F.sum(turnover * turnover * seller_count) / (total * total)).alias(
            "herfindahl"
        ),
        (pairwise_diff_sum / (total * F.sum(seller_count))).alias("gini"),
    )


def build_seller_scorecard(events: DataFrame) -> DataFrame:
    """Compute each seller's product, user and purchase metrics and turnover rank; ties share a rank."""
    turnover = money_sum(F.when(is_action(PURCHASE), F.col("price")))
    sellers = materialize(
        events.filter(all_not_null("seller_id"))
        .groupBy("seller_id")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("user_id").alias("users"),
            F.count("*").alias("action_count"),
            F.count_if(is_action(PURCHASE)).alias("purchase_count"),
            F.coalesce(turnover, F.lit(0.0)).alias("purchase_value"),
        )
        .withColumn("purchase_rate", F.col("purchase_count") / F.col("action_count")),
        "sellers",
    )
    histogram = sellers.groupBy("purchase_value").count()
    ranks = with_running_aggregates(
        histogram, ["purchase_value"], ahead=sum_after(F.col("count"))
    )
    ranked = lookup_join(sellers, ranks, "purchase_value")
    return ranked.select(*sellers.columns, (F.col("ahead") + 1).alias("rank"))


def get_largest_seller(events: DataFrame) -> DataFrame:
    """Return the ``id`` of the seller with the most products, breaking ties by smallest id."""
    product_counts = (
        events.filter(all_not_null("seller_id"))
        .groupBy(F.col("seller_id").alias("id"))
        .agg(F.count_distinct("product_id").alias("products"))
    )
    return product_counts.orderBy(F.desc("products"), "id").limit(1).select("id")


def find_competitors(events: DataFrame) -> DataFrame:
    """Find seller pairs that offer the same products and count how often each is cheaper."""
    price = F.col("price")
    offers = materialize(
        events.filter(all_not_null("seller_id", "product_id"))
        .groupBy("product_id", F.col("seller_id").alias("seller"))
        .agg(F.min(F.when(price > 0, price)).alias("price")),
        "offers",
    )
    seller_pairs = (
        generate_unique_pairs(offers, "product_id", "seller")
        .groupBy("seller_a", "seller_b")
        .agg(
            F.count("*").alias("shared_products"),
            F.count_if(F.col("price_a") < F.col("price_b")).alias("a_cheaper"),
            F.count_if(F.col("price_b") < F.col("price_a")).alias("b_cheaper"),
        )
    )
    product_counts = offers.groupBy("seller").agg(F.count("*").alias("size"))
    enriched_pairs = enrich_pairs(
        materialize(seller_pairs, "rivalries"), product_counts, "seller"
    )
    overlap_columns = ["shared_products", jaccard("shared_products")]
    return enriched_pairs.select(
        "seller_a", "seller_b", *overlap_columns, "a_cheaper", "b_cheaper"
    )
