"""Jobs that train models on the event history. Predictive jobs reserve a holdout set."""

from pyspark.sql import DataFrame, SparkSession

from marketweave.functions.times import utc_day
from marketweave.learning import (
    anomalies,
    embeddings,
    forecast,
    listings,
    propensity,
    recommendations,
    segments,
)
from marketweave.learning.holdout import get_held_out_day, is_held_out_product
from marketweave.plans.inputs import interactions


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products for each user, training on all but the last day."""
    events = interactions(spark, data_dir)
    return recommendations.recommend(
        events.filter(utc_day("landed_at") < get_held_out_day(events))
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, training_days: int = propensity.TRAINING_DAYS
) -> DataFrame:
    """Return interested users' purchase probabilities for the last day, with the actual outcomes.

    The model trains on labels from ``training_days`` days; its features use the full history.
    """
    return propensity.score_last_day(interactions(spark, data_dir), training_days)


def listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out listing's asking price from its category, seller and audience."""
    profiles = listings.build_listing_profiles(interactions(spark, data_dir))
    return listings.predict_prices(profiles, is_held_out_product())


def imputed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product categories, and predict those of held-out products for validation."""
    profiles = listings.build_listing_profiles(interactions(spark, data_dir))
    return listings.predict_categories(profiles, is_held_out_product())


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by browsing and purchase activity."""
    return segments.segment_users(interactions(spark, data_dir))


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly volume per action from earlier days, alongside the actuals."""
    events = interactions(spark, data_dir)
    return forecast.forecast_day(events, get_held_out_day(events))


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-dimensional user, seller and product embeddings that preserve graph proximity."""
    return embeddings.embed_vertices(interactions(spark, data_dir))


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users and sellers for crawling, self-dealing and collusive likes."""
    return anomalies.score_accounts(interactions(spark, data_dir))
