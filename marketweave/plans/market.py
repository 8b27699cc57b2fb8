"""Reports on demand, sellers and prices over the event history."""

from pyspark.sql import DataFrame, SparkSession

from marketweave.operators import activity, prices, sales
from marketweave.plans.inputs import interactions


def daily_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by active users for each day."""
    return activity.get_top_cities_per_day(interactions(spark, data_dir))


def hourly_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of each of the three action types."""
    return activity.compute_hourly_action_mix(interactions(spark, data_dir))


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by user city and product category, with subtotals and a grand total."""
    return activity.build_demand_cube(interactions(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a category's activity far exceeds its trailing one-hour baseline."""
    return activity.detect_spikes(interactions(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same day."""
    return activity.retention(interactions(spark, data_dir))


def city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions from one city to another."""
    return activity.count_city_transitions(interactions(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean delay of transitions between a user's actions on a product."""
    return activity.compute_action_transitions(interactions(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the like -> VOUT -> purchase funnel and time to conversion per category."""
    return sales.compute_funnel(interactions(spark, data_dir))


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listings still unsold, by category and listing age in hours."""
    return sales.compute_time_to_sale(interactions(spark, data_dir))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's turnover is among its sellers."""
    return sales.compute_seller_concentration(interactions(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's catalogue size, distinct users, purchases, turnover and rank."""
    return sales.build_seller_scorecard(interactions(spark, data_dir))


def seller_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sellers that offer the same products and compare their prices."""
    return sales.find_competitors(interactions(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's asking price history as validity intervals (SCD Type 2)."""
    return prices.build_price_history(interactions(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far from their category median, which distort means and totals."""
    return prices.find_price_outliers(interactions(spark, data_dir))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per day, category and action."""
    return prices.estimate_price_quantiles(interactions(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily asking price index per category, controlling for changes in listing mix."""
    return prices.price_index(interactions(spark, data_dir))
