"""Jobs that estimate audiences with sketches."""

from pyspark.sql import DataFrame, SparkSession

from marketweave.operators import audience
from marketweave.plans.inputs import interactions, save


def sketch_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a user sketch per day and category, then roll them up into coarser distinct counts."""
    sketches = audience.build_daily_sketches(interactions(spark, data_dir))
    return audience.roll_up_sketches(save(sketches, output_dir, "audience_sketches"))


def rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, sellers and products for each hour over a trailing 24-hour window."""
    return audience.compute_rolling_audience(interactions(spark, data_dir))


def seller_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's two-hop reach: users who interacted with any product they offer."""
    return audience.estimate_seller_reach(interactions(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories."""
    return audience.estimate_category_overlap(interactions(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, sellers and products with a large share of events, without counting every key."""
    return audience.find_heavy_hitters(interactions(spark, data_dir))
