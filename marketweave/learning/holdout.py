"""Train/holdout splits for model evaluation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.times import utc_day


def get_latest_days(events: DataFrame, num_days: int) -> list[date]:
    """Return the latest ``num_days`` distinct UTC ingestion dates, newest first."""
    days = events.select(utc_day("landed_at").alias("day")).distinct()
    return [row.day for row in days.orderBy(F.desc("day")).take(num_days)]


def get_held_out_day(events: DataFrame) -> Column:
    """Return the latest UTC ingestion date as a literal, or null if there are no events."""
    return F.lit(events.agg(utc_day(F.max("landed_at"))).first()[0]).cast("date")


def is_held_out_product() -> Column:
    """Return true for the 20% holdout of products whose id ends in 0 or 5."""
    return F.col("product_id").endswith("0") | F.col("product_id").endswith("5")
