"""Hourly load forecast per action: a daily trend multiplied by an hour-of-day profile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.frames import union_all
from marketweave.functions.times import HOUR, period_index
from marketweave.model import ACTION_TYPES
from marketweave.sources.scratch import materialize

# Prior weight, in events, for smoothing an action's hourly profile towards the overall profile.
_PROFILE_PRIOR_EVENTS = 2000


def forecast_day(events: DataFrame, day: Column) -> DataFrame:
    """Return the actual and predicted ingested row counts per action and hour of ``day``.

    The forecast only uses earlier days. The first aggregation reduces the data to three rows per
    hour of history.
    """
    first_hour = F.unix_date(day).cast("long") * 24
    hours_ahead = period_index("landed_at", HOUR) - first_hour
    hourly_counts = materialize(
        events.filter(F.col("action_type").isin(*ACTION_TYPES))
        .groupBy(
            "action_type",
            F.floor(hours_ahead / 24).alias("days_ahead"),
            F.pmod(hours_ahead, F.lit(24)).alias("hour"),
        )
        .count(),
        "hourly-load",
    )
    is_history = F.col("days_ahead") < 0
    count = F.col("count")
    hours = (
        events.sparkSession.range(24, numPartitions=1)
        .toDF("hour")
        .filter(day.isNotNull())
    )
    hour_action_grid = hours.withColumn(
        "action_type", F.explode(F.lit(list(ACTION_TYPES)))
    )
    hourly_totals = (
        union_all([hourly_counts, hour_action_grid])
        .groupBy("action_type", "hour")
        .agg(
            F.sum(F.when(is_history, count).otherwise(0)).alias("own"),
            F.sum(F.when(F.col("days_ahead") == 0, count).otherwise(0)).alias(
                "actual_count"
            ),
        )
        .withColumn("shared", F.sum("own").over(Window.partitionBy("hour")))
    )
    predicted = F.coalesce(
        F.round(F.col("volume") * _smoothed_hourly_share(), 3), F.lit(0.0)
    )
    return hourly_totals.join(
        _forecast_daily_volumes(hourly_counts.filter(is_history)), "action_type", "left"
    ).select(
        F.timestamp_seconds((first_hour + F.col("hour")) * HOUR).alias("hour_start"),
        "action_type",
        "actual_count",
        predicted.alias("predicted_count"),
    )


def _smoothed_hourly_share() -> Column:
    action_window = Window.partitionBy("action_type")
    prior = (
        F.try_divide("shared", F.sum("shared").over(action_window))
        * _PROFILE_PRIOR_EVENTS
    )
    return (F.col("own") + prior) / (
        F.sum("own").over(action_window) + _PROFILE_PRIOR_EVENTS
    )


def _forecast_daily_volumes(hourly_counts: DataFrame) -> DataFrame:
    """Forecast each action's ``volume`` as a blend of mean and linear trend, weighted by R^2."""
    daily_counts = hourly_counts.groupBy("action_type", "days_ahead").agg(
        F.sum("count").alias("count")
    )
    mean = F.avg("count")
    trend = F.regr_intercept("count", "days_ahead")
    trend_weight = F.when(F.count("*") > 2, F.regr_r2("count", "days_ahead"))
    volume = F.coalesce(mean + trend_weight * (trend - mean), mean)
    return daily_counts.groupBy("action_type").agg(
        F.greatest(volume, F.lit(0.0)).alias("volume")
    )
