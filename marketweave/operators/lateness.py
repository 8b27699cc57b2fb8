"""Streaming data loss analysis: events dropped by the watermark and files that were never read.

A streaming run processes one micro-batch per arrival-time slot. Each row is compared with its
``mark``, the maximum event time seen up to two batches earlier. The watermark is ``mark`` minus the
allowed lateness, and the row is dropped from every window that ends at or before it. These
functions simulate that behaviour in batch over the full event history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import explode_structs, all_not_null, make_struct
from marketweave.functions.money import money_sum
from marketweave.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    period_start,
    sliding_window,
)
from marketweave.operators.metrics import flatten_window
from marketweave.operators.ordering import (
    exact_median,
    max_before,
    with_running_aggregates,
)
from marketweave.operators.skew import lookup_join
from marketweave.settings import WindowSettings
from marketweave.sources.scratch import materialize

SLOT_SECONDS = 5
CANDIDATE_DELAYS = (0, 30, 60, 120, 300, 600, 3600)
_WATERMARK_LAG_BATCHES = 2


def with_simulated_watermark(
    events: DataFrame, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Drop events without an event time and add ``mark`` in epoch seconds (null if not yet set)."""
    slot = period_index("landed_at", slot_seconds)
    timed_events = events.filter(all_not_null("event_time")).withColumn("slot", slot)
    slot_max_times = timed_events.groupBy("slot").agg(
        F.max(F.unix_seconds("event_time")).alias("newest")
    )
    # Emit two rows per slot: one looks up its mark, one applies its max event time two slots later.
    lookup_row = make_struct(slot=F.col("slot"), asks=True, time=None)
    update_row = make_struct(
        slot=F.col("slot") + _WATERMARK_LAG_BATCHES, asks=False, time=F.col("newest")
    )
    entries = slot_max_times.select(explode_structs([lookup_row, update_row]))
    running_max = with_running_aggregates(
        entries, ["slot", "asks"], mark=max_before(F.col("time"))
    )
    slot_marks = materialize(running_max.filter("asks").select("slot", "mark"), "marks")
    return lookup_join(timed_events, slot_marks, "slot")


def _is_window_closed(window_end: Column, delay_seconds: int) -> Column:
    return F.coalesce(window_end <= F.col("mark") - delay_seconds, F.lit(False))


def evaluate_watermark_delays(
    events: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    windows: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Count the events dropped from none, some or all of their windows for each candidate delay."""
    length = windows.length_seconds
    slide = windows.slide_seconds
    event_seconds = F.unix_seconds("event_time")
    first_end = (F.floor((event_seconds - length) / slide) + 1) * slide + length
    last_end = F.floor(event_seconds / slide) * slide + length

    def count_outcomes(delay: int) -> Column:
        any_closed = _is_window_closed(first_end, delay)
        all_closed = _is_window_closed(last_end, delay)
        return make_struct(
            delay_seconds=delay,
            kept_events=F.count_if(~any_closed),
            partly_dropped_events=F.count_if(any_closed & ~all_closed),
            dropped_events=F.count_if(all_closed),
        )

    outcomes = with_simulated_watermark(events).agg(
        F.array(*map(count_outcomes, delays)).alias("outcomes")
    )
    return outcomes.select(F.inline("outcomes"))


def find_undercounted_windows(
    events: DataFrame, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return the groups that lose late events, with their streaming count and true totals."""
    if windows.lateness_seconds is None:
        raise ValueError("without a limit on lateness a live run drops nothing")
    is_dropped = _is_window_closed(
        F.unix_seconds("window.end"), windows.lateness_seconds
    )
    groups = (
        with_simulated_watermark(events)
        .withColumn("window", sliding_window(windows))
        .groupBy("window", "product_cat", "action_type")
        .agg(
            F.count_if(~is_dropped).alias("live_count"),
            F.count("*").alias("true_count"),
            money_sum(F.col("price")).alias("true_value"),
        )
    )
    return flatten_window(groups.filter(F.col("live_count") < F.col("true_count")))


def compute_arrival_lags(events: DataFrame, allowed_seconds: int = 120) -> DataFrame:
    """Compute ingestion lag statistics per arrival hour for events that have an event time.

    ``early_events`` arrived before their event time, which suggests producer clock skew.
    ``late_events`` arrived more than ``allowed_seconds`` after it.
    """
    lag = F.col("lag")
    lags = events.filter(all_not_null("event_time")).select(
        period_start("landed_at", HOUR).alias("hour_start"),
        micros_between("event_time", "landed_at").alias("lag"),
    )
    hourly_stats = lags.groupBy("hour_start").agg(
        F.count("*").alias("event_count"),
        F.count_if(lag < 0).alias("early_events"),
        F.count_if(lag > allowed_seconds * MICROS_PER_SECOND).alias("late_events"),
        (F.max(lag) / MICROS_PER_SECOND).alias("max_lag_seconds"),
    )
    median_seconds = (F.col("median") / MICROS_PER_SECOND).alias("median_lag_seconds")
    hourly_medians = exact_median(lags, ["hour_start"], lag).select(
        "hour_start", median_seconds
    )
    return hourly_stats.join(hourly_medians, "hour_start")


def find_missing_ranges(df: DataFrame, sequence_col: str = "file_no") -> DataFrame:
    """Return the gaps between the minimum and maximum of an integer sequence column.

    Each row emits its value and its successor. A number emitted as only one of the two marks the
    boundary of a consecutive run, so only those boundaries need to be sorted.
    """
    value = F.col(sequence_col)
    successor = F.try_add(sequence_col, F.lit(1))
    candidates = explode_structs(
        [make_struct(value=value, seen=True), make_struct(value=successor, seen=False)]
    )
    boundaries = (
        df.select(candidates)
        .filter(all_not_null("value"))
        .groupBy("value")
        .agg(
            F.bool_or("seen").alias("seen"), F.bool_or(~F.col("seen")).alias("follows")
        )
        .filter(F.col("seen") != F.col("follows"))
    )
    ordered = with_running_aggregates(
        boundaries, ["value"], first_missing=max_before(F.col("value"))
    )
    return ordered.filter(F.col("seen") & all_not_null("first_missing")).select(
        "first_missing",
        (F.col("value") - 1).alias("last_missing"),
        (F.col("value") - F.col("first_missing")).alias("missing_count"),
    )
