"""Live tables for trending products, burst alerts, sessions and conversions.

Trends are simple counts, held in the state store while their windows are open. The other tables
need exact distinct counts or a join, for which stateful operators must shuffle all rows of a key
to one task. They keep their state in stored tables instead, which allows pre-aggregating each
batch before the shuffle, spreading skewed users across tasks, and accepting events that arrive
days late.
"""

from datetime import timedelta
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketweave.functions.times import DAY, MICROS_PER_SECOND
from marketweave.model import EVENTS, LONG, build_schema
from marketweave.operators import behaviour
from marketweave.operators.skew import aggregate_in_bounded_tasks, lookup_join
from marketweave.session import run_concurrently
from marketweave.settings import StreamSettings, WindowSettings
from marketweave.sources.incremental import DistinctTable, MergedTable
from marketweave.sources.scratch import materialize
from marketweave.sources.tables import empty_table
from marketweave.streaming.runner import LiveTable, save_state, start_foreach_batch


def _time_range(rows: DataFrame, start: str, end: str) -> tuple[Column, Column]:
    """Return the minimum ``start`` and maximum ``end`` as literals, to enable file skipping."""
    bounds = rows.agg(F.min(F.unix_micros(start)), F.max(F.unix_micros(end))).first()
    return tuple(F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)


def _merge_counts_by(members: list[str], tallies: DataFrame) -> DataFrame:
    """Merge partial counts, grouping by window and the ``members`` columns."""
    return aggregate_in_bounded_tasks(
        tallies, ["window_start", *members], behaviour.merge_tallies
    )


def _filter_to_updated_groups(
    fresh: DataFrame, member: str, tallies: DataFrame
) -> DataFrame:
    """Filter ``tallies`` to the (window, ``member``) keys present in ``fresh``."""
    key_cols = ["window_start", member]
    updated_keys = aggregate_in_bounded_tasks(
        fresh.select(*key_cols), key_cols, lambda df: df.distinct()
    )
    updated_keys = materialize(updated_keys, "touched")
    min_time, max_time = _time_range(updated_keys, "window_start", "window_start")
    candidates = tallies.filter(F.col("window_start").between(min_time, max_time))
    return lookup_join(candidates, updated_keys, updated_keys.columns, "left_semi")


class TrendBoard(LiveTable):
    """The top ``k`` products by activity in each window.

    Counts never decrease, so a window's new top ``k`` can only come from its previous top ``k``
    and the products updated by the batch. Without a watermark, counts are stored in a table
    because streaming state would grow without bound.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        windows: WindowSettings = behaviour.TREND_WINDOWS,
        k: int = 10,
    ) -> None:
        self._windows, self._k = windows, k
        counts = behaviour.aggregate_product_activity(
            empty_table(spark, EVENTS), windows
        )
        merge_counts = partial(_merge_counts_by, ["product_id"])
        self._counts = MergedTable(spark, f"{root}/counts", counts.schema, merge_counts)
        self._leaders = MergedTable(
            spark, f"{root}/leaders", counts.schema, self._merge
        )

    def _merge(self, counts: DataFrame) -> DataFrame:
        latest_counts = behaviour.highest(counts, ("action_count", "purchase_count"))
        return behaviour.rank_trending_products(latest_counts, self._k).drop("rank")

    def follow(
        self,
        events: DataFrame,
        checkpoint_dir: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start a query that counts events per window and product and updates the rankings."""
        if self._windows.lateness_seconds is None:
            return start_foreach_batch(events, self._count_in, checkpoint_dir, settings)
        counts = behaviour.aggregate_product_activity(events, self._windows)
        return start_foreach_batch(
            counts, self.update, checkpoint_dir, settings, mode="update"
        )

    def _count_in(self, events: DataFrame, batch_id: int) -> None:
        if self._leaders.has_applied(batch_id):
            return
        batch_partials = behaviour.build_trend_partials(events, self._windows)
        self._counts.upsert(batch_partials, batch_id)
        if self._leaders.is_new():
            updated_counts = self._counts.read()
        else:
            updated_counts = self._counts.read(
                partial(_filter_to_updated_groups, batch_partials, "product_id")
            )
            updated_counts = materialize(updated_counts, "changed")
        self.update(
            aggregate_in_bounded_tasks(updated_counts, ["window_start", "product_id"]),
            batch_id,
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of updated product totals into the rankings."""
        if self._leaders.has_applied(batch_id):
            save_state(batch)
        else:
            self._leaders.upsert(
                behaviour.rank_trending_products(batch, self._k).drop("rank"), batch_id
            )

    def read(self) -> DataFrame:
        """Return the ranked top ``k`` products for each window."""
        return behaviour.rank_trending_products(self._leaders.read(), self._k)


class BurstAlerts(LiveTable):
    """One alert per window for each user who interacts with at least ``min_products`` products."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        windows: WindowSettings = WindowSettings(),
        min_products: int = 5,
    ) -> None:
        self._tally = partial(behaviour.burst_tallies, windows=windows)
        self._detect = partial(behaviour.burst_alerts, min_products=min_products)
        partials = self._tally(empty_table(spark, EVENTS))
        merge_alerts = partial(behaviour.highest, measures=("products", "action_count"))
        merge_counts = partial(_merge_counts_by, ["user_id", "product_id"])
        self._tallies = MergedTable(
            spark, f"{root}/tallies", partials.schema, merge_counts
        )
        self._alerts = MergedTable(
            spark, f"{root}/alerts", self._detect(partials).schema, merge_alerts
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Aggregate a batch of events and recompute alerts for the affected users and windows."""
        if self._alerts.has_applied(batch_id):
            return
        batch_partials = self._tally(batch)
        self._tallies.upsert(batch_partials, batch_id)
        if self._alerts.is_new():
            updated_counts = self._tallies.read()
        else:
            updated_counts = self._tallies.read(
                partial(_filter_to_updated_groups, batch_partials, "user_id")
            )
            updated_counts = materialize(updated_counts, "tallies")
        alerts = aggregate_in_bounded_tasks(
            updated_counts, ["window_start", "user_id"], self._detect
        )
        self._alerts.upsert(alerts, batch_id)

    def read(self) -> DataFrame:
        """Return all burst alerts."""
        return self._alerts.read()


class Sessions(LiveTable):
    """User sessions, including those that are still open.

    Each batch recomputes only the sessions within the inactivity gap of its events. A late event
    can merge two sessions; the superseded one remains as a tombstone with an ``action_count`` of
    zero and is filtered out on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = behaviour.SESSION_GAP_SECONDS,
    ) -> None:
        self._gap = gap_seconds
        partials = behaviour.build_session_partials(
            empty_table(spark, EVENTS), gap_seconds
        )
        versioned_schema = build_schema(behaviour.SESSIONS, version=LONG)
        self._tallies = MergedTable(
            spark, f"{root}/tallies", partials.schema, behaviour.merge_tallies
        )
        self._sessions = MergedTable(
            spark, f"{root}/sessions", versioned_schema, self._merge
        )

    @staticmethod
    def _merge(versions: DataFrame) -> DataFrame:
        state = F.struct(
            "version", "action_count", "session_end", "products", "purchase_count"
        )
        latest = versions.groupBy("user_id", "session_start").agg(
            F.max(state).alias("newest")
        )
        return latest.select("user_id", "session_start", "newest.*")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Aggregate a batch of events and upsert the sessions it starts, extends or merges."""
        if self._sessions.has_applied(batch_id):
            return
        batch_partials = behaviour.build_session_partials(batch, self._gap)
        self._tallies.upsert(batch_partials, batch_id)
        if self._sessions.is_new():
            updates = behaviour.sessions(self._tallies.versions(), self._gap)
        else:
            updates = self._rebuild_around(
                batch_partials.select("user_id", "first_time", "last_time")
            )
        self._sessions.upsert(updates.withColumn("version", F.lit(batch_id)), batch_id)

    def _rebuild_around(self, intervals: DataFrame) -> DataFrame:
        batch_spans = _get_user_time_spans(intervals)
        gap_micros = self._gap * MICROS_PER_SECOND
        padded_spans = batch_spans.select(
            "user_id",
            F.timestamp_micros(F.unix_micros("since") - gap_micros).alias("since"),
            F.timestamp_micros(F.unix_micros("until") + gap_micros).alias("until"),
        )
        overlap_filter = partial(
            _filter_overlapping, padded_spans, "session_start", "session_end"
        )
        stale_sessions = materialize(
            _drop_empty_sessions(self._sessions.read(overlap_filter)), "replaced"
        )
        affected_spans = _get_user_time_spans(
            batch_spans.union(
                stale_sessions.select("user_id", "session_start", "session_end")
            )
        )
        partials = _filter_overlapping(
            affected_spans, "first_time", "last_time", self._tallies.versions()
        )
        rebuilt_sessions = behaviour.sessions(
            materialize(partials, "tallies"), self._gap
        )
        return rebuilt_sessions.unionByName(
            stale_sessions.withColumn("action_count", F.lit(0))
        )

    def read(self) -> DataFrame:
        """Return all sessions, excluding tombstones."""
        return _drop_empty_sessions(self._sessions.read())


def _drop_empty_sessions(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("action_count") > 0).drop("version")


def _get_user_time_spans(intervals: DataFrame) -> DataFrame:
    """Return the earliest start and latest end of each user's intervals."""
    spans = (
        intervals.toDF("user_id", "since", "until")
        .groupBy("user_id")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    return materialize(spans, "spans")


def _filter_overlapping(
    spans: DataFrame, start: str, end: str, rows: DataFrame
) -> DataFrame:
    """Return rows whose inclusive ``start`` to ``end`` interval overlaps their user's span."""
    min_time, max_time = _time_range(spans, "since", "until")
    candidates = rows.filter((F.col(end) >= min_time) & (F.col(start) <= max_time))
    overlaps = (F.col(end) >= F.col("since")) & (F.col(start) <= F.col("until"))
    return (
        lookup_join(candidates, spans, "user_id").filter(overlaps).select(*rows.columns)
    )


class ConversionLog(LiveTable):
    """Pairs each purchase with each preceding like, exactly once regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, root: str, horizon_seconds: int = DAY
    ) -> None:
        self._match = partial(behaviour.conversions, horizon_seconds=horizon_seconds)
        self._horizon_days = ceil(horizon_seconds / DAY)
        actions = behaviour.get_likes_and_purchases(empty_table(spark, EVENTS))
        self._actions = DistinctTable(
            spark, f"{root}/actions", actions.schema, "event_time"
        )
        self._matches = DistinctTable(
            spark, f"{root}/matches", behaviour.CONVERSIONS, "purchase_time"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Match a batch of events against itself and stored actions within the horizon."""
        new_actions = materialize(behaviour.get_likes_and_purchases(batch), "actions")
        offsets = range(-self._horizon_days, self._horizon_days + 1)
        days = {
            day + timedelta(offset)
            for day in self._actions.days_of(new_actions)
            for offset in offsets
        }
        self._actions.compact(days)
        self._matches.compact(days)
        stored_actions = self._actions.read(days)
        matches = self._match(new_actions.union(stored_actions), new_actions).union(
            self._match(new_actions, stored_actions)
        )
        # Safe to run concurrently: if a crash interrupts either write, a replay finds the same
        # matches.
        run_concurrently(
            batch.sparkSession,
            partial(self._matches.add, matches, days),
            partial(self._actions.add, new_actions, days),
        )

    def read(self) -> DataFrame:
        """Return all conversions recorded so far."""
        return self._matches.read()
