"""Storage for window metrics: a changelog of updated groups, compacted by window day.

::

    <root>/updates/batch_id=<n>/                          groups updated by batch n
    <root>/compacted/days/batch_id=<n>/window_day=<d>/    snapshot of day d as of batch n

Each compaction commit records the current location of every day partition. Readers scan only those
partitions and any later batches, so read cost scales with data size rather than batch count.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketweave.functions.frames import union_all
from marketweave.functions.times import utc_day
from marketweave.model import LONG, METRIC_UPDATES, METRICS, build_schema
from marketweave.operators import metrics
from marketweave.operators.metrics import (
    MEASURES,
    METRIC_KEY,
    PARTIAL_AGGREGATES,
    latest_versions,
)
from marketweave.sources.locations import Location
from marketweave.sources.scratch import materialize
from marketweave.sources.snapshots import SnapshotStore
from marketweave.sources.tables import empty_table
from marketweave.streaming.runner import save_state

COMPACT_EVERY = 100

_COMPACTED = build_schema(METRIC_UPDATES, PARTIAL_AGGREGATES)
# batch_id partitions the log, so version holds a row's own batch ID, which may differ on import.
_LOGGED = build_schema(METRICS, PARTIAL_AGGREGATES, version=LONG)


class MetricsStore(SnapshotStore):
    """A changelog to which each batch appends the new totals of its updated groups.

    Restricting the store to a subset of ``measures`` also lets the stream skip computing the rest.
    If ``compact_every`` is set, the log is compacted whenever that many batches are pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        measures: Sequence[str] = MEASURES,
        compact_every: int | None = COMPACT_EVERY,
    ) -> None:
        super().__init__(spark, root)
        group_fields = [field for field in METRICS if field.name not in MEASURES]
        self.measures = measures
        self.schema = StructType(group_fields + [METRICS[name] for name in measures])
        self._compact_every = compact_every
        self._compactions = SnapshotStore(spark, f"{root}/compacted")

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        """Append a batch's updated groups to the log; an empty batch leaves no data or commit.

        Rows that already have a ``batch_id``, such as those from an imported log, retain it.
        """
        if self.is_committed(batch_id):
            save_state(updates)
            return
        version = (
            F.col("batch_id")
            if "batch_id" in updates.columns
            else F.lit(batch_id).cast("long")
        )
        if self.write_unless_empty(
            "updates", batch_id, updates.withColumn("version", version)
        ):
            self.commit(batch_id)
            if self._compact_every and len(self._state()[1]) >= self._compact_every:
                self.compact()

    def accumulate(self, partials: DataFrame, batch_id: int) -> None:
        """Merge ``compute_window_partials`` output with stored partials and publish new totals."""
        if self.is_committed(batch_id):
            return
        if self.latest_batch() is not None:
            incoming = materialize(partials, "tallies")
            key = F.struct(*METRIC_KEY).alias("group")
            days = self._days_to_open(incoming)
            existing = self._versions(days).select(*incoming.columns, "batch_id", key)
            matched = existing.join(incoming.select(key), "group", "left_semi").drop(
                "group"
            )
            partials = metrics.merge_partials(
                incoming.union(latest_versions(matched).drop("batch_id"))
            )
        self.publish(metrics.with_measures(partials, self.measures), batch_id)

    def updates(self) -> DataFrame:
        """Return all versions not superseded by compaction, with their ``batch_id``."""
        return self._versions().select(*self.schema.names, "batch_id")

    def newest_changes(self) -> DataFrame:
        """Return the groups updated by the latest batch, with its ``batch_id``."""
        _, pending = self._state()
        df = (
            self._logged(pending[-1:])
            if pending
            else metrics.get_latest_batch(self._versions())
        )
        return df.select(*self.schema.names, "batch_id")

    def current(self) -> DataFrame:
        """Return the latest version of each group."""
        return latest_versions(self.updates()).drop("batch_id")

    def compact(self) -> None:
        """Compact pending log batches, rewriting only the affected day partitions.

        Superseded files are retained until the next call so that in-flight reads can finish.
        An interrupted compaction is invisible to readers and is retried by the next call.
        """
        days, pending = self._state()
        self.withdraw_all("updates", keep=pending)
        self._withdraw_superseded(days)
        if not pending:
            return
        day_col = utc_day("window_start")
        updates = self._logged(pending)
        version_counts = updates.groupBy(*METRIC_KEY, "batch_id").count()
        day_counts = (
            version_counts.groupBy(day_col).agg(F.sum("count"), F.count("*")).collect()
        )
        existing = self._compacted(
            days, [window_day for window_day, _, _ in day_counts]
        )
        latest = latest_versions(existing.unionByName(updates)).withColumn(
            "window_day", day_col
        )
        rebalanced = latest.hint("rebalance", "window_day")
        self._compactions.write(
            "days", pending[-1], rebalanced, partitionBy="window_day"
        )
        for window_day, row_count, distinct_count in day_counts:
            previous_meta = days.get(str(window_day), {})
            days[str(window_day)] = {
                "as_of": pending[-1],
                "log_rows": previous_meta.get("log_rows", 0) + row_count,
                "replayed_rows": previous_meta.get("replayed_rows", 0)
                + row_count
                - distinct_count,
            }
        self._compactions.commit(pending[-1], days=days)

    def compaction_report(self) -> DataFrame:
        """Return log row counts by outcome and current totals for each compacted ``window_day``."""
        days, _ = self._state()
        counts = [
            (date.fromisoformat(d), meta["log_rows"], meta["replayed_rows"])
            for d, meta in days.items()
        ]
        stats = self.spark.createDataFrame(
            counts, "window_day date, logged long, replayed long"
        )
        compacted = self._compacted(days).withColumn(
            "window_day", utc_day("window_start")
        )
        log_rows = F.sum("logged")
        replayed_rows = F.sum("replayed")
        kept_rows = F.count("batch_id")
        return (
            union_all([stats, compacted])
            .groupBy("window_day")
            .agg(
                log_rows.alias("log_rows"),
                replayed_rows.alias("replayed_rows"),
                (log_rows - replayed_rows - kept_rows).alias("superseded_rows"),
                kept_rows.alias("kept_rows"),
                F.sum("action_count").alias("window_actions"),
                F.max("batch_id").alias("last_batch_id"),
            )
        )

    def _state(self) -> tuple[dict[str, dict], list[int]]:
        """Return metadata per compacted day and the IDs of committed batches pending compaction."""
        compacted_id = self._compactions.next_batch() - 1
        latest_id = self.next_batch() - 1
        days = self._compactions.note(compacted_id)["days"] if compacted_id >= 0 else {}
        return days, [
            batch
            for batch in self.written("updates")
            if compacted_id < batch <= latest_id
        ]

    def _days_to_open(self, incoming: DataFrame) -> set[date]:
        """Return the days whose compacted partitions may contain groups from ``incoming``."""
        if self._compactions.latest_batch() is None:
            return set()
        return {
            day
            for (day,) in incoming.select(utc_day("window_start")).distinct().collect()
        }

    def _versions(self, day_filter: Collection[date] | None = None) -> DataFrame:
        days, pending = self._state()
        return self._compacted(days, day_filter).unionByName(self._logged(pending))

    def _logged(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.read("updates", _LOGGED, batch_ids).withColumnRenamed(
            "version", "batch_id"
        )

    def _compacted(
        self, days: dict[str, dict], day_filter: Collection[date] | None = None
    ) -> DataFrame:
        selected = (
            days.keys() if day_filter is None else days.keys() & map(str, day_filter)
        )
        paths = [
            f"{self._compactions.path('days', days[d]['as_of'])}/window_day={d}"
            for d in selected
        ]
        if not paths:
            # Without the filter, a semi join over a union with this table scans its lookup twice.
            return empty_table(self.spark, _COMPACTED).filter(F.lit(False))
        return self.spark.read.schema(_COMPACTED).parquet(*paths)

    def _withdraw_superseded(self, days: dict[str, dict]) -> None:
        compactions = self._compactions
        for as_of in compactions.written("days"):
            active = {
                f"window_day={d}" for d, meta in days.items() if meta["as_of"] == as_of
            }
            if not active:
                compactions.withdraw("days", as_of)
            entries = Location(self.spark, compactions.path("days", as_of)).names()
            for name in set(entries) - active:
                compactions.withdraw("days", as_of, name)
