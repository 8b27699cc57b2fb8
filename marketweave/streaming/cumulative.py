"""Cumulative graph tables covering all events so far, updated incrementally with each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from marketweave.functions.columns import explode_structs, all_not_null, make_struct
from marketweave.functions.frames import is_broadcastable, union_all
from marketweave.model import EDGES, LONG, OFFER, TEXT, TIME, build_schema
from marketweave.operators.components import compute_connected_components
from marketweave.operators.graph import symmetrize_links, build_event_links, sightings
from marketweave.operators.skew import lookup_join
from marketweave.sources.incremental import MergedTable
from marketweave.sources.scratch import materialize
from marketweave.sources.snapshots import SnapshotStore
from marketweave.streaming.runner import LiveTable


class WeightedEdges(LiveTable):
    """One edge per source, destination and relationship, weighted by its underlying events."""

    _SCHEMA = build_schema(
        EDGES, actions=LONG, offered=BooleanType(), first_seen=TIME, last_seen=TIME
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MergedTable(spark, root, self._SCHEMA, self._merge)

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*EDGES.names).agg(
            F.sum("actions").alias("actions"),
            F.bool_or("offered").alias("offered"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the action and offer edges derived from a batch of events."""
        user_id = F.col("user_id")
        seller_id = F.col("seller_id")
        action_type = F.col("action_type")
        action_edge = make_struct(
            src=user_id, relationship=action_type, actions=1, offered=False
        )
        offer_edge = make_struct(
            src=seller_id, relationship=OFFER, actions=0, offered=True
        )
        edges = batch.select(
            explode_structs([action_edge, offer_edge]),
            F.col("product_id").alias("dst"),
            F.col("event_time").alias("first_seen"),
            F.col("event_time").alias("last_seen"),
        )
        self._table.upsert(edges.filter(all_not_null("src", "dst")), batch_id)

    def read(self) -> DataFrame:
        """Return the edges. Each action adds one to ``weight``; repeated offers count once."""
        weight = (F.col("actions") + F.col("offered").cast("long")).alias("weight")
        return self._table.read().select(
            *EDGES.names, weight, "first_seen", "last_seen"
        )


class CurrentVertices(LiveTable):
    """One vertex per ID and type, with its latest non-null label by event time."""

    _SCHEMA = build_schema(
        id=TEXT,
        type=TEXT,
        label=TEXT,
        labelled_at=TIME,
        last_seen=TIME,
        event_count=LONG,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MergedTable(spark, root, self._SCHEMA, self._merge)

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        # Track the label's timestamp separately so a late event cannot overwrite a newer label.
        latest = F.max(F.when(all_not_null("label"), F.struct("labelled_at", "label")))
        return rows.groupBy("id", "type").agg(
            latest["label"].alias("label"),
            latest["labelled_at"].alias("labelled_at"),
            F.max("last_seen").alias("last_seen"),
            F.sum("event_count").alias("event_count"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the vertices referenced by a batch of events."""
        vertices = sightings(batch, ["event_time"]).withColumnRenamed(
            "event_time", "last_seen"
        )
        updates = vertices.withColumns(
            {"labelled_at": F.col("last_seen"), "event_count": F.lit(1)}
        )
        self._table.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        """Return the current vertices."""
        return self._table.read().drop("labelled_at")


class GrowingComponents(LiveTable):
    """Connected components of the cumulative graph, with summary statistics after each batch.

    Stored labels avoid reprocessing earlier events: components are computed over the batch's edges
    plus one edge from each of its known vertices to that vertex's component. The root vertex, whose
    ID labels the component, also stores its size, so statistics can be updated from the affected
    components alone. Only changed labels are written and, once the table is too large to broadcast,
    only those and the labels of the batch's vertices are shuffled.
    """

    _LABELS = build_schema(id=TEXT, component=TEXT, size=LONG)
    _SUMMARY = build_schema(id_count=LONG, component_count=LONG, largest_size=LONG)

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._labels = MergedTable(spark, f"{root}/labels", self._LABELS, self._merge)
        self._summaries = SnapshotStore(spark, f"{root}/summaries")

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        # Components only ever merge, so the minimum label and maximum size are the latest values.
        agg_exprs = F.min("component").alias("component"), F.max("size").alias("size")
        return rows.groupBy("id").agg(*agg_exprs)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Update component labels and summary statistics from a batch of events."""
        if self._labels.has_applied(batch_id):
            return
        stored_labels = self._labels.versions()
        affected_labels = self._relabel(build_event_links(batch), stored_labels)
        is_new = F.col("earlier").isNull()
        was_root = F.col("earlier") == F.col("id")
        component_stats = affected_labels.groupBy("component").agg(
            F.sum(F.when(is_new, 1).when(was_root, F.col("size"))).alias("size"),
            F.count_if(is_new).alias("new_ids"),
            (1 - F.count_if(was_root)).alias("new_components"),
        )
        # Commit the summary first: a replay cannot recompute it once the labels have changed.
        if not self._summaries.is_committed(batch_id):
            self._record(component_stats, batch_id)
        changed_labels = affected_labels.filter(
            ~F.col("earlier").eqNullSafe(F.col("component"))
        )
        label_mapping = changed_labels.filter(was_root).select("earlier", "component")
        remapped_labels = lookup_join(
            stored_labels.withColumnRenamed("component", "earlier"),
            label_mapping,
            "earlier",
        )
        labels = changed_labels.select("id", "component").union(
            remapped_labels.select("id", "component")
        )
        sizes = component_stats.select(
            F.col("component").alias("id"), "component", "size"
        )
        self._labels.upsert(union_all([labels, sizes]), batch_id)

    def _relabel(self, links: DataFrame, stored_labels: DataFrame) -> DataFrame:
        """Return each affected ID's new ``component``, old label (``earlier``) and old ``size``."""

        def lookup_labels(ids: DataFrame) -> DataFrame:
            distinct_ids = materialize(ids.toDF("id").distinct(), "ids")
            return materialize(
                self._merge(stored_labels.join(distinct_ids, "id", "left_semi")),
                "known",
            )

        if self._labels.is_new() or is_broadcastable(stored_labels):
            known_labels = self._merge(stored_labels)
        else:
            endpoint_labels = lookup_labels(symmetrize_links(links).select("id"))
            known_labels = endpoint_labels.union(
                lookup_labels(endpoint_labels.select("component"))
            ).distinct()
        labels = compute_connected_components(
            links.union(known_labels.select("id", "component"))
        )
        previous_labels = known_labels.withColumnRenamed("component", "earlier")
        return materialize(labels.join(previous_labels, "id", "left"), "labels")

    def _record(self, component_stats: DataFrame, batch_id: int) -> None:
        batch_stats = component_stats.agg(
            F.sum("new_ids"), F.sum("new_components"), F.max("size")
        )
        id_delta, component_delta, max_size = (
            value or 0 for value in batch_stats.first()
        )
        latest_id = self._summaries.latest_batch()
        previous_summary = {} if latest_id is None else self._summaries.note(latest_id)
        self._summaries.commit(
            batch_id,
            id_count=previous_summary.get("id_count", 0) + id_delta,
            component_count=previous_summary.get("component_count", 0)
            + component_delta,
            largest_size=max(previous_summary.get("largest_size", 0), max_size),
        )

    def read(self) -> DataFrame:
        """Return each ``id`` with its ``component``, labelled by the component's minimum ID."""
        return self._labels.read().drop("size")

    def summaries(self) -> DataFrame:
        """Return the ID count, component count and largest component size after each batch."""
        return self._summaries.notes(self._SUMMARY)
