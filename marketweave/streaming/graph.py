"""Sinks for the graph stream: per-batch snapshots or a single append-only graph."""

import logging
from collections import deque
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from marketweave.functions.frames import union_all
from marketweave.model import COMPONENTS, DEGREES, EDGES, LONG, VERTICES, build_schema
from marketweave.operators.components import (
    compute_connected_components,
    compute_component_sizes,
    with_components,
)
from marketweave.operators.graph import (
    Graph,
    build_vertices,
    degrees,
    compute_graph_size,
    build_tagged_edges,
)
from marketweave.operators.graph_quality import compute_graph_delta
from marketweave.operators.skew import lookup_join
from marketweave.session import run_concurrently
from marketweave.sources.arrivals import filter_by_source_files, find_unprocessed_files
from marketweave.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

INDICATORS = ("degrees", "components")
_SCHEMAS = {
    "vertices": VERTICES,
    "edges": build_schema(EDGES, is_offer=BooleanType()),
    "degrees": DEGREES,
    "components": COMPONENTS,
}
# The summary statistic stored for each table in a snapshot's commit metadata.
_SUMMARY_COLUMNS = {
    "vertices": "vertex_count",
    "edges": "edge_count",
    "degrees": "max_degree",
    "components": "component_count",
}


class GraphStore(SnapshotStore):
    """One graph snapshot per batch, built only from that batch's events. The latest is current.

    Vertices and edges are always written; ``indicators`` selects which ``INDICATORS`` tables are
    added. With ``keep_snapshots``, a run retains only that many of its latest snapshots and deletes
    the rest. Snapshots from previous runs are archived once the run reaches that limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        indicators: tuple[str, ...] = INDICATORS,
        keep_snapshots: int | None = None,
    ) -> None:
        if unknown := set(indicators) - set(INDICATORS):
            raise ValueError(f"unknown indicators: {sorted(unknown)}")
        if keep_snapshots is not None and keep_snapshots < 1:
            raise ValueError("the current snapshot has to be kept")
        super().__init__(spark, root)
        self._indicators = indicators
        self._kept: deque[int] = deque(maxlen=keep_snapshots)

    def publish(self, events: DataFrame, batch_id: int) -> None:
        """Write and commit a batch's tables as the current snapshot, skipping empty batches."""
        # ``first`` stops at the first non-empty split, whereas ``isEmpty`` opens every split.
        if self.is_committed(batch_id) or events.select().first() is None:
            return
        stats = self._write_tables(events, batch_id)
        self.commit(batch_id, **stats)
        log.info("published graph batch %d: %s", batch_id, stats)
        just_reached_limit = len(self._kept) + 1 == self._kept.maxlen
        self._kept.append(batch_id)
        self.expire(keep=self._kept)
        for table in _SCHEMAS if just_reached_limit else ():
            self.withdraw_all(table, keep=self._kept)

    def _write_tables(self, events: DataFrame, batch_id: int) -> dict[str, int]:
        """Write the graph, compute indicators from the written tables, and return summary stats."""
        tables = {
            "vertices": build_vertices(events),
            "edges": build_tagged_edges(events),
        }
        graph = Graph(**self.write_all(batch_id, tables))
        # Counts come from the Parquet footers. In Spark 4.1, an Observation would make the session
        # unserializable, along with any MLlib model later fitted in it.
        graph_size = compute_graph_size(graph).first()
        writers = {
            "degrees": partial(self._write_degrees, graph, batch_id),
            "components": partial(
                self._write_components, graph, batch_id, graph_size.edge_count
            ),
        }
        stats = run_concurrently(
            self.spark, *(writers[name] for name in self._indicators)
        )
        return graph_size.asDict() | dict(
            zip(map(_SUMMARY_COLUMNS.get, self._indicators), stats)
        )

    def _write_degrees(self, graph: Graph, batch_id: int) -> int:
        degrees_df = self.write("degrees", batch_id, degrees(graph.edges))
        top_row = degrees_df.select("degree").orderBy(F.desc("degree")).first()
        return top_row.degree if top_row else 0

    def _write_components(self, graph: Graph, batch_id: int, edge_count: int) -> int:
        # Isolated vertices get no label here, so each becomes a singleton component.
        labels = compute_connected_components(
            graph.edges.select("src", "dst"), link_count=edge_count
        )
        components_df = self.write(
            "components", batch_id, with_components(graph.vertices, labels)
        )
        return (
            components_df.filter(F.col("id") == F.col("component"))
            .select("id")
            .distinct()
            .count()
        )

    def summaries(self) -> DataFrame:
        """Return the graph size and indicator statistics for each ``batch_id``."""
        columns = (
            _SUMMARY_COLUMNS[table]
            for table in ("vertices", "edges", *self._indicators)
        )
        return self.notes(build_schema(**dict.fromkeys(columns, LONG)))

    def table(self, name: str, batch_id: int | None) -> DataFrame:
        """Read a table from the given snapshot."""
        return self.read(name, _SCHEMAS[name], [batch_id])

    def all_batches(self, name: str) -> DataFrame:
        """Read a table across all snapshots, including the ``batch_id`` column."""
        return self.history(name, _SCHEMAS[name])

    def current(self) -> Graph:
        """Return the latest snapshot's vertices and edges, both empty before the first commit."""
        batch_id = self.latest_batch()
        vertices = self.table("vertices", batch_id)
        edges = self.table("edges", batch_id)
        return Graph(vertices, edges.drop("is_offer"))

    def current_table(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot; empty if the snapshot or table is missing."""
        return self._if_published(name, self.latest_batch())

    def current_indicators(self) -> DataFrame:
        """Return the degree, component and component size of each ID in the latest snapshot."""
        batch_id = self.latest_batch()
        indicators_df = (
            union_all(self._if_published(name, batch_id) for name in INDICATORS)
            .groupBy("id")
            .agg(F.max("degree").alias("degree"), F.min("component").alias("component"))
            .fillna({"degree": 0})
        )
        joined_df = lookup_join(
            indicators_df, compute_component_sizes(indicators_df), "component", "left"
        )
        return joined_df.select("id", "degree", "component", "component_size")

    def _if_published(self, name: str, batch_id: int | None) -> DataFrame:
        is_published = batch_id is not None and _SUMMARY_COLUMNS[name] in self.note(
            batch_id
        )
        return self.table(name, batch_id if is_published else None)


class IncrementalGraph(SnapshotStore):
    """An append-only graph built from numbered batches of events. Only deltas are written."""

    def seed(self, graph: Graph) -> None:
        """Initialize the store with a copy of an existing graph as batch 0."""
        self._add(graph, 0)

    def merge(self, events: DataFrame, delivery: int, **note: object) -> None:
        """Append new vertices, actions and new offers as batch ``delivery``, if not yet merged."""
        stored_graph = Graph(*(table.drop("batch_id") for table in self.tables()))
        self._add(compute_graph_delta(stored_graph, events), delivery, **note)

    def merge_new_files(self, events: DataFrame) -> None:
        """Merge the unprocessed source files of ``events`` as the next batch."""
        commits = (
            self.note(batch_id)
            for batch_id in self.written("edges")
            if self.is_committed(batch_id)
        )
        processed_files = {
            path: size
            for commit in commits
            for path, size in commit.get("files", {}).items()
        }
        if new_files := find_unprocessed_files(events, processed_files):
            self.merge(
                (
                    filter_by_source_files(events, new_files)
                    if processed_files
                    else events
                ),
                self.next_batch(),
                files=new_files,
            )

    def tables(self) -> Graph:
        """Return the full graph, with ``batch_id`` identifying the batch that added each row."""
        latest_id = self.latest_batch()
        return Graph(
            self.history_through(latest_id, "vertices", VERTICES),
            self.history_through(latest_id, "edges", EDGES),
        )

    def _add(self, graph: Graph, delivery: int, **note: object) -> None:
        if self.is_committed(delivery):
            return
        if delivery < self.next_batch():
            raise ValueError(
                f"delivery {delivery} is older than the merged {self.latest_batch()}"
            )
        self.write_all(delivery, graph._asdict())
        self.commit(delivery, **note)
