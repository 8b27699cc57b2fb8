"""Jobs that replay stored input through the graph streams and return the results."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.columns import is_action
from marketweave.model import COMPONENTS, EDGES, PURCHASE
from marketweave.operators.graph import GRAPH_COLUMNS, ID_COLUMNS
from marketweave.plans.inputs import (
    WorkDirs,
    interactions,
    landing_files,
    save,
    resolve_work_dirs,
)
from marketweave.sources.landing import stream_lines
from marketweave.streaming.cumulative import (
    CurrentVertices,
    GrowingComponents,
    WeightedEdges,
)
from marketweave.streaming.graph import GraphStore
from marketweave.streaming.replay import (
    SINGLE_BATCH,
    PER_DELIVERY,
    LandingReplay,
    build_daily_replay,
    write_landing_backlog,
    build_sliced_replay,
)
from marketweave.streaming.runner import drain, start_foreach_batch, start_event_batches


def _publish_landing_days(
    store: GraphStore, data_dir: str, work_dirs: WorkDirs
) -> LandingReplay:
    replay = LandingReplay(landing_files(store.spark, data_dir), work_dirs.replay)
    lines = replay.stream()
    replay.play(
        lambda: start_event_batches(
            lines, store.publish, work_dirs.checkpoint, PER_DELIVERY
        )
    )
    return replay


def daily_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each landing day's graph with degrees and components, and summarize the snapshots."""
    work_dirs = resolve_work_dirs(spark, output_dir, "snapshots")
    store = GraphStore(spark, work_dirs.tables)
    replay = _publish_landing_days(store, data_dir, work_dirs)
    metric_columns = ["vertex_count", "edge_count", "max_degree", "component_count"]
    return store.summaries().select(replay.batch_day(), *metric_columns)


def current_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish landed events as one graph, then read back and export its degrees and components."""
    work_dirs = resolve_work_dirs(spark, output_dir, "indicators")
    landing_dir = write_landing_backlog(
        landing_files(spark, data_dir), work_dirs.replay
    )
    publish = GraphStore(spark, work_dirs.tables).publish
    drain(
        start_event_batches(
            stream_lines(spark, landing_dir, SINGLE_BATCH),
            publish,
            work_dirs.checkpoint,
            SINGLE_BATCH,
        )
    )
    return save(
        GraphStore(spark, work_dirs.tables).current_indicators(),
        output_dir,
        "graph_indicators",
    )


def daily_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each landing day's graph and return all edges; each event counts once, even if late."""
    work_dirs = resolve_work_dirs(spark, output_dir, "edge-snapshots")
    store = GraphStore(spark, work_dirs.tables, indicators=())
    replay = _publish_landing_days(store, data_dir, work_dirs)
    return store.all_batches("edges").select(replay.batch_day(), *EDGES.names)


def daily_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each landing day's graph and return its vertices with their connected components."""
    work_dirs = resolve_work_dirs(spark, output_dir, "component-snapshots")
    store = GraphStore(spark, work_dirs.tables, indicators=("components",))
    replay = _publish_landing_days(store, data_dir, work_dirs)
    return store.all_batches("components").select(replay.batch_day(), *COMPONENTS.names)


def daily_degrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each day's graph with degrees but no components, and return all degree tables."""
    work_dirs = resolve_work_dirs(spark, output_dir, "degree-snapshots")
    store = GraphStore(spark, work_dirs.tables, indicators=("degrees",))
    replay = build_daily_replay(
        interactions(spark, data_dir), work_dirs.replay, GRAPH_COLUMNS
    )
    replay.feed(store.publish, work_dirs.checkpoint)
    return store.all_batches("degrees").select(
        replay.batch_day(), "id", "out_degree", "in_degree"
    )


def purchase_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each day's purchase graph; days with no purchases keep the previous snapshot."""
    work_dirs = resolve_work_dirs(spark, output_dir, "purchase-snapshots")
    store = GraphStore(spark, work_dirs.tables, indicators=())
    replay = build_daily_replay(
        interactions(spark, data_dir), work_dirs.replay, GRAPH_COLUMNS
    )
    purchases = replay.stream().filter(is_action(PURCHASE))
    replay.play(
        lambda: start_foreach_batch(
            purchases, store.publish, work_dirs.checkpoint, PER_DELIVERY
        )
    )
    return store.summaries().select(replay.batch_day(), "vertex_count", "edge_count")


class _FailingGraphStore(GraphStore):
    """Graph store for the recovery drill that fails one batch between its vertex and edge writes."""

    def __init__(self, spark: SparkSession, root: str, failing_batch: int) -> None:
        super().__init__(spark, root, indicators=())
        self._failing_batch = failing_batch
        self.crashed = False

    def write_all(
        self, batch_id: int, tables: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        if batch_id != self._failing_batch:
            return super().write_all(batch_id, tables)
        self.write("vertices", batch_id, tables["vertices"])
        self.crashed = True
        raise OSError("recovery drill: crash after the vertices and before the edges")


def recovery_drill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject a failure into the graph stream's last batch, restart it, and list the snapshots."""
    work_dirs = resolve_work_dirs(spark, output_dir, "recovery-drill")
    replay = build_daily_replay(
        interactions(spark, data_dir), work_dirs.replay, GRAPH_COLUMNS
    )
    last_batch_id = len(replay.deliveries) - 1
    failing_store = _FailingGraphStore(spark, work_dirs.tables, last_batch_id)
    store = GraphStore(spark, work_dirs.tables, indicators=())
    try:
        replay.feed(failing_store.publish, work_dirs.checkpoint)
    except StreamingQueryException as exc:
        if not failing_store.crashed:
            raise
        if store.latest_batch() == last_batch_id:
            raise RuntimeError(
                "readers can see the snapshot of a batch that crashed"
            ) from exc
        replay.feed(store.publish, work_dirs.checkpoint)
    is_current = (F.col("batch_id") == store.latest_batch()).alias("is_current")
    return store.summaries().select(
        replay.batch_day(), "vertex_count", "edge_count", is_current
    )


def cumulative_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update a cumulative weighted edge table from the stream."""
    work_dirs = resolve_work_dirs(spark, output_dir, "weighted-edges")
    edges = WeightedEdges(spark, work_dirs.tables)
    columns = ["event_time", "action_type", *ID_COLUMNS]
    replay = build_sliced_replay(
        interactions(spark, data_dir), batches, work_dirs.replay, columns
    )
    replay.feed(edges.update, work_dirs.checkpoint)
    return edges.read()


def current_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert one row per user, seller and product, keeping its latest label."""
    work_dirs = resolve_work_dirs(spark, output_dir, "current-vertices")
    vertices = CurrentVertices(spark, work_dirs.tables)
    columns = ["event_time", "user_city", "product_cat", *ID_COLUMNS]
    replay = build_sliced_replay(
        interactions(spark, data_dir), batches, work_dirs.replay, columns
    )
    replay.feed(vertices.update, work_dirs.checkpoint)
    return vertices.read()


def growing_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the cumulative graph's connected components daily and track how they merge."""
    work_dirs = resolve_work_dirs(spark, output_dir, "growing-components")
    components = GrowingComponents(spark, work_dirs.tables)
    replay = build_daily_replay(
        interactions(spark, data_dir), work_dirs.replay, ID_COLUMNS
    )
    replay.feed(components.update, work_dirs.checkpoint)
    metric_columns = ["id_count", "component_count", "largest_size"]
    return components.summaries().select(replay.batch_day(), *metric_columns)
