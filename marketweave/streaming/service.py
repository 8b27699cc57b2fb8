"""The main service: runs the metrics and graph streams over one landing directory."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketweave.functions.columns import all_not_null
from marketweave.operators import dashboard
from marketweave.operators.components import start_workers
from marketweave.operators.metrics import timeline
from marketweave.session import in_background
from marketweave.settings import StreamSettings, WindowSettings
from marketweave.sources.landing import parse_events, stream_lines
from marketweave.sources.locations import Location
from marketweave.sources.tables import freshness
from marketweave.streaming.graph import INDICATORS, GraphStore
from marketweave.streaming.metrics import start_metrics
from marketweave.streaming.metrics_log import COMPACT_EVERY, MetricsStore
from marketweave.streaming.retention import Retention
from marketweave.streaming.runner import (
    MaintenanceTask,
    check_resumable,
    run_streams,
    start_event_batches,
)

STREAMS = ("metrics", "graph")


@dataclass(frozen=True)
class ServiceOutput:
    """The stores in the service's output directory. Safe to read while the service is running."""

    metrics: MetricsStore
    graph: GraphStore

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        output_dir: str,
        compact_every: int | None = COMPACT_EVERY,
        **graph_options,
    ) -> "ServiceOutput":
        """Open the stores under ``output_dir``, passing ``graph_options`` to ``GraphStore``."""
        return cls(
            MetricsStore(spark, f"{output_dir}/metrics", compact_every=compact_every),
            GraphStore(spark, f"{output_dir}/graph", **graph_options),
        )

    def figures(self) -> DataFrame:
        """Return the dashboard KPIs for the latest graph snapshot and metrics batch."""
        return dashboard.figures(self.graph.current(), self.metrics.newest_changes())

    def timeline(self) -> DataFrame:
        """Return the latest metrics for each window, ordered for the activity chart."""
        return timeline(self.metrics.current())

    def freshness(self) -> DataFrame:
        """Return the size and timestamp of the latest graph snapshot and metrics batch."""
        graph, metrics = self.graph, self.metrics
        batch_id = graph.latest_batch()
        paths = {
            name: graph.path(name, batch_id)
            for name in ("vertices", "edges", *INDICATORS)
        }
        paths["metrics"] = metrics.path("updates", metrics.latest_batch())
        return freshness(graph.spark, paths)

    def reconciliation(self) -> DataFrame:
        """Compare metric counts with action edge counts across all snapshots, per action type."""
        metrics_df = self.metrics.current().select("action_type", "action_count")
        action_edges_df = self.graph.all_batches("edges").filter(~F.col("is_offer"))
        return (
            metrics_df.union(action_edges_df.select("relationship", F.lit(None)))
            .groupBy("action_type")
            .agg(
                F.count("action_count").alias("metric_rows"),
                F.coalesce(F.sum("action_count"), F.lit(0)).alias("window_actions"),
                F.count_if(~all_not_null("action_count")).alias("action_edges"),
            )
        )


def run_service(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    windows: WindowSettings = WindowSettings(),
    settings: StreamSettings = StreamSettings(),
    stop: Event | None = None,
    retention: Retention | None = None,
    streams: Collection[str] = STREAMS,
    **output_options,
) -> ServiceOutput:
    """Run both streams until they are drained, ``stop`` is set, or either fails.

    Each stream resumes from its own checkpoint on restart. If one fails, the other is stopped and
    the error is raised. Streams not listed in ``streams`` are not started.

    If ``retention`` is set, input files are archived periodically and on shutdown. A file is only
    archived once both streams have committed it, even if one of them is not running.
    """
    for directory in (input_dir, output_dir):
        Location(spark, directory).create_folder()
    output = ServiceOutput.at(spark, output_dir, **output_options)
    lines = stream_lines(spark, input_dir, settings)
    events = parse_events(lines)
    checkpoints = {name: f"{checkpoint_dir}/{name}" for name in STREAMS}
    for name in STREAMS:
        check_resumable(spark, f"{output_dir}/{name}", checkpoints[name])

    def start_metrics_query() -> StreamingQuery:
        return start_metrics(
            events, output.metrics, checkpoints["metrics"], settings, windows
        )

    def start_graph_query() -> StreamingQuery:
        return start_event_batches(
            lines, output.graph.publish, checkpoints["graph"], settings
        )

    query_starters = [
        {"metrics": start_metrics_query, "graph": start_graph_query}[name]
        for name in streams
    ]
    retention_task = retention and MaintenanceTask(
        partial(retention.apply, spark, input_dir, list(checkpoints.values())),
        retention.every_seconds,
    )
    with in_background(spark, partial(start_workers, spark)):
        run_streams(query_starters, stop, retention_task)
    return output
