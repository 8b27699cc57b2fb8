"""The command line: run the live streams, look at their output, or run a single job."""

import argparse
import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from marketweave.model import ACTION_TYPES, EVENTS
from marketweave.operators.dashboard import build_graph_view
from marketweave.plans.catalog import get_all_jobs, writes_tables
from marketweave.session import build_session
from marketweave.settings import StreamSettings, WindowSettings
from marketweave.sources import landing
from marketweave.sources.scratch import scratch_scope
from marketweave.streaming import behaviour, cumulative
from marketweave.streaming.graph import INDICATORS
from marketweave.streaming.health import HealthMonitor, read_health
from marketweave.streaming.ingest import UniqueEvents
from marketweave.streaming.metrics import start_closed_windows, start_metrics
from marketweave.streaming.metrics_log import COMPACT_EVERY, MetricsStore
from marketweave.streaming.retention import KEPT_FILES, Retention
from marketweave.streaming.runner import LiveTable, check_resumable, run_streams
from marketweave.streaming.service import ServiceOutput, run_service

LIVE_TABLES: dict[str, Callable[[SparkSession, str], LiveTable]] = {
    "events": UniqueEvents,
    "edges": cumulative.WeightedEdges,
    "vertices": cumulative.CurrentVertices,
    "components": cumulative.GrowingComponents,
    "sessions": behaviour.Sessions,
    "trends": behaviour.TrendBoard,
    "bursts": behaviour.BurstAlerts,
    "conversions": behaviour.ConversionLog,
}
_DASHBOARD_PARTS = (
    "figures",
    "graph",
    *INDICATORS,
    "indicators",
    "timeline",
    "freshness",
    "health",
)


def serve(args: Namespace) -> None:
    """Run the metrics stream and the graph stream over a landing folder."""
    spark = build_session(master=args.master)
    with _stop_on_signals() as stop:
        run_service(
            spark,
            args.input,
            args.output,
            args.checkpoint,
            _windows(args),
            _build_stream_settings(args),
            stop,
            Retention(args.archive, args.keep_files) if args.archive else None,
            compact_every=args.compact_every,
            indicators=tuple(args.indicators),
            keep_snapshots=args.keep_snapshots,
        )


def monitor(args: Namespace) -> None:
    """Run the metrics stream alone, record the health of each batch and warn if it lags."""
    spark = _create_stream_session(args)
    settings = _build_stream_settings(args)
    landed = partial(landing.list_files, spark, args.input)
    health = HealthMonitor(spark, f"{args.output}/health", landed)
    events = landing.parse_events(
        health.observe(landing.stream_lines(spark, args.input, settings))
    )
    store = MetricsStore(spark, f"{args.output}/metrics")
    with _stop_on_signals() as stop:
        health.watch(
            start_metrics(events, store, args.checkpoint, settings, _windows(args)),
            stop,
        )


def follow(args: Namespace) -> None:
    """Keep one live table up to date from a landing folder."""
    spark = _create_stream_session(args)
    settings = _build_stream_settings(args)
    table = LIVE_TABLES[args.table](spark, args.output)
    events = landing.parse_events(
        landing.stream_lines(spark, args.input, settings, args.archive)
    )
    with _stop_on_signals() as stop:
        run_streams([partial(table.follow, events, args.checkpoint, settings)], stop)


def close(args: Namespace) -> None:
    """Append each city's final per-minute activity from a landing folder to a Parquet table."""
    spark = _create_stream_session(args)
    settings = _build_stream_settings(args)
    events = landing.parse_events(landing.stream_lines(spark, args.input, settings))
    start = partial(
        start_closed_windows, events, args.output, args.checkpoint, settings
    )
    with _stop_on_signals() as stop:
        run_streams([start], stop)


def show(args: Namespace) -> None:
    """Print or save the current rows of a live table."""
    _save_or_show(
        LIVE_TABLES[args.table](build_session(master=args.master), args.output).read(),
        args,
    )


def dashboard(args: Namespace) -> None:
    """Print or save one part of the dashboard from the output of the service."""
    spark = build_session(master=args.master)
    output = ServiceOutput.at(spark, args.output)
    parts = {
        "figures": output.figures,
        "graph": lambda: build_graph_view(output.graph.current(), args.actions),
        "degrees": partial(output.graph.current_table, "degrees"),
        "components": partial(output.graph.current_table, "components"),
        "indicators": output.graph.current_indicators,
        "timeline": output.timeline,
        "freshness": output.freshness,
        "health": partial(read_health, spark, f"{args.output}/health"),
    }
    _save_or_show(parts[args.part](), args)


def publish(args: Namespace) -> None:
    """Publish a Parquet table of events to a landing folder as JSON Lines."""
    events = build_session(master=args.master).read.schema(EVENTS).parquet(args.events)
    landing.publish_events(events, args.landing)


def jobs(args: Namespace) -> None:
    """List the ready-to-run jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:40}{_get_docstring_summary(job)}")


def run(args: Namespace) -> None:
    """Run one job over a data folder and print or save its result."""
    job = get_all_jobs()[args.job]
    if args.output:
        if not writes_tables(job):
            raise SystemExit(
                f"{args.job} writes no tables; use --save to keep its result"
            )
        job = partial(job, output_dir=args.output)
    _save_or_show(job(build_session(master=args.master), args.data), args)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="marketweave", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        options = commands.add_parser(
            action.__name__,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        options.set_defaults(action=action)
        for add_to in option_sets:
            add_to(options)
        return options

    options = command(serve, _stream_options, _window_options)
    options.add_argument(
        "--indicators", nargs="*", choices=INDICATORS, default=INDICATORS
    )
    options.add_argument("--keep-snapshots", type=int, default=100, help="graphs kept")
    options.add_argument(
        "--archive", help="move files here once both streams have committed them"
    )
    options.add_argument(
        "--keep-files", type=int, default=KEPT_FILES, help="newest never archived"
    )
    options.add_argument(
        "--compact-every", type=int, default=COMPACT_EVERY, help="metrics batches"
    )

    command(monitor, _stream_options, _window_options)
    command(close, _stream_options)

    options = command(follow, _stream_options)
    options.add_argument("table", choices=LIVE_TABLES)
    options.add_argument(
        "--archive", help="move consumed files here; only for a sole reader"
    )

    options = command(show, _result_options)
    options.add_argument("table", choices=LIVE_TABLES)
    options.add_argument("--output", required=True, help="output folder of the stream")

    options = command(dashboard, _result_options)
    options.add_argument("part", choices=_DASHBOARD_PARTS)
    options.add_argument("--output", required=True, help="output folder of the service")
    options.add_argument(
        "--actions", nargs="*", default=ACTION_TYPES, help="actions drawn as edges"
    )

    options = command(publish)
    options.add_argument("--events", required=True, help="Parquet table of events")
    options.add_argument(
        "--landing", required=True, help="folder that receives the files"
    )

    command(jobs)

    options = command(run, _result_options)
    options.add_argument(
        "job", choices=get_all_jobs(), metavar="JOB", help="a name listed by 'jobs'"
    )
    options.add_argument("--data", required=True, help="folder with the input tables")
    options.add_argument(
        "--output", help="keep the tables that the job writes in this folder"
    )
    return parser


def _stream_options(options: ArgumentParser) -> None:
    usual = StreamSettings()
    options.add_argument(
        "--input", required=True, help="landing folder with *.json files"
    )
    options.add_argument(
        "--output", required=True, help="folder for the written tables"
    )
    options.add_argument(
        "--checkpoint", required=True, help="folder for read positions and state"
    )
    options.add_argument(
        "--max-files", type=int, default=usual.max_files, help="files per batch"
    )
    options.add_argument(
        "--trigger", type=float, default=usual.trigger_seconds, help="in seconds"
    )
    options.add_argument(
        "--drain", action="store_true", help="read what is there, then end"
    )


def _window_options(options: ArgumentParser) -> None:
    usual = WindowSettings()
    options.add_argument(
        "--window", type=int, default=usual.length_seconds, help="in seconds"
    )
    options.add_argument(
        "--slide", type=int, default=usual.slide_seconds, help="in seconds"
    )
    options.add_argument(
        "--lateness", type=int, default=usual.lateness_seconds, help="in seconds"
    )


def _result_options(options: ArgumentParser) -> None:
    options.add_argument("--save", help="write all rows as Parquet to this new folder")
    options.add_argument(
        "--rows", type=int, default=50, help="rows to print without --save"
    )


def _create_stream_session(args: Namespace) -> SparkSession:
    spark = build_session(master=args.master)
    check_resumable(spark, args.output, args.checkpoint)
    return spark


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.max_files, args.trigger, args.drain)


def _windows(args: Namespace) -> WindowSettings:
    return WindowSettings(args.window, args.slide, args.lateness)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


@contextmanager
def _stop_on_signals() -> Iterator[Event]:
    stop = Event()
    earlier = {
        number: signal.signal(number, lambda *_: stop.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for number, handler in earlier.items():
            signal.signal(number, handler)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketweave").setLevel(logging.INFO)
    with scratch_scope():
        args.action(args)
