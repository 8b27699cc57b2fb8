"""Registry of ready-to-run jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketweave.plans import (
    audience,
    dashboard,
    event_streams,
    graph,
    graph_streams,
    landing,
    market,
    metric_streams,
    metrics,
    models,
    moderation,
    network,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_GROUPS = (
    landing,
    metrics,
    graph,
    dashboard,
    network,
    market,
    audience,
    models,
    moderation,
    metric_streams,
    graph_streams,
    event_streams,
)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by ``<group>.<function>``, e.g. ``network.pagerank``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": func
        for module in _JOB_GROUPS
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def writes_tables(job: Job) -> bool:
    """Return whether a job writes tables, as indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters
