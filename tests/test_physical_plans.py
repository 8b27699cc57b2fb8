"""Check the physical plans of batch jobs, including their intermediate table writes."""

import re
from contextvars import ContextVar
from unittest.mock import patch

import pytest

from marketweave.operators.metrics import window_metrics
from marketweave.plans import dashboard, graph, market, metrics
from marketweave.plans.catalog import get_all_jobs
from marketweave.plans.inputs import interactions
from marketweave.sources import tables
from marketweave.sources.scratch import scratch_scope
from tests.support import side_by_side

BATCH_JOBS = {
    name: job for name, job in get_all_jobs().items() if "streams." not in name
}

PLAN_ANTIPATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python run row by row": r"BatchEvalPython",
    "a whole group handed to Python": r"FlatMapGroupsIn",
    "a sort in one task": r"Sort [^\n]*\n[^\n]*Exchange SinglePartition",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().simpleString()


@pytest.fixture(scope="module")
def job_plans(request, spark, awkward_data):
    write_plans = ContextVar("written")
    table_writer = tables.table_writer

    def capture_write_plan(df):
        # Micro-batches run in a Spark-managed thread, outside the job's context.
        write_plans.get([]).append(get_physical_plan(df))
        return table_writer(df)

    def collect_plans(name):
        write_plans.set([])
        with scratch_scope():
            return "".join(
                [
                    get_physical_plan(BATCH_JOBS[name](spark, awkward_data)),
                    *write_plans.get(),
                ]
            )

    with patch.object(tables, "table_writer", capture_write_plan):
        with side_by_side(request, collect_plans) as futures:
            yield futures


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_scalability_antipatterns(request, job_plans, name):
    plans = job_plans[request.node.nodeid].result()
    assert "FileScan" in plans
    assert [
        label
        for label, pattern in PLAN_ANTIPATTERNS.items()
        if re.search(pattern, plans)
    ] == []


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (metrics.action_counts, {"event_time", "product_cat", "action_type"}),
        (graph.offer_edges, {"seller_id", "product_id"}),
        (market.user_retention, {"event_time", "user_id"}),
        (dashboard.action_mix, {"relationship"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_data, job, columns):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(job(spark, small_data))
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns


def test_action_filter_is_pushed_down(spark, small_data):
    plan = get_physical_plan(dashboard.chosen_edges(spark, small_data))
    assert "PushedFilters: [In(relationship, [ACHAT,PROPOSE])]" in plan


def test_window_metrics_shuffle_once_after_partial_aggregation(spark, small_data):
    plan = get_physical_plan(metrics.activity_metrics(spark, small_data))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_exact_window_metrics_expand_only_for_window_assignment(spark, small_data):
    plan = get_physical_plan(
        window_metrics(interactions(spark, small_data), exact_counts=True)
    )
    assert (plan.count("Expand"), plan.count("Exchange")) == (1, 2)
