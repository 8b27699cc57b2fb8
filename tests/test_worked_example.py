"""Tests of metrics, graph and dashboard output against hand-computed results for six events."""

import pytest

from marketweave.model import METRIC_UPDATES
from marketweave.operators import components, dashboard, graph
from marketweave.operators.graph_quality import audit_integrity
from marketweave.operators.metrics import window_metrics
from marketweave.settings import WindowSettings
from marketweave.sources.tables import empty_table
from tests.support import at, event, frame, rows


@pytest.fixture
def events(spark):
    return frame(
        spark,
        [
            event(0, "u1", "p1", "s1", "AIME", 100.0, city="Ash", cat="House"),
            event(10, "u1", "p1", "s1", "AIME", 100.01, city="Ash", cat="House"),
            event(29, "u2", "p1", "s1", "VOUT", 50.0, city="Birch", cat="Flat"),
            event(30, "u1", "p2", "s2", "AIME", None, city="Cedar", cat="House"),
            event(59, "u2", "p2", "s1", "ACHAT", 300.0, city="Birch", cat="House"),
            event(60, "u3", "p3", "s3", "AIME", 20.0, city=None, cat=None),
        ],
    )


def test_each_event_is_counted_in_two_sliding_windows(events):
    metrics = window_metrics(events, exact_counts=True).drop("window_end")
    assert rows(metrics) == [
        (at(-30), "Flat", "VOUT", 1, 50.0, 50.0, 1, 1),
        (at(-30), "House", "AIME", 2, 100.01, 200.01, 1, 1),
        (at(0), "Flat", "VOUT", 1, 50.0, 50.0, 1, 1),
        (at(0), "House", "ACHAT", 1, 300.0, 300.0, 1, 1),
        (at(0), "House", "AIME", 3, 100.01, 200.01, 1, 2),
        (at(30), None, "AIME", 1, 20.0, 20.0, 1, 1),
        (at(30), "House", "ACHAT", 1, 300.0, 300.0, 1, 1),
        (at(30), "House", "AIME", 1, None, None, 1, 1),
        (at(60), None, "AIME", 1, 20.0, 20.0, 1, 1),
    ]


def test_window_length_and_slide_are_configurable(events):
    metrics = window_metrics(
        events, WindowSettings(length_seconds=60, slide_seconds=60)
    )
    totals = metrics.groupBy("window_start", "window_end").sum("action_count")
    assert rows(totals) == [(at(0), at(60), 5), (at(60), at(120), 1)]


def test_degrees_count_parallel_action_edges_and_deduplicate_offers(events):
    assert rows(graph.degrees(graph.build_edges(events)).drop("degree")) == [
        ("p1", 0, 4),
        ("p2", 0, 4),
        ("p3", 0, 2),
        ("s1", 2, 0),
        ("s2", 1, 0),
        ("s3", 1, 0),
        ("u1", 3, 0),
        ("u2", 2, 0),
        ("u3", 1, 0),
    ]


def test_graph_has_two_connected_components(events):
    labelled_vertices = components.label_vertices(*graph.build_graph(events))
    assert rows(components.compute_component_sizes(labelled_vertices)) == [
        ("p1", 8),
        ("p3", 3),
    ]


def test_panel_metrics_count_vertex_rows_not_distinct_ids(events):
    assert rows(dashboard.compute_panel_metrics(graph.build_graph(events))) == [
        ("actions", "ACHAT", 1),
        ("actions", "AIME", 4),
        ("actions", "VOUT", 1),
        ("cities", "Ash", 1),
        ("cities", "Birch", 1),
        ("cities", "Cedar", 1),
        ("kpi", "edges", 10),
        ("kpi", "products", 4),
        ("kpi", "sellers", 3),
        ("kpi", "users", 4),
    ]


def test_dashboard_shows_only_zero_kpis_for_graph_without_edges(spark, events):
    vertices, edges = graph.build_graph(events)
    edgeless_graph = graph.Graph(vertices, edges.limit(0))
    dashboard_df = dashboard.figures(edgeless_graph, empty_table(spark, METRIC_UPDATES))
    assert rows(dashboard_df.select("panel", "value")) == [("kpi", 0)] * 4


def test_action_filter_always_retains_offer_edges(events):
    edges = graph.build_edges(events)
    assert [
        graph.filter_edges_by_action(edges, actions).count()
        for actions in (["ACHAT"], [])
    ] == [5, 4]


def test_subgraph_preserves_parallel_edges_without_join_fanout(events):
    vertices, edges = graph.build_graph(events)
    selected_vertices = vertices.filter(vertices.id.isin("u1", "s1", "p1"))
    assert rows(graph.filter_edges_by_vertices(edges, selected_vertices)) == [
        ("s1", "p1", "PROPOSE"),
        ("u1", "p1", "AIME"),
        ("u1", "p1", "AIME"),
    ]


def test_duplicate_vertex_rows_are_not_multi_label_violations(events):
    vertices, edges = graph.build_graph(events)
    violations = dict(
        rows(audit_integrity(graph.Graph(vertices.union(vertices), edges)))
    )
    assert violations.pop("multi_label_id") == 2
    assert set(violations.values()) == {0}
