"""Test connected components against a reference union-find implementation."""

import random

import pytest

from marketweave.operators.components import (
    ConvergenceError,
    compute_connected_components,
    get_component_ids,
)
from marketweave.session import session_options
from marketweave.settings import BLOCK_LINKS
from tests.support import frame, rows


def union_find(edges):
    parent = {vertex: vertex for edge in edges for vertex in edge if vertex is not None}

    def find_root(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        if None not in edge:
            min_root, max_root = sorted(map(find_root, edge))
            parent[max_root] = min_root
    return sorted((vertex, find_root(vertex)) for vertex in parent)


def make_shuffled_edges(spark, edges):
    return frame(
        spark, random.Random(0).sample(edges, len(edges)), "src string, dst string"
    )


def generate_sparse_graph(seed):
    rng = random.Random(seed)
    ids = [f"v{i}" for i in range(500)] + ["", None, "Ａ", "🏠"]
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(420)]


CHAIN = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(1000)]
GRAPHS = {
    "sparse": generate_sparse_graph(1),
    "chain": CHAIN,
    "hub": [(f"leaf{i}", "zz hub") for i in range(5000)],
    "copies and loops": [("b", "a")] * 500 + [("c", "c"), (None, "d"), (None, None)],
    "code point order": [("🏠", "Ａ")],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_labels_match_union_find_with_default_block_size(spark, name):
    assert rows(
        compute_connected_components(make_shuffled_edges(spark, GRAPHS[name]))
    ) == union_find(GRAPHS[name])


@pytest.mark.parametrize("name", GRAPHS)
def test_labels_match_union_find_with_small_blocks(at_scale, name):
    labels_df = compute_connected_components(
        make_shuffled_edges(at_scale, GRAPHS[name]), max_passes=12
    )
    assert rows(labels_df) == union_find(GRAPHS[name])


def test_component_ids_match_distinct_labels(at_scale):
    expected_ids = {(component,) for _, component in union_find(GRAPHS["sparse"])}
    assert rows(
        get_component_ids(make_shuffled_edges(at_scale, GRAPHS["sparse"]))
    ) == sorted(expected_ids)


def test_converges_with_contraction_only(at_scale):
    with session_options(at_scale, {BLOCK_LINKS.key: "1"}):
        assert rows(
            compute_connected_components(make_shuffled_edges(at_scale, CHAIN[:20]))
        ) == union_find(CHAIN[:20])


def test_raises_if_not_converged_within_max_passes(at_scale):
    with pytest.raises(ConvergenceError):
        compute_connected_components(make_shuffled_edges(at_scale, CHAIN), max_passes=1)
