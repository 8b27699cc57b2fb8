"""Test that neighbour sums match a dense matrix product with little cross-block communication."""

from unittest.mock import patch

import numpy as np
import pytest

from marketweave.learning.embeddings import embed_vertices
from marketweave.operators import graph, neighbour_sums
from marketweave.operators.propagation import pagerank
from marketweave.session import session_options
from marketweave.settings import BLOCK_LINKS
from tests.support import event, frame, rows


@pytest.fixture
def markets(spark):
    """Return events for 40 markets of 6 users and 5 products, each with one edge to the next."""
    edges = [
        (f"{m}/{u}", f"{m}/{p}") for m in range(40) for u in range(6) for p in range(5)
    ]
    edges += [(f"{m}/0", f"{m + 1}/0") for m in range(39)]
    return frame(
        spark, [event(user=f"u{u}", product=f"p{p}", seller=None) for u, p in edges]
    )


@pytest.fixture
def ports(spark):
    """Force small graph blocks and record the number of ports (message slots) between them."""
    port_counts = []
    original_lay_out = neighbour_sums._lay_out

    def lay_out_spy(links):
        layout_df, block_count = original_lay_out(links)
        port_counts.extend(
            count
            for (per_peer,) in rows(layout_df.select("ports"))
            for count in per_peer
        )
        return layout_df, block_count

    with (
        session_options(spark, {BLOCK_LINKS.key: "250"}),
        patch.object(neighbour_sums, "_lay_out", lay_out_spy),
    ):
        yield port_counts


def build_adjacency_matrix(events_df):
    ids, indices = np.unique(
        rows(graph.build_neighbour_pairs(events_df)), return_inverse=True
    )
    adjacency = np.zeros((len(ids), len(ids)))
    adjacency[tuple(indices.reshape(-1, 2).T)] = 1
    return adjacency


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_embeddings_match_dense_reference_with_few_cross_block_messages(markets, ports):
    adjacency = build_adjacency_matrix(markets)
    ids_df = graph.sightings(markets).select("id").distinct()
    initial_df = ids_df.selectExpr("id", *(f"hash(id, 'x{dim}')" for dim in range(16)))
    vectors = np.array([row[1:] for row in rows(initial_df)], float)
    for _ in range(6):
        messages = l2_normalize(vectors) / np.sqrt(adjacency.sum(axis=1, keepdims=True))
        vectors = messages + adjacency @ messages
    actual = np.array([row[2] for row in rows(embed_vertices(markets))])
    assert actual == pytest.approx(l2_normalize(vectors), abs=5.1e-7)
    assert 0 < sum(ports) < adjacency.sum() / 10


def test_pagerank_matches_dense_reference_with_few_cross_block_messages(
    markets, ports, monkeypatch
):
    monkeypatch.setattr(neighbour_sums, "_ITERATIONS_PER_STORE", 12)
    adjacency = build_adjacency_matrix(markets)
    scores = np.ones(len(adjacency))
    for _ in range(20):
        scores = 0.15 + 0.85 * adjacency @ (scores / adjacency.sum(axis=1))
    actual = rows(pagerank(graph.build_neighbour_pairs(markets)))
    assert [row[1] for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row[2] for row in actual] == pytest.approx(scores, rel=1e-12)
    assert 0 < sum(ports) < adjacency.sum() / 10
