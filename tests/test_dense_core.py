"""Test that the k-core is exact and is computed without rewriting the graph on every iteration."""

import random
from collections import Counter
from unittest.mock import patch

from marketweave.operators.graph import symmetrize_links
from marketweave.operators.propagation import compute_k_core
from marketweave.sources import scratch
from tests.support import frame, rows


def test_k_core_materializes_edges_once(spark):
    rng = random.Random(0)
    edges = [
        (f"u{user}", f"p{p}") for user in range(60) for p in rng.sample(range(30), 12)
    ]
    # Attach a triangle strip to the core so that pruning removes one vertex at a time.
    strip = ["u0", "u1", *(f"t{i}" for i in range(40))]
    edges += [*zip(strip[1:], strip[2:]), *zip(strip, strip[2:])]
    row_counts, write_table = [], scratch.write_table

    def write_table_spy(*args, **kwargs):
        row_counts.append((df := write_table(*args, **kwargs)).count())
        return df

    with patch.object(scratch, "write_table", write_table_spy):
        actual = rows(
            compute_k_core(
                symmetrize_links(frame(spark, edges, "src string, dst string"))
            )
        )
    degrees = Counter(vertex for edge in edges for vertex in edge)
    core_degrees = Counter(vertex for edge in edges[: 60 * 12] for vertex in edge)
    assert actual == sorted(
        (vertex, count, degrees[vertex]) for vertex, count in core_degrees.items()
    )
    assert [count for count in row_counts if count > len(edges)] == [2 * len(edges)]
