"""Tests that packing places every token exactly once in a near-minimal number of sequences."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketweave.llm import packing
from marketweave.llm.packing_plan import (
    solve_knapsack,
    plan_sequences,
    solve_configurations,
)
from tests.llm.corpus import documents, unpack_ids, generate_edge_case_documents
from tests.support import frame, to_records, rows


def count_packed_sequences(histogram, capacity):
    runs = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for run in runs:
        assert run.count > 0 and 0 < sum(run.lengths) <= capacity
        for length in run.lengths:
            packed_counts[length] += run.count
    assert packed_counts == histogram
    return sum(run.count for run in runs)


@settings(max_examples=100, deadline=None, database=None)
@given(st.dictionaries(st.integers(2, 12), st.floats(0, 5), min_size=1, max_size=4))
def test_knapsack_solution_is_optimal(prices_by_size):
    sizes, prices = map(np.array, zip(*sorted(prices_by_size.items())))
    feasible = [
        counts
        for counts in product(range(7), repeat=len(sizes))
        if sizes @ counts <= 12
    ]
    solution = solve_knapsack(sizes, prices, 12)
    assert sizes @ solution <= 12
    assert prices @ solution == pytest.approx(
        max(prices @ counts for counts in feasible)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 1000), st.integers(1, 9) | st.integers(1, 10**12), max_size=25
    )
)
def test_plan_covers_any_histogram_exactly(histogram):
    total_tokens = sum(length * count for length, count in histogram.items())
    assert count_packed_sequences(histogram, 1000) <= 2 * total_tokens / 1000 + 1


def test_linear_program_is_optimal_on_greedy_worst_case():
    # First-fit decreasing needs 1100 sequences here (Johnson, 1973); the optimum is 900.
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(solve_configurations(histogram, 100).values()) == pytest.approx(
        900, rel=0.01
    )
    assert count_packed_sequences(histogram, 100) == 900


def test_padding_overhead_is_negligible_on_large_corpus():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 200_000).astype(int) % 4096 + 1
    histogram = {
        length: count * 10**6 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_packed_sequences(histogram, 4096) < 1.001 * lengths.sum() * 10**6 / 4096
    )


def test_edge_case_documents_round_trip_through_packing(at_scale, vocabulary, tokenize):
    input_rows = generate_edge_case_documents() + [
        (500, "a " * 511, None, None),
        (501, "a " * 512, None, None),
    ]
    pieces_df = packing.split_into_pieces(
        documents(at_scale, input_rows, "length", "ids"), vocabulary, 512
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumns({"offset": F.lit("x"), "_cell": F.lit(1)}), 512
    )
    sequences = {
        r["sequence_id"]: unpack_ids(r["ids"])
        for r in to_records(packing.assemble_sequences(packed_df))
    }
    placements = rows(
        packed_df.select("sequence_id", "offset", "length", "doc_id", "piece", "start")
    )
    actual = Counter(
        (*piece, *sequences[n][offset : offset + size])
        for n, offset, size, *piece in placements
    )
    expected = Counter(
        (doc_id, start // 512, start, *ids[start : start + 512])
        for doc_id, ids in ((row[0], tokenize(row[1])) for row in input_rows)
        for start in range(0, len(ids), 512)
    )
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 512
    assert len(sequences) <= sum(map(len, sequences.values())) / 512 + 2


def test_offsets_are_contiguous_with_skewed_lengths(spark):
    length = (
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50 + 1).alias("length")
    )
    pieces_df = spark.range(9_000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length
    )
    end_offsets = defaultdict(int)
    packed_df = packing.pack_pieces(pieces_df, 64).select(
        "sequence_id", "offset", "length"
    )
    for sequence_id, offset, size in rows(packed_df):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += size
    assert max(end_offsets.values()) == 64
    assert len(end_offsets) <= 1.005 * sum(end_offsets.values()) / 64


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(
            frame(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 8
        )


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert (
        rows(
            packing.pack_pieces(
                packing.split_into_pieces(documents(spark, []), vocabulary)
            )
        )
        == []
    )
