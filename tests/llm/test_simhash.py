"""SimHash fingerprints, near-duplicate pairs and groups match a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketweave.llm import simhash
from marketweave.session import session_options
from marketweave.settings import TILE_ROWS
from tests.llm.corpus import (
    documents,
    generate_edge_case_documents,
    generate_text,
    reference_shingle_hashes,
)
from tests.support import frame, rows


def reference_simhash(text):
    hashes = reference_shingle_hashes(text, 3)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return {
        frozenset((a, b))
        for a, b in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def reference_groups(fingerprints):
    groups = {fp: {fp} for fp in fingerprints}
    for a, b in pairs_within_hamming_distance(groups, 2):
        groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


@pytest.mark.parametrize(("distance", "segments"), [(0, 2), (2, 2), (2, 3), (5, 2)])
def test_finds_all_pairs_in_skewed_buckets(spark, distance, segments):
    rng = random.Random(7)
    fingerprints = {0, -1, -(2**63), 2**63 - 1, 1 << 31, 1 << 32}
    for bits in (range(64), range(32, 42), range(25, 37), range(56, 64)):
        base_hash = rng.getrandbits(64)
        flips = [rng.sample(bits, rng.randint(0, 4)) for _ in range(90)]
        fingerprints |= {
            (base_hash ^ sum(1 << bit for bit in flip)) - 2**63 for flip in flips
        }
    with session_options(spark, {TILE_ROWS.key: "4"}):
        fingerprints_df = frame(spark, zip(fingerprints), "simhash long").coalesce(2)
        pairs_df = simhash.find_near_duplicate_pairs(
            fingerprints_df, distance, segments
        )
    assert set(map(frozenset, rows(pairs_df))) == pairs_within_hamming_distance(
        fingerprints, distance
    )


def test_shared_segment_does_not_cause_quadratic_work(spark):
    # 300,000 fingerprints with identical low 32 bits and a pairwise Hamming distance of at least 2.
    fingerprint_col = F.expr("shiftleft(id * 2 + bit_count(id) % 2, 40)").alias(
        "simhash"
    )
    assert (
        simhash.find_near_duplicate_pairs(
            spark.range(300_000).select(fingerprint_col), max_distance=1
        ).count()
        == 0
    )


@pytest.fixture(scope="module")
def corpus():
    """Build edge-case rows and a chain of one-word edits, along with their expected results."""
    rng = random.Random(2)
    input_rows = generate_edge_case_documents(long_words=3_000)
    words = generate_text(rng, 1_500).split()
    for i in range(40):
        words[rng.randrange(len(words))] = "edited"
        input_rows.append((1000 - i, " ".join(words), None, "chain"))
    fingerprints = [reference_simhash(row[1]) for row in input_rows]
    groups = reference_groups(fingerprints)
    assert any((a ^ b).bit_count() > 2 for a in groups for b in groups[a])
    member_ids = (
        [
            r[0]
            for r, other_fp in zip(input_rows, fingerprints)
            if other_fp in groups[fp]
        ]
        for fp in fingerprints
    )
    component_ids = [min(set(ids) - {None}, default=None) for ids in member_ids]
    return input_rows, fingerprints, groups, component_ids


def test_component_id_is_smallest_connected_doc_id(at_scale, corpus):
    input_rows, fingerprints, _, component_ids = corpus
    groups_df = simhash.find_near_duplicate_groups(
        documents(at_scale, input_rows, "simhash", "first")
    )
    actual_df = groups_df.select(
        "doc_id", simhash.simhash_to_hex(F.col("simhash")), "component_id"
    )
    expected = [
        (row[0], f"{fp:016x}", component_id)
        for row, fp, component_id in zip(input_rows, fingerprints, component_ids)
    ]
    assert Counter(rows(actual_df)) == Counter(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark, corpus):
    input_rows, fingerprints, groups, component_ids = corpus
    docs_df = documents(spark, input_rows, "simhash", "_identity", "first")
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(deduped_rows := rows(deduped_df)) <= set(rows(docs_df))
    actual = Counter(
        (min(groups[reference_simhash(row[1])]), row[0]) for row in deduped_rows
    )
    assert actual == Counter(
        {
            (min(groups[fp]), component_id)
            for fp, component_id in zip(fingerprints, component_ids)
        }
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []
