"""Tests for building, merging and comparing sketches (low hashes, or all hashes for short texts)."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketweave.llm import fingerprints
from marketweave.llm.shingles import hash_shingles
from tests.llm.corpus import (
    documents,
    generate_edge_case_documents,
    generate_text,
    reference_shingle_hashes,
    reference_sketch,
)
from tests.support import frame, to_records, rows


def reference_sketch_hashes(text):
    return sorted(
        {value for value in reference_shingle_hashes(text, 5) if value < 2**61}
    )


@pytest.mark.parametrize("width", [1, 3, 12])
def test_shingle_hashes_match_reference(width):
    texts = [row[1] or "" for row in generate_edge_case_documents(long_words=40_000)]
    actual = hash_shingles(pa.array(texts), width).as_lists().to_pylist()
    assert actual == [reference_shingle_hashes(text, width) for text in texts]


def test_sketches_round_trip_and_merge_on_edge_case_rows(spark):
    sketched_df = fingerprints.with_sketch(
        documents(spark, generate_edge_case_documents(), "sketch")
    )
    restored = fingerprints.sketch_from_json(
        fingerprints.sketch_to_json(F.col("sketch"))
    )
    records = to_records(sketched_df.withColumn("restored", restored))
    assert len(records) == len(generate_edge_case_documents())
    assert all(
        row["sketch"] == row["restored"] == reference_sketch(row["text"])
        for row in records
    )
    # Only the unlabelled group consists entirely of short texts, so it keeps every hash.
    expected = {
        (None, None, n)
        for row in records
        if not row["lang"]
        for n in row["sketch"]["hashes"]
    }
    for row in filter(lambda row: row["lang"], records):
        expected |= {
            (row["lang"], 2**61 - 1, value)
            for value in reference_sketch_hashes(row["text"])
        }
    assert (
        set(rows(fingerprints.merge_sketches_by_group(sketched_df, "lang"))) == expected
    )
    assert rows(fingerprints.with_sketch(documents(spark, []))) == []


def test_estimates_similarity_for_texts_of_very_different_lengths(spark):
    rng = random.Random(6)
    quote = generate_text(rng, 800)
    unrelated = generate_text(rng, 800, "south")
    book = generate_text(rng, 80_000)
    book = f"{book} {quote}"
    pairs = [
        (quote, book),
        (f"{quote} {unrelated}", book),
        (unrelated, book),
        (None, ""),
        (None, book),
    ]
    pairs_df = frame(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    operations = fingerprints.containment, fingerprints.resemblance, fingerprints.merge
    result_df = pairs_df.withColumns(
        {name: fingerprints.sketch(spark, name) for name in "ab"}
    ).select("n", *(operation(a, b) for operation in operations))
    _, containment, resemblance, merged = zip(*rows(result_df))
    assert containment == (1, pytest.approx(0.5, abs=0.1), 0, 1, 0)
    assert resemblance == (
        pytest.approx(0.01, abs=0.003),
        pytest.approx(0.01, abs=0.003),
        0,
        1,
        0,
    )
    assert merged[2]["hashes"] == sorted(
        reference_sketch_hashes(unrelated) + reference_sketch_hashes(book)
    )
    assert merged[3:] == (reference_sketch(""), reference_sketch(book))


def build_sketch_pairs(spark, pairs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = frame(spark, indexed_pairs, "n int, part string, whole string")
    return pairs_df.withColumns(
        {
            "a": fingerprints.sketch(spark, "part"),
            "b": fingerprints.sketch(spark, "whole"),
        }
    )


def test_similarity_is_exact_for_short_and_repetitive_texts(spark):
    rng = random.Random(7)
    texts = [generate_text(rng, num_words) for num_words in range(1, 30)] + [
        "la mi " * 300,
        "so te " * 300,
    ]
    pairs = [*zip(texts, texts[1:]), *((text, f"{text} dor vik") for text in texts)]
    a, b = F.col("a"), F.col("b")
    measures = fingerprints.resemblance(a, b), fingerprints.containment(a, b)
    for n, *actual in rows(build_sketch_pairs(spark, pairs).select("n", *measures)):
        left, right = (set(reference_shingle_hashes(text, 5)) for text in pairs[n])
        assert actual == pytest.approx(
            [len(left & right) / len(base_set) for base_set in (left | right, left)]
        )


def test_containment_detects_short_quote_in_long_text(spark):
    rng = random.Random(8)
    quotes = [generate_text(rng, 6, "south") for _ in range(40)]
    book = " ".join([generate_text(rng, 2000), *quotes[:20]])
    pairs_df = build_sketch_pairs(spark, [(quote, book) for quote in quotes])
    a = F.col("a")
    b = F.col("b")
    result_df = fingerprints.with_containment(pairs_df, a, b, "whole")
    actual = rows(result_df.select("n", "containment", fingerprints.containment(a, b)))
    _, exact, estimated = zip(*actual)
    assert exact == (1,) * 20 + (0,) * 20
    assert estimated == tuple(
        n if reference_sketch_hashes(text) else None for n, text in zip(exact, quotes)
    )
    assert set(estimated) == {None, 0, 1}
