"""Tests that pipeline stages process their full input and job results match operator output."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from marketweave.llm import jobs, jobs_sql
from marketweave.sources.scratch import materialize
from tests.llm.corpus import documents, generate_edge_case_documents, generate_text
from tests.support import assert_same_table, frame, to_records, rows, run_sql

CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "simhash",
    "rate",
    "copies",
    "length",
    "row",
    "a.b",
)


def write_data_folder(spark, data_dir, input_rows, labels):
    documents(spark, input_rows, *CONFLICTING_COLUMNS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    frame(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows(spark, tmp_path, tokenize):
    rng = random.Random(11)
    languages = ["north"] * 70 + ["south"] * 20
    clean = [
        (n, generate_text(rng, 200, lang), lang, "web")
        for n, lang in enumerate(languages)
    ]
    # Synthetic low-quality text, text in an unlabelled script, and case-insensitive duplicates.
    low_quality = [
        (100 + n, generate_text(rng, 99).replace(" ", " | "), "north", "web")
        for n in range(12)
    ]
    unknown_script = [(200, generate_text(rng, 200, "east"), None, "web")]
    duplicates = [clean[0], (300, clean[1][1].replace("B", "b"), "north", "mirror")]
    labels = [(row[0], int(row in clean)) for row in (clean + low_quality)[::2]]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [*clean, *low_quality, *unknown_script, *duplicates, (None,) * 4],
        labels,
    )

    docs_df = jobs.read_table(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
        results.append(rows(docs_df))
    *filtered, resampled, _ = results
    for actual, expected in zip(
        filtered, [clean + unknown_script + duplicates, clean + duplicates, clean]
    ):
        assert Counter(actual) == Counter(
            (*row, *CONFLICTING_COLUMNS) for row in expected
        )
    assert len(set(resampled)) == len(resampled) and set(resampled) < set(filtered[-1])
    # The small domain is kept in full; the large one is downsampled to 3.5 ** 0.7 times that size.
    expected_counts = {"south": 20, "north": pytest.approx(48.1, abs=9)}
    assert Counter(row[2] for row in resampled) == expected_counts
    token_counts = [(row[0], len(tokenize(row[1]))) for row in resampled]
    assert rows(docs_df.groupBy("doc_id").sum("length")) == token_counts


@pytest.mark.parametrize(
    "table", [[], generate_edge_case_documents()], ids=["empty", "odd"]
)
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, table):
    packed = to_records(
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, table, []))
    )
    assert bool(packed) == bool(table)
    assert len({(row["sequence_id"], row["offset"]) for row in packed}) == len(packed)


def test_warc_round_trip_matches_reference_sql(spark, small_data):
    expected = run_sql(small_data, jobs_sql.ARCHIVED_PAGES)
    assert_same_table(jobs.round_trip_warc_pages(spark, small_data), expected)


def test_checksums_match_stored_token_ids_and_texts(spark, small_data, tokenize):
    input_rows = rows(
        jobs.read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    serialized_ids = [
        b"".join(n.to_bytes(4, "little") for n in tokenize(text))
        for _, text in input_rows
    ]
    stored_df = jobs.round_trip_token_ids(spark, small_data).select(
        "doc_id", "ids_crc32"
    )
    assert rows(stored_df) == [
        (row[0], zlib.crc32(ids)) for row, ids in zip(input_rows, serialized_ids)
    ]
    sharded_df = jobs.shard_documents(spark, small_data).select("doc_id", "text_crc32")
    assert rows(sharded_df) == [
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in input_rows
    ]
