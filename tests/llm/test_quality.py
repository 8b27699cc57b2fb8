"""Text statistics match a reference implementation, and trees respect monotonic constraints."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketweave.llm import jobs, quality
from marketweave.llm.boosting import fit_forest
from tests.llm.corpus import (
    documents,
    generate_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import frame, to_records, rows

LABELS_SCHEMA = "doc_id long, quality int"


def counted_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aé# \n\r\x0b", max_size=60) | st.text(), min_size=1, max_size=6)
)
def test_text_statistics_match_reference(texts):
    actual = quality.compute_text_statistics(pa.array(texts))
    for i, expected in enumerate(map(counted_plainly, texts)):
        assert {name: actual[name][i] for name in expected} == expected


def test_composite_keys_do_not_overflow():
    large_ids = np.array([0, 1 << 40, 0, 1 << 24])
    assert (
        len(
            set(
                quality._build_composite_keys(
                    large_ids, large_ids[::-1], large_ids
                ).tolist()
            )
        )
        == 4
    )


def test_forest_learns_interaction_and_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    x, y, z = features.T
    labels = (x - y + 0.3 * np.sin(20 * x) > 0) & (z < 0.8)
    unconstrained = fit_forest(features[:2000], labels[:2000].astype(float), [0, 0, 0])
    assert (
        np.mean((unconstrained.probability(features[2000:]) > 0.5) == labels[2000:])
        > 0.95
    )
    constrained = fit_forest(features[:2000], labels[:2000].astype(float), [1, -1, 0])

    def min_probability_delta(forest, shift):
        return (
            forest.probability(features + shift) - forest.probability(features)
        ).min()

    assert min_probability_delta(unconstrained, [0.05, 0, 0]) < -0.1
    assert min_probability_delta(constrained, [0.05, 0, 0]) >= -1e-12
    assert min_probability_delta(constrained, [0, -0.05, 0]) >= -1e-12


def test_scoring_handles_edge_cases_and_base_rule_boundaries(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        ["x"] * 50 + unique_words,
        ["x"] * 51 + unique_words,
    ]
    input_rows = generate_edge_case_documents() + [
        (900 + n, " ".join(w), "edge", None) for n, w in enumerate(boundary_cases)
    ]
    docs_df = documents(spark, input_rows, "kept", "n_words")
    model = quality.fit_quality_model(
        docs_df, frame(spark, [(None, 0), (1, None), (5555, 0)], LABELS_SCHEMA)
    )
    scored_rows = to_records(quality.score_quality(docs_df, model).orderBy("doc_id"))
    assert len(scored_rows) == len(input_rows)
    for row in scored_rows:
        assert counted_plainly(row["text"]).items() <= row.items()
        assert (row["quality_score"], row["kept"]) == (0.5, not row["base_failed"])
    assert [row["kept"] for row in scored_rows if row["lang"] == "edge"] == [
        False,
        True,
        True,
        False,
    ]
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        sum(row["kept"] for row in scored_rows),
    )
    assert rows(quality.score_quality(documents(spark, []), model)) == []


def test_small_training_set_filters_obvious_junk(spark):
    rng = random.Random(5)
    texts = [generate_text(rng, 100) for _ in range(60)]
    # Synthetic junk: append symbols to the words of every third text.
    input_rows = [
        (n, t if n % 3 else t.replace(" ", "$$ "), None, None)
        for n, t in enumerate(texts)
    ]
    labels_df = frame(
        spark, [(n, int(n % 3 > 0)) for n in range(30)] + [(0, 1)], LABELS_SCHEMA
    )
    model = quality.fit_quality_model(documents(spark, input_rows), labels_df)
    filtered_df = quality.filter_by_quality(documents(spark, input_rows), model)
    assert rows(filtered_df.select("doc_id")) == [(n,) for n in range(60) if n % 3]


def test_model_predicts_held_out_labels(spark, medium_data):
    docs_df, labels_df = (
        jobs.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = quality.score_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = [
        row["kept"] == row["quality"]
        for row in to_records(scored_df)
        if not row["base_failed"]
    ]
    assert len(is_correct) > 150
    assert np.mean(is_correct) > 0.98
