"""Tests for automaton parsing against brute force and language identification on held-out text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketweave.llm import jobs, language
from marketweave.llm.words import utf8_bytes
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_edge_case_documents,
    generate_text,
)
from tests.support import to_records, rows


def brute_force_phrases(text, reference):
    num_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_count_matches_brute_force(reference, text):
    input_bytes = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]
    actual = language.Automaton.of(reference.encode()).count_phrases(
        input_bytes, np.array([False])
    )
    assert actual.tolist() == [brute_force_phrases(text, reference)]


def test_windowed_parsing_matches_single_pass():
    rng = random.Random(5)
    normalized = language.normalize(
        pa.array([generate_text(rng, num_words) for num_words in (400, 1, 60, 900)])
    )
    training_text, *texts = normalized.as_binary().to_pylist()
    reference = training_text + b"x" * 7
    # Cover a phrase spanning many windows, and repeated characters whose parses never synchronize.
    texts += [
        b"",
        training_text,
        b"x" * 256,
        b"x" * 257,
        b"x" * 3000,
        training_text[:700] + b"?" + training_text[300:],
    ]
    automaton = language.Automaton.of(reference)
    model = language.LanguageModel({"north": automaton})
    entropies = model.entropies(utf8_bytes(pa.array([text.decode() for text in texts])))
    phrase_counts = entropies[:, 0] * list(map(len, texts)) / automaton.phrase_bits
    assert phrase_counts.tolist() == pytest.approx(
        [brute_force_phrases(text, reference) for text in texts]
    )


def test_normalize_keeps_only_letters_and_word_boundaries():
    texts = language.normalize(pa.array(["Ab, 12 CÉ", "", "!x", "y", "  "]))
    assert texts.as_binary().to_pylist() == ["ab cé".encode(), b"", b"x", b"y", b""]


def test_edge_case_predictions_are_valid_and_depend_only_on_text(spark):
    df = documents(
        spark, generate_edge_case_documents(), "score", "lang_pred", "_fields"
    )
    model = language.fit_language_model(df)
    predictions = to_records(language.identify_language(df, model))
    assert len(predictions) == len(generate_edge_case_documents())
    for row in predictions:
        single_prediction = model.identify(pa.array([row["text"] or ""]))[0].as_py()
        assert {name: row[name] for name in single_prediction} == single_prediction
        if not any(map(str.isalpha, row["text"] or "")):
            assert single_prediction == {"lang_pred": "und", "score": 0}
        else:
            assert row["lang_pred"] in ([row["lang"]] if row["lang"] else SYLLABLES)
            assert (0.9 if row["lang"] else 0) < row["score"] <= 1
    filtered_df = language.filter_by_language_score(df, model)
    assert filtered_df.columns == df.columns
    assert filtered_df.count() == sum(row["score"] >= 0.2 for row in predictions)

    rng = random.Random(3)
    texts = [
        generate_text(rng, 300, "south") + generate_text(rng, 900, "north"),
        "未知の言語です" * 40,
    ]
    mostly_north, unknown = model.identify(pa.array(texts)).to_pylist()
    assert mostly_north["lang_pred"] == "north"
    assert unknown["score"] < 0.01


def test_ties_are_broken_alphabetically(spark):
    model = language.fit_language_model(
        documents(spark, [(1, "abc", "b", ""), (2, "abc", "a", "")])
    )
    (prediction,) = model.identify(pa.array(["abc"])).to_pylist()
    assert prediction == {"lang_pred": "a", "score": pytest.approx(0.5, abs=1e-4)}


def test_empty_model_predicts_und_and_drops_only_texts_without_letters(spark):
    model = language.fit_language_model(documents(spark, []))
    df = documents(spark, [(1, "words", None, None), (2, "123", None, None)])
    assert (
        rows(language.identify_language(df, model).select("lang_pred"))
        == [("und",)] * 2
    )
    assert rows(language.filter_by_language_score(df, model)) == [
        (1, "words", None, None)
    ]
    assert rows(language.identify_language(documents(spark, []), model)) == []


def test_accuracy_on_held_out_documents(spark, medium_data):
    labelled_df = jobs.read_table(spark, medium_data, "documents").filter(
        "n_chars >= 100"
    )
    predictions = to_records(
        jobs.predict_languages(spark, medium_data).join(labelled_df, "doc_id")
    )
    is_correct = [
        row["lang_pred"] == row["lang"] for row in predictions if row["held_out"]
    ]
    assert len(is_correct) > 250
    assert np.mean(is_correct) > 0.98


@pytest.mark.parametrize("near_copies", [0, 60])
def test_rejects_unseen_language_in_known_script(spark, near_copies):
    rng = random.Random(4)
    base_text = generate_text(rng, 100)
    labelled = [
        (generate_text(rng, 100, lang), lang)
        for lang in ("north", "south")
        for _ in range(35)
    ]
    labelled += [
        (f"{base_text} {generate_text(rng, 3)}", "north") for _ in range(near_copies)
    ]
    model = language.fit_language_model(
        documents(spark, [(n, *row, "web") for n, row in enumerate(labelled)])
    )
    # Reverse text in a training language to simulate an unseen language with the same alphabet.
    unseen = [
        generate_text(rng, num_words, "south")[::-1] for num_words in (40, 100, 1000)
    ]
    monolingual = [
        generate_text(rng, n, lang)
        for lang in ("north", "south")
        for n in (1, 5, 40, 1000)
    ]
    multilingual = [
        " ".join(generate_text(rng, 10, lang) for lang in ("north", "south") * 8),
        f"{generate_text(rng, 200)} {unseen[1]}",
        f"{generate_text(rng, 200)} {generate_text(rng, 50, 'east')}",
    ]
    df = documents(
        spark, [(0, text, None, None) for text in unseen + monolingual + multilingual]
    )
    filtered = to_records(language.filter_by_language_score(df, model))
    assert sorted(row["text"] for row in filtered) == sorted(monolingual + multilingual)
