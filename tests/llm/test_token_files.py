"""Token ids match the tokenizer's output and round-trip through the range coder and token files."""

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketweave.llm import tokens
from marketweave.llm.range_coder import CorruptBlockError, decode_block, encode_block
from marketweave.llm.token_files import read_index, read_token_files, write_token_files
from marketweave.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_ids,
    generate_edge_case_documents,
)
from tests.support import rows


def as_lists(ids):
    return ids.as_lists().to_pylist()


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("aZéÉßÿ×µ 1.,!'s\n<|>\u0301") | st.text(), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, tokenize, texts):
    assert as_lists(vocabulary.encode(pa.array(texts, pa.string()))) == list(
        map(tokenize, texts)
    )


def test_cache_eviction_does_not_change_token_ids(vocabulary, tokenize, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 3)
    for _ in range(2):
        assert as_lists(vocabulary.encode(pa.array(EDGE_CASE_TEXTS))) == list(
            map(tokenize, EDGE_CASE_TEXTS)
        )


def test_plain_word_fast_path_is_enabled(vocabulary):
    assert tokens._get_encoder(vocabulary.definition).encode.__self__._plain_words


def test_case_and_punctuation_variants_share_one_cache_entry(vocabulary, tokenize):
    cache = tokens._WordIdCache(
        Tokenizer.from_str(vocabulary.definition), plain_words=True
    )
    text = "Étendre étendre, ÉTENDRE. étendre. Étendre,"
    assert as_lists(cache.encode(pa.array([text]))) == [tokenize(text)[:-1]]
    assert [word.decode() for word in cache if len(word) > 1] == ["étendre"]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    bpe_vocabulary = Vocabulary.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=50_256
    )
    encode = Tokenizer.from_str(bpe_vocabulary.definition).encode
    expected = [
        encode(text or "", add_special_tokens=False).ids + [50_256]
        for text in EDGE_CASE_TEXTS
    ]
    assert as_lists(bpe_vocabulary.encode(pa.array(EDGE_CASE_TEXTS))) == expected


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=60))
def test_block_encoding_round_trips(ids):
    assert decode_block(encode_block(np.array(ids))).tolist() == ids


def generate_token_ids(order, size=150_000):
    """Generate ids from 0 to 63, about 90% of them determined by the previous ``order`` ids."""
    rng = np.random.default_rng(order)
    transitions = rng.integers(64, size=(64,) * order)
    ids = rng.integers(64, size=size).tolist()
    if order == 1:
        transitions = rng.permutation(64)
    for i in np.flatnonzero(rng.random(size) < 0.9)[order:].tolist():
        ids[i] = int(transitions[tuple(ids[i - order : i])])
    return np.array(ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_range_coder_learns_each_context_order(order):
    ids = generate_token_ids(order)
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    # The source entropy is 1.05 bits per id; coding without context needs nearly 6.
    assert 8 * len(block) / len(ids) < 1.6


def test_random_ids_encode_with_low_overhead():
    ids = np.random.default_rng(0).integers(1 << 12, size=200_001)
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    assert 8 * len(block) / len(ids) < 12.5


def test_detects_block_corruption_at_any_offset():
    block = encode_block(np.arange(40) % 7)
    # Simulate corruption: flip a bit in each byte in turn, and truncate at each offset.
    flipped = (
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupted in [*flipped, *(block[:i] for i in range(len(block)))]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)


def test_token_files_store_all_rows_in_doc_id_order(
    at_scale, vocabulary, tokenize, tmp_path
):
    input_rows = generate_edge_case_documents()
    output_dir = str(tmp_path / "ids with spaces")
    write_token_files(
        documents(at_scale, input_rows, "ids", "start"), output_dir, vocabulary, 9_000
    )
    stored_rows = rows(
        read_token_files(at_scale, output_dir).select(
            "start", "doc_id", "n_tokens", "ids"
        )
    )
    sorted_rows = sorted(
        input_rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    token_ids = [tokenize(row[1]) for row in sorted_rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (offset, row[0], len(ids), ids)
        for offset, row, ids in zip(offsets, sorted_rows, token_ids)
    ]
    assert [(*row[:3], unpack_ids(row[3])) for row in stored_rows] == expected
    assert read_index(at_scale, output_dir).select("file").distinct().count() == 3


def test_rejects_existing_output_and_corrupt_files(spark, vocabulary, tmp_path):
    docs_df = documents(spark, [(1, "some words " * 50, None, None)])
    write_token_files(docs_df, str(tmp_path), vocabulary)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), vocabulary)
    (file,) = tmp_path.glob("*.ids")
    # Simulate corruption: flip a bit in the last byte.
    file.write_bytes(file.read_bytes()[:-1] + bytes([file.read_bytes()[-1] ^ 1]))
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_store(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert rows(read_token_files(spark, str(tmp_path))) == []
