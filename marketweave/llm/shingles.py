"""Vectorized hashing of word shingles for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from marketweave.llm.words import RaggedArray, spans, split_words, utf8_bytes

# Matches the seed of Spark's xxhash64, so that any shingle hash can be reproduced in SQL.
SEED = 42

# The five primes of the XXH64 specification.
_PRIME64_1 = 0x9E3779B185EBCA87
_PRIME64_2 = 0xC2B2AE3D27D4EB4F
_PRIME64_3 = 0x165667B19E3779F9
_PRIME64_4 = 0x85EBCA77C2B2AE63
_PRIME64_5 = 0x27D4EB2F165667C5


def hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the unsigned XXH64 of each space-joined word shingle, including duplicates.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words yields one
    shingle; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    start_indices = spans(words.offsets[:-1], counts)
    end_indices = np.minimum(
        start_indices + shingle_words, np.repeat(words.offsets[1:], counts)
    )
    empty, space = (pa.scalar(text, words.values.type) for text in ("", " "))
    joined = utf8_bytes(pc.binary_join_element_wise(words.values, empty, space))
    starts = joined.offsets[start_indices]
    return RaggedArray(
        _hash_byte_ranges(
            joined.values, starts, joined.offsets[end_indices] - 1 - starts
        ),
        counts,
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges, vectorizing large groups of equal length for a 10x speedup."""
    hashes = np.empty(len(starts), np.uint64)
    order = np.argsort(
        lengths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
    )
    for group in filter(
        len, np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
    ):
        length, offsets = int(lengths[group[0]]), starts[group]
        if len(group) > 4 * length:
            hashes[group] = _xxh64(data, offsets, length)
        else:
            hashes[group] = [
                xxh64_intdigest(data[offset : offset + length], SEED)
                for offset in offsets.tolist()
            ]
    return hashes


def _xxh64(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    def read(offset: int, size: int) -> np.ndarray:
        unaligned = np.ndarray(
            len(data) - offset - size + 1, f"<u{size}", data, offset, (1,)
        )
        return unaligned[starts].astype(np.uint64, copy=False)

    stripes_end = length - length % 32
    state = np.uint64(SEED + _PRIME64_5)
    if stripes_end:
        lanes = [
            np.uint64((SEED + shift) % (1 << 64))
            for shift in (_PRIME64_1 + _PRIME64_2, _PRIME64_2, 0, -_PRIME64_1)
        ]
        for stripe in range(0, stripes_end, 32):
            lanes = [
                _xxh64_round(lane, read(stripe + 8 * i, 8))
                for i, lane in enumerate(lanes)
            ]
        state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in lanes:
            state = (state ^ _xxh64_round(0, lane)) * _PRIME64_1 + _PRIME64_4
    state = state + length
    for offset in range(stripes_end, length - 7, 8):
        state = (
            _rotate_left(state ^ _xxh64_round(0, read(offset, 8)), 27) * _PRIME64_1
            + _PRIME64_4
        )
    if length % 8 >= 4:
        state = (
            _rotate_left(state ^ read(length - length % 8, 4) * _PRIME64_1, 23)
            * _PRIME64_2
            + _PRIME64_3
        )
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ read(offset, 1) * _PRIME64_5, 11) * _PRIME64_1
    state = (state ^ state >> 33) * _PRIME64_2
    state = (state ^ state >> 29) * _PRIME64_3
    return state ^ state >> 32


def _xxh64_round(lane: np.ndarray | int, word: np.ndarray) -> np.ndarray:
    return _rotate_left(lane + word * _PRIME64_2, 31) * _PRIME64_1


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> 64 - bits
