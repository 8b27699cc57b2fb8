"""Flat array representations of the bytes and words in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length list per text, stored as flat ``values`` and per-list ``lengths``."""

    values: np.ndarray | pa.Array
    lengths: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each list, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self.lengths, dtype=np.int64)])

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-list sums of ``weights``, which has one element per value."""
        sums = np.zeros(
            len(self.lengths), np.float64 if weights.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        """Return the raw bytes of each numeric list as an Arrow binary array."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        buffers = [None, offsets_buffer, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.lengths), buffers)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's bytes."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )


def flatten_lists(lists: pa.Array) -> RaggedArray:
    """Convert an Arrow list array to flat values and per-list lengths."""
    return RaggedArray(
        lists.flatten(), pc.list_value_length(lists).to_numpy().astype(np.int64)
    )


def split_words(texts: pa.Array) -> RaggedArray:
    """Split each text into non-empty words on ASCII whitespace (space and U+0009 to U+000D)."""
    parts = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts
        if is_word.all()
        else RaggedArray(parts.values.filter(is_word), parts.total(is_word))
    )
