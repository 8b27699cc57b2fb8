"""Turning texts into token ids inside tasks."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketweave.llm.words import RaggedArray, spans, split_words, utf8_bytes

# Ids travel between operators as the bytes of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 600_000
# Latin letters and the marks that may follow them. Such a word needs no general normalization.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_MARKS = ".,;:!?#$%&*"
_PROBE = (
    " It's  12,5\tÉté,\n\n(a) \u0301b\r\n'll\x0b?!\x0c日本 of THE Straße.*&  McAfee?! "
)


@dataclass(frozen=True)
class Vocabulary:
    """The JSON ``definition`` of a tokenizer, and the id that ends every document."""

    definition: str
    end_id: int = 1

    @classmethod
    def from_file(cls, path: str, end_id: int = 1) -> Vocabulary:
        """Read a file of the ``tokenizers`` library. Executors do not need to have it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def size(self) -> int:
        """One more than the largest id."""
        return max(_get_encoder(self.definition).largest_id, self.end_id) + 1

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each whole text, followed by the end id. Null is the empty text."""
        ids = _get_encoder(self.definition).encode(texts.fill_null(""))
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


class _WordIdCache(dict):
    """The packed ids of words, worked out when a word is first asked for."""

    def __init__(self, tokenizer: Tokenizer, plain_words: bool) -> None:
        self._tokenizer = tokenizer
        self._model_alone = Tokenizer(tokenizer.model)
        self._plain_words = plain_words
        # How the model spells the accented letters, which a byte-level one does in two signs.
        split = tokenizer.pre_tokenizer and tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): split(letter)[0][0] for letter in _LETTERS if split
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        packed = self[word] = _pack_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )
        return packed

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The packed ids of any words."""
        return pa.array(list(map(self.__getitem__, _to_cache_keys(words))), pa.binary())

    def _merge(self, stems: pa.Array) -> pa.Array:
        """The packed ids of runs of lower-case letters, from one call of the model."""
        texts = stems.to_numpy(zero_copy_only=False)
        spelled = [
            text if text.isascii() else text.translate(self._spelling) for text in texts
        ]
        tokens = self._model_alone.encode(
            spelled, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(tokens.word_ids, np.intp), minlength=len(stems))
        return RaggedArray(np.array(tokens.ids, ID_TYPE), lengths).as_binary()

    def _look_up_stems(self, stems: pa.Array) -> pa.Array:
        """The packed ids of distinct stems, of which only the new ones are merged."""
        keys = _to_cache_keys(stems)
        known = pa.array(list(map(self.get, keys)), pa.binary())
        if not known.null_count:
            return known
        new = known.is_null()
        merged = self._merge(stems.filter(new))
        self.update(
            zip(keys[new.to_numpy(zero_copy_only=False)], _to_cache_keys(merged))
        )
        return pc.replace_with_mask(known, new, merged)

    def _by_stems(self, words: pa.Array) -> pa.Array:
        """The packed ids of words. All spellings of a plain word share the entry of its stem."""
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]*$")
        plain = words.filter(is_plain)
        is_other = pc.invert(is_plain)
        stems = pc.utf8_lower(pc.ascii_rtrim(plain, _MARKS)).dictionary_encode()
        marks = pc.utf8_ltrim(plain, _LETTERS).dictionary_encode()
        joined = pc.binary_join_element_wise(
            self._look_up_stems(stems.dictionary).take(stems.indices),
            self._look_up(marks.dictionary).take(marks.indices),
            b"",
        )
        packed = pc.replace_with_mask(
            pa.nulls(len(words), pa.binary()), is_plain, joined
        )
        return pc.replace_with_mask(
            packed, is_other, self._look_up(words.filter(is_other))
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text, as those of its words in a row."""
        words = split_words(texts)
        coded = words.values.dictionary_encode()
        look_up = self._by_stems if self._plain_words else self._look_up
        entries = utf8_bytes(look_up(coded.dictionary))
        # Frequent words turn up early, so the newest are the least likely to be needed again.
        while len(self) > _REMEMBERED_WORDS:
            self.popitem()
        which = coded.indices.to_numpy().astype(np.intp)
        edges = entries.offsets // ID_TYPE.itemsize
        starts = edges[which]
        counts = np.diff(edges)[which]
        return RaggedArray(
            entries.values.view(ID_TYPE)[spans(starts, counts)], words.total(counts)
        )


class _Encoder:
    """A tokenizer that, if it drops white space, is asked about words and not about texts.

    Which shortcuts suit a tokenizer is found by comparing their ids with its own on a probe.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        probe = pa.array([_PROBE])
        expected = self._by_text(probe).values
        shortcuts = (
            _WordIdCache(self._tokenizer, plain).encode for plain in (True, False)
        )
        suitable = (
            way for way in shortcuts if np.array_equal(way(probe).values, expected)
        )
        self.encode = next(suitable, self._by_text)

    def _by_text(self, texts: pa.Array) -> RaggedArray:
        encode = self._tokenizer.encode
        ids = [
            _pack_ids(encode(text, add_special_tokens=False).ids)
            for text in texts.tolist()
        ]
        lengths = np.fromiter(map(len, ids), np.int64) // ID_TYPE.itemsize
        return RaggedArray(np.frombuffer(b"".join(ids), ID_TYPE), lengths)


def _to_cache_keys(words: pa.Array) -> np.ndarray:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
