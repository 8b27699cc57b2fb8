"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split, left to right, into the longest phrases found in a language's reference
text. Each phrase could be encoded as an offset into the reference, so the phrase count times the
log of the reference length, divided by the text's byte length, estimates the cross-entropy. The
language with the lowest cross-entropy is predicted.

Longest matches are found with a suffix automaton of the reference. The full text is parsed in
windows that advance in lockstep, so each NumPy call is vectorized over thousands of windows.
Phrases can span window boundaries, so the count matches a single sequential pass.

Because there is always a best match, each language also learns a baseline cost from held-out texts.
A text that far exceeds the baseline, even using the best language for each segment, is treated as
being in an unknown language.
"""

from dataclasses import dataclass, field
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.llm.columns import with_struct_fields
from marketweave.llm.sampling import excerpt, sample_per_label
from marketweave.llm.tasks import apply_text_udf, share, make_struct_array
from marketweave.llm.words import RaggedArray, utf8_bytes

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BYTES = 256
# Parses that start at different offsets almost always synchronize within this many bytes.
_WARMUP_BYTES = 64
_SPACE = ord(" ")
# Never occurs in UTF-8. Pads a text's last window and leaves the automaton state unchanged.
_PADDING_BYTE = 0xFF
# Cap on the effective text length used for scoring, since bytes are far from independent.
_EVIDENCE_BYTES = 4
# A mixed-language text may switch language after each segment of this length.
_SEGMENT_BYTES = 32
# Bits per byte above the baseline at which an unknown language becomes equally likely.
_UNKNOWN_MARGIN_BITS = 1.25
# Extra bits allowed per text, since a single name or number can dominate a short text.
_SLACK_BITS = 64
# Cap on the effective text length used for the unknown-language odds.
_UNKNOWN_EVIDENCE_BYTES = 16
_HELD_OUT_INTERVAL = 4
_MIN_HELD_OUT_TEXTS = 3
# Cost of a byte that no reference helps to compress. Rules out other scripts even when a text is
# too short, or a language's sample too small, to rely on the baseline cost.
_UNCODED_BITS = 8


@dataclass(frozen=True)
class Automaton:
    """A suffix automaton in which a missing transition ends one phrase and begins the next.

    A state is the offset of its row in ``table``, and ``columns`` maps each byte to a column index.
    Each entry is ``2 * next_state``, plus one if the transition starts a new phrase.
    """

    table: np.ndarray
    columns: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, reference: bytes) -> "Automaton":
        """Build the automaton that matches all substrings of a reference text."""
        transitions = _build_suffix_transitions(reference)
        alphabet = sorted(set(reference))
        unknown_column = len(alphabet)
        width = len(alphabet) + 2
        columns = np.full(256, unknown_column, np.uint8)
        columns[[*alphabet, _PADDING_BYTE]] = [
            *range(unknown_column),
            unknown_column + 1,
        ]
        # Bytes missing from the reference lead to an extra state that cannot extend any phrase.
        dead_state = len(transitions)
        table = np.empty((dead_state + 1, width), np.int32)
        table[:, :-1] = (
            np.array([*map(transitions[0].get, alphabet), dead_state]) * width * 2 + 1
        )
        table[:, -1] = np.arange(dead_state + 1) * width * 2
        edges = [
            (state, *edge)
            for state, row in enumerate(transitions)
            for edge in row.items()
        ]
        states, symbols, targets = np.array(edges).T
        table[states, columns[symbols]] = targets * width * 2
        # Count the 256 byte values as offsets too, or a tiny reference would make phrases cheap.
        return cls(table.ravel(), columns, log2(len(reference) + 256))

    def count_phrases(
        self, byte_matrix: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the phrases that start in each window (a column of ``byte_matrix``).

        A window flagged in ``is_continuation`` starts in the previous window's end state. That
        state is guessed from a short warm-up, and the window is reparsed if the guess was wrong.
        """
        dead_state = len(self.table) - int(self.columns[_PADDING_BYTE]) - 1
        initial_states = np.full(byte_matrix.shape[1], dead_state, np.int32)
        warmup_states, _ = self._parse_all(byte_matrix[-_WARMUP_BYTES:], initial_states)
        starts = np.where(is_continuation, np.roll(warmup_states, 1), initial_states)
        ends, phrase_counts = self._parse_all(byte_matrix, starts)
        for i in np.flatnonzero(
            is_continuation & (starts != np.roll(ends, 1))
        ).tolist():
            while i < len(starts) and is_continuation[i] and starts[i] != ends[i - 1]:
                starts[i] = start_state = int(ends[i - 1])
                ends[i], phrase_counts[i] = self._parse_one(
                    byte_matrix[:, i], start_state
                )
                i += 1
        return phrase_counts

    def _parse_all(
        self, byte_matrix: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(states)
        for symbols in byte_matrix:
            entries = self.table.take(states + self.columns.take(symbols))
            states = entries >> 1
            phrase_counts = phrase_counts + (entries & 1)
        return states, phrase_counts

    def _parse_one(self, symbols: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self.table), 0
        for column in self.columns.take(symbols).tobytes():
            entry = table[state + column]
            state = entry >> 1
            phrase_count = phrase_count + (entry & 1)
        return state, phrase_count


def _build_suffix_transitions(text: bytes) -> list[dict[int, int]]:
    """Build suffix automaton transitions online (Blumer et al., 1985). State 0 is the root."""
    edges: list[dict[int, int]] = [{}]
    link, depth, last = [-1], [0], 0

    def add_state(transitions: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(transitions)
        link.append(suffix_link)
        depth.append(length)
        return len(edges) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, depth[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol], state = last, link[state]
        if state < 0:
            continue
        target = link[last] = edges[state][symbol]
        if depth[target] > depth[state] + 1:
            clone = add_state(dict(edges[target]), link[target], depth[state] + 1)
            link[target] = link[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol], state = clone, link[state]
    return edges


def normalize(texts: pa.Array) -> RaggedArray:
    """Convert texts to lowercase UTF-8, collapsing each run of ASCII non-letters to one space."""
    raw = utf8_bytes(pc.utf8_lower(texts))
    is_word_byte = (raw.values - np.uint8(ord("a")) < 26) | (raw.values >= 0x80)
    follows_word_byte = np.roll(is_word_byte, 1)
    follows_word_byte[raw.offsets[:-1][raw.lengths > 0]] = False
    keep_mask = is_word_byte | follows_word_byte
    return RaggedArray(
        np.maximum(raw.values * is_word_byte, _SPACE)[keep_mask], raw.total(keep_mask)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language automata, sorted by language name, and baseline costs in bits per byte."""

    automata: dict[str, Automaton]
    usual_bits: dict[str, float] = field(default_factory=dict)

    def entropies(self, texts: RaggedArray) -> np.ndarray:
        """Return the bits per byte of each normalized text (rows) in each language (columns)."""
        windows, bits = self._window_bits(texts, _WINDOW_BYTES)
        return (
            np.stack([*map(windows.total, bits)], axis=1)
            / np.maximum(texts.lengths, 1)[:, None]
        )

    def excess(self, texts: RaggedArray) -> np.ndarray:
        """Return the bits per byte above the baseline, using the best language for each segment."""
        segments, bits = self._window_bits(texts, _SEGMENT_BYTES)
        sizes = (segments.values != _PADDING_BYTE).sum(axis=1)
        baseline = self._usual()[np.argmin(bits, axis=0)] * sizes
        # Clip so that neither a copied nor a foreign passage outweighs the bulk of the text.
        excess_bits = np.clip(
            np.min(bits, axis=0) - baseline, 0, 2 * _UNKNOWN_MARGIN_BITS * sizes
        )
        return (segments.total(excess_bits) - _SLACK_BITS) / np.maximum(
            texts.lengths, 1
        )

    def _usual(self) -> np.ndarray:
        return np.array(
            [self.usual_bits.get(name, _UNCODED_BITS) for name in self.automata]
        )

    def _window_bits(
        self, texts: RaggedArray, width: int
    ) -> tuple[RaggedArray, list[np.ndarray]]:
        """Split texts into ``width``-byte windows and return them with their cost per language."""
        window_counts = -(-texts.lengths // width)
        run_lengths = np.stack(
            [texts.lengths, window_counts * width - texts.lengths], axis=1
        ).ravel()
        padded = np.full(run_lengths.sum(), _PADDING_BYTE, np.uint8)
        padded[np.repeat(np.tile([True, False], len(window_counts)), run_lengths)] = (
            texts.values
        )
        windows = RaggedArray(padded.reshape(-1, width), window_counts)
        byte_matrix = np.ascontiguousarray(windows.values.T)
        is_continuation = np.diff(windows.owners, prepend=-1) == 0
        return windows, [
            automaton.count_phrases(byte_matrix, is_continuation)
            * automaton.phrase_bits
            for automaton in self.automata.values()
        ]

    def copied_shares(self, texts: RaggedArray) -> np.ndarray:
        """Return the fraction of each text's segments that lie within a single reference phrase."""
        segments, bits = self._window_bits(texts, _SEGMENT_BYTES)
        return segments.total(np.min(bits, axis=0) == 0) / np.maximum(
            segments.lengths, 1
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text, without truncating it."""
        labels = pa.array([*self.automata, UNDETERMINED])
        predictions = np.full(len(texts), len(self.automata))
        scores = np.zeros(len(texts))
        if self.automata:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            normalized = normalize(texts)
            entropies = self.entropies(normalized)
            costs = np.column_stack([entropies, np.full(len(texts), _UNCODED_BITS)])
            odds = np.exp2(
                -costs * np.minimum(normalized.lengths, _EVIDENCE_BYTES)[:, None]
            )
            capped_lengths = np.minimum(normalized.lengths, _UNKNOWN_EVIDENCE_BYTES)
            unknown_odds = np.exp2(
                (self.excess(normalized) - _UNKNOWN_MARGIN_BITS) * capped_lengths
            )
            predictions = np.where(has_letter, entropies.argmin(axis=1), predictions)
            scores = (
                has_letter
                * odds[:, :-1].max(axis=1)
                / odds.sum(axis=1)
                / (1 + unknown_odds)
            )
        return make_struct_array(lang_pred=labels.take(predictions), score=scores)


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 100,
    excerpt_chars: int = 1_000,
    reference_bytes: int = 1 << 16,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null or without letters.

    Each language's reference holds up to ``reference_bytes`` of excerpts from about
    ``texts_per_language`` texts, sampled by ``doc_id``. Its automaton uses about 250 times that
    much memory. The baseline cost is measured on a held-out quarter of the excerpts. This needs
    nine distinct texts; with fewer, the language can only rule out other scripts.
    """
    automata, baseline_bits = {}, {}
    sample = sample_per_label(
        labelled_df, F.col("lang"), excerpt(excerpt_chars), texts_per_language
    )
    for language, texts in sample.items():
        if valid_texts := [text for text in texts if any(map(str.isalpha, text))]:
            automata[language] = _build_automaton(valid_texts, reference_bytes)
            baseline_bits[language] = _held_out_bits_per_byte(
                valid_texts, reference_bytes
            )
    return LanguageModel(automata, baseline_bits)


def _build_automaton(texts: list[str], reference_bytes: int) -> Automaton:
    return Automaton.of(
        normalize(pa.array([" ".join(texts)])).values[:reference_bytes].tobytes()
    )


def _held_out_bits_per_byte(texts: list[str], reference_bytes: int) -> float:
    """Return the median bits per byte of held-out texts, using the rest as the reference."""
    train_texts = [text for i, text in enumerate(texts) if i % _HELD_OUT_INTERVAL]
    if not train_texts:
        return _UNCODED_BITS
    model = LanguageModel({"others": _build_automaton(train_texts, reference_bytes)})
    held_out = normalize(pa.array(texts[::_HELD_OUT_INTERVAL]))
    # Exclude near-duplicates of the reference: their tiny cost would make new text look foreign.
    costs = model.entropies(held_out)[model.copied_shares(held_out) < 0.25]
    return (
        float(np.median(costs)) if len(costs) >= _MIN_HELD_OUT_TEXTS else _UNCODED_BITS
    )


def _language_prediction(documents: DataFrame, model: LanguageModel) -> Column:
    spark = documents.sparkSession
    shared_model = share(spark, model)
    return apply_text_udf(
        spark,
        lambda t: shared_model.value.identify(t),
        "lang_pred string, score double",
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score``, normalized over known and unknown languages.

    Results depend only on the text, and ties go to the first language by name. A text gets ``und``
    with score 0 if it is null or has no letters. If the model has no languages, this applies to
    every text.
    """
    return with_struct_fields(documents, _language_prediction(documents, model))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows, unchanged, with a language score of at least ``min_score`` (must be positive).

    The default drops texts mostly in an unknown language, but keeps those with long quotes from
    other languages. Below about 60 bytes, texts can only be rejected by script. A model with no
    languages only drops texts without letters.
    """
    if not model.automata:
        return documents.filter(F.col("text").rlike(_LETTER_PATTERN))
    return documents.filter(
        _language_prediction(documents, model)["score"] >= min_score
    )
