"""An adaptive context-mixing range coder for blocks of token ids.

The next id's probability is a weighted sum of three predictions: the frequencies of the ids so far
(order 0), the likely successor of the last id (order 1), and the likely successor of the last two
(order 2). The weights are learned online, separately for each confidence level of the two context
predictions. No statistics are stored: the decoder rebuilds the same model as it decodes.

A block is split into lanes that advance in lockstep, so one NumPy call processes thousands of ids.
Each lane has its own range coder and all share the model, which is reset for every block.

A block consists of ``_HEADER``, its distinct ids (delta-encoded and deflated), each lane's word
count as a 16-bit integer, and the lanes' 32-bit words. All numbers are little-endian.
"""

import struct
import zlib

import numpy as np

from marketweave.llm.tokens import ID_TYPE

MAX_BLOCK_IDS = 1 << 21

# Id count, lane count, compressed alphabet size, CRC-32 of the ids. Preceded by the block's CRC-32.
_HEADER = struct.Struct("<IIII")
_CHECKSUM = struct.Struct("<I")
_LANE_IDS = 512

# A range has up to 62 bits and is renormalized when it falls below 30. At that point the upper 32
# bits are final, except for a possible carry.
_WORD_BITS, _FLOOR_BITS = 32, 30
_FLOOR = 1 << _FLOOR_BITS
_FULL_RANGE = 1 << (_WORD_BITS + _FLOOR_BITS)
_SPARE_BITS = _WORD_BITS - _FLOOR_BITS

_WEIGHT_BITS = 12
# Reserve 1/256 of each range for order 0, so that every id can be encoded.
_GUESS_WEIGHT = (1 << _WEIGHT_BITS) - (1 << _WEIGHT_BITS - 8)
_PAIR_SLOTS = 1 << 17
_TRUST_BITS, _MIXER_STATES = 3, 128
_FULL_TRUST = (1 << _TRUST_BITS) - 1


class CorruptBlockError(ValueError):
    """Raised when a block or its decoded ids fail checksum validation."""


class _ProbabilityModel:
    """Divides each lane's range into symbol intervals using exact arithmetic."""

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self._bits = min(n_symbols.bit_length() + 6, _FLOOR_BITS - 8)
        self._counts = np.ones(n_symbols, np.int64)
        self._uncounted: list[np.ndarray] = []
        # A prediction and its confidence per hashed order-2 context, then per order-1 context.
        self._memory = np.zeros(_PAIR_SLOTS + n_symbols, np.int32)
        self._contexts = np.repeat([[_PAIR_SLOTS], [0]], n_lanes, axis=1)
        self._credit = np.full((2, _MIXER_STATES), _GUESS_WEIGHT // 8, np.int64)
        self._trials = np.ones(_MIXER_STATES, np.int64)
        self._steps = 0
        self._refresh()

    def _refresh(self) -> None:
        if self._uncounted:
            seen = np.concatenate(self._uncounted)
            self._counts += 4 * np.bincount(seen, minlength=len(self._counts))
            self._uncounted = []
        free_slots = (1 << self._bits) - len(self._counts)
        self._widths = 1 + self._counts * free_slots // self._counts.sum()
        self._starts = np.cumsum(self._widths) - self._widths
        self._symbol_at = None
        self._weights = self._credit // self._trials

    def predict(self, ranges: np.ndarray) -> None:
        """Allocate extra interval width to each predicted symbol, on top of its order-0 width."""
        entries = self._memory.take(self._contexts)
        predictions = entries >> _TRUST_BITS
        confidence = entries & _FULL_TRUST
        state = (confidence[0] << _TRUST_BITS | confidence[1]) << 1 | (
            predictions[0] == predictions[1]
        )
        self._guesses, self._trust, self._state = (
            predictions,
            confidence,
            state.astype(np.intp),
        )
        self._bonus = self._weights.take(self._state, axis=1) * (ranges >> _WEIGHT_BITS)
        self._unit = (ranges - self._bonus[0] - self._bonus[1]) >> self._bits

    def locate(self, codes: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's code value."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._widths), dtype=np.int32), self._widths
            )
        offsets = codes - self._unit * self._starts.take(self._guesses)
        in_order = self._guesses[0] <= self._guesses[1]
        offsets[0] -= self._bonus[1] * ~in_order
        offsets[1] -= self._bonus[0] * in_order
        bonus_below = np.minimum(np.maximum(offsets, 0), self._bonus)
        return self._symbol_at.take(
            (codes - bonus_below[0] - bonus_below[1]) // self._unit
        )

    def consume(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each symbol's interval, then update the model."""
        hits = self._guesses == symbols
        bonus_below = self._bonus * (self._guesses < symbols)
        hit_bonus = self._bonus * hits
        indices = symbols.astype(np.intp)
        start = (
            self._unit * self._starts.take(indices) + bonus_below[0] + bonus_below[1]
        )
        width = self._unit * self._widths.take(indices) + hit_bonus[0] + hit_bonus[1]

        # A hit raises confidence and a miss lowers it. At zero, the prediction is replaced.
        confidence = self._trust + 2 * hits.astype(np.int32) - 1
        predictions = self._guesses + (confidence <= 0) * (symbols - self._guesses)
        entries = predictions << _TRUST_BITS | confidence.clip(
            np.int32(1), np.int32(_FULL_TRUST)
        )
        self._memory[self._contexts.ravel()] = entries.ravel()
        self._contexts[1] = (
            (self._contexts[0] * 0x9E3779B1 >> 9) + indices
        ) & _PAIR_SLOTS - 1
        self._contexts[0] = indices + _PAIR_SLOTS
        self._uncounted.append(indices)
        self._steps += 1
        if self._steps % 4 == 0:
            self._reward(hit_bonus / width)
        if self._steps % 32 == 0 or self._steps.bit_count() == 1:
            self._refresh()
        return start, width

    def _reward(self, responsibilities: np.ndarray) -> None:
        """Apply an online EM step, moving each weight toward its predictor's mean responsibility."""
        self._trials += np.bincount(self._state, minlength=_MIXER_STATES)
        for totals, increments in zip(
            self._credit, np.floor(responsibilities * _GUESS_WEIGHT)
        ):
            totals += np.bincount(self._state, increments, _MIXER_STATES).astype(
                np.int64
            )


def encode_block(ids: np.ndarray) -> bytes:
    """Compress from 1 to ``MAX_BLOCK_IDS`` ids into an independently decodable block."""
    if not 0 < len(ids) <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds from 1 to {MAX_BLOCK_IDS} ids")
    ids = np.ascontiguousarray(ids, ID_TYPE)
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    n_lanes = -(-len(ids) // _LANE_IDS)
    symbols = np.zeros((n_lanes, -(-len(ids) // n_lanes)), np.int32)
    symbols.ravel()[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    words, sizes = _encode_lanes(
        np.ascontiguousarray(symbols.T), _ProbabilityModel(len(alphabet), n_lanes)
    )
    deltas = zlib.compress(np.diff(alphabet, prepend=0).astype(ID_TYPE))
    header = _HEADER.pack(len(ids), n_lanes, len(deltas), zlib.crc32(ids))
    body = b"".join([header, deltas, sizes.astype("<u2"), words.astype("<u4")])
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raise ``CorruptBlockError`` on a checksum mismatch."""
    body = block[_CHECKSUM.size :]
    if len(body) < _HEADER.size or _CHECKSUM.unpack_from(block) != (zlib.crc32(body),):
        raise CorruptBlockError("the bytes of a block do not match their checksum")
    count, n_lanes, delta_bytes, checksum = _HEADER.unpack_from(body)
    sizes_offset = _HEADER.size + delta_bytes
    deltas = np.frombuffer(zlib.decompress(body[_HEADER.size : sizes_offset]), ID_TYPE)
    sizes = np.frombuffer(body, "<u2", n_lanes, sizes_offset)
    words = np.frombuffer(body, "<u4", offset=sizes_offset + sizes.nbytes)
    symbols = _decode_lanes(
        words, sizes, -(-count // n_lanes), _ProbabilityModel(len(deltas), n_lanes)
    )
    ids = np.cumsum(deltas, dtype=ID_TYPE).take(symbols.T.ravel()[:count])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _encode_lanes(
    symbols_by_step: np.ndarray, model: _ProbabilityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words, concatenated in lane order, and the word count of each lane."""
    n_lanes = symbols_by_step.shape[1]
    lows = np.zeros(n_lanes, np.int64)
    ranges = np.full(n_lanes, _FULL_RANGE)
    words = np.zeros((len(symbols_by_step) + 1) * n_lanes, np.int64)
    cursors = np.arange(n_lanes)
    for symbols in symbols_by_step:
        model.predict(ranges)
        starts, ranges = model.consume(symbols)
        lows += starts
        renorm_lanes = np.flatnonzero(ranges < _FLOOR)
        renorm_lows = lows[renorm_lanes]
        positions = cursors[renorm_lanes]
        words[positions], cursors[renorm_lanes] = (
            renorm_lows >> _FLOOR_BITS,
            positions + n_lanes,
        )
        lows[renorm_lanes] = (renorm_lows & _FLOOR - 1) << _WORD_BITS
        ranges[renorm_lanes] <<= _WORD_BITS
    words[cursors] = (lows + _FLOOR - 1) >> _FLOOR_BITS
    sizes = cursors // n_lanes + 1
    words = words.reshape(-1, n_lanes)[: sizes.max()]
    for position in range(len(words) - 1, 0, -1):
        words[position - 1] += words[position] >> _WORD_BITS
    return (
        words.T[np.arange(len(words)) < sizes[:, None]] & (1 << _WORD_BITS) - 1,
        sizes,
    )


def _decode_lanes(
    words: np.ndarray, sizes: np.ndarray, n_steps: int, model: _ProbabilityModel
) -> np.ndarray:
    n_lanes, max_size = len(sizes), int(sizes.max())
    padded = np.zeros((n_lanes, max_size + 2), np.int64)
    padded[np.arange(max_size + 2) < sizes[:, None]] = words
    # The range width is not a multiple of the word size, so each refill spans two words.
    codes = padded[:, 0] << _FLOOR_BITS | padded[:, 1] >> _SPARE_BITS
    low_bits = padded[:, 1:-1] & (1 << _SPARE_BITS) - 1
    refills = (low_bits << _FLOOR_BITS | padded[:, 2:] >> _SPARE_BITS).T.ravel()
    ranges = np.full(n_lanes, _FULL_RANGE)
    cursors = np.arange(n_lanes)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for symbols in decoded:
        model.predict(ranges)
        symbols[:] = model.locate(codes)
        starts, ranges = model.consume(symbols)
        codes -= starts
        renorm_lanes = np.flatnonzero(ranges < _FLOOR)
        positions = cursors[renorm_lanes]
        codes[renorm_lanes] = codes[renorm_lanes] << _WORD_BITS | refills[positions]
        ranges[renorm_lanes] <<= _WORD_BITS
        cursors[renorm_lanes] = positions + n_lanes
    return decoded
