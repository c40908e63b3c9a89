"""Lossless token id compression using a range coder with adaptive order-0, order-1 and order-2 context mixing.

The input is split into equal-length lanes that are processed in lockstep, so each step is a few vectorized operations.
Each lane has its own coder state. All lanes share one model, which starts untrained and is updated after each step.
The model uses only integer arithmetic, so data encoded on one machine can be decoded on any other.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from halfstar.llm.arrays import sizes_to_offsets

MAX_ID = (1 << 20) - 1

_LANE_LENGTH = 512
_WORD_BITS = 32
_WEIGHT_BITS = 10
_ORDER_2_BITS = 18
_TRUST_BITS = 3
_MAX_TRUST = (1 << _TRUST_BITS) - 1
_MODEL_UPDATE_INTERVAL = 64
# Odd multipliers that hash a pair of symbols into the order-2 table.
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)

# Header fields: number of ids, number of distinct ids, and directory size in bytes.
_HEADER_FORMAT = "<III"


def compress(ids: np.ndarray) -> bytes:
    """Encode ids as a header, a zlib-compressed directory (distinct ids, words per lane) and the lanes' 32-bit words."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"Expected at least one id, and all from 0 to {MAX_ID}")
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet, (n_lanes, n_steps) = np.flatnonzero(is_present), _lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]

    model = _ContextMixer(len(alphabet), n_lanes)
    encoder = _RangeEncoder(n_lanes, n_steps, model.total_bits)
    for step_symbols in symbols.reshape(n_lanes, n_steps).T.copy():
        model.predict()
        encoder.encode(*model.interval(step_symbols))
        model.learn(step_symbols)
    words, words_per_lane = encoder.finish()
    directory = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), words_per_lane]).astype("<u4")
    )
    return (
        struct.pack(_HEADER_FORMAT, len(ids), len(alphabet), len(directory))
        + directory
        + words.astype("<u4").tobytes()
    )


def decompress(data: bytes | memoryview) -> np.ndarray:
    """Decode the output of `compress` into the original ids, as little-endian unsigned 32-bit integers."""
    n_ids, n_symbols, directory_bytes = struct.unpack_from(_HEADER_FORMAT, data)
    body = data[struct.calcsize(_HEADER_FORMAT) :]
    directory = np.frombuffer(zlib.decompress(body[:directory_bytes]), "<u4")
    alphabet, (n_lanes, n_steps) = np.cumsum(
        directory[:n_symbols], dtype="<u4"
    ), _lane_shape(n_ids)
    words = np.frombuffer(body, "<u4", offset=directory_bytes).copy()

    model = _ContextMixer(n_symbols, n_lanes)
    decoder = _RangeDecoder(words, directory[n_symbols:], model.total_bits)
    ids = np.empty((n_steps, n_lanes), "<u4")
    for row in ids:
        model.predict()
        step_symbols = model.symbols_at(decoder.positions())
        decoder.consume(*model.interval(step_symbols))
        model.learn(step_symbols)
        row[:] = alphabet.take(step_symbols)
    return ids.T.ravel()[:n_ids]


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _LANE_LENGTH)
    return n_lanes, -(-n_ids // n_lanes)


class _ContextMixer:
    """Mixture model: P(x) = w0 * frequency(x) + w1 * [x is the order-1 prediction] + w2 * [x is the order-2 prediction].

    Each context predicts the streaming majority vote of the symbols that followed it, and the vote counter serves as
    its confidence (`_trusts`). The weights are each order's hit rate so far, conditioned on the mixer state: both
    confidences and whether the two predictions agree.
    """

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self._order_0_bits = min(n_symbols.bit_length() + 4, 31 - _WEIGHT_BITS)
        self.total_bits = self._order_0_bits + _WEIGHT_BITS
        self._counts = np.zeros(n_symbols, np.int64)
        self._votes = np.zeros((1 << _ORDER_2_BITS) + n_symbols, np.int32)
        # Hit counts per mixer state: neither prediction, order-1 only, order-2 only, and both.
        self._outcomes = np.tile([8, 1, 1, 0], (2 << 2 * _TRUST_BITS, 1))
        self._previous, self._before_previous = np.zeros((2, n_lanes), np.uint32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        self._unlearned, self._n_steps = [], 0
        self._refresh()

    def predict(self) -> None:
        """Compute the next-symbol distribution for each lane."""
        self._contexts[0] = self._previous + (1 << _ORDER_2_BITS)
        self._contexts[1] = (
            self._previous * _HASH_MULTIPLIERS[0]
            + self._before_previous * _HASH_MULTIPLIERS[1]
        ) >> 32 - _ORDER_2_BITS
        votes = self._votes.take(self._contexts)
        self._guesses, self._trusts = votes >> _TRUST_BITS, votes & _MAX_TRUST
        self._situations = (
            self._trusts[0] << _TRUST_BITS | self._trusts[1]
        ) << 1 | np.equal(*self._guesses)
        weights = self._guess_weights.take(self._situations, axis=1)
        self._spikes = weights << self._order_0_bits
        self._order_0_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's cumulative frequency interval, out of `2 ** total_bits`."""
        mass_below = self._spikes * (self._guesses < symbols)
        mass_at = self._spikes * (self._guesses == symbols)
        indices = symbols.astype(np.intp)
        start = (
            self._order_0_weight * self._starts.take(indices)
            + mass_below[0]
            + mass_below[1]
        )
        return (
            start,
            self._order_0_weight * self._sizes.take(indices) + mass_at[0] + mass_at[1],
        )

    def symbols_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain `positions`.

        Subtracting the point masses of the two predictions reduces this to a lookup in the order-0 table.
        """
        point_mass_starts = self._order_0_weight * self._starts.take(self._guesses)
        order_2_is_lower = self._guesses[1] < self._guesses[0]
        point_mass_starts[0] += self._spikes[1] * order_2_is_lower
        point_mass_starts[1] += self._spikes[0] * ~order_2_is_lower
        mass_below = np.minimum(
            np.maximum(positions, point_mass_starts) - point_mass_starts, self._spikes
        )
        return self._symbol_of_slot.take(
            (positions - mass_below[0] - mass_below[1]) // self._order_0_weight
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with the observed symbols. If several lanes share a context, the last write wins."""
        hits = (self._guesses == symbols).astype(np.int32)
        confidences = self._trusts + 2 * hits - 1
        # 1 where the confidence exceeds its maximum; -1 (all bits set) where it is negative, replacing the prediction.
        overflow = confidences >> _TRUST_BITS
        predictions = self._guesses ^ (self._guesses ^ symbols) & overflow >> 1
        self._votes[self._contexts.ravel()] = (
            predictions << _TRUST_BITS | confidences - overflow
        ).ravel()
        self._previous, self._before_previous = symbols.view(np.uint32), self._previous
        self._unlearned.append(
            (symbols, self._situations << 2 | hits[1] << 1 | hits[0])
        )
        self._n_steps += 1
        if (
            self._n_steps.bit_count() == 1
            or self._n_steps % _MODEL_UPDATE_INTERVAL == 0
        ):
            self._refresh()

    def _refresh(self) -> None:
        """Apply pending counts and rebuild the frequencies and weights, keeping every symbol's probability nonzero."""
        for symbols, outcomes in self._unlearned:
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
        self._unlearned.clear()
        smoothed_counts = 4 * self._counts + 1
        spare_slots = (1 << self._order_0_bits) - len(self._counts)
        sizes = 1 + smoothed_counts * spare_slots // smoothed_counts.sum()
        self._sizes, self._starts = sizes.astype(np.uint32), sizes_to_offsets(
            sizes
        ).astype(np.uint32)
        self._symbol_of_slot = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        _, order_1_hits, order_2_hits, joint_hits = self._outcomes.T
        scaled_hits = np.array([order_1_hits, order_2_hits + joint_hits]) * (
            (1 << _WEIGHT_BITS) - 1
        )
        self._guess_weights = (scaled_hits // self._outcomes.sum(axis=1)).astype(
            np.uint32
        )


class _RangeEncoder:
    """Range encoder with a 64-bit range per lane. Renormalizes by emitting the top 32 bits when the width is < 2**32."""

    def __init__(self, n_lanes: int, n_steps: int, total_bits: int) -> None:
        self._total_bits = total_bits
        self._low = np.zeros(n_lanes, np.uint64)
        self._width = np.full(n_lanes, (1 << 64) - 1, np.uint64)
        self._room = n_steps + 2
        self._words = np.zeros(n_lanes * self._room, np.uint32)
        self._next = np.arange(n_lanes) * self._room

    def encode(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self._width >> self._total_bits
        increment = unit * start
        self._low += increment
        self._width = unit * size
        # Where the lower bound overflowed, propagate the carry into the words already written.
        carry_indices = self._next[np.flatnonzero(self._low < increment)] - 1
        while len(carry_indices):
            self._words[carry_indices] += 1
            carry_indices = carry_indices[self._words[carry_indices] == 0] - 1
        self._write(np.flatnonzero(self._width < 1 << _WORD_BITS))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return all words in lane order, along with the word count per lane."""
        lanes = np.arange(len(self._low))
        self._write(lanes)
        self._write(lanes)
        words_per_lane = self._next - lanes * self._room
        return (
            self._words.reshape(-1, self._room)[
                np.arange(self._room) < words_per_lane[:, None]
            ],
            words_per_lane,
        )

    def _write(self, lanes: np.ndarray) -> None:
        offsets, low = self._next[lanes], self._low[lanes]
        self._words[offsets], self._next[lanes] = low >> _WORD_BITS, offsets + 1
        self._low[lanes] = low << _WORD_BITS
        self._width[lanes] <<= _WORD_BITS


class _RangeDecoder:
    """Decoder for `_RangeEncoder`. Tracks the code value's offset from the lower bound of each lane's range."""

    def __init__(
        self, words: np.ndarray, words_per_lane: np.ndarray, total_bits: int
    ) -> None:
        self._words, self._total_bits = words, total_bits
        lane_offsets = sizes_to_offsets(words_per_lane)[:-1]
        self._above_low = (
            words[lane_offsets].astype(np.uint64) << _WORD_BITS
            | words[lane_offsets + 1]
        )
        self._unit = np.full(len(lane_offsets), (1 << 64) - 1 >> total_bits, np.uint64)
        self._next = lane_offsets + 2

    def positions(self) -> np.ndarray:
        return (self._above_low // self._unit).astype(np.uint32)

    def consume(self, start: np.ndarray, size: np.ndarray) -> None:
        self._above_low -= self._unit * start
        width = self._unit * size
        lanes = np.flatnonzero(width < 1 << _WORD_BITS)
        offsets = self._next[lanes]
        self._above_low[lanes] = (
            self._above_low[lanes] << _WORD_BITS | self._words[offsets]
        )
        self._next[lanes] = offsets + 1
        width[lanes] <<= _WORD_BITS
        self._unit = width >> self._total_bits
