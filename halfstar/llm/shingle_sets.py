"""Array kernels for the Jaccard similarity join: shingle sets, prefixes, bitmaps, posting lists and delta encoding.

A shingle set holds the sorted, distinct 64-bit hashes of a text's shingles. The distance between two sets is the size
of their symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfstar.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    list_sizes,
    parent_indices,
    concat_ranges,
    to_bytes,
    translate,
)
from halfstar.llm.tasks import Columns

PROFILE_SCHEMA = (
    "size bigint, digest binary, prefix array<bigint>, bitmap binary, centrality double"
)
MAX_SET_SIZE = (1 << 31) - 1

# A shingle's global sort key is its frequency rank, followed by this many bits of its hash.
_ORDER_BITS = 56
_PAIR_BATCH_SIZE = 1 << 19
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The shifts and multipliers of the SplitMix64 finalizer.
_HASH_MIX_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LANE_BYTES + 1)], np.uint64
)


def meets_jaccard_threshold(distance: Any, size_sum: Any, threshold: Fraction) -> Any:
    """Return whether two sets at `distance` meet the Jaccard threshold. Accepts scalars, arrays or Spark columns."""
    numerator, denominator = threshold.as_integer_ratio()
    return distance * (denominator + numerator) <= size_sum * (denominator - numerator)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word, and the word count of each text.

    Words are never materialized as strings. Their bytes are read directly from the buffer in 8-byte lanes. Each lane
    is mixed with its offset from the end of the word, and the word's hash is the sum of its lane hashes.
    """
    data, offsets = to_bytes(texts)
    in_word = translate(data, _IS_WORD_BYTE).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    lanes = np.ndarray(
        len(data), "<u8", data.tobytes().lower() + bytes(_LANE_BYTES), strides=1
    )

    def hash_lanes(lane_starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        masked_lanes = lanes[lane_starts] & _LANE_MASKS.take(n_remaining, mode="clip")
        return _mix_hashes(
            _mix_hashes(masked_lanes) + n_remaining.view(np.uint64) * _ODD_MULTIPLIER
        )

    hashes = hash_lanes(starts, sizes)
    long_words = np.flatnonzero(sizes > _LANE_BYTES)
    n_extra_lanes = (sizes[long_words] - 1) // _LANE_BYTES
    word_indices = np.repeat(long_words, n_extra_lanes)
    lane_offsets = concat_ranges(np.ones_like(long_words), n_extra_lanes) * _LANE_BYTES
    np.add.at(
        hashes,
        word_indices,
        hash_lanes(
            starts[word_indices] + lane_offsets, sizes[word_indices] - lane_offsets
        ),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle set. A text shorter than a shingle yields one shingle, or none if it has no words."""
    (word_hashes, n_words), padding = hash_words(texts), shingle_words - 1
    # Zero-pad after each text so that a short text still fills one shingle.
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * padding, np.uint64)
    padded[np.arange(len(word_hashes)) + parent_indices(n_words) * padding] = (
        word_hashes
    )
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(shingle_words):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 32
    starts = sizes_to_offsets(n_words + padding)[:-1].tolist()
    counts = np.maximum(n_words - padding, n_words > 0).tolist()
    return [
        _distinct(hashes[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]


def sketch_indices(shingles: np.ndarray, sketch_bits: int) -> np.ndarray:
    """Return the index of the sketch counter that each shingle maps to."""
    return (shingles >> 64 - sketch_bits).view(np.int64)


def frequency_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank each counter on a log scale: 0 within random noise, plus one per doubling of its excess over the median."""
    median = np.median(counts)
    return np.frexp(np.maximum(counts - median, 0) // (4 * np.sqrt(median) + 2))[
        1
    ].astype(np.uint8)


def compute_set_profiles(
    texts: pa.Array, shingle_words: int, threshold: Fraction, ranks: np.ndarray
) -> Columns:
    """Compute the summary of each text's shingle set that the join uses before exact verification.

    `prefix` holds the first shingles in the global order, enough that any matching set shares at least one of them.
    `bitmap` holds the parity of the shingles mapped to each bit, so the Hamming distance of two bitmaps is a lower
    bound on the set distance. `centrality` is highest for sets of only frequent shingles, such as a much-copied text.
    """
    sets = shingle_sets(texts, shingle_words)
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    shingle_ranks = ranks[sketch_indices(shingles, len(ranks).bit_length() - 1)]
    offsets = sizes_to_offsets(sizes)
    sort_keys = (
        shingle_ranks.astype(np.int64) << _ORDER_BITS
        | shingles.view(np.int64) & (1 << _ORDER_BITS) - 1
    )
    prefix_sizes = np.minimum(
        sizes, sizes * (1 - threshold).numerator // (1 - threshold).denominator + 1
    )
    for set_keys in np.split(sort_keys, offsets[1:-1]):
        set_keys.sort()

    n_bits = np.int64(2) << np.frexp(np.maximum(sizes, 31))[1]
    bit_offsets = sizes_to_offsets(n_bits)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(n_bits - 1, sizes)
    )
    bitmaps = np.split(
        np.packbits(np.bincount(bit_indices, minlength=bit_offsets[-1]) & 1 > 0),
        bit_offsets[1:-1] // 8,
    )

    digests = list(map(xxhash.xxh128_digest, sets))
    tie_breakers = np.frombuffer(b"".join(digests), "<u8")[::2] / 2.0**84
    return {
        "size": sizes,
        "digest": digests,
        "prefix": pa.ListArray.from_arrays(
            sizes_to_offsets(prefix_sizes),
            sort_keys[concat_ranges(offsets[:-1], prefix_sizes)],
        ),
        "bitmap": [bitmap.tobytes() for bitmap in bitmaps],
        "centrality": np.diff(sizes_to_offsets(shingle_ranks)[offsets])
        / np.maximum(sizes, 1)
        + tie_breakers,
    }


def differing_bits(left: pa.Array, right: pa.Array, n_bytes: pa.Array) -> pa.Array:
    """Return the Hamming distance of each bitmap pair after XOR-folding both to `n_bytes`, a power of two."""
    widths, counts = n_bytes.to_numpy(), []
    for chunk in chunk_slices(
        pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy(),
        _PAIR_BATCH_SIZE * 8,
    ):
        n_words = widths[chunk] // 8
        offsets = sizes_to_offsets(n_words)
        folded = np.zeros(offsets[-1], np.uint64)
        for data, byte_offsets in (to_bytes(left[chunk]), to_bytes(right[chunk])):
            sizes = np.diff(byte_offsets) // 8
            folded_indices = concat_ranges(np.zeros_like(sizes), sizes) & np.repeat(
                n_words - 1, sizes
            )
            np.bitwise_xor.at(
                folded,
                np.repeat(offsets[:-1], sizes) + folded_indices,
                data.view(np.uint64),
            )
        counts.append(np.diff(sizes_to_offsets(np.bitwise_count(folded))[offsets]))
    return pa.array(np.concatenate(counts))


def probe_posting_lists(
    indexed: pa.Array, probes: pa.Array, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the `pivot` values of all (probe, indexed entry) pairs in a posting list that pass the positional filter.

    An entry's `reach` is the size of the largest set it could match if no shingle before its position were shared,
    so it decreases as the position increases. Each posting list is grouped into blocks of equal `size`, sorted by
    position. A probe scans only blocks whose size is at most its own reach and its own size. Each scan stops at the
    first entry whose reach is below the probe's size, skipping the rest of that block.
    """
    list_ids, sizes, reaches, pivots = _flatten_entries(indexed)
    order = np.lexsort((-reaches, sizes, list_ids))
    block_keys, starts, block_ids = np.unique(
        (list_ids << 32 | sizes)[order], return_index=True, return_inverse=True
    )
    entry_keys = block_ids << 32 | MAX_SET_SIZE - reaches[order]
    pivots = pivots[order]

    list_ids, sizes, reaches, probe_pivots = _flatten_entries(probes)
    first_blocks = np.searchsorted(
        block_keys,
        list_ids << 32 | -(-sizes * threshold.numerator // threshold.denominator),
    )
    n_blocks = np.maximum(
        np.searchsorted(
            block_keys, list_ids << 32 | np.minimum(sizes, reaches), "right"
        )
        - first_blocks,
        0,
    )
    for chunk in chunk_slices(n_blocks, _PAIR_BATCH_SIZE):
        probe_indices = chunk.start + parent_indices(n_blocks[chunk])
        scanned_blocks = concat_ranges(first_blocks[chunk], n_blocks[chunk])
        n_read = (
            np.searchsorted(
                entry_keys,
                scanned_blocks << 32 | MAX_SET_SIZE - sizes[probe_indices],
                "right",
            )
            - starts[scanned_blocks]
        )
        for subchunk in chunk_slices(n_read, _PAIR_BATCH_SIZE):
            yield np.repeat(
                probe_pivots[probe_indices[subchunk]], n_read[subchunk]
            ), pivots[concat_ranges(starts[scanned_blocks[subchunk]], n_read[subchunk])]


class DeltaEncodedSets:
    """Sets similar to a common pivot, each stored as its delta (symmetric difference) from that pivot.

    A query set is compared in full only with the pivot. A member's distance is the pivot's distance adjusted by the
    member's delta: each shingle in it adds one, or subtracts one if it is also in the query's delta.
    """

    def __init__(
        self, pivot: np.ndarray, members: Sequence[np.ndarray], threshold: Fraction
    ) -> None:
        self._pivot, self._threshold = pivot, threshold
        self.changes = list(map(self.changes_of, members))
        self.sizes, self._n_changes = (
            np.array(list(map(len, sets))) for sets in (members, self.changes)
        )
        self.links_pivot = meets_jaccard_threshold(
            self._n_changes, self.sizes + len(pivot), threshold
        )
        self._radius, self._largest = int(self._n_changes.max()), int(self.sizes.max())
        delta_shingles = np.concatenate(self.changes)
        order = np.argsort(delta_shingles)
        self._changed, self._changers = (
            delta_shingles[order],
            parent_indices(self._n_changes)[order],
        )

    def changes_of(self, other: np.ndarray) -> np.ndarray:
        """Return the symmetric difference between `other` and the pivot."""
        return np.setxor1d(self._pivot, other, assume_unique=True)

    def linked_members(self, delta: np.ndarray, size: int) -> np.ndarray:
        """Return the indices of the members that match a query set, given its delta from the pivot and its size."""
        if not meets_jaccard_threshold(
            len(delta) - self._radius, size + self._largest, self._threshold
        ):
            return np.empty(0, np.int64)
        starts, ends = (
            np.searchsorted(self._changed, delta, side) for side in ("left", "right")
        )
        n_shared = np.bincount(
            self._changers[concat_ranges(starts, ends - starts)],
            minlength=len(self.sizes),
        )
        distances = len(delta) + self._n_changes - 2 * n_shared
        return np.flatnonzero(
            meets_jaccard_threshold(distances, size + self.sizes, self._threshold)
        )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _HASH_MIX_STEPS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def _flatten_entries(posting_lists: pa.Array) -> tuple[np.ndarray, ...]:
    fields = (
        posting_lists.flatten().field(name).to_numpy()
        for name in ("size", "reach", "pivot")
    )
    return parent_indices(list_sizes(posting_lists)), *fields
