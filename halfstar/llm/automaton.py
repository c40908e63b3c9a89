"""An Aho-Corasick automaton over word ids for all sliding windows of a set of texts, stored in compact flat arrays.

A standard trie needs a node for nearly every word of every window. Since each node represents an n-gram of the texts,
a state here is just the `start` of that n-gram's first occurrence and its `depth`. The transition on the next word of
the texts is implicit, and only branching edges are stored (at most one per word), so memory is a few integers per
word. Every suffix of a state is also a state, so a failure link drops exactly one word.
"""

from __future__ import annotations

import numpy as np

from halfstar.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

# Sentinel id for text separators and out-of-vocabulary words.
NO_WORD = -1

_LANE_WORDS = 128


class WindowAutomaton:
    """Matches every `width`-word window of the given texts. Shorter texts are matched in full.

    `word_ids` holds the concatenated ids of all texts (dense, starting at 0), and `sizes` each text's word count.
    """

    def __init__(self, word_ids: np.ndarray, sizes: np.ndarray, width: int) -> None:
        self._width = width
        self._n_ids = int(word_ids.max(initial=0)) + 1
        self._words = np.insert(word_ids.astype(np.int32), np.cumsum(sizes), NO_WORD)
        self._grow_trie()

        lengths = np.minimum(sizes, width)
        n_windows = (sizes - lengths + 1) * (sizes > 0)
        depths = np.repeat(lengths, n_windows)
        accepting = self._state(
            self._first_start(
                concat_ranges(sizes_to_offsets(sizes + 1)[:-1], n_windows), depths
            ),
            depths,
        )
        order = np.argsort(accepting)
        self._accepting = accepting[order]
        self._accepted_texts = parent_indices(n_windows).astype(np.int32)[order]
        self._lengths = np.unique(lengths[lengths > 0]).tolist()

    @property
    def n_bytes(self) -> int:
        """Total size of the automaton's arrays in bytes."""
        return sum(
            value.nbytes
            for value in vars(self).values()
            if isinstance(value, np.ndarray)
        )

    def scan(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last word's position, the length and the pattern id (for `texts_of`) of each match."""
        starts, depths = self._run(word_ids)
        matches = [np.empty((3, 0), np.int64)]
        for length in self._lengths:
            positions = np.flatnonzero(depths >= length)
            suffixes = self._state(
                self._first_start(
                    starts[positions] + depths[positions] - length, length
                ),
                length,
            )
            pattern_ids, is_match = _search(self._accepting, suffixes)
            matches.append(
                np.stack([positions, np.full_like(positions, length), pattern_ids])[
                    :, is_match
                ]
            )
        return tuple(np.concatenate(matches, axis=1))

    def texts_of(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of source windows per pattern, and those windows' text indices grouped by pattern."""
        counts = (
            np.searchsorted(self._accepting, self._accepting[pattern_ids], "right")
            - pattern_ids
        )
        return counts, self._accepted_texts[concat_ranges(pattern_ids, counts)]

    def _grow_trie(self) -> None:
        """Build the trie level by level, extending the n-gram at each start position until it is unique."""
        starts = np.flatnonzero(self._words != NO_WORD).astype(np.int32)
        parents = np.zeros_like(starts)
        branches = []
        repeats = []
        for depth in range(self._width):
            edges = self._edge(parents, depth, self._words[starts + depth])
            edges, first, inverse, counts = np.unique(
                edges, return_index=True, return_inverse=True, return_counts=True
            )
            children = starts[first]
            if not depth:
                self._below_root = np.append(children, np.int32(0))
            is_branch = (children != parents[first]) & (depth > 0)
            branches.append((edges[is_branch], children[is_branch]))
            parents = children[inverse]
            repeats.append((starts[parents != starts], parents[parents != starts]))
            is_active = (counts > 1)[inverse] & (
                self._words[starts + depth + 1] != NO_WORD
            )
            starts = starts[is_active]
            parents = parents[is_active]

        edges, targets = map(np.concatenate, zip(*branches, strict=True))
        order = np.argsort(edges)
        self._branches, self._branch_targets = edges[order], targets[order]
        # Every prefix of a repeated n-gram is also a repeat, so a start's repeats have consecutive depths from 0.
        n_repeats = np.bincount(
            np.concatenate([dup_starts for dup_starts, _ in repeats]),
            minlength=len(self._words),
        )
        self._repeat_bounds = sizes_to_offsets(n_repeats).astype(
            np.min_scalar_type(n_repeats.sum())
        )
        self._earlier_starts = np.empty(n_repeats.sum(), np.int32)
        for depth, (dup_starts, first_starts) in enumerate(repeats):
            self._earlier_starts[
                self._repeat_bounds[dup_starts].astype(np.int64) + depth
            ] = first_starts

    def _run(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and depth of the state reached after each word.

        A state depends only on the last `width` words, so the input is split into lanes that overlap by `width - 1`
        words, and all lanes advance together in vectorized steps.
        """
        overlap = self._width - 1
        padded = np.pad(
            word_ids,
            (overlap, _LANE_WORDS - len(word_ids) % _LANE_WORDS),
            constant_values=NO_WORD,
        )
        step_words = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_WORDS
        )[::_LANE_WORDS].T.copy()
        # Initialize each word's state as if all failure links had been followed back to the root.
        starts = self._below_root[step_words]
        depths = (step_words != NO_WORD).astype(np.int32)
        for step in range(1, len(step_words)):
            lanes = np.flatnonzero(depths[step] * depths[step - 1])
            start = starts[step - 1, lanes]
            depth = depths[step - 1, lanes]
            while len(lanes):
                target = self._follow(start, depth, step_words[step, lanes])
                matched = target >= 0
                starts[step, lanes[matched]], depths[step, lanes[matched]] = (
                    target[matched],
                    depth[matched] + 1,
                )
                needs_fallback = ~matched & (depth > 1)
                lanes = lanes[needs_fallback]
                depth = depth[needs_fallback] - 1
                start = self._first_start(start[needs_fallback] + 1, depth)
        return (
            starts[overlap:].T.ravel()[: len(word_ids)],
            depths[overlap:].T.ravel()[: len(word_ids)],
        )

    def _follow(
        self, starts: np.ndarray, depths: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the start of the target state for each word, or -1 if there is no such transition."""
        targets = np.where(
            (self._words[starts + depths] == word_ids) & (depths < self._width),
            starts,
            -1,
        )
        branch_indices, has_branch = _search(
            self._branches, self._edge(starts, depths, word_ids)
        )
        targets[has_branch] = self._branch_targets[branch_indices[has_branch]]
        return targets

    def _first_start(self, starts: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return the start position of each n-gram's first occurrence."""
        indices = self._repeat_bounds[starts].astype(np.int64) + depths - 1
        is_repeat = indices < self._repeat_bounds[starts + 1]
        first_starts = starts.copy()
        first_starts[is_repeat] = self._earlier_starts[indices[is_repeat]]
        return first_starts

    def _state(self, starts: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return starts.astype(np.int64) * (self._width + 1) + depths

    def _edge(
        self, starts: np.ndarray, depths: np.ndarray | int, word_ids: np.ndarray
    ) -> np.ndarray:
        return self._state(starts, depths) * self._n_ids + word_ids


def _search(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each value, returning its leftmost insertion index and whether it was found."""
    indices = np.searchsorted(sorted_keys, values)
    return indices, (
        sorted_keys.take(indices, mode="clip") == values
        if len(sorted_keys)
        else indices < 0
    )
