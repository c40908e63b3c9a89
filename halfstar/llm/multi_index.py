"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact inner product search.

Each half of a vector is quantized to the nearest centroid in that half's codebook, and the pair of codes identifies
the vector's cell. A code's radius is the maximum distance from its centroid to a subvector assigned to it. By
Cauchy-Schwarz, a subvector's score differs from its centroid's by at most the radius times the norm of the query
subvector, and a cell's bound is the sum of the bounds of its two codes. The multi-sequence algorithm visits cells in
descending order of upper bound, and the search stops once that bound is too low to affect the results.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import concat_ranges
from halfstar.llm.vectors import ROUNDING_TOLERANCE, exact_scores, row_norms

_KMEANS_ITERATIONS = 10
_DISTANCE_BATCH_SIZE = 1 << 20
# Visited cells are scored as a batch once they total this many rows. The threshold doubles after each batch.
_INITIAL_CANDIDATE_BATCH_SIZE = 128


class Codebooks(NamedTuple):
    """The centroids for the first and second halves of the vector dimensions."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        """Run k-means on each half of the vectors in `sample`, which must be non-empty and in random order."""
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    @property
    def width(self) -> int:
        """The number of dimensions."""
        return self.first.shape[1] + self.second.shape[1]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a vector, or a batch of vectors, into its two halves."""
        return vectors[..., : self.first.shape[1]], vectors[..., self.first.shape[1] :]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = map(_nearest_centroids, self.halves(vectors), self)
        return first * len(self.second) + second


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int, int]]:
    """Yield every `(first[i] + second[j], i, j)` in descending order of sum, computing the sums lazily."""
    rows, columns = (np.argsort(-bounds).tolist() for bounds in (first, second))
    left = (-first[rows]).tolist()
    right = (-second[columns]).tolist()
    heap = [(left[0] + right[0], 0, 0)]
    while heap:
        neg_sum, i, j = heapq.heappop(heap)
        yield -neg_sum, rows[i], columns[j]
        if j + 1 < len(right):
            heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))


class CellIndex:
    """An index of one shard's vectors, which must be sorted by cell. `rows_visited` accumulates across searches."""

    def __init__(
        self,
        codebooks: Codebooks,
        cells: np.ndarray,
        vec_ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        self.vec_ids, self.rows_visited = vec_ids, 0
        self._codebooks = codebooks
        self._vectors = vectors
        self._lengths = row_norms(vectors)
        codes = np.divmod(cells, len(codebooks.second))
        self._halves = list(
            map(_ShardCodebook, codebooks, codes, codebooks.halves(vectors))
        )
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        cell_keys = zip(
            *(half.codes[starts].tolist() for half in self._halves), strict=True
        )
        spans = zip(
            starts.tolist(), np.diff(starts, append=len(cells)).tolist(), strict=True
        )
        self._spans = dict(zip(cell_keys, spans, strict=True))

    def search(
        self,
        query: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        is_eligible: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top `k` eligible rows in each score range, as arrays of range index, `vec_id` and score."""
        top_k = _ScoreRangeTopK(min_scores, max_scores, k)
        query_norm = row_norms(query)

        def score_candidates(spans: list[tuple[int, int]]) -> None:
            rows = concat_ranges(*np.array(spans).T)
            self.rows_visited += len(rows)
            rows = rows[is_eligible(rows)]
            scores = exact_scores(
                self._vectors[rows], query, self._lengths[rows] * query_norm
            )
            top_k.add(self.vec_ids[rows], scores)

        lower, upper = zip(
            *map(_ShardCodebook.bounds, self._halves, self._codebooks.halves(query)),
            strict=True,
        )
        pending = []
        n_pending = 0
        batch_size = _INITIAL_CANDIDATE_BATCH_SIZE
        for bound, first, second in multi_sequence(*upper):
            if bound < top_k.lowest_needed:
                break
            if (span := self._spans.get((first, second))) and lower[0][first] + lower[
                1
            ][second] <= top_k.top:
                pending.append(span)
                n_pending += span[1]
            if n_pending >= batch_size:
                score_candidates(pending)
                pending = []
                n_pending = 0
                batch_size = 2 * batch_size
        if pending:
            score_candidates(pending)
        return top_k.members()


class _ShardCodebook:
    """The subset of a codebook's centroids that one shard uses, reindexed, with their radii in that shard."""

    def __init__(
        self, codebook: np.ndarray, codes: np.ndarray, subvectors: np.ndarray
    ) -> None:
        used_codes, self.codes = np.unique(codes, return_inverse=True)
        self._centroids = codebook[used_codes]
        self._radii = np.zeros(len(used_codes))
        np.maximum.at(
            self._radii, self.codes, row_norms(subvectors - self._centroids[self.codes])
        )
        self._radii += ROUNDING_TOLERANCE * row_norms(self._centroids)

    def bounds(self, query_half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the scores of the subvectors assigned to each code."""
        scores = self._centroids @ query_half
        margins = self._radii * row_norms(query_half)
        return scores - margins, scores + margins


class _ScoreRangeTopK:
    """The running top-k rows for several score ranges. A row scoring below `lowest_needed` can't qualify for any."""

    def __init__(self, min_scores: np.ndarray, max_scores: np.ndarray, k: int) -> None:
        self._floors = min_scores.copy()
        self._ceilings = max_scores
        self._k = k
        self._vec_ids = self._scores = np.empty(0, np.int64)
        self.lowest_needed = int(min_scores.min())
        self.top = int(max_scores.max())

    def add(self, vec_ids: np.ndarray, scores: np.ndarray) -> None:
        in_range = (scores >= self.lowest_needed) & (scores <= self.top)
        vec_ids = np.append(self._vec_ids, vec_ids[in_range])
        scores = np.append(self._scores, scores[in_range])
        order = np.lexsort((vec_ids, -scores))
        self._vec_ids, self._scores = vec_ids[order], scores[order]
        starts, sizes = self._extents()
        is_full = sizes == self._k
        self._floors[is_full] = self._scores[starts[is_full] + self._k - 1]
        self.lowest_needed = int(self._floors.min())
        retained = slice((starts + sizes).max())
        self._vec_ids, self._scores = self._vec_ids[retained], self._scores[retained]

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, sizes = self._extents()
        indices = concat_ranges(starts, sizes)
        return (
            np.repeat(np.arange(len(sizes)), sizes),
            self._vec_ids[indices],
            self._scores[indices],
        )

    def _extents(self) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(-self._scores, -self._ceilings)
        return starts, np.minimum(
            np.searchsorted(-self._scores, -self._floors, "right") - starts, self._k
        )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run k-means, initializing from the first distinct points to avoid duplicate centroids."""
    _, unique_idx = np.unique(
        points @ np.random.default_rng(0).random(points.shape[1]), return_index=True
    )
    centroids = points[np.sort(unique_idx)[:n_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        codes = _nearest_centroids(points, centroids)
        order = np.argsort(codes)
        used_codes, starts, counts = np.unique(
            codes[order], return_index=True, return_counts=True
        )
        centroids[used_codes] = np.add.reduceat(points[order], starts) / counts[:, None]
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(centroids))
    batches = (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    )
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )
