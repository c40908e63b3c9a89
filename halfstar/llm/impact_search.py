"""Exact top-k search by integer inner product, score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

The index is split into shards of bounded size by descending vector norm, and each query's k-th best score is carried
between shards as a pruning threshold. Within a shard, a segment lists the vectors that share one value (the impact)
in one dimension, and segments are sorted by descending absolute impact. The search accumulates segments in that
order, one tier at a time, where a tier spans one halving of the impact. After each tier, an upper bound on the
contribution of the unread segments prunes most vectors from the top k. A query terminates early once few enough
candidates remain, and those are rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from halfstar.llm.arrays import (
    sizes_to_offsets,
    list_sizes,
    parent_indices,
    concat_ranges,
)
from halfstar.llm.tasks import Columns
from halfstar.llm.vectors import (
    MAX_SCORE,
    ROUNDING_TOLERANCE,
    to_dense_matrix,
    exact_scores,
    row_norms,
)
from halfstar.llm.waves import (
    BLOCK_COMPONENTS,
    SHARD_COMPONENTS,
    SearchResult,
    ShardedIndex,
    StoredVectors,
    search_in_waves,
)
from halfstar.storage.scratch import release

_ACCUMULATORS = 1 << 20
_RESCORE_BATCH_SIZE = 1 << 16
# Exactly rescoring one component of one pair costs about as much as accumulating this many postings.
_RESCORING_COST = 4
# Impacts at least this many powers of two below the shard's maximum all go into the last tier.
_NUM_TIERS = 12
# Below this product of norms, float32 sums are exact and the rounding error of a bound is less than one.
_FLOAT32_LIMIT = 1 << 20

_SHARD_SCHEMA = "vec_ids array<bigint>, dimensions array<int>, impacts array<double>, sizes array<int>, postings array<int>"


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` vectors, or all if there are fewer.

    Both inputs need `vec_id` and a `vector` from `quantize`. Rows where either is null are dropped, and extra columns
    are ignored. The result is empty if either input is empty. A query never matches its own id, and ties are broken
    by the smaller `vec_id`. Missing components are treated as zero. Vectors with duplicate ids are separate
    candidates, while queries with duplicate ids are ranked together. Vectors may have any length. Raises if a
    returned score overflows 64 bits.

    `shard_components` and `block_components` limit per-task memory and do not affect the result.
    """
    index = build_impact_index(vectors, shard_components)
    result = search_impact_index(index, queries, k, block_components)
    release(index.rows)
    return result.hits.withColumnRenamed("request", "query_id")


def build_impact_index(
    vectors: DataFrame, shard_components: int = SHARD_COMPONENTS
) -> ShardedIndex:
    """Build the index used by `top_inner_products`. It can be reused across searches."""
    stored = StoredVectors.of(vectors.select(col("vec_id").cast("bigint"), "vector"))
    index = ShardedIndex.build(
        stored.rows,
        stored.count_parts(shard_components),
        desc("length"),
        _build_shard,
        _SHARD_SCHEMA,
    )
    release(stored.rows)
    return index


def search_impact_index(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> SearchResult:
    """Run the `top_inner_products` search on a prebuilt index, returning the query id in the `request` column."""
    if k < 1:
        raise ValueError("At least one result must be asked for")
    requests = StoredVectors.of(
        queries.selectExpr(
            "bigint(vec_id) AS request", "vector", f"{-MAX_SCORE} AS floor"
        )
    )
    result = search_in_waves(
        index, requests, partial(_search_tile, k=k), k, block_components
    )
    release(requests.rows)
    return result


class ImpactShard(NamedTuple):
    """One shard of the index. Each posting is a position in `vec_ids`, which is sorted in ascending order."""

    vec_ids: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, vec_ids: np.ndarray, vectors: pa.Array) -> ImpactShard:
        """Build a shard from integer-valued vectors. Zero components produce no postings."""
        id_order = np.argsort(vec_ids)
        widths = list_sizes(vectors)[id_order]
        values = vectors.take(id_order).flatten().to_numpy()
        dimensions = concat_ranges(np.zeros_like(widths), widths)
        order = np.lexsort((2 * dimensions + (values > 0), -np.abs(values)))[
            : np.count_nonzero(values)
        ]
        dimensions = dimensions[order]
        values = values[order]
        starts = np.flatnonzero(
            np.logical_or(np.diff(dimensions, prepend=-1), np.diff(values, prepend=0))
        )
        sizes = np.diff(starts, append=len(order))
        return cls(
            vec_ids[id_order],
            dimensions[starts],
            values[starts],
            sizes,
            parent_indices(widths)[order],
        )


class _Tier(NamedTuple):
    """Consecutive segments as a dimension-by-vector matrix, with the residual norms and posting count after them."""

    impacts: np.ndarray
    unread_lengths: np.ndarray
    n_unread: int


class ShardSearcher:
    """Searches one shard. `postings_read` is the running total of postings read across all queries."""

    def __init__(self, shard: ImpactShard) -> None:
        self.vec_ids = shard.vec_ids
        self.postings = shard.postings
        self.postings_read = 0
        dimensions, impacts = (
            np.repeat(values, shard.sizes)
            for values in (shard.dimensions, shard.impacts)
        )
        self._vectors = np.zeros((len(self.vec_ids), dimensions.max(initial=0) + 1))
        self._vectors[self.postings, dimensions] = impacts
        self._lengths = row_norms(self._vectors)

        exponents = np.frexp(shard.impacts)[1]
        segment_tiers = np.maximum(exponents, exponents.max(initial=0) - _NUM_TIERS)
        starts = sizes_to_offsets(shard.sizes)[
            [0, *np.flatnonzero(np.diff(segment_tiers)) + 1]
        ]
        dtype = np.float32 if self._lengths.max() < _FLOAT32_LIMIT else np.float64
        self._tiers, residual_sq_norms, end = (
            [],
            np.zeros(len(self.vec_ids)),
            len(impacts),
        )
        for start in reversed(starts):
            matrix = np.zeros(self._vectors.T.shape, dtype)
            matrix[dimensions[start:end], self.postings[start:end]] = impacts[start:end]
            self._tiers.insert(
                0,
                _Tier(
                    matrix,
                    np.sqrt(residual_sq_norms) + ROUNDING_TOLERANCE * self._lengths,
                    len(impacts) - end,
                ),
            )
            residual_sq_norms += np.bincount(
                self.postings[start:end], impacts[start:end] ** 2.0, len(self.vec_ids)
            )
            end = start

    def search(
        self, query_ids: np.ndarray, queries: pa.Array, min_scores: np.ndarray, k: int
    ) -> Columns:
        """Return each query's top `k` vectors that meet its minimum score, as `request`, `vec_id` and `score`."""
        weights = to_dense_matrix(queries, self._vectors.shape[1])
        candidates = self._possible_members(query_ids, weights, min_scores.copy(), k)
        query_idx, vec_idx = np.concatenate(
            [np.empty((2, 0), np.int64), *candidates], axis=1
        )
        scores = self._rescore(weights, query_idx, vec_idx)
        order = np.flatnonzero(scores >= min_scores[query_idx])
        order = order[np.lexsort((vec_idx[order], -scores[order], query_idx[order]))]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return {
            "request": query_ids[query_idx[top_k]],
            "vec_id": self.vec_ids[vec_idx[top_k]],
            "score": scores[top_k],
        }

    def _possible_members(
        self, query_ids: np.ndarray, weights: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield the (query, vector) index pairs that survive top-`k` pruning, as each query terminates."""
        query_norms = row_norms(weights)
        max_scores = query_norms * self._lengths.max()
        dtype = (
            np.float32
            if max(max_scores.max(), query_norms.max()) < _FLOAT32_LIMIT
            else np.float64
        )
        active = np.flatnonzero(max_scores >= min_scores)
        is_eligible = query_ids[active, None] != self.vec_ids
        accumulators = np.where(is_eligible, dtype(0), dtype(-np.inf))
        for tier in self._tiers:
            if not len(active):
                return
            accumulators += weights[active].astype(dtype) @ tier.impacts
            min_scores[active] = np.maximum(
                min_scores[active],
                self._assured_scores(weights[active], accumulators, k),
            )

            # By Cauchy-Schwarz, the unread part of a vector contributes at most its norm times the query norm.
            upper_bounds = np.outer(
                query_norms[active].astype(dtype), tier.unread_lengths.astype(dtype)
            )
            upper_bounds += accumulators
            thresholds = np.where(
                min_scores[active] > -MAX_SCORE,
                min_scores[active] - 1.0,
                np.finfo(dtype).min,
            )
            is_candidate = upper_bounds >= thresholds.astype(dtype)[:, None]
            n_candidates = np.bitwise_count(np.packbits(is_candidate, axis=1)).sum(
                axis=1
            )
            is_done = (
                n_candidates * weights.shape[1] * _RESCORING_COST <= tier.n_unread
            ) | (tier.n_unread == 0)
            if is_done.any():
                query_idx, vec_idx = np.divmod(
                    np.flatnonzero(is_candidate[is_done]), len(self.vec_ids)
                )
                yield np.stack([active[is_done][query_idx], vec_idx])
                self.postings_read += np.count_nonzero(is_done) * (
                    len(self.postings) - tier.n_unread
                )
                active = active[~is_done]
                accumulators = accumulators[~is_done]

    def _assured_scores(
        self, weights: np.ndarray, accumulators: np.ndarray, k: int
    ) -> np.ndarray | int:
        """Return a lower bound on each query's k-th best score: the minimum exact score of its current top `k`."""
        if len(self.vec_ids) <= k:
            return -MAX_SCORE
        query_idx = np.repeat(np.arange(len(weights)), k)
        vec_idx = np.argpartition(accumulators, -k)[:, -k:].ravel()
        scores = np.where(
            accumulators[query_idx, vec_idx] > -np.inf,
            self._rescore(weights, query_idx, vec_idx),
            -MAX_SCORE,
        )
        return scores.reshape(-1, k).min(axis=1)

    def _rescore(
        self, weights: np.ndarray, query_idx: np.ndarray, vec_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_idx), np.int64)
        batch_size = max(1, _RESCORE_BATCH_SIZE // weights.shape[1])
        norm_products = row_norms(weights)[query_idx] * self._lengths[vec_idx]
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = exact_scores(
                weights[query_idx[batch]],
                self._vectors[vec_idx[batch]],
                norm_products[batch],
            )
        return scores


def _build_shard(rows: pa.RecordBatch) -> Columns:
    shard = ImpactShard.of(rows["vec_id"].to_numpy(), rows["vector"])
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in shard._asdict().items()
    }
    return list_columns | {"longest": [rows["length"].to_numpy().max()]}


def _search_tile(
    shard: pa.StructScalar, block: pa.RecordBatch, k: int
) -> Iterator[Columns]:
    searcher = ShardSearcher(
        ImpactShard(*(shard[name].values.to_numpy() for name in ImpactShard._fields))
    )
    batch_size = max(1, _ACCUMULATORS // len(searcher.vec_ids))
    for start in range(0, len(block), batch_size):
        batch = block[start : start + batch_size]
        yield searcher.search(
            batch["request"].to_numpy(), batch["vector"], batch["floor"].to_numpy(), k
        )
