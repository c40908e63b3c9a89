"""Quantized vectors and their exact inner products.

Components are integers stored as doubles, so any finite embedding can be quantized. Bounds are computed in floating
point with a margin for rounding error. Scores are exact, and only those that a search returns must fit in 64 bits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    forall,
    lit,
    raise_error,
    sqrt,
    transform,
    when,
)

from halfstar.llm.arrays import sizes_to_offsets, list_sizes, concat_ranges

# Scores that overflow 64 bits are clamped to plus or minus this value, which preserves their order against valid ones.
MAX_SCORE = (1 << 63) - 1
# Upper bound on the rounding error of an inner product, relative to the product of the two norms.
ROUNDING_TOLERANCE = 1e-9

# Doubles represent every integer up to this value exactly.
_MAX_EXACT_FLOAT = 2.0**53


def quantize(embedding: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if the embedding is null or has a null or non-finite value."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(
            F.abs(scaled) < _MAX_EXACT_FLOAT, floor(scaled).cast("double")
        ).otherwise(scaled)

    return when(
        forall(embedding, lambda value: F.abs(value) < math.inf),
        transform(embedding, quantize_component),
    )


def l2_norm(vector: Column | str) -> Column:
    """Return a vector's L2 norm, slightly inflated to cover rounding error."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)) * (
        1 + ROUNDING_TOLERANCE
    )


def checked_score(name: str) -> Column:
    """Return the named score column, raising an error on any score that overflowed 64 bits."""
    return when(F.abs(name) < MAX_SCORE, col(name)).otherwise(
        raise_error("A score overflows 64 bits")
    )


def to_dense_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors into a matrix, truncating or zero-padding each to `width` components."""
    sizes = list_sizes(vectors)
    clipped_sizes = np.minimum(sizes, width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < clipped_sizes[:, None]] = vectors.flatten().to_numpy()[
        concat_ranges(sizes_to_offsets(sizes)[:-1], clipped_sizes)
    ]
    return matrix


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, slightly inflated to cover rounding error."""
    return np.sqrt(np.einsum("...i,...i", matrix, matrix)) * (1 + ROUNDING_TOLERANCE)


def exact_scores(
    left: np.ndarray, right: np.ndarray, norm_products: np.ndarray
) -> np.ndarray:
    """Return the exact row-wise inner products of `left` and `right`, broadcasting `right` if it is a single vector."""
    is_exact = norm_products < _MAX_EXACT_FLOAT
    scores = np.where(is_exact, np.einsum("...i,...i", left, right), 0).astype(np.int64)
    for row in np.flatnonzero(~is_exact):
        score = math.sumprod(
            map(int, left[row]), map(int, np.broadcast_to(right, left.shape)[row])
        )
        scores[row] = min(max(score, -MAX_SCORE), MAX_SCORE)
    return scores
