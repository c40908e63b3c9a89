"""User segmentation with k-means on genre affinity: how far above or below their baseline a user rates each genre.

Affinity vectors are sparse, so the cost per user scales with the genres they have rated, not the genres in the catalog.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_max,
    array_min,
    avg,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from halfstar.analysis.genres import genre_affinity
from halfstar.functions.catalog import genre_set
from halfstar.models.effects import FINAL_PENALTY
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import add_row_number
from halfstar.operators.skew import repartition_if_large
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

# Maximum fraction of users that may still be closer to another cluster's centroid at convergence.
REASSIGNMENT_TOLERANCE = 0.02

_DISTANCE_EPSILON = 1e-9
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class UserClusters:
    """`members` has `user_id`, `n_ratings` and `cluster_no`; `centers` has each cluster's mean affinity per rated genre."""

    members: DataFrame
    centers: DataFrame


def cluster_users(
    ratings: DataFrame, movies: DataFrame, k: int = 8, seed: int = 1
) -> UserClusters:
    """Assign all users to `k` clusters, or fewer if there are fewer than `k` distinct affinity vectors."""
    rated_movies = movies.join(
        ratings.select("movie_id").distinct(), "movie_id", "semi"
    )
    genres = add_row_number(
        rated_movies.select(explode(genre_set()).alias("genre")).distinct(),
        ["genre"],
        "axis",
    )
    affinities = materialize(genre_affinity(ratings, movies, FINAL_PENALTY))
    # Each user's null-genre row maps to a zero on axis 0, so no vector is empty.
    entry_expr = "struct(int(coalesce(axis, 0)) AS axis, IF(axis IS NULL, 0D, affinity) AS affinity)"
    user_vectors, observed = materialize_with_metrics(
        repartition_if_large(
            lookup_join(affinities, genres, "genre"), ["user_id"], affinities
        )
        .groupBy("user_id")
        .agg(
            F.max("n").alias("n_ratings"),
            expr(f"sort_array(collect_list({entry_expr})) AS taste"),
        ),
        n_tastes=approx_count_distinct(
            xxhash64(expr("filter(taste, entry -> entry.affinity != 0)"))
        ),
        last_axis=F.max(array_max("taste.axis")),
    )
    release(affinities)

    initial_centroids = np.zeros((1, (observed["last_axis"] or 0) + 1))
    if observed["n_tastes"] > k:
        features = user_vectors.select(
            _sparse_vector(initial_centroids.shape[1]).alias("features")
        )
        initial_centroids = np.array(
            KMeans(k=k, seed=seed, maxIter=15).fit(features).clusterCenters()
        )
    centroids, means = (
        _refine_centroids(user_vectors, initial_centroids, k)
        if observed["n_tastes"]
        else (initial_centroids, initial_centroids[:0])
    )
    cluster_ids, axes = np.indices(means.shape, np.int32).reshape(2, -1)
    means_table = pa.table(
        {"cluster_no": cluster_ids, "axis": axes, "affinity": means.ravel()}
    )
    return UserClusters(
        user_vectors.select(
            "user_id",
            "n_ratings",
            _nearest_centroid(centroids)["cluster_no"].alias("cluster_no"),
        ),
        ratings.sparkSession.createDataFrame(means_table)
        .join(genres, "axis")
        .select("cluster_no", "genre", "affinity"),
    )


def _sparse_vector(size: int) -> Column:
    """Convert `taste` to a sparse MLlib vector via JSON, since Spark has no column function to construct one."""
    udt_struct = expr(
        f"struct(struct(0 AS type, {size} AS size, taste.axis AS indices, taste.affinity AS values) AS v)"
    )
    return from_json(to_json(udt_struct), StructType().add("v", VectorUDT()))["v"]


def _refine_centroids(
    user_vectors: DataFrame, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm, reseeding empty clusters where possible, until reassignments are within tolerance.

    Returns the centroids used to assign users, and the means of the resulting clusters.
    """
    for _ in range(_MAX_ITERATIONS):
        means = _cluster_means(user_vectors, centroids)
        if len(means) < k:
            farthest_point = np.zeros(means.shape[1])
            farthest_point.put(
                *zip(
                    *user_vectors.agg(
                        max_by("taste", _nearest_centroid(means)["distance"])
                    ).first()[0],
                    strict=True,
                )
            )
            if np.linalg.norm(means - farthest_point, axis=1).min() > _DISTANCE_EPSILON:
                centroids = np.vstack([means, farthest_point])
                continue
        is_reassigned = (
            _nearest_centroid(centroids)["cluster_no"]
            != _nearest_centroid(means)["cluster_no"]
        )
        if (
            len(means) == len(centroids)
            and user_vectors.agg(avg(is_reassigned.cast("int"))).first()[0]
            <= REASSIGNMENT_TOLERANCE
        ):
            return centroids, means
        centroids = means
    raise ArithmeticError(
        f"The audiences have not settled after {_MAX_ITERATIONS} steps"
    )


def _cluster_means(user_vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    assigned = user_vectors.withColumn(
        "cluster_no", explode(array(_nearest_centroid(centroids)["cluster_no"]))
    )
    grouped = assigned.select("cluster_no", inline("taste")).groupBy(
        "cluster_no", "axis"
    )
    cluster_ids, axes, totals, counts = map(
        np.asarray, grouped.agg(F.sum("affinity"), count("*")).toArrow().columns
    )
    sums = np.zeros_like(centroids)
    sums[cluster_ids, axes] = totals
    sizes = np.bincount(cluster_ids, counts * (axes == 0), len(centroids))
    return sums[sizes > 0] / sizes[sizes > 0, None]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` from `taste` to its nearest centroid, and that centroid's `cluster_no`."""

    def squared_distance(centroid: np.ndarray) -> Column:
        coordinates = from_json(lit(json.dumps(centroid.tolist())), "array<double>")

        def add_entry(acc: Column, entry: Column) -> Column:
            return acc + entry["affinity"] * (
                entry["affinity"] - 2 * coordinates[entry["axis"]]
            )

        return aggregate("taste", lit(float(centroid @ centroid)), add_entry).alias(
            "distance"
        )

    candidates = (
        struct(squared_distance(centroid), lit(cluster_id).alias("cluster_no"))
        for cluster_id, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))
