"""Matrix factorization: `mu + user bias + movie bias + dot(user vector, movie vector)`.

User and movie factors are solved in turn, as in alternating least squares. Each side also tracks the variance of
its vectors, which acts as extra regularization on the other side (variational Bayes; Lim and Teh, 2007). This
matters here because most users have only a few ratings.

The normal equations for a key are plain sums, so a movie with a third of all ratings is aggregated across many
tasks, whereas MLlib's ALS would assign it to one. Ids may also use the full 64 bits.

Ratings are partitioned once into blocks by user. In each iteration a block receives its movies' vectors, solves
for its users, and emits their contributions to the movies' normal equations. Vectors are joined to individual
ratings only for users that are excluded from the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from halfstar.functions.stars import clamp_rating
from halfstar.models.effects import TrainingData, fit_movie
from halfstar.operators.blocks import Block, RowBlocks
from halfstar.operators.inner_product import top_inner_products
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.operators.parcels import Columns, by_label, pack, unpack
from halfstar.session import register_pickle_by_value
from halfstar.storage.publish import OutputFolder, Version
from halfstar.storage.scratch import materialize, release

register_pickle_by_value(__name__)

_KEYS_PER_SOLVE = 16_384
# Fibonacci hashing: an odd number near 2 ** 64 divided by the golden ratio spreads patterned ids evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for a factor model. `noise` is the variance of a rating around its expected value."""

    rank: int = 4
    iterations: int = 4
    bias_penalty: float = 4.0
    vector_penalty: float = 3.0
    noise: float = 0.55
    seed: int = 1


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. `users` and `movies` each hold an id, a `bias`, the vector `f1`, `f2`, ..., and its `variance`."""

    mu: float
    rank: int
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings | None = None
    ) -> FactorModel:
        """Fit on all ratings. Each iteration is materialized, so losing an executor recomputes only that iteration."""
        settings = settings or FactorSettings()
        training = TrainingData.of(ratings)
        if training.mu is None or settings.iterations < 1:
            raise ValueError("A factor model needs ratings and at least one iteration")
        blocks = RowBlocks.of(training.centered(), training.n_ratings)
        movies = _init_movie_factors(training, settings)
        previous_factors = []
        for _ in range(settings.iterations):
            release(*previous_factors)
            previous_factors = [movies]
            equations = _build_movie_equations(blocks, movies, settings)
            if blocks.rest is not None:
                rest_user_equations = _build_normal_equations(
                    lookup_join(blocks.rest, movies, "movie_id"), "user_id", settings
                )
                previous_factors.append(_solve_factors(rest_user_equations, settings))
                rest_movie_equations = _build_normal_equations(
                    lookup_join(blocks.rest, previous_factors[1], "user_id"),
                    "movie_id",
                    settings,
                )
                equations = (
                    equations.union(rest_movie_equations)
                    .groupBy("movie_id")
                    .sum(*rest_movie_equations.columns[1:])
                )
            movies = _solve_factors(equations, settings)
        users = materialize(
            union_by_name(
                _compute_user_factors(blocks, previous_factors[0], settings),
                *previous_factors[1:],
            )
        )
        release(*previous_factors, *blocks.tables)
        return cls(training.mu, settings.rank, users, movies)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `pred`, clamped to the rating scale. Unknown users and movies get a zero bias and a zero vector."""
        dot_product = " + ".join(
            f"user.{name} * movie.{name}" for name in _vector_columns(self.rank)
        )
        users = self.users.selectExpr("user_id", "struct(*) AS user")
        movies = self.movies.selectExpr("movie_id", "struct(*) AS movie")
        joined = lookup_join(
            lookup_join(df, users, "user_id"), movies, "movie_id", keys_as_in=df
        )
        pred = self.mu + expr(
            f"coalesce(user.bias, 0) + coalesce(movie.bias, 0) + coalesce({dot_product}, 0)"
        )
        return joined.select(*df.columns, clamp_rating(pred).alias("pred"))

    def recommend(self, ratings: DataFrame, k: int = 10) -> DataFrame:
        """Return each user's top `k` of all movies in the model, excluding those they rated in `ratings`."""
        vector_columns = _vector_columns(self.rank)
        top_k = top_inner_products(
            self.users.select("user_id", array(lit(1.0), *vector_columns), "bias").toDF(
                "query", "vector", "bias"
            ),
            self.movies.select(
                "movie_id", array("bias", *vector_columns).cast("array<double>")
            ).toDF("item", "vector"),
            ratings.select("user_id", "movie_id").toDF("query", "item"),
            k,
        ).toDF("user_id", "place", "movie_id", "score", "bias")
        pred = clamp_rating(self.mu + col("bias") + col("score"))
        return top_k.select("user_id", "place", "movie_id", pred.alias("pred"))

    def save(self, folder: OutputFolder) -> FactorModel:
        """Publish the model and return it reloaded from storage."""
        tables = {"users": self.users, "movies": self.movies}
        return self.load(folder.publish(tables, {"mu": self.mu, "rank": self.rank}))

    @classmethod
    def load(cls, version: Version) -> FactorModel:
        """Load a model published by `save`."""
        return cls(
            **version.notes,
            users=version.table("users"),
            movies=version.table("movies"),
        )


def _vector_columns(rank: int) -> list[str]:
    return [f"f{index}" for index in range(1, rank + 1)]


def _init_movie_factors(training: TrainingData, settings: FactorSettings) -> DataFrame:
    """Initialize biases from regularized means and vectors from a hash of the movie id.

    Frequently rated movies start with larger vectors, so they determine the latent axes.
    """
    scale = f"n / (n + {10 * training.n_ratings**0.5}D)"
    vector_exprs = (
        f"float(2 * {scale} * xxhash64(movie_id, '{name}', {settings.seed}) / pow(2, 63)) AS {name}"
        for name in _vector_columns(settings.rank)
    )
    movie_effects = fit_movie(training, settings.bias_penalty).effects["movie"]
    return movie_effects.selectExpr(
        "movie_id", "float(effect) AS bias", *vector_exprs, "float(0) AS variance"
    )


def _value_columns(rank: int) -> list[str]:
    return ["bias", *_vector_columns(rank), "variance"]


def _factor_schema(key: str, rank: int) -> str:
    return ", ".join(
        [f"{key} bigint", *(f"{name} float" for name in _value_columns(rank))]
    )


def _equation_columns(rank: int) -> list[str]:
    """Return column names for the Gram matrix's upper triangle, the right-hand side and the other side's variance."""
    return [f"s{index}" for index in range((rank + 1) * (rank + 2) // 2 + rank + 2)]


def _build_normal_equations(
    ratings: DataFrame, key: str, settings: FactorSettings
) -> DataFrame:
    """Aggregate centered ratings, already joined to the other side's factors, into `_equation_columns` per `key`."""
    features = ["1D", *(f"double({name})" for name in _vector_columns(settings.rank))]
    terms = [
        *(
            f"{left} * {right}"
            for left, right in combinations_with_replacement(features, 2)
        ),
        *(f"{name} * (gap - bias)" for name in features),
        "variance",
    ]
    return (
        ratings.groupBy(key)
        .agg(*(expr(f"sum({term})") for term in terms))
        .toDF(key, *_equation_columns(settings.rank))
    )


def _accumulate_normal_equations(
    keys: np.ndarray,
    n_keys: int,
    centered_ratings: np.ndarray,
    fixed_factors: Columns,
    rank: int,
) -> np.ndarray:
    """Compute the sums of `_build_normal_equations` in NumPy, within one task, for zero-based key indices.

    The result has one row per sum and one column per key.
    """
    features = [
        np.ones(len(keys)),
        *(fixed_factors[name].astype(float) for name in _vector_columns(rank)),
    ]
    targets = centered_ratings - fixed_factors["bias"]
    operands = [
        *combinations_with_replacement(features, 2),
        *((x, targets) for x in features),
        (1, fixed_factors["variance"]),
    ]
    return np.array(
        [np.bincount(keys, left * right, n_keys) for left, right in operands], float
    )


def _solve_normal_equations(sums: np.ndarray, settings: FactorSettings) -> np.ndarray:
    """Solve the regularized normal equations in `sums` for the `_value_columns`, with one array column per key."""
    penalties = np.diag(
        [settings.bias_penalty] + [settings.vector_penalty] * settings.rank
    )
    vector_mask = np.diag([0.0] + [1.0] * settings.rank)
    upper = np.triu_indices(settings.rank + 1)
    products, rhs, variance_sums = np.split(sums.T, [len(upper[0]), -1], axis=1)
    gram = np.empty((len(products), *penalties.shape))
    gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = products
    inverse = np.linalg.inv(gram + penalties + variance_sums[:, :, None] * vector_mask)
    solution = np.einsum("kij,kj->ik", inverse, rhs)
    variance = settings.noise * np.einsum("kii->k", inverse[:, 1:, 1:]) / settings.rank
    return np.float32([*solution, variance])


def _solve_factors(equations: DataFrame, settings: FactorSettings) -> DataFrame:
    """Solve and materialize the factors for a DataFrame with a key column followed by the `_equation_columns`."""
    key = equations.columns[0]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.stack([column.to_numpy() for column in batch.columns[1:]])
            yield pa.record_batch(
                [batch[0], *_solve_normal_equations(sums, settings)],
                [key, *_value_columns(settings.rank)],
            )

    return materialize(
        equations.mapInArrow(solve_batches, _factor_schema(key, settings.rank))
    )


def _solve_block_users(
    block: Block, movie_factors: Columns, settings: FactorSettings
) -> Columns:
    """Solve for the `_value_columns` of every user in a block."""
    names = _value_columns(settings.rank)
    solutions = []
    for start in range(0, len(block.row_ids), _KEYS_PER_SOLVE):
        chunk = slice(*np.searchsorted(block.rows, [start, start + _KEYS_PER_SOLVE]))
        keys = block.rows[chunk] - start
        chunk_factors = {name: movie_factors[name][block.cols[chunk]] for name in names}
        solutions.append(
            _solve_normal_equations(
                _accumulate_normal_equations(
                    keys, keys[-1] + 1, block.x[chunk], chunk_factors, settings.rank
                ),
                settings,
            )
        )
    return dict(zip(names, np.hstack(solutions), strict=True))


def _compute_user_factors(
    blocks: RowBlocks, movies: DataFrame, settings: FactorSettings
) -> DataFrame:
    def solve_block(block: Block, movie_factors: Columns) -> pa.Table:
        return pa.table(
            {"user_id": block.row_ids}
            | _solve_block_users(block, movie_factors, settings)
        )

    return blocks.visit(movies, solve_block, _factor_schema("user_id", settings.rank))


def _build_movie_equations(
    blocks: RowBlocks, movies: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Solve each block's users against `movies`, then aggregate the `_equation_columns` per movie.

    For each movie, a block emits whichever is smaller: partial sums (`sums`), or the individual ratings with their
    users' factors (`single`).
    """
    rank = settings.rank
    n_tasks = blocks.n_blocks
    names = _equation_columns(settings.rank)

    def emit_partials(block: Block, movie_factors: Columns) -> pa.Table:
        user_factors = _solve_block_users(block, movie_factors, settings)
        movie_ids = movie_factors["movie_id"]
        is_summed = np.bincount(block.cols) * (len(user_factors) + 1) > 2 * len(names)
        summed_idx = np.flatnonzero(is_summed[block.cols])
        raw_idx = np.flatnonzero(~is_summed[block.cols])
        raw_idx = raw_idx[np.argsort(block.cols[raw_idx], kind="stable")]

        def get_user_factors(entry_idx: np.ndarray) -> Columns:
            return {
                name: values[block.rows[entry_idx]]
                for name, values in user_factors.items()
            }

        sums = _accumulate_normal_equations(
            (np.cumsum(is_summed) - 1)[block.cols[summed_idx]],
            is_summed.sum(),
            block.x[summed_idx],
            get_user_factors(summed_idx),
            rank,
        )
        return pa.table(
            {
                "task": np.arange(n_tasks, dtype=np.int32),
                "sums": _partition_by_movie(
                    {"movie_id": movie_ids[is_summed]}
                    | dict(zip(names, sums, strict=True)),
                    n_tasks,
                ),
                "single": _partition_by_movie(
                    {
                        "movie_id": movie_ids[block.cols[raw_idx]],
                        "gap": block.x[raw_idx],
                    }
                    | get_user_factors(raw_idx),
                    n_tasks,
                ),
            }
        )

    def merge_partials(payloads: pa.Table) -> pa.Table:
        summed = unpack(payloads["sums"])
        raw = unpack(payloads["single"])
        movie_ids, keys = np.unique(
            np.r_[raw["movie_id"], summed["movie_id"]], return_inverse=True
        )
        raw_keys, summed_keys = np.split(keys, [len(raw["gap"])])
        raw_sums = zip(
            names,
            _accumulate_normal_equations(
                raw_keys, len(movie_ids), raw["gap"], raw, rank
            ),
            strict=True,
        )
        totals = {
            name: raw_sum + np.bincount(summed_keys, summed[name], len(movie_ids))
            for name, raw_sum in raw_sums
        }
        return pa.table({"movie_id": movie_ids} | totals)

    partials = blocks.visit(
        movies, emit_partials, "task int, sums binary, single binary"
    )
    schema = ", ".join(["movie_id bigint", *(f"{name} double" for name in names)])
    return (
        partials.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(merge_partials, schema)
    )


def _partition_by_movie(columns: Columns, n_tasks: int) -> list[bytes]:
    """Hash-partition the rows by `movie_id` and return one serialized payload per task."""
    indices_by_task = dict(
        by_label(
            (columns["movie_id"].astype(np.uint64) * _HASH_MULTIPLIER >> 32) % n_tasks
        )
    )
    return [
        pack(
            {
                name: values[indices_by_task.get(task, [])]
                for name, values in columns.items()
            }
        )
        for task in range(n_tasks)
    ]
