"""Grid search over regularization penalties, computing every holdout error for roughly the cost of one fit.

A movie's effect at any penalty can be derived from two sums. Ratings carry only those sums through a single shuffle
by user, and are expanded to one column per penalty afterwards. The number of scans, joins and shuffles, and the
size of a shuffled row, do not depend on the grid size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from halfstar.analysis.catalog import per_genre
from halfstar.functions.metrics import round_for_ranking
from halfstar.models.effects import TrainingData, fit_year_and_genre
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.operators.sizing import fits_broadcast
from halfstar.operators.skew import repartition_salted, with_key_sums
from halfstar.storage.scratch import materialize

# Penalty grids: 0 to 10 in steps of 0.25 for the two-effect model, and 0 to 20 for the four-effect model.
TWO_EFFECT_GRID = tuple(step / 4 for step in range(41))
FOUR_EFFECT_GRID = tuple(float(penalty) for penalty in range(21))

# With more sums per user than this, shuffling the ratings is cheaper than shuffling partial sums.
_MAX_NARROW_SUMS = 4
_CONTENT_COLUMNS = ("release_year", "genres")

PenaltyPairs = Sequence[tuple[float, float]]


class CenteredRatings(NamedTuple):
    """Centered ratings joined to their per-movie sums, plus a cheaper `source` for detecting hot user keys."""

    rows: DataFrame
    source: DataFrame


def join_movie_sums(
    training: TrainingData, holdout: DataFrame, reused: bool = False
) -> tuple[CenteredRatings, CenteredRatings]:
    """Join the per-movie sums to the training and holdout ratings, returning `(train, test)`.

    If `reused` is set and the sums are too large to broadcast, the results are materialized so each shuffle runs once.
    """

    def join_split(ratings: DataFrame) -> CenteredRatings:
        joined = lookup_join(
            training.centered(ratings),
            training.by_movie,
            "movie_id",
            "inner",
            bounded=True,
        )
        return CenteredRatings(
            (
                materialize(joined)
                if reused and not fits_broadcast(training.by_movie)
                else joined
            ),
            ratings,
        )

    return join_split(training.ratings), join_split(holdout)


@dataclass(frozen=True)
class GridFit:
    """The movie and user model fitted at every (movie penalty, user penalty) pair in `grid`.

    `rows` holds the test rows whose user and movie were seen in training, with their counts `n_user` and `n_movie`.
    `squared_errors` holds one SQL expression over those rows per pair, for use inside an aggregate.
    """

    grid: PenaltyPairs
    rows: DataFrame
    squared_errors: list[str]

    @classmethod
    def on_holdout(
        cls, training: TrainingData, holdout: DataFrame, grid: PenaltyPairs
    ) -> GridFit:
        """Fit on a single training set for evaluation on its holdout set."""
        return cls.of(
            *join_movie_sums(
                replace(training, by_movie=training.by_movie.drop(*_CONTENT_COLUMNS)),
                holdout,
            ),
            grid,
        )

    @classmethod
    def of(
        cls,
        train: CenteredRatings,
        test: CenteredRatings,
        grid: PenaltyPairs,
        per: Sequence[str] = (),
    ) -> GridFit:
        """Fit the user effects and join them to the test rows. Each group of the `per` columns is fitted separately."""
        keys = [*per, "user_id"]
        residuals = {lam: f"gap - movie_gap / (n_movie + {lam}D)" for lam, _ in grid}
        sum_columns = {lam: f"user_gap_{index}" for index, lam in enumerate(residuals)}

        train_df = (
            repartition_salted(train.rows, keys, train.source)
            if len(residuals) > _MAX_NARROW_SUMS
            else train.rows
        )
        sum_exprs = (
            expr(f"sum({residual}) AS {sum_columns[lam]}")
            for lam, residual in residuals.items()
        )
        by_user = (
            _mark_non_nullable(train_df)
            .groupBy(*keys)
            .agg(expr("count(*) AS n_user"), *sum_exprs)
        )

        matched = lookup_join(test.rows, by_user, keys, "inner", keys_as_in=test.source)
        squared_errors = [
            f"pow({residuals[lam_movie]} - {sum_columns[lam_movie]} / (n_user + {lam_user}D), 2)"
            for lam_movie, lam_user in grid
        ]
        return cls(grid, matched, squared_errors)

    def surface(self) -> DataFrame:
        """Return one row per penalty pair: `lam_movie`, `lam_user`, `rmse` and `n_scored`."""
        points = ", ".join(
            f"struct({lam_movie}D AS lam_movie, {lam_user}D AS lam_user, sum({squared_error}) AS squares)"
            for (lam_movie, lam_user), squared_error in zip(
                self.grid, self.squared_errors, strict=True
            )
        )
        return (
            self.rows.selectExpr("count(*) AS n_scored", f"array({points}) AS points")
            .selectExpr("inline(points)", "n_scored")
            .selectExpr(
                "lam_movie", "lam_user", "sqrt(squares / n_scored) AS rmse", "n_scored"
            )
        )

    def curve(self) -> DataFrame:
        """Return the `surface` of a `shared_penalty_grid` as `lam`, `rmse` and `n_scored`."""
        return self.surface().selectExpr("lam_movie AS lam", "rmse", "n_scored")


def shared_penalty_grid(penalties: Sequence[float]) -> PenaltyPairs:
    """Build a grid in which movies and users have the same penalty."""
    return [(penalty, penalty) for penalty in penalties]


def sweep_movie_user(
    training: TrainingData,
    holdout: DataFrame,
    penalties: Sequence[float] = TWO_EFFECT_GRID,
) -> DataFrame:
    """Return the holdout error curve of the movie and user model."""
    return GridFit.on_holdout(training, holdout, shared_penalty_grid(penalties)).curve()


def four_effect_cells(
    train: CenteredRatings,
    test: CenteredRatings,
    penalties: Sequence[float] = FOUR_EFFECT_GRID,
) -> DataFrame:
    """Aggregate the residuals of the movie and user model by `lam`, release year and genre.

    Year and genre effects are constant within each of these cells, so this small table is all that
    `four_effect_curve` needs to fit and score them at any penalty. Ratings already include their year and genres
    and are aggregated directly into the cells, so no per-user or per-movie sums are shuffled.
    """
    movie_residuals = [
        f"gap - weight * movie_gap / (weight * n_movie + {lam}D)" for lam in penalties
    ]
    terms = {"n_user": "weight"} | {
        f"user_gap_{index}": f"weight * ({residual})"
        for index, residual in enumerate(movie_residuals)
    }
    train_terms = {
        name: expr(f"IF(held_out, 0, {term})") for name, term in terms.items()
    }

    combined = union_by_name(
        train.rows.withColumn("held_out", lit(False)),
        test.rows.withColumn("held_out", lit(True)),
    )
    sources = union_by_name(train.source, test.source)
    with_user_sums = with_key_sums(
        _mark_non_nullable(combined.drop("movie_id")), "user_id", train_terms, sources
    ).filter("n_user > 0")
    errors = [
        f"{movie_residuals[index]} - user_gap_{index} / (n_user + {lam}D)"
        for index, lam in enumerate(penalties)
    ]
    sum_structs = ", ".join(
        f"struct({lam}D AS lam, sum(e{index}) AS total, sum(e{index} * e{index}) AS squares)"
        for index, lam in enumerate(penalties)
    )
    return materialize(
        with_user_sums.selectExpr(
            "held_out",
            *_CONTENT_COLUMNS,
            *(f"{error} AS e{index}" for index, error in enumerate(errors)),
        )
        .transform(per_genre)
        .groupBy("held_out", "release_year", "genre")
        .agg(expr("count(*) AS n"), expr(f"array({sum_structs}) AS sums"))
        .selectExpr("held_out", "release_year", "genre", "n", "inline(sums)")
        .groupBy("lam", "release_year", "genre")
        .agg(
            expr("sum(n) FILTER (WHERE NOT held_out) AS n"),
            expr("sum(total) FILTER (WHERE NOT held_out) AS leftover"),
            expr("sum(n) FILTER (WHERE held_out) AS n_test"),
            expr("sum(total) FILTER (WHERE held_out) AS test_total"),
            expr("sum(squares) FILTER (WHERE held_out) AS test_squares"),
        )
    )


def four_effect_curve(
    cells: DataFrame, fixed_penalty: float | None = None
) -> DataFrame:
    """Return the four-effect model's holdout error per `lam`, counting each rating once per exploded genre.

    Year and genre effects use `fixed_penalty` if given, and otherwise `lam` like the movie and user effects.
    """
    return (
        fit_year_and_genre(
            cells, "lam" if fixed_penalty is None else f"{fixed_penalty}D", per=["lam"]
        )
        .selectExpr("*", "b_year + b_genre AS shift")
        .groupBy("lam")
        .agg(
            expr(
                "sum(test_squares - 2 * shift * test_total + n_test * shift * shift) AS squares"
            ),
            expr("coalesce(sum(n_test), 0) AS n_scored"),
        )
        .selectExpr(
            "lam",
            "sqrt(try_divide(greatest(squares, 0), n_scored)) AS rmse",
            "n_scored",
        )
    )


def mark_best(curve: DataFrame, penalty_columns: Sequence[str] = ("lam",)) -> DataFrame:
    """Add `is_best` to a curve with one row per grid point, flagging the lowest RMSE. Ties go to the smaller penalty."""
    rank = row_number().over(Window.orderBy(*_best_first_order(penalty_columns)))
    return curve.withColumn("is_best", (rank == 1) & col("rmse").isNotNull())


def best_penalty(curve: DataFrame) -> float:
    """Return the `lam` with the lowest RMSE, choosing the smallest on ties or if nothing could be scored."""
    best = curve.orderBy(*_best_first_order(["lam"])).first()
    return best["lam"] if best else 0.0


def _best_first_order(penalty_columns: Sequence[str]) -> list[Column | str]:
    return [round_for_ranking("rmse", 13).asc_nulls_last(), *penalty_columns]


def _mark_non_nullable(df: DataFrame) -> DataFrame:
    """Mark the inputs of the wide aggregation as non-nullable, which saves Spark a null check per penalty."""
    return df.fillna(
        0,
        [
            name
            for name in ("gap", "movie_gap", "n_movie", "weight")
            if name in df.columns
        ],
    )
