"""Cross-validation and yearly backtesting of the movie and user model on its training data.

Both predict each split of the ratings, identified by `tested`, from a model fitted on some of the other splits.
A movie's statistics for all fits are stored in one row, so ratings are exploded per fit only after the movie join,
and all fits run in a single query plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, explode, expr, inline, pmod

from halfstar.functions.dates import rating_year
from halfstar.models.effects import FINAL_PENALTY
from halfstar.models.sweeps import (
    TWO_EFFECT_GRID,
    GridFit,
    CenteredRatings,
    shared_penalty_grid,
)
from halfstar.operators.joins import lookup_join
from halfstar.session import create_local_df
from halfstar.storage.scratch import materialize, materialize_with_metrics

_SUM_EXPRS = ("sum(n) AS n", "sum(total) AS total")


def cross_validate(
    ratings: DataFrame, penalties: Sequence[float] = TWO_EFFECT_GRID, folds: int = 5
) -> DataFrame:
    """Return the k-fold cross-validation error curve, pooled over all folds.

    The fold is `(user_id + movie_id) % folds`, which keeps all rows of a user-movie pair in the same fold.
    """
    with_fold = ratings.withColumn(
        "fold",
        pmod(pmod("user_id", folds) + pmod("movie_id", folds), folds).cast("int"),
    )
    sums = _movie_sums(with_fold, "fold")
    fold_mapping = _build_fold_mapping(sums)
    by_movie = materialize(
        lookup_join(sums.repartition("movie_id"), fold_mapping, "fold", "inner")
        .groupBy("movie_id", "tested", "mu")
        .agg(expr("sum(n) AS n_movie"), expr("sum(total - n * mu) AS movie_gap"))
        .groupBy("movie_id")
        .agg(expr("collect_list(struct(tested, mu, n_movie, movie_gap)) AS fits"))
    )
    per_fit = (
        lookup_join(with_fold, by_movie, "movie_id", "inner")
        .select(*with_fold.columns, inline("fits"))
        .withColumn("gap", col("rating") - col("mu"))
    )
    train = CenteredRatings(
        per_fit.filter("fold != tested"),
        lookup_join(with_fold, fold_mapping, "fold", "inner"),
    )
    test = CenteredRatings(
        per_fit.filter("fold = tested"), with_fold.withColumnRenamed("fold", "tested")
    )
    return GridFit.of(
        train, test, shared_penalty_grid(penalties), per=["tested"]
    ).curve()


def backtest(ratings: DataFrame, penalty: float = FINAL_PENALTY) -> DataFrame:
    """Return the RMSE for each calendar year, using a model fitted on all earlier years only.

    `mu` and the movie effects for all fits come from cumulative sums over the years. Each rating is then used only
    in the fits for years in which its user is active.
    """
    with_year = (
        ratings.withColumn("year", rating_year(col("ts")))
        .dropna(subset="year")
        .drop("ts")
    )
    sums = _movie_sums(with_year, "year")
    prior_years_window = (
        "OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    years, metrics = materialize_with_metrics(
        sums.groupBy("year")
        .agg(*map(expr, _SUM_EXPRS))
        .selectExpr(
            "year",
            "row_number() OVER (ORDER BY year) AS tested",
            f"sum(n) {prior_years_window} AS n_train",
            "n AS n_test",
            f"sum(total) {prior_years_window} / sum(n) {prior_years_window} AS mu",
        ),
        n=count("*"),
    )
    year_numbers = years.selectExpr("year", "tested AS year_no")
    by_movie = _yearly_movie_baselines(
        lookup_join(sums, year_numbers, "year"),
        years.select("tested", "mu"),
        metrics["n"],
        penalty,
    )
    with_year_no = lookup_join(with_year, year_numbers, "year").drop("year")
    active_years = with_year_no.groupBy("user_id").agg(
        collect_set("year_no").alias("active")
    )

    train_filter = "FILTER (WHERE year_no < tested)"
    test_filter = "FILTER (WHERE year_no = tested)"
    scores = (
        lookup_join(
            lookup_join(with_year_no, active_years, "user_id", keys_as_in=with_year),
            by_movie,
            "movie_id",
            "inner",
            keys_as_in=with_year,
        )
        .withColumn("tested", explode("active"))
        .filter("tested >= greatest(year_no, known_from)")
        .selectExpr(
            "user_id",
            "tested",
            "year_no",
            "rating - levels[tested - known_from] AS leftover",
        )
        .groupBy("user_id", "tested")
        .agg(
            expr(
                f"sum(leftover) {train_filter} / (count(*) {train_filter} + {penalty}D) AS b_user"
            ),
            expr(f"count(*) {test_filter} AS n"),
            expr(f"avg(leftover) {test_filter} AS mean"),
            expr(f"var_pop(leftover) {test_filter} AS variance"),
        )
        .dropna()
        .groupBy("tested")
        .agg(
            expr("sum(n) AS n_scored"),
            expr("sqrt(sum(n * (variance + pow(mean - b_user, 2))) / sum(n)) AS rmse"),
        )
    )
    return (
        years.filter("tested > 1")
        .join(scores, "tested", "left")
        .selectExpr(
            "year AS test_year",
            "n_train",
            "n_test",
            "coalesce(n_scored, 0) AS n_scored",
            "rmse",
        )
    )


def _movie_sums(ratings: DataFrame, split_column: str) -> DataFrame:
    return materialize(
        ratings.groupBy(split_column, "movie_id").agg(
            expr("count(*) AS n"), expr("sum(rating) AS total")
        )
    )


def _build_fold_mapping(sums: DataFrame) -> DataFrame:
    """Map each test fold (`tested`) to its training folds and their mean rating `mu`."""
    fold_totals = sums.groupBy("fold").agg(*map(expr, _SUM_EXPRS)).collect()
    mapping = []
    for test_fold in fold_totals:
        if train_folds := [row for row in fold_totals if row.fold != test_fold.fold]:
            mu = sum(row.total for row in train_folds) / sum(
                row.n for row in train_folds
            )
            mapping.extend((row.fold, test_fold.fold, mu) for row in train_folds)
    return create_local_df(
        sums.sparkSession, mapping, "fold int, tested int, mu double"
    )


def _yearly_movie_baselines(
    sums: DataFrame, means: DataFrame, n_years: int, penalty: float
) -> DataFrame:
    """Return each movie's baseline, `mu` plus its effect, for every yearly fit.

    `levels` holds the baselines in order, starting at `known_from`, the first fit trained on that movie.
    """
    movie_window = "OVER (PARTITION BY movie_id ORDER BY year_no)"
    cumulative_sums = sums.filter(col("year_no") < n_years).selectExpr(
        "movie_id",
        f"sum(n) {movie_window} AS n",
        f"sum(total) {movie_window} AS total",
        f"sequence(year_no + 1, lead(year_no, 1, {n_years}) {movie_window}) AS fits",
    )
    return materialize(
        lookup_join(
            cumulative_sums.withColumn("tested", explode("fits")).drop("fits"),
            means,
            "tested",
        )
        .selectExpr(
            "movie_id", "tested", f"mu + (total - n * mu) / (n + {penalty}D) AS level"
        )
        .groupBy("movie_id")
        .agg(
            expr("min(tested) AS known_from"),
            expr("sort_array(collect_list((tested, level))).level AS levels"),
        )
    )
