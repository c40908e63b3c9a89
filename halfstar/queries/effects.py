"""Queries that fit the additive models and generate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from halfstar.models import serving
from halfstar.models.backfit import fit_jointly
from halfstar.models.effects import (
    EffectModel,
    TrainingData,
    fit_four_effects,
    fit_movie,
    fit_movie_user,
)
from halfstar.models.evaluation import effect_spread
from halfstar.plans.predictions import write_predictions
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import read_table, read_tables
from halfstar.storage.publish import OutputFolder

_PLAIN_FIT = sql.two_effects("SELECT 0 AS lam, 0 AS lam_user")


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's bias as its mean deviation from the global mean."""
    return fit_movie(TrainingData.of(read_table(spark, data_dir, "ratings"))).effects[
        "movie"
    ]


MOVIE_EFFECTS_SQL = (
    f"WITH {_PLAIN_FIT} SELECT movie_id, n_movie AS n, b_movie AS effect FROM movie_fit"
)


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's bias from the residuals after subtracting the movie biases."""
    return fit_movie_user(
        TrainingData.of(read_table(spark, data_dir, "ratings"))
    ).effects["user"]


USER_EFFECTS_SQL = (
    f"WITH {_PLAIN_FIT} SELECT user_id, n_user AS n, b_user AS effect FROM user_fit"
)


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the movie effects (20 bins) and the user effects (30 bins)."""
    return effect_spread(
        fit_movie_user(TrainingData.of(read_table(spark, data_dir, "ratings")))
    )


EFFECT_HISTOGRAMS_SQL = f"""
WITH {_PLAIN_FIT}
SELECT 'movie' AS kind, * FROM {sql.histogram("SELECT b_movie AS x FROM movie_fit", 20)}
UNION ALL SELECT 'user', * FROM {sql.histogram("SELECT b_user AS x FROM user_fit", 30)}
"""


def backfit_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit movie and user effects jointly, and save the solver's convergence statistics."""
    model, solver = fit_jointly(read_table(spark, data_dir, "ratings"))
    convergence = {
        "iterations": solver.iterations,
        "last_change": solver.last_change,
        "error_bound": solver.residual,
    }
    OutputFolder.given_or_new(spark, output_dir, "backfit").publish({}, convergence)
    return model.by_id()


def four_effect_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the movie, user, year and genre effects at the final penalty, save them, and read them back."""
    folder = OutputFolder.given_or_new(spark, output_dir, "four-effect-model")
    return _fit_final_model(spark, data_dir).save(folder).as_rows()


FOUR_EFFECT_TABLES_SQL = f"""
WITH {sql.FINAL_MODEL}
SELECT 'mu' AS kind, 'all' AS key_value, count(*) AS n, avg(rating) AS effect FROM ratings
UNION ALL SELECT 'movie', movie_id::VARCHAR, n, effect FROM final_movie
UNION ALL SELECT 'user', user_id::VARCHAR, n, effect FROM final_user
UNION ALL SELECT 'year', release_year::VARCHAR, n, effect FROM final_year
UNION ALL SELECT 'genre', genre, n, effect FROM final_genre
"""


def effect_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each requested prediction into its movie, user, year and genre effects."""
    requests, movies = read_tables(spark, data_dir, "prediction_requests", "movies")
    explained = serving.explain_per_genre(
        _fit_final_model(spark, data_dir), requests, movies
    )
    return explained.select(
        "request_id", "genre", "b_movie", "b_user", "b_year", "b_genre", "pred"
    )


EFFECT_LOOKUP_SQL = f"""
WITH {sql.FINAL_MODEL}
SELECT request_id, genre, b_movie, b_user, b_year, b_genre, pred FROM {sql.four_effect_predictions("prediction_requests")}
"""


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every request, falling back to the available effects for unseen users and movies."""
    requests, movies = read_tables(spark, data_dir, "prediction_requests", "movies")
    predictions = serving.predict_with_fallback(
        _fit_final_model(spark, data_dir), requests, movies
    )
    return predictions.select("request_id", "known_user", "known_movie", "pred")


COLD_START_PREDICTIONS_SQL = f"""
WITH {sql.FINAL_MODEL}
SELECT request_id, count(b_user) > 0 AS known_user, count(b_movie) > 0 AS known_movie,
       least(5, greatest(0.5, {sql.MU} + avg(
           coalesce(b_movie, 0) + coalesce(b_user, 0) + coalesce(b_year, 0) + coalesce(b_genre, 0)
       ))) AS pred
FROM {sql.four_effect_predictions("prediction_requests")} GROUP BY request_id
"""


def final_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one half-star prediction per holdout user-movie pair using the final four-effect model."""
    holdout, movies = read_tables(spark, data_dir, "holdout_ratings", "movies")
    folder = OutputFolder.given_or_new(spark, output_dir, "predictions")
    return write_predictions(
        _fit_final_model(spark, data_dir), holdout, movies, folder
    ).table("predictions")


FINAL_PREDICTIONS_SQL = f"""
WITH {sql.FINAL_MODEL}
SELECT user_id, movie_id, {sql.round_to_half_stars("avg(pred)")} AS pred
FROM {sql.four_effect_predictions("holdout_ratings")} GROUP BY user_id, movie_id
"""


def half_star_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the final model's half-star predictions against the holdout ratings."""
    holdout, movies = read_tables(spark, data_dir, "holdout_ratings", "movies")
    predictions = serving.predict_stars(
        _fit_final_model(spark, data_dir).averaged_over_genres(movies), holdout
    )
    return predictions.groupBy("rating", "pred").agg(count("*").alias("n"))


HALF_STAR_CONFUSION_SQL = f"""
SELECT rating, pred, count(*) AS n
FROM holdout_ratings JOIN ({FINAL_PREDICTIONS_SQL}) USING (user_id, movie_id) GROUP BY rating, pred
"""


def _fit_final_model(spark: SparkSession, data_dir: str) -> EffectModel:
    return fit_four_effects(
        TrainingData.of(*read_tables(spark, data_dir, "ratings", "movies"))
    )
