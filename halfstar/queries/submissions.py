"""Queries that round, evaluate and blend predictions submitted by external predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.submissions import (
    fit_blend_weights,
    evaluate_submissions,
    predictions_to_stars,
)
from halfstar.models.effects import FINAL_PENALTY
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import read_table, read_tables


def half_star_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the raw predictions per predictor, user and movie, and round them to the half-star scale."""
    return predictions_to_stars(read_table(spark, data_dir, "submitted_predictions"))


_GUESSES = """
guesses AS (
    SELECT predictor, user_id, movie_id, count(*) AS n_guesses,
           CASE WHEN NOT bool_or(guess IS NULL OR isnan(guess)) THEN avg(guess) END AS mean_guess
    FROM submitted_predictions GROUP BY predictor, user_id, movie_id
)"""

HALF_STAR_SUBMISSIONS_SQL = f"WITH {_GUESSES} SELECT *, {sql.round_to_half_stars('mean_guess')} AS stars FROM guesses"


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's RMSE, MAE and coverage against the holdout labels."""
    return evaluate_submissions(
        *read_tables(spark, data_dir, "submitted_predictions", "holdout_ratings")
    )


SCORE_SUBMISSIONS_SQL = f"""
WITH {_GUESSES}
SELECT predictor, count(rating - mean_guess) AS n_scored,
       (SELECT count(*) FROM holdout_ratings) - count(rating - mean_guess) AS n_skipped,
       count(*) FILTER (rating IS NULL) AS n_unlabeled,
       sqrt(avg((rating - mean_guess) ** 2)) AS rmse, avg(abs(rating - mean_guess)) AS mae
FROM guesses LEFT JOIN holdout_ratings USING (user_id, movie_id) GROUP BY predictor
"""


def blend_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the predictors' blend weights against the holdout labels."""
    return fit_blend_weights(
        *read_tables(spark, data_dir, "submitted_predictions", "holdout_ratings"),
        FINAL_PENALTY,
    )
