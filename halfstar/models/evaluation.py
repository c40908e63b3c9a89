"""Evaluation of the additive models: holdout error, error by support, and bootstrap confidence intervals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    percentile,
    struct,
)

from halfstar.functions import metrics
from halfstar.models.effects import FINAL_PENALTY, EffectModel, TrainingData
from halfstar.models.sweeps import GridFit, shared_penalty_grid
from halfstar.operators.bootstrap import bootstrap_totals
from halfstar.operators.histogram import histogram
from halfstar.operators.joins import union_by_name
from halfstar.session import run_concurrently
from halfstar.storage.scratch import materialize_with_metrics

# The five models in the study, in order of increasing complexity.
MODEL_NAMES = (
    "Using mean only",
    "Movie Effect Model",
    "Movie and User Effect Model",
    "Regularized Movie and User Effect Model",
    "Reg Movie, User, Year, and Genre Effect Model",
)

EFFECT_BINS = {"movie": 20, "user": 30}


def score(predictions: DataFrame) -> DataFrame:
    """Return one row with the `rmse` of `pred` against `rating`, and `n_scored`, the count of rows that have both."""
    actual, predicted = col("rating"), col("pred")
    return predictions.agg(
        metrics.rmse(actual, predicted).alias("rmse"),
        metrics.n_scored(actual, predicted).alias("n_scored"),
    )


def score_stepwise(model: EffectModel, holdout: DataFrame) -> DataFrame:
    """Compute `rmse` and `n_scored` using the model's first 0, 1, 2, ... effects (`n_effects`), in one pass."""
    actual = col("rating")
    predicted = [lit(model.mu).cast("double")]
    for kind in model.effects:
        predicted.append(predicted[-1] + col(f"b_{kind}"))
    steps = [
        struct(
            lit(n_effects).alias("n_effects"),
            metrics.rmse(actual, pred).alias("rmse"),
            metrics.n_scored(actual, pred).alias("n_scored"),
        )
        for n_effects, pred in enumerate(predicted)
    ]
    return (
        model.attach(holdout).agg(array(*steps).alias("steps")).select(inline("steps"))
    )


def effect_spread(model: EffectModel) -> DataFrame:
    """Return histograms of the movie and user effects, labeled by `kind`."""

    def build_histogram(kind: str) -> DataFrame:
        bins = histogram(model.effects[kind], col("effect"), EFFECT_BINS[kind])
        return bins.select(lit(kind).alias("kind"), "*")

    spark = model.effects["movie"].sparkSession
    return union_by_name(
        *run_concurrently(
            spark, *(partial(build_histogram, kind) for kind in EFFECT_BINS)
        )
    )


def errors_by_support(
    training: TrainingData, holdout: DataFrame, penalty: float = FINAL_PENALTY
) -> DataFrame:
    """Compute holdout RMSE with and without regularization, by user and movie rating counts in power-of-ten buckets."""

    def support_bucket(count_col: str) -> Column:
        return F.pow(10, length(col(count_col).cast("string")) - 1).cast("bigint")

    fit = GridFit.on_holdout(training, holdout, shared_penalty_grid([0.0, penalty]))
    unregularized_error, regularized_error = fit.squared_errors
    grouped = fit.rows.groupBy(
        support_bucket("n_user").alias("user_support"),
        support_bucket("n_movie").alias("movie_support"),
    )
    return grouped.agg(
        expr("count(*) AS n"),
        expr(f"sqrt(avg({unregularized_error})) AS rmse_plain"),
        expr(f"sqrt(avg({regularized_error})) AS rmse_shrunk"),
    )


def bootstrap_rmse_gain(
    training: TrainingData,
    holdout: DataFrame,
    penalty: float = FINAL_PENALTY,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Return one row with the holdout RMSE `gain` from regularization, its confidence bounds `lo` and `hi`, and `n_users`.

    Resamples users rather than ratings, because a user's errors are correlated.
    """
    sum_cols = ["n", "plain", "shrunk"]
    gain_expr = "sqrt(plain / n) - sqrt(shrunk / n)"
    fit = GridFit.on_holdout(training, holdout, shared_penalty_grid([0.0, penalty]))
    by_user, observed = materialize_with_metrics(
        fit.rows.groupBy("user_id")
        .agg(
            count("*"),
            *(expr(f"sum({squared_error})") for squared_error in fit.squared_errors),
        )
        .toDF("user_id", *sum_cols),
        n_users=count("*"),
        gain=expr("sqrt(sum(plain) / sum(n)) - sqrt(sum(shrunk) / sum(n))"),
    )
    return bootstrap_totals(by_user, "user_id", sum_cols, observed["n_users"]).agg(
        lit(observed["n_users"]).cast("bigint").alias("n_users"),
        lit(observed["gain"]).cast("double").alias("gain"),
        percentile(expr(gain_expr), (1 - confidence_level) / 2).alias("lo"),
        percentile(expr(gain_expr), (1 + confidence_level) / 2).alias("hi"),
    )
