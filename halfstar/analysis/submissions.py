"""Rounding, evaluation and blending of predictions submitted by external predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from halfstar.functions.metrics import strict_mean
from halfstar.functions.stars import to_stars
from halfstar.operators.joins import union_by_name
from halfstar.operators.linear import fit_ridge
from halfstar.storage.scratch import materialize


def average_predictions(submissions: DataFrame) -> DataFrame:
    """Compute `mean_guess` per predictor, user and movie; null if any of its `n_guesses` predictions is missing."""
    return submissions.groupBy("predictor", "user_id", "movie_id").agg(
        count("*").alias("n_guesses"), strict_mean(col("guess")).alias("mean_guess")
    )


def predictions_to_stars(submissions: DataFrame) -> DataFrame:
    """Return `average_predictions` with each prediction mapped to the published rating scale as `stars`."""
    return average_predictions(submissions).withColumn(
        "stars", to_stars(col("mean_guess"))
    )


def evaluate_submissions(submissions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each predictor's RMSE and MAE on the labels it covers, and count skipped labels and unlabeled predictions.

    Predictions are joined to labels on user and movie, never by position. Duplicate labels are collapsed into a weight.
    """
    weighted_labels = labels.groupBy("user_id", "movie_id", "rating").agg(
        count("*").alias("n")
    )
    n = col("n")
    error = col("rating") - col("mean_guess")
    n_scored = coalesce(F.sum(when(error.isNotNull(), n)), lit(0))
    return (
        average_predictions(submissions)
        .join(weighted_labels, ["user_id", "movie_id"], "left")
        .groupBy("predictor")
        .agg(
            n_scored.alias("n_scored"),
            (labels.count() - n_scored).alias("n_skipped"),
            count_if(n.isNull()).alias("n_unlabeled"),
            sqrt(try_divide(F.sum(n * error * error), n_scored)).alias("rmse"),
            try_divide(F.sum(n * F.abs(error)), n_scored).alias("mae"),
        )
    )


def fit_blend_weights(
    submissions: DataFrame, labels: DataFrame, reg_param: float
) -> DataFrame:
    """Fit each predictor's `weight` in `mu + sum(weight * (guess - mu))` by ridge regression and report `blend_rmse`.

    `mu` is the mean label. Missing predictions are imputed with `mu`.
    """
    n_labels, mu, variance = labels.agg(
        count("*"), avg("rating"), var_pop("rating")
    ).first()
    center = lit(mu or 0.0)
    x = coalesce(col("mean_guess") - center, lit(0.0))
    term = struct(col("predictor").alias("feature"), x.alias("x"))
    predictions = average_predictions(submissions).select(
        "user_id", "movie_id", term.alias("term")
    )
    centered_labels = labels.select(
        "user_id", "movie_id", (col("rating") - center).alias("gap")
    )
    examples = materialize(
        union_by_name(predictions, centered_labels)
        .groupBy("user_id", "movie_id")
        .agg(
            collect_list("term").alias("terms"),
            count("gap").alias("n"),
            F.sum("gap").alias("total"),
        )
        .selectExpr("terms", "n", "coalesce(total, 0) AS total")
    )
    weights = fit_ridge(examples, reg_param)

    # At the optimum, the sum of squared errors is reduced by sum(weight * (sum(x * gap) + reg_param * weight)).
    xty_df = (
        examples.select("total", inline("terms"))
        .groupBy("feature")
        .agg(expr("sum(x * total) AS pull"))
    )
    weight = col("weight")
    (sse_reduction,) = (
        xty_df.join(weights, "feature")
        .agg(F.sum(weight * (col("pull") + reg_param * weight)))
        .first()
    )
    rmse = (
        max(variance - (sse_reduction or 0.0) / n_labels, 0.0) ** 0.5
        if n_labels
        else None
    )
    return weights.select(
        col("feature").alias("predictor"),
        weight,
        lit(rmse).cast("double").alias("blend_rmse"),
    )
