"""Evaluation of the additive models and tuning of their regularization penalties."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from halfstar.models import evaluation, refits, sweeps
from halfstar.models.effects import TrainingData, fit_movie_user
from halfstar.plans.tuning import (
    ChainedSearchResult,
    SearchResult,
    refit_four_effects,
    refit_two_effects,
    write_leaderboard,
)
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import read_table, read_tables
from halfstar.storage.publish import OutputFolder


def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the three unregularized baselines on the holdout: mean only, movie effects, and movie and user effects."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    scores = evaluation.score_stepwise(
        fit_movie_user(TrainingData.of(ratings)), holdout
    )
    model_name = get(lit(list(evaluation.MODEL_NAMES)), col("n_effects"))
    return scores.select(model_name.alias("method"), "rmse", "n_scored")


_PLAIN_SCORES = f"""
plain_scores AS (
    SELECT 1 AS model_no, sqrt(avg((rating - {sql.MU}) ** 2)) AS rmse, count(*) AS n_scored FROM holdout_ratings
    UNION ALL
    SELECT 2, sqrt(avg((rating - {sql.MU} - b_movie) ** 2)), count(*)
    FROM holdout_ratings JOIN movie_fit USING (movie_id) WHERE lam = 0
    UNION ALL
    SELECT 3, rmse, n_scored FROM curve WHERE lam = 0
)"""

BASELINE_MODELS_SQL = f"""
WITH {sql.two_effect_scores("SELECT 0 AS lam, 0 AS lam_user")}, {_PLAIN_SCORES}
SELECT ['Using mean only', 'Movie Effect Model', 'Movie and User Effect Model'][model_no] AS method, rmse, n_scored
FROM plain_scores
"""


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the movie and user model for 41 penalties, and flag the best."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    return sweeps.mark_best(sweeps.sweep_movie_user(TrainingData.of(ratings), holdout))


LAMBDA_SWEEP_SQL = f"""
WITH {sql.two_effect_scores()} SELECT lam, rmse, n_scored, wins AND rmse IS NOT NULL AS is_best FROM curve
"""


def lambda_grid_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search separate penalties for the movie and user effects, each from 0 to 10 in steps of 2."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    grid = list(product(range(0, 11, 2), repeat=2))
    grid_scores = sweeps.GridFit.on_holdout(
        TrainingData.of(ratings), holdout, grid
    ).surface()
    return sweeps.mark_best(grid_scores.drop("n_scored"), ["lam_movie", "lam_user"])


LAMBDA_GRID_MOVIE_USER_SQL = f"""
WITH {sql.two_effect_scores("SELECT range // 6 * 2 AS lam, range % 6 * 2 AS lam_user FROM range(36)")}
SELECT lam::DOUBLE AS lam_movie, lam_user::DOUBLE AS lam_user, rmse, wins AND rmse IS NOT NULL AS is_best
FROM curve
"""


def regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized movie and user effects and their support at the penalty with the lowest holdout RMSE."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    training = TrainingData.of(ratings)
    penalty = sweeps.best_penalty(sweeps.sweep_movie_user(training, holdout))
    return fit_movie_user(training, penalty).by_id().withColumn("lam", lit(penalty))


REGULARIZED_EFFECTS_SQL = f"""
WITH {sql.two_effect_scores()}
SELECT * FROM (
    SELECT 'movie' AS kind, movie_id AS id, n_movie AS n, b_movie AS effect, lam FROM movie_fit
    UNION ALL SELECT 'user', user_id, n_user, b_user, lam FROM user_fit
) WHERE lam = (SELECT lam FROM curve WHERE wins)
"""


def tune_two_effect_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the movie and user model's penalty on the holdout, refit, and return the holdout predictions."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    training = TrainingData.of(ratings)
    search_result = SearchResult.over(sweeps.sweep_movie_user(training, holdout))
    output_folder = OutputFolder.given_or_new(spark, output_dir, "two-effect-tuning")
    return refit_two_effects(training, holdout, search_result, output_folder)


TUNE_TWO_EFFECT_MODEL_SQL = f"""
WITH {sql.two_effect_scores()}
SELECT user_id, movie_id, rating, lam, {sql.MU} + b_movie + b_user AS pred
FROM (SELECT *, (SELECT lam FROM curve WHERE wins) AS lam FROM holdout_ratings)
LEFT JOIN movie_fit USING (lam, movie_id) LEFT JOIN user_fit USING (lam, user_id)
"""


def lambda_sweep_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-effect RMSE for 21 penalties, with year and genre fixed at the best two-effect penalty."""
    ratings, holdout, movies = read_tables(
        spark, data_dir, "ratings", "holdout_ratings", "movies"
    )
    search_result = ChainedSearchResult.run(TrainingData.of(ratings, movies), holdout)
    fixed_penalty = lit(search_result.two_effects.penalty)
    return search_result.four_effects.curve.select(
        "lam", fixed_penalty.alias("pinned_lam"), "rmse", "n_scored"
    )


_FIRST_WINNER = "(SELECT lam FROM curve WHERE wins)"
_SECOND_SEARCH = f"""
{sql.two_effect_scores()}, {sql.EXPLODED}, {sql.four_effects("range(21)", _FIRST_WINNER, "swept")},
full_curve AS (
    SELECT lam, sqrt(avg((rating - pred) ** 2)) AS rmse, count(pred) AS n_scored
    FROM {sql.four_effect_predictions("holdout_ratings", "range(21)", "swept")} GROUP BY lam
)"""

LAMBDA_SWEEP_FULL_SQL = f"""
WITH {_SECOND_SEARCH} SELECT lam, {_FIRST_WINNER} AS pinned_lam, rmse, n_scored FROM full_curve
"""


def tune_four_effect_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the four-effect model's penalty with a two-stage search, refit, and return per-genre predictions."""
    ratings, holdout, movies = read_tables(
        spark, data_dir, "ratings", "holdout_ratings", "movies"
    )
    training = TrainingData.of(ratings, movies)
    output_folder = OutputFolder.given_or_new(spark, output_dir, "four-effect-tuning")
    return refit_four_effects(
        training,
        holdout,
        movies,
        ChainedSearchResult.run(training, holdout),
        output_folder,
    )


_SECOND_WINNER = (
    "(SELECT [lam] FROM full_curve ORDER BY round(rmse, 13) NULLS LAST, lam LIMIT 1)"
)
_REFIT = f"""
{_SECOND_SEARCH}, {sql.four_effects(_SECOND_WINNER)},
refitted AS (SELECT * FROM {sql.four_effect_predictions("holdout_ratings", _SECOND_WINNER)})"""

TUNE_FOUR_EFFECT_MODEL_SQL = (
    f"WITH {_REFIT} SELECT user_id, movie_id, genre, rating, lam, pred FROM refitted"
)


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, tune and score all five models, and compare them by holdout RMSE."""
    ratings, holdout, movies = read_tables(
        spark, data_dir, "ratings", "holdout_ratings", "movies"
    )
    training = TrainingData.of(ratings, movies)
    output_folder = OutputFolder.given_or_new(spark, output_dir, "leaderboard")
    published = write_leaderboard(
        training, holdout, ChainedSearchResult.run(training, holdout), output_folder
    )
    return published.table("leaderboard").select("model_no", "lam", "rmse", "n_scored")


MODEL_LEADERBOARD_SQL = f"""
WITH {_REFIT}, {_PLAIN_SCORES}
SELECT model_no, 0::DOUBLE AS lam, rmse, n_scored FROM plain_scores
UNION ALL SELECT 4, lam, rmse, n_scored FROM curve WHERE wins
UNION ALL SELECT 5, max(lam), sqrt(avg((rating - pred) ** 2)), count(pred) FROM refitted
"""


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the movie and user model's penalty by five-fold cross-validation, without using the holdout."""
    return sweeps.mark_best(
        refits.cross_validate(read_table(spark, data_dir, "ratings"))
    )


def _refits_sql(splits_query: str, penalties: str) -> str:
    """Build the `misses` CTE of test residuals, with one fit per split (`tested`) and penalty (`lam`).

    `splits_query` returns the rows of each split, with `is_test` flagging the test rows.
    """
    return f"""
uses AS ({splits_query}),
fits AS (SELECT tested, avg(rating) AS mu, count(*) AS n_train FROM uses WHERE NOT is_test GROUP BY tested),
centered AS NOT MATERIALIZED (SELECT *, rating - mu AS gap, {penalties} AS lam FROM uses LEFT JOIN fits USING (tested)),
movie_fit AS (
    SELECT tested, lam, movie_id, sum(gap) / (count(*) + lam) AS b_movie
    FROM centered WHERE NOT is_test GROUP BY tested, lam, movie_id
),
user_fit AS (
    SELECT tested, lam, user_id, sum(gap - b_movie) / (count(*) + lam) AS b_user
    FROM centered JOIN movie_fit USING (tested, lam, movie_id) WHERE NOT is_test GROUP BY tested, lam, user_id
),
misses AS (
    SELECT tested, lam, n_train, gap - b_movie - b_user AS miss
    FROM centered LEFT JOIN movie_fit USING (tested, lam, movie_id) LEFT JOIN user_fit USING (tested, lam, user_id)
    WHERE is_test
)"""


_FOLD_USES = """
SELECT *, (user_id::HUGEINT + movie_id) % 5 = tested AS is_test
FROM (SELECT user_id, movie_id, rating, unnest(range(5)) AS tested FROM ratings)
"""

CROSS_VALIDATED_LAMBDA_SQL = f"""
WITH {_refits_sql(_FOLD_USES, "unnest(range(41)) / 4")}
SELECT lam, sqrt(avg(miss * miss)) AS rmse, count(miss) AS n_scored,
       row_number() OVER (ORDER BY round(rmse, 13) NULLS LAST, lam) = 1 AND rmse IS NOT NULL AS is_best
FROM misses GROUP BY lam
"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the movie and user model on each calendar year, training on all earlier years."""
    return refits.backtest(read_table(spark, data_dir, "ratings"))


_YEAR_USES = f"""
WITH dated AS (SELECT *, year({sql.utc_date("ts")}) AS rated_in FROM ratings WHERE ts <> 0)
SELECT *, rated_in = tested AS is_test
FROM (SELECT *, unnest((SELECT list(DISTINCT rated_in) FROM dated)) AS tested FROM dated)
WHERE rated_in <= tested
"""

YEARLY_BACKTEST_SQL = f"""
WITH {_refits_sql(_YEAR_USES, "14")}
SELECT tested::INT AS test_year, n_train, count(*) AS n_test, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse
FROM misses WHERE n_train > 0 GROUP BY tested, n_train
"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout RMSE with and without regularization, bucketed by user and movie rating counts."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    return evaluation.errors_by_support(TrainingData.of(ratings), holdout)


ERROR_BY_SUPPORT_SQL = f"""
WITH {sql.two_effect_scores("SELECT 14 * range AS lam, lam AS lam_user FROM range(2)")}
SELECT (10 ** floor(log10(n_user)))::BIGINT AS user_support, (10 ** floor(log10(n_movie)))::BIGINT AS movie_support,
       count(*) FILTER (lam = 0) AS n, sqrt(avg(miss * miss) FILTER (lam = 0)) AS rmse_plain,
       sqrt(avg(miss * miss) FILTER (lam = 14)) AS rmse_shrunk
FROM scored GROUP BY user_support, movie_support
"""


def model_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the holdout RMSE gain from regularization by resampling users."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    return evaluation.bootstrap_rmse_gain(TrainingData.of(ratings), holdout)
