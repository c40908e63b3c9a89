"""Tune regularization penalties on a holdout set, refit with the best values, and compare the five models.

The same holdout is used to select and score each penalty, so those scores are slightly optimistic. To tune
without using the holdout, see `halfstar.models.refits.cross_validate`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.models.effects import (
    EffectModel,
    TrainingData,
    fit_four_effects,
    fit_movie,
    fit_movie_user,
)
from halfstar.models.evaluation import MODEL_NAMES, score, score_stepwise
from halfstar.models.serving import explain_per_genre
from halfstar.models.sweeps import (
    TWO_EFFECT_GRID,
    GridFit,
    best_penalty,
    four_effect_cells,
    four_effect_curve,
    join_movie_sums,
    shared_penalty_grid,
)
from halfstar.session import create_local_df, run_concurrently
from halfstar.storage.publish import OutputFolder, Version

log = logging.getLogger(__name__)

LEADERBOARD_SCHEMA = "model_no int, method string, grain string, lam double, rmse double, n_scored bigint"


@dataclass(frozen=True)
class SearchResult:
    """The result of a grid search: the error curve (one row per grid point) and the best penalty."""

    curve: DataFrame
    penalty: float

    @classmethod
    def over(cls, curve: DataFrame) -> SearchResult:
        """Collect the curve so it is computed only once, and select the best penalty."""
        local_curve = create_local_df(
            curve.sparkSession, sorted(curve.collect()), curve.schema
        )
        return cls(local_curve, best_penalty(local_curve))


@dataclass(frozen=True)
class ChainedSearchResult:
    """The two-effect search, and the four-effect search with the year and genre penalties fixed at its best value."""

    two_effects: SearchResult
    four_effects: SearchResult
    cells: DataFrame

    @classmethod
    def run(cls, training: TrainingData, holdout: DataFrame) -> ChainedSearchResult:
        """Run both searches. Their scans run concurrently, as only the second's cheap final step depends on the first."""
        train, test = join_movie_sums(training, holdout, reused=True)
        two_effects, cells = run_concurrently(
            holdout.sparkSession,
            lambda: SearchResult.over(
                GridFit.of(train, test, shared_penalty_grid(TWO_EFFECT_GRID)).curve()
            ),
            lambda: four_effect_cells(train, test),
        )
        return cls(
            two_effects,
            SearchResult.over(four_effect_curve(cells, two_effects.penalty)),
            cells,
        )

    def curves(self) -> dict[str, DataFrame]:
        """Return both error curves, keyed by output table name."""
        return {
            "two_effect_curve": self.two_effects.curve,
            "four_effect_curve": self.four_effects.curve,
        }


def write_leaderboard(
    training: TrainingData,
    holdout: DataFrame,
    search: ChainedSearchResult,
    folder: OutputFolder,
) -> Version:
    """Publish both error curves and the `leaderboard`, with one row per model.

    The last model is scored per rating and genre, so its RMSE isn't strictly comparable with the others.
    """
    spark = holdout.sparkSession

    def make_collector(scores: DataFrame) -> Callable[[], dict]:
        return lambda: {
            key: (rmse, n_scored) for key, rmse, n_scored in scores.collect()
        }

    stepwise_scores, two_effect_scores, four_effect_scores = run_concurrently(
        spark,
        make_collector(score_stepwise(fit_movie(training), holdout)),
        make_collector(search.two_effects.curve),
        make_collector(four_effect_curve(search.cells)),
    )
    two_effect_penalty = search.two_effects.penalty
    four_effect_penalty = search.four_effects.penalty
    results = [
        ("rating", 0.0, *stepwise_scores[0]),
        ("rating", 0.0, *stepwise_scores[1]),
        ("rating", 0.0, *two_effect_scores[0.0]),
        ("rating", two_effect_penalty, *two_effect_scores[two_effect_penalty]),
        (
            "rating and genre",
            four_effect_penalty,
            *four_effect_scores.get(four_effect_penalty, (None, 0)),
        ),
    ]
    rows = [
        (index + 1, MODEL_NAMES[index], *result) for index, result in enumerate(results)
    ]
    return folder.publish(
        {"leaderboard": create_local_df(spark, rows, LEADERBOARD_SCHEMA)}
        | search.curves()
    )


def refit_two_effects(
    training: TrainingData,
    holdout: DataFrame,
    search: SearchResult,
    folder: OutputFolder,
) -> DataFrame:
    """Refit movie and user effects at the best penalty, and publish the `model`, holdout `predictions` and `scores`."""
    model = fit_movie_user(training, search.penalty).save(folder / "model")
    predictions = model.predict(holdout.select("user_id", "movie_id", "rating"))
    return _publish_refit(
        model, predictions, {"two_effect_curve": search.curve}, folder
    )


def refit_four_effects(
    training: TrainingData,
    holdout: DataFrame,
    movies: DataFrame,
    search: ChainedSearchResult,
    folder: OutputFolder,
) -> DataFrame:
    """Like `refit_two_effects`, but apply the best penalty to all four effects and predict per genre."""
    model = fit_four_effects(training, search.four_effects.penalty).save(
        folder / "model"
    )
    explained = explain_per_genre(
        model, holdout.select("user_id", "movie_id", "rating"), movies
    )
    predictions = explained.select("user_id", "movie_id", "genre", "rating", "pred")
    return _publish_refit(model, predictions, search.curves(), folder)


def _publish_refit(
    model: EffectModel,
    predictions: DataFrame,
    curves: dict[str, DataFrame],
    folder: OutputFolder,
) -> DataFrame:
    with_penalty = predictions.select(
        *predictions.columns[:-1], lit(model.penalty).alias("lam"), "pred"
    )
    published_df = (
        (folder / "predictions")
        .publish({"predictions": with_penalty})
        .table("predictions")
    )
    metrics = score(published_df).first().asDict() | {"lam": model.penalty}
    (folder / "scores").publish(curves, metrics)
    log.info(
        "The refit at penalty %(lam)s has an RMSE of %(rmse)s over %(n_scored)d rows",
        metrics,
    )
    return published_df
