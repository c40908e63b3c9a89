"""Retrain the four-effect model on new ratings and promote it only if its holdout error is lower.

    registry/models/v000001       a fitted model: `mu` and its four effect tables
    registry/decisions/v000001    a model comparison and the name of the winning model version

The latest decision points to the live model. Models are immutable and written first, so committing the
decision is the only step visible to readers.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull

from halfstar.functions.metrics import rmse
from halfstar.models.effects import (
    FINAL_PENALTY,
    EffectModel,
    TrainingData,
    fit_four_effects,
)
from halfstar.operators.digest import content_digest
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.operators.skew import repartition_if_large
from halfstar.plans.ledger import precedence_key
from halfstar.session import create_local_df, run_concurrently
from halfstar.sources.tables import PAIR_KEYS
from halfstar.storage.publish import OutputFolder, Version
from halfstar.storage.scratch import materialize, scratch_scope

_COMPARISON_SCHEMA = "model string, n_train bigint, mu double, n_scored bigint, rmse double, is_live boolean, version string"
# Floating-point summation order can make two fits on identical rows differ, but by less than this.
_ROUNDING_TOLERANCE = 1e-12


class ModelRegistry:
    """Stores every fitted model, promoted or not, and tracks which one is live."""

    def __init__(self, folder: OutputFolder, penalty: float = FINAL_PENALTY) -> None:
        self.spark, self.penalty = folder.spark, penalty
        self.models = folder / "models"
        self.decisions = folder / "decisions"

    def live(self) -> EffectModel:
        """Load the live model. Requires at least one committed decision."""
        return EffectModel.load(
            self.models.version(self.decisions.current().notes["live"])
        )

    @scratch_scope()
    def retrain(
        self, history: DataFrame, feed: DataFrame, holdout: DataFrame, movies: DataFrame
    ) -> DataFrame:
        """Compare two models, promote the better one, and return one row per model with its stored `version`.

        `current` is trained on all of `history`. `candidate` is trained on the latest rating per user-movie pair
        in `history` and `feed`, excluding withdrawn ratings. Both are scored on the same `holdout` rows: those that
        both can predict and whose pair is in neither training set. The candidate needs a strictly lower RMSE, so
        it is not promoted on a tie or when no rows are scored.

        A stored model is reused if its inputs match, and rerunning with unchanged inputs is a no-op.
        """
        tables = {
            "history": history,
            "feed": feed,
            "holdout": holdout,
            "movies": movies,
        }
        digests = run_concurrently(
            self.spark, *(partial(content_digest, table) for table in tables.values())
        )
        inputs = dict(zip(tables, digests, strict=True), penalty=self.penalty)
        decision = self.decisions.latest()
        if decision is None or decision.notes["inputs"] != inputs:
            pairs = materialize(_training_pairs(history, feed))
            base_inputs = {
                name: inputs[name] for name in ("history", "movies", "penalty")
            }
            versions = {
                "current": self._fit_once(history, movies, base_inputs),
                "candidate": self._fit_once(
                    pairs.dropna(subset="rating"),
                    movies,
                    base_inputs | {"feed": inputs["feed"]},
                ),
            }
            decision = self._decide(
                versions, _score(versions, holdout, pairs, movies), inputs
            )
        return decision.table("comparison")

    def _fit_once(self, ratings: DataFrame, movies: DataFrame, inputs: dict) -> Version:
        for version in self.models.versions():
            if version.notes["inputs"] == inputs:
                return version
        return fit_four_effects(TrainingData.of(ratings, movies), self.penalty).publish(
            self.models, inputs=inputs
        )

    def _decide(
        self, versions: Mapping[str, Version], scores: Row, inputs: dict
    ) -> Version:
        winner = (
            "candidate"
            if scores.n_scored
            and scores.candidate < scores.current - _ROUNDING_TOLERANCE
            else "current"
        )
        rows = [
            (
                role,
                version.notes["n_ratings"],
                version.notes["mu"],
                scores.n_scored,
                scores[role],
                role == winner,
                version.name,
            )
            for role, version in versions.items()
        ]
        comparison = create_local_df(self.spark, rows, _COMPARISON_SCHEMA)
        return self.decisions.publish(
            {"comparison": comparison},
            {"live": versions[winner].name, "inputs": inputs},
        )


def _training_pairs(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return every user-movie pair in either training set with its latest `rating` (null if withdrawn)."""
    events = union_by_name(history.select(*PAIR_KEYS, "rating", "ts"), feed)
    return (
        repartition_if_large(events, ["user_id"], events)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(precedence_key())["rating"].alias("rating"),
            bool_or(isnull("event_id")).alias("in_history"),
        )
        .filter("in_history OR rating IS NOT NULL")
        .drop("in_history")
    )


def _score(
    versions: Mapping[str, Version],
    holdout: DataFrame,
    train_pairs: DataFrame,
    movies: DataFrame,
) -> Row:
    """Compute `n_scored` and the RMSE per role in one pass. Reloads the models to evaluate exactly what is served."""
    eval_df = lookup_join(
        holdout.select(*PAIR_KEYS, "rating"),
        train_pairs.select(*PAIR_KEYS),
        PAIR_KEYS,
        "anti",
    )
    for role, version in versions.items():
        model = EffectModel.load(version).averaged_over_genres(movies)
        eval_df = (
            model.predict(eval_df, keys_as_in=holdout)
            .withColumnRenamed("pred", role)
            .dropna(subset=role)
        )
    rmse_cols = (rmse(col("rating"), col(role)).alias(role) for role in versions)
    return eval_df.agg(count("*").alias("n_scored"), *rmse_cols).first()
