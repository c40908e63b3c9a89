"""The end-to-end study pipeline, from zip archives to predictions, run in resumable stages.

Output folder layout:

    loads/               parsed archives and the quarantine
    catalog/  split/     the movie catalog, and the train and validation sets
    report/              the exploratory report tables
    leaderboard/         the comparison of the five models, with both error curves
    two_effect_model/    the tuned models, with their predictions and scores
    four_effect_model/
    final_model/         the four-effect model at the final penalty
    predictions/         the final model's half-star predictions for the validation set
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.models.effects import EffectModel, TrainingData, fit_four_effects
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.plans import tuning
from halfstar.plans.ingest import load_archives
from halfstar.plans.predictions import write_predictions
from halfstar.plans.prepare import write_split
from halfstar.plans.report import write_report
from halfstar.session import run_concurrently
from halfstar.sources.archives import EXPORT_MEMBERS, Members
from halfstar.sources.lines import RATING_FIELDS
from halfstar.sources.tables import PAIR_KEYS
from halfstar.storage.publish import OutputFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageRunner:
    """Runs each stage once per input fingerprint (`basis`). Stages rerun when the fingerprint changes."""

    folder: OutputFolder
    basis: dict[str, Any]

    def is_finished(self, name: str) -> bool:
        """Return whether the stage has completed for the current input."""
        marker = (self.folder / "_stages" / name).latest()
        return marker is not None and marker.notes == self.basis

    def run(self, name: str, work: Callable[[OutputFolder], object]) -> OutputFolder:
        """Call `work` with the stage's output folder unless the stage is finished, and return that folder."""
        if self.is_finished(name):
            log.info("Stage %s is already finished", name)
        else:
            markers = self.folder / "_stages" / name
            if markers.latest():
                markers.publish({}, {"outdated": True})
            work(self.folder / name)
            markers.publish({}, self.basis)
        return self.folder / name


@dataclass(frozen=True)
class Study:
    """A loaded export with its train/validation split, and the downstream stages that run on it."""

    stages: StageRunner
    movies: DataFrame
    train: DataFrame
    validation: DataFrame

    @classmethod
    def open(
        cls,
        archives: DataFrame,
        folder: OutputFolder,
        seed: int = 1,
        members: Members = EXPORT_MEMBERS,
    ) -> Study:
        """Load any new archives, and refresh the catalog and the split if they are stale."""
        export = load_archives(archives, folder / "loads", members)
        stages = StageRunner(folder, {"loads": export.load_names(), "seed": seed})
        ratings = export.ratings().select(*RATING_FIELDS)
        catalog, split = run_concurrently(
            folder.spark,
            lambda: stages.run(
                "catalog", lambda output: output.publish({"movies": export.catalog()})
            ).current(),
            lambda: stages.run(
                "split", lambda output: write_split(ratings, output, seed=seed)
            ).current(),
        )
        train, validation = (
            split.table(name).select(*RATING_FIELDS) for name in ("train", "validation")
        )
        return cls(stages, catalog.table("movies"), train, validation)

    def run_all(self) -> DataFrame:
        """Run exploration, tuning and prediction concurrently, and return the leaderboard."""
        return run_concurrently(
            self.train.sparkSession, self.tune, self.explore, self.predict
        )[0]

    def explore(self) -> None:
        """Write the full exploratory report on the train set."""
        self.stages.run("report", partial(write_report, self.train, self.movies))

    def tune(self) -> DataFrame:
        """Grid-search the penalties, save both tuned models, and return the leaderboard."""
        leaderboard_folder = self.stages.run("leaderboard", self._write_leaderboard)
        self.stages.run("two_effect_model", self._refit_two_effects)
        self.stages.run("four_effect_model", self._refit_four_effects)
        return leaderboard_folder.current().table("leaderboard")

    def predict(self) -> DataFrame:
        """Fit and save the final model. Return all ratings with an `in_validation` flag, and `pred` for validation rows."""
        model_folder = self.stages.run(
            "final_model", lambda output: fit_four_effects(self._training).save(output)
        )
        model = EffectModel.load(model_folder.current())
        predictions_folder = self.stages.run(
            "predictions",
            partial(write_predictions, model, self.validation, self.movies),
        )
        validation = self.validation.withColumn("in_validation", lit(True))
        return union_by_name(
            self.train.withColumn("in_validation", lit(False)),
            lookup_join(
                validation, predictions_folder.current().table("predictions"), PAIR_KEYS
            ),
        )

    # Both properties are lazy, so a rerun computes them only if an unfinished stage needs them.
    @cached_property
    def _training(self) -> TrainingData:
        return TrainingData.of(self.train, self.movies)

    @cached_property
    def _search(self) -> tuning.ChainedSearchResult:
        return tuning.ChainedSearchResult.run(self._training, self.validation)

    def _write_leaderboard(self, output: OutputFolder) -> None:
        tuning.write_leaderboard(self._training, self.validation, self._search, output)

    def _refit_two_effects(self, output: OutputFolder) -> None:
        tuning.refit_two_effects(
            self._training, self.validation, self._search.two_effects, output
        )

    def _refit_four_effects(self, output: OutputFolder) -> None:
        tuning.refit_four_effects(
            self._training, self.validation, self.movies, self._search, output
        )
