"""Maintain the current ratings from a feed that includes updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from halfstar.models.effects import FINAL_PENALTY, TrainingData, fit_movie
from halfstar.plans.ledger import RatingLedger, latest_per_pair
from halfstar.storage.publish import OutputFolder
from halfstar.streaming.runner import StreamJob


class CurrentRatings(StreamJob):
    """Keeps the latest event per user and movie in the state store, so a micro-batch needs no table lookup."""

    def __init__(self, folder: OutputFolder) -> None:
        super().__init__(folder)
        self.ledger = RatingLedger(folder / "ratings")

    def writers(self, feed_df: DataFrame) -> list[DataStreamWriter]:
        return [
            self._in_batches(
                latest_per_pair(feed_df),
                self.ledger.table.upsert,
                self.ledger.table,
                "update",
            )
        ]

    def read(self) -> DataFrame:
        return self.ledger.latest_events()


class LiveMovieEffects(CurrentRatings):
    """Computes regularized movie effects from the current ratings.

    A micro-batch updates only the state of its own user-movie pairs and runs entirely in the JVM. Every event
    changes the global mean `mu`, and therefore all effects, so they are aggregated on read rather than stored.
    """

    def __init__(self, folder: OutputFolder, penalty: float = FINAL_PENALTY) -> None:
        super().__init__(folder)
        self.penalty = penalty

    def read(self) -> DataFrame:
        return fit_movie(TrainingData.of(self.ledger.ratings()), self.penalty).effects[
            "movie"
        ]
