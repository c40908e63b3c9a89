"""A content-based rating model that uses only release year and genres, so it also covers cold-start movies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    transform,
)

from halfstar.analysis.catalog import with_release_year
from halfstar.functions.catalog import genre_set
from halfstar.models.effects import FINAL_PENALTY, TrainingData
from halfstar.operators.joins import lookup_join
from halfstar.operators.linear import fit_ridge
from halfstar.storage.publish import OutputFolder, Version
from halfstar.storage.scratch import materialize


@dataclass(frozen=True)
class ContentModel:
    """The global mean `mu` and a `weight` per `feature`, such as `year:1994`, `year:unknown` or `genre:Drama`."""

    mu: float | None
    weights: DataFrame

    @classmethod
    def fit(
        cls, training: TrainingData, penalty: float = FINAL_PENALTY
    ) -> ContentModel:
        """Fit a ridge regression on all ratings, pre-aggregated by release year and genres."""
        aggregates = training.by_movie.groupBy("release_year", "genres").agg(
            F.sum("n_movie").alias("n"), F.sum("movie_gap").alias("total")
        )
        terms = transform(
            _content_features(),
            lambda name: struct(name.alias("feature"), lit(1.0).alias("x")),
        )
        return cls(
            training.mu,
            fit_ridge(
                materialize(aggregates.select(terms.alias("terms"), "n", "total")),
                penalty,
            ),
        )

    def predict(self, movies: DataFrame) -> DataFrame:
        """Return `pred` for each movie in the catalog. Years and genres unseen in training have zero weight."""
        features = with_release_year(movies).select(
            "movie_id", explode(_content_features()).alias("feature")
        )
        pred = lit(self.mu).cast("double") + coalesce(F.sum("weight"), lit(0.0))
        return (
            lookup_join(features, self.weights, "feature")
            .groupBy("movie_id")
            .agg(pred.alias("pred"))
        )

    def save(self, folder: OutputFolder) -> ContentModel:
        """Publish the model and return it reloaded from storage."""
        return self.load(folder.publish({"weights": self.weights}, {"mu": self.mu}))

    @classmethod
    def load(cls, version: Version) -> ContentModel:
        """Load a model published by `save`."""
        return cls(version.notes["mu"], version.table("weights"))


def _content_features() -> Column:
    year = concat(
        lit("year:"), coalesce(col("release_year").cast("string"), lit("unknown"))
    )
    return array_prepend(
        transform(genre_set(), lambda genre: concat(lit("genre:"), genre)), year
    )
