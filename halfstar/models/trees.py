"""A random forest on user and movie features, trained with MLlib."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from halfstar.functions.stars import clamp_rating
from halfstar.models.features import INPUTS, FeatureTables
from halfstar.operators.sizing import repartition_to_cores
from halfstar.session import settings
from halfstar.storage.publish import OutputFolder, Version
from halfstar.storage.scratch import materialize, release

# MLlib caches each example as several objects, many times its size on disk, and rescans them for every tree level.
EXAMPLES_PER_TASK = 500_000


@dataclass(frozen=True)
class ForestModel:
    """Feature tables and a random forest that predicts a rating's deviation from the mean."""

    features: FeatureTables
    forest: RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        movies: DataFrame,
        n_trees: int = 4,
        depth: int = 7,
        seed: int = 1,
    ) -> ForestModel:
        """Train every tree on all ratings. Trees differ only in the feature subset considered at each split."""
        features = FeatureTables.fit(ratings, movies)
        spark = ratings.sparkSession
        with settings(
            spark, {"spark.sql.files.maxRecordsPerFile": EXAMPLES_PER_TASK // 2}
        ):
            examples = materialize(features.for_training(repartition_to_cores(ratings)))
        regressor = RandomForestRegressor(
            labelCol="gap",
            numTrees=n_trees,
            maxDepth=depth,
            minInstancesPerNode=50,
            featureSubsetStrategy="0.8",
            bootstrap=False,
            seed=seed,
        )
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(features.n_ratings / EXAMPLES_PER_TASK),
        )
        with settings(spark, {"spark.sql.files.minPartitionNum": n_tasks}):
            forest = regressor.fit(_assemble_features(examples))
        release(examples)
        return cls(features, forest)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `pred`, clamped to the rating scale and never null."""
        predictions = self.forest.transform(
            _assemble_features(self.features.for_prediction(rows))
        )
        return predictions.select(
            *rows.columns,
            clamp_rating(self.features.mu + col("prediction")).alias("pred"),
        )

    def save(self, folder: OutputFolder) -> ForestModel:
        """Publish the features and forest as one version, and return the model reloaded from storage."""
        tables, metadata = self.features.contents()
        return self.load(
            folder.publish(
                tables,
                metadata,
                lambda version: self.forest.save(f"{version.path}/forest"),
            )
        )

    @classmethod
    def load(cls, version: Version) -> ForestModel:
        """Load a model published by `save`."""
        return cls(
            FeatureTables.load(version),
            RandomForestRegressionModel.load(f"{version.path}/forest"),
        )


def _assemble_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(array(*INPUTS)))
