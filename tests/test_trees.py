"""Tests for partitioning of the random forest training data."""

from pyspark.sql.functions import spark_partition_id

from halfstar.models import trees
from halfstar.sources.tables import read_tables


def test_training_partitions_do_not_exceed_examples_per_task(
    spark, sample, monkeypatch
):
    ratings, movies = read_tables(spark, sample, "ratings", "movies")
    original_fit = trees.RandomForestRegressor.fit
    partition_sizes = []

    def fit_spy(estimator, examples):
        partition_sizes.extend(
            n for _, n in examples.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, examples)

    monkeypatch.setattr(trees.RandomForestRegressor, "fit", fit_spy)
    monkeypatch.setattr(trees, "EXAMPLES_PER_TASK", 400)
    trees.ForestModel.fit(ratings, movies, depth=2)
    assert sum(partition_sizes) == ratings.count()
    assert max(partition_sizes) <= 400
