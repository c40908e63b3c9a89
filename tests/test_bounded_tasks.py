"""Tests that per-user and per-rating aggregations scale their task count with input size."""

import re
from contextlib import contextmanager
from unittest import mock

import pytest

from halfstar.operators import sizing
from halfstar.queries import effects, exploration, feeds, profiling
from halfstar.sources.tables import read_table
from tests.helpers import assert_same_rows, get_reference_sql, recorded_plans, run_sql


@contextmanager
def as_if_large(spark, data_dir):
    """Make the ratings need two tasks per core. Yield a list, filled on exit, of plans that repartition by user."""
    cores = spark.sparkContext.defaultParallelism
    repartition_plans = []
    bytes_per_task = sizing.input_bytes(read_table(spark, data_dir, "ratings")) / (
        1.5 * cores
    )
    with mock.patch.object(
        sizing, "STORED_BYTES_PER_TASK", bytes_per_task
    ), recorded_plans() as plans:
        yield repartition_plans
    repartition_plans.extend(
        plan
        for plan in plans
        if re.search(r"partitioning\(user_id#.*REPARTITION_BY_NUM", plan)
    )


def test_task_count_scales_with_table_size(spark, sample, monkeypatch):
    ratings = read_table(spark, sample, "ratings")
    cores = spark.sparkContext.defaultParallelism
    assert sizing.bounded_task_count(ratings) is None
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", sizing.input_bytes(ratings) / (9.5 * cores)
    )
    assert sizing.bounded_task_count(ratings) == 10 * cores
    assert (
        sizing.bounded_task_count(spark.createDataFrame(ratings.rdd, ratings.schema))
        is None
    )


@pytest.mark.parametrize(
    "query",
    [
        exploration.user_genre_affinity,
        effects.effect_histograms,
        effects.user_effects,
        profiling.ratings_per_user,
        feeds.stream_daily_rmse,
        feeds.retrain_and_promote,
    ],
)
def test_large_ratings_aggregation_uses_bounded_tasks(spark, sample, query):
    with as_if_large(spark, sample) as repartition_plans:
        assert_same_rows(
            query(spark, sample), run_sql(get_reference_sql(query), sample)
        )
    assert repartition_plans


def test_user_node_contraction_uses_bounded_tasks(spark, odd):
    with as_if_large(spark, odd) as repartition_plans:
        components = profiling.rating_components(spark, odd)
    assert_same_rows(components, profiling.rating_components(spark, odd))
    assert len(repartition_plans) == 2
