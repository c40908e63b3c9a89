"""Tests that shuffle joins on the ratings scale their task count with input size."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from halfstar.operators import sizing
from halfstar.operators.joins import lookup_join
from halfstar.operators.skew import with_key_sums
from halfstar.queries import effects, feeds, tuning
from halfstar.session import settings
from halfstar.sources.tables import read_table
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    physical_plan,
    get_reference_sql,
    recorded_plans,
    run_sql,
)


@pytest.fixture
def large(spark, sample, monkeypatch):
    """Lower the task size so the sample ratings need two tasks per core, and disable broadcast joins."""
    ratings_bytes = sizing.input_bytes(read_table(spark, sample, "ratings"))
    monkeypatch.setattr(
        sizing,
        "STORED_BYTES_PER_TASK",
        ratings_bytes / (1.5 * spark.sparkContext.defaultParallelism),
    )
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": 2}):
        yield


def assert_movie_join_is_repartitioned(spark, sample, query, carrying):
    with recorded_plans() as plans:
        assert_same_rows(
            query(spark, sample), run_sql(get_reference_sql(query), sample)
        )
    assert any(
        re.search(r"partitioning\(movie_id#.*REPARTITION_BY_NUM", plan)
        for plan in plans
        if carrying in plan
    )


def test_effect_fitting_uses_bounded_joins(spark, sample, large):
    assert_movie_join_is_repartitioned(
        spark, sample, effects.effect_histograms, carrying="b_movie#"
    )


def test_hot_key_exceeding_task_size_is_salted(spark, large, monkeypatch):
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 5 = 0, 0, id) AS key", "id AS fact_id"
    )
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", sizing.input_bytes(facts) / 40)
    joined = lookup_join(facts, spark.range(100).toDF("key"), "key", bounded=True)
    partition_sizes = joined.groupBy(spark_partition_id()).count().toPandas()["count"]
    assert partition_sizes.sum() == 60_000
    assert partition_sizes.max() < 4_000


def test_leaderboard_penalty_search_uses_bounded_joins(spark, sample, large):
    assert_movie_join_is_repartitioned(
        spark, sample, tuning.model_leaderboard, carrying="genres#"
    )


def test_full_penalty_sweep_uses_bounded_joins(spark, sample, large):
    assert_movie_join_is_repartitioned(
        spark, sample, tuning.lambda_sweep_full, carrying="genres#"
    )


def test_hot_key_exceeding_task_size_is_aggregated_without_window(
    spark, large, monkeypatch
):
    facts = spark.range(5_000).selectExpr("IF(id % 10 = 0, 0, id) AS key")
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", sizing.input_bytes(facts) / 40)
    summed = with_key_sums(facts, "key", {"n": lit(1)}, facts)
    assert "Union" in physical_plan(summed)
    assert_same_rows(summed, facts.selectExpr("key", "IF(key = 0, 500L, 1L) AS n"))


def test_joining_small_batch_to_large_model_uses_bounded_tasks(
    spark, large, monkeypatch
):
    model = spark.range(5_000).toDF("user_id")
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", sizing.input_bytes(model) / 40)
    scored = lookup_join(
        spark.range(10).toDF("user_id"), model, "user_id", bounded=True
    )
    assert scored.rdd.getNumPartitions() >= 40


def test_monitored_model_fitting_uses_bounded_joins(spark, sample, large):
    assert_movie_join_is_repartitioned(
        spark, sample, feeds.stream_daily_rmse, carrying="b_movie#"
    )
