"""Tests for shuffle behavior in regularization penalty sweeps."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.operators.skew import with_key_sums
from halfstar.queries import tuning
from halfstar.session import settings
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    physical_plan,
    get_reference_sql,
    recorded_plans,
    run_sql,
)


@pytest.mark.parametrize(
    "query",
    [
        tuning.tune_four_effect_model,
        tuning.model_leaderboard,
        tuning.lambda_sweep_full,
    ],
)
def test_errors_per_penalty_are_aggregated_directly_by_cell(spark, odd, query):
    with recorded_plans() as plans:
        assert_same_rows(query(spark, odd), run_sql(get_reference_sql(query), odd))
    (cell_plan,) = (plan for plan in plans if "held_out" in plan)
    assert all(
        "genre" in grouping_keys
        for grouping_keys in re.findall(r"Aggregate\(keys=\[(.*?)\]", cell_plan)
    )


def test_hot_key_sums_are_computed_without_a_window(spark):
    facts = spark.range(4_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 999 END AS key"
    )
    with settings(spark, NO_BROADCAST):
        result = with_key_sums(facts, "key", {"total": col("id")}, facts)
        assert "Union" in physical_plan(result)
    expected = facts.join(facts.groupBy("key").agg(F.sum("id").alias("total")), "key")
    assert_same_rows(result, expected.select("id", "key", "total"))
