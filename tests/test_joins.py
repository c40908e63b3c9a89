"""Tests for lookup joins, skew handling and the as-of join."""

import random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from halfstar.operators.asof import join_next_event
from halfstar.operators.joins import lookup_join
from halfstar.operators.skew import repartition_salted, find_hot_keys
from halfstar.session import settings
from tests.helpers import NO_BROADCAST, assert_same_rows, physical_plan, rows

NO_BROADCAST_OR_COALESCE = NO_BROADCAST | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates of one row, and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(60_000, numPartitions=40).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS row_id"
    )


@pytest.fixture
def labels(spark):
    return spark.range(900).selectExpr("nullif(id, 0) AS key", "id * 2 AS label")


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, facts, labels, how, null_safe):
    dim_df = labels.withColumnRenamed("key", "other")
    expected = (
        facts.join(dim_df, expr("key <=> other" if null_safe else "key = other"), how)
        .drop("other")
        .toArrow()
    )
    with settings(spark, NO_BROADCAST):
        salted_df = lookup_join(facts, labels, "key", how, null_safe=null_safe)
        assert "_slice" in physical_plan(salted_df)
        assert_same_rows(salted_df, expected)


def test_lookup_join_broadcasts_only_within_threshold(spark, labels):
    uniform_df = spark.range(100_000).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(uniform_df, labels, "key")
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in physical_plan(lookup_join(uniform_df, labels, "key"))


def test_salting_distributes_hot_keys_with_identical_rows(spark, facts, labels):
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        assert [row[0] for row in rows(find_hot_keys(facts, ["key"]))] == [None, 7]
        assert largest_partition_fraction(facts.join(labels, "key", "left")) > 1 / 3
        assert largest_partition_fraction(lookup_join(facts, labels, "key")) < 0.2
        assert (
            largest_partition_fraction(
                repartition_salted(facts, ["key"], keys_as_in=facts)
            )
            < 0.2
        )


def test_lookup_join_rejects_join_types_that_duplicate_lookup_rows(facts, labels):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, labels, "key", "full")


@pytest.mark.parametrize("horizon", [0, 5])
def test_join_next_event_matches_brute_force(table, horizon):
    rng = random.Random(horizon)
    probes = [
        (index, rng.choice([None, 1, 2, 3]), rng.randrange(60)) for index in range(200)
    ]
    events = [
        (rng.choice([None, 1, 2]), rng.choice([None, *range(60)]), index)
        for index in range(50)
    ]

    def find_next_event(key, ts):
        same_key = [
            (event_ts, index)
            for k, event_ts, index in events
            if None not in (key, event_ts) and k == key
        ]
        return min(
            (event for event in same_key if ts <= event[0] <= ts + horizon),
            default=None,
        )

    joined_df = join_next_event(
        table("probe int, key int, ts bigint", probes),
        table("key int, ts bigint, id int", events),
        ["key"],
        horizon,
    )
    assert rows(joined_df) == [
        (*probe, find_next_event(*probe[1:])) for probe in probes
    ]
