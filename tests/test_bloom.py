"""Tests that the Bloom filter has no false negatives, fits the broadcast threshold and reduces shuffle input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from halfstar.operators.bloom import bloom_prefilter
from halfstar.operators.joins import selective_lookup_join
from halfstar.operators.sizing import decoded_bytes, fits_broadcast
from halfstar.session import settings
from halfstar.storage.scratch import materialize
from tests.helpers import assert_same_rows, physical_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def facts(spark):
    return materialize(
        spark.range(50_000).selectExpr(
            "id", "struct(nullif(id % 7, 0) AS a, string(id) AS b) AS key"
        )
    )


@pytest.fixture(scope="module")
def wanted(facts):
    return materialize(facts.filter("id % 10 = 0").selectExpr("key", "-id AS value"))


@pytest.mark.parametrize(("bound", "share"), [(100_000, 0.02), (6_000, 0.3)])
def test_no_false_negatives_and_few_false_positives(
    spark, facts, wanted, monkeypatch, bound, share
):
    broadcast_sizes, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(decoded_bytes(df)) or broadcast(df),
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: bound}):
        n_passed = dict(
            bloom_prefilter(facts, wanted, ["key"])
            .groupBy(expr("id % 10 = 0"))
            .count()
            .collect()
        )
    assert n_passed[True] == 5_000 and n_passed[False] < share * 45_000
    assert 0 < sum(broadcast_sizes) <= bound


def test_skips_filter_on_low_threshold_or_key_type_mismatch(spark, facts, wanted):
    for threshold in (-1, 1_000):
        with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
            assert bloom_prefilter(facts, wanted, ["key"]) is facts
    assert (
        bloom_prefilter(facts, spark.range(5).selectExpr("int(id) AS id"), ["id"])
        is facts
    )


def test_empty_lookup_filters_out_all_rows(facts, wanted):
    assert bloom_prefilter(facts, wanted.filter("value > 0"), ["key"]).count() == 0


def test_large_lookup_matches_plain_join_and_filters_before_shuffle(
    spark, facts, wanted
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: 30_000}):
        assert not fits_broadcast(wanted)
        joined = selective_lookup_join(facts, wanted, "key")
        assert (
            "LeftSemi"
            in physical_plan(joined).partition("Exchange hashpartitioning(key")[2]
        )
        assert_same_rows(joined.drop("key"), facts.join(wanted, "key").drop("key"))
