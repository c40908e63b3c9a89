"""Tests that a table is broadcast only if its decoded size fits the threshold, regardless of file compression."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, octet_length

from halfstar.analysis.catalog import with_release_year
from halfstar.operators.joins import join_evenly, lookup_join
from halfstar.operators.sizing import (
    decoded_bytes,
    fits_broadcast,
    has_shuffle,
    is_auto_broadcastable,
    require_max_size,
    size_bound,
)
from halfstar.plans import ingest
from halfstar.queries import effects, exploration, preparation
from halfstar.session import settings
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    get_reference_sql,
    recorded_plans,
    run_sql,
    write_rows,
)

ONE_MB_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1m"}


def measure_in_memory_bytes(df):
    """Return the DataFrame's size in bytes in Spark's internal row format."""
    return sum(
        row.getSizeInBytes()
        for row in df._jdf.queryExecution().executedPlan().executeCollect()
    )


def make_lines_df(spark, n_rows=2_000, n_chars=5_000):
    return spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS key", f"repeat('x', {n_chars}) AS line"
    )


@pytest.fixture(params=["scratch", "published", "foreign"])
def compressible(request, spark, folder, tmp_path):
    """Return 10 MB of rows compressed to a few KB on disk, as a scratch, published or external table."""
    if request.param == "scratch":
        return materialize(make_lines_df(spark))
    if request.param == "published":
        return folder.publish({"lines": make_lines_df(spark)}).table("lines")
    make_lines_df(spark).write.parquet(str(tmp_path / "lines"))
    return spark.read.parquet(str(tmp_path / "lines"))


@pytest.mark.parametrize(
    "value",
    [
        "id",
        "cast(id AS decimal(30, 2))",
        "repeat('é', int(id))",
        "IF(id % 3 = 0, NULL, binary(string(id)))",
        "sequence(0L, id)",
        "array_repeat(repeat('ab', int(id)), int(id % 7))",
        "struct(id, string(id) AS `a.b`, array(id, NULL))",
        "array(array(struct(string(id), id)), NULL)",
        "map(repeat('k', int(id)), array(string(id)))",
    ],
)
def test_decoded_bytes_is_tight_upper_bound_on_memory(spark, value):
    df = spark.range(100).selectExpr("id", f"{value} AS `odd ``name```")
    actual = measure_in_memory_bytes(df)
    assert actual <= decoded_bytes(df) == size_bound(materialize(df)) <= 1.3 * actual


def test_highly_compressible_table_uses_shuffle_join(spark, compressible):
    facts = spark.range(200_000).selectExpr("id % 2500 AS key")
    with settings(spark, ONE_MB_BROADCAST_CONF):
        assert is_auto_broadcastable(compressible)
        assert "BroadcastExchange" in physical_plan(
            facts.join(compressible, "key", "left")
        )
        for joined_df in (
            lookup_join(facts, compressible, "key"),
            join_evenly(facts, compressible, "key"),
        ):
            totals_df = joined_df.agg(count("*"), F.sum(octet_length("line")))
            assert totals_df.collect() == [(200_000, 160_000 * 5_000)]
            assert "Broadcast" not in physical_plan(totals_df)
        assert "BroadcastExchange" in physical_plan(
            lookup_join(facts, compressible.select("key"), "key", "semi")
        )


def test_compressible_fact_table_is_not_broadcast(spark, compressible):
    large_df = spark.range(200_000).toDF("key")
    with settings(spark, ONE_MB_BROADCAST_CONF):
        assert "Broadcast" not in physical_plan(
            lookup_join(compressible, large_df, "key", "inner")
        )
        assert "Broadcast" not in physical_plan(
            join_evenly(compressible, large_df, "key", "inner")
        )
        assert "BroadcastExchange" in physical_plan(
            lookup_join(compressible.select("key"), large_df, "key", "inner")
        )


def test_hot_keys_are_salted_when_compressible_table_is_not_broadcast(
    spark, compressible
):
    facts = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 7, id % 2000) AS key", "id AS row_id"
    )
    with settings(spark, ONE_MB_BROADCAST_CONF):
        joined_df = lookup_join(facts, compressible, "key")
        assert "SortMergeJoin" in physical_plan(
            joined_df
        ) and "_slice" in physical_plan(joined_df)
        assert joined_df.agg(count("*"), count("line")).collect() == [
            (300_000, 300_000)
        ]


def test_compressible_loaded_archives_table_is_not_broadcast(spark):
    loaded = materialize(make_lines_df(spark)).selectExpr(
        "key AS archive_id", "IF(key % 2 = 0, line, NULL) AS problem"
    )
    load_history = SimpleNamespace(
        loads=["first"], archives=lambda: loaded.withColumn("load_no", lit(0))
    )
    archives = spark.range(2_500).selectExpr(
        "id AS archive_id", "string(id) AS file_name"
    )
    with settings(spark, ONE_MB_BROADCAST_CONF):
        pending = ingest._list_pending_archives(archives, load_history)
        assert is_auto_broadcastable(loaded) and "Broadcast" not in physical_plan(
            pending
        )
        assert pending.agg(count("*"), count_if("is_retry")).collect() == [
            (1_500, 1_000)
        ]


def test_non_expanding_transformations_are_bounded_without_a_scan(spark):
    df = materialize(
        spark.range(500).selectExpr(
            "id AS key", "repeat('y', int(id)) AS line", "id % 7 AS kind"
        )
    )
    derived_dfs = [
        df.filter("kind > 1").selectExpr(
            "line AS text", "line AS again", "length(line)"
        ),
        df.groupBy("line").agg(F.sum("key")),
        df.select("kind").distinct(),
        df.union(df.filter("kind = 1")),
        df.join(df.selectExpr("kind AS key"), "key", "anti"),
        df.selectExpr("*", "rank() OVER (PARTITION BY kind ORDER BY key)").repartition(
            3
        ),
        df.filter("key < 0").agg(count("*")),
    ]
    with recorded_plans() as plans:
        bounds = list(map(size_bound, derived_dfs))
    assert plans == []
    for derived_df, bound in zip(derived_dfs, bounds, strict=True):
        assert (
            measure_in_memory_bytes(derived_df)
            <= bound
            <= 3 * measure_in_memory_bytes(df)
        )


def test_expanding_transformations_require_size_measurement(spark):
    df = materialize(
        spark.range(1_000, numPartitions=1).selectExpr("id AS key", "'y' AS line")
    )
    with settings(spark, ONE_MB_BROADCAST_CONF):
        for expr_template in (
            "repeat(line, {})",
            "explode(sequence(1, {}))",
            "array_repeat(key, {})",
        ):
            small_df, large_df = (
                df.selectExpr("key", expr_template.format(factor))
                for factor in (2, 2_000)
            )
            assert size_bound(large_df) is None
            assert is_auto_broadcastable(large_df) and not fits_broadcast(large_df)
            assert fits_broadcast(small_df)


def test_external_table_size_is_cached_until_files_change(spark, tmp_path):
    def check_broadcast():
        with recorded_plans() as plans, settings(spark, ONE_MB_BROADCAST_CONF):
            return fits_broadcast(
                with_release_year(read_table(spark, str(tmp_path), "movies"))
            ), len(plans)

    write_rows(
        tmp_path / "movies.parquet",
        "movies",
        [(n, "Short (1999)", "War") for n in range(500)],
    )
    assert [check_broadcast(), check_broadcast()] == [(True, 1), (True, 0)]
    write_rows(
        tmp_path / "movies.parquet",
        "movies",
        [(n, "Long" * 1_000, "War") for n in range(500)],
    )
    assert not check_broadcast()[0]


@pytest.mark.parametrize(
    "query",
    [preparation.enrich_ratings, effects.effect_lookup, exploration.genre_ranking],
    ids=lambda q: q.__name__,
)
def test_queries_never_broadcast_compressible_movie_catalog(spark, tmp_path, query):
    rng, genre = random.Random(1), "Drama" * 600
    tables = {
        "movies": [
            (n, f"Movie ({1950 + n % 9})", f"{genre}|War" if n % 2 else genre)
            for n in range(500)
        ],
        "ratings": [
            (rng.randrange(50), rng.randrange(510) * (n % 3 > 0), rng.randint(1, 5), n)
            for n in range(4_000)
        ],
        "prediction_requests": [
            (n, rng.randrange(55), rng.randrange(520), n) for n in range(300)
        ],
    }
    for name, records in tables.items():
        write_rows(tmp_path / f"{name}.parquet", name, records)
    with recorded_plans() as plans, settings(spark, ONE_MB_BROADCAST_CONF):
        assert_same_rows(
            query(spark, str(tmp_path)), run_sql(get_reference_sql(query), tmp_path)
        )
    assert any("SortMergeJoin [movie_id" in plan for plan in plans)
    for broadcast_plan in (
        part for plan in plans for part in plan.split("BroadcastExchange")[1:]
    ):
        first_scan = broadcast_plan.partition("FileScan")[2].partition("]")[0]
        assert "genres" not in first_scan


def test_require_max_size_rejects_oversized_table(compressible):
    assert require_max_size(compressible, 11 << 20, "The table") is compressible
    assert (
        require_max_size(compressible.filter("key < 100"), 1 << 20, "The table").count()
        == 100
    )
    with pytest.raises(ValueError, match="The table takes 10,048,000 bytes"):
        require_max_size(compressible, 1 << 20, "The table")


def test_has_shuffle_checks_plan_nodes_not_column_names(spark):
    df = materialize(spark.range(10).selectExpr("id AS Exchange"))
    assert not has_shuffle(df.filter("Exchange > 1"))
    assert has_shuffle(df.distinct()) and has_shuffle(df.union(df.repartition(2)))
