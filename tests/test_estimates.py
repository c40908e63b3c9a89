"""Tests that sketches and the bootstrap interval stay within their stated error bounds."""

import numpy as np
import pytest

from halfstar.analysis import approximate
from halfstar.queries import profiling, sql_parts, tuning
from tests.helpers import load, physical_plan, rows, run_sql, sample_data_dir


def test_quantile_estimates_are_observed_values_within_rank_error(spark):
    data_dir = sample_data_dir("sf0.01")
    ratings = load(data_dir, "ratings")
    measures = {"rating": ratings.rating, "ts": ratings.ts.dropna()}
    measures |= {
        f"ratings_per_{entity}": ratings[f"{entity}_id"].value_counts()
        for entity in ("user", "movie")
    }
    estimates = rows(profiling.approx_column_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (name, p)
        for name in sorted(measures)
        for p in approximate.DEFAULT_PROBABILITIES
    ]
    for measure, p, n, estimate in estimates:
        values = measures[measure].to_numpy()
        assert n == len(values)
        assert estimate in values
        assert (values < estimate).sum() <= (p + 0.001) * n + 1
        assert (values <= estimate).sum() >= (p - 0.001) * n - 1


def test_partition_sketches_merge_in_stages_within_error_bound(spark):
    values = spark.range(2_000_000, numPartitions=600).toDF("x")
    estimates = approximate.sketch_quantiles(
        values, approximate.DEFAULT_PROBABILITIES, 0.001
    )
    plan = physical_plan(estimates)
    assert plan.index("Exchange SinglePartition") < plan.index(
        "Exchange hashpartitioning(lot"
    )
    assert rows(estimates) == [
        ("x", p, 2_000_000, pytest.approx(p * 2e6, abs=2_000))
        for p in approximate.DEFAULT_PROBABILITIES
    ]


def test_measure_without_values_has_null_estimate(table):
    estimates = approximate.rating_quantiles(table("ratings", [(1, 1, 3.0, None)]))
    assert (
        rows(estimates.where("measure = 'ts'").select("n", "estimate"))
        == [(0, None)] * 5
    )
    assert (
        rows(approximate.rating_quantiles(table("ratings", [])).select("n", "estimate"))
        == [(0, None)] * 20
    )


def test_small_audiences_are_counted_exactly(spark, data):
    exact_sql = f"""
        WITH {sql_parts.JOINED}
        SELECT genre, floor(release_year / 10) * 10, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM (SELECT *, {sql_parts.UNNEST_DISTINCT_GENRES} AS genre FROM joined) GROUP BY ALL ORDER BY ALL NULLS FIRST
    """
    expected = [tuple(row.values()) for row in run_sql(exact_sql, data).to_pylist()]
    assert rows(profiling.approx_genre_audience(spark, data)) == expected


def test_large_audience_estimate_is_within_tolerance_and_ignores_duplicates(
    spark, table
):
    ratings = spark.range(200_000, numPartitions=1).selectExpr(
        "id * 7 AS user_id", "id % 2 AS movie_id"
    )
    movies = table("movies", [(0, "A (1990)", "War"), (1, "B (1999)", "War|War")])
    estimate = approximate.estimate_genre_audience(ratings, movies).first().n_users
    assert estimate == pytest.approx(200_000, rel=0.03)
    assert (
        approximate.estimate_genre_audience(
            ratings.union(ratings).repartition(7), movies
        )
        .first()
        .n_users
        == estimate
    )


def test_finds_popular_movies_in_long_tailed_data(spark):
    ratings = spark.range(100_000).selectExpr(
        "CASE WHEN id < 200 THEN -1 WHEN id % 3 = 0 THEN -2 ELSE id END movie_id"
    )
    assert rows(approximate.find_popular_movies(ratings)) == [(-2, 33_267), (-1, 200)]


def test_gain_interval_matches_reference_bootstrap(spark, data):
    per_user_sql = f"""
        WITH {sql_parts.two_effect_scores("SELECT 14 * range AS lam, lam AS lam_user FROM range(2)")}
        SELECT count(*) / 2, sum(miss * miss) FILTER (lam = 0), sum(miss * miss) FILTER (lam = 14)
        FROM scored GROUP BY user_id ORDER BY user_id
    """
    sums = run_sql(per_user_sql, data).to_pandas().to_numpy()

    def compute_gain(totals):
        return np.sqrt(totals[1] / totals[0]) - np.sqrt(totals[2] / totals[0])

    weights = np.random.default_rng(0).multinomial(
        len(sums), np.full(len(sums), 1 / len(sums)), 10_000
    )
    lo, hi = np.quantile(compute_gain((weights @ sums).T), [0.025, 0.975])
    actual = tuning.model_gain_interval(spark, data).first()
    assert (actual.n_users, actual.gain) == (
        len(sums),
        pytest.approx(compute_gain(sums.sum(axis=0)), abs=1e-12),
    )
    assert (actual.lo, actual.hi) == pytest.approx((lo, hi), abs=(hi - lo) / 10)
