"""Approximate aggregates from fixed-size mergeable sketches, for when exact results would need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from halfstar.functions.catalog import genre_set, release_year
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.sources.tables import PAIR_KEYS
from halfstar.storage.scratch import materialize_with_metrics

DEFAULT_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)

_MERGE_BUCKETS = 512


def sketch_quantiles(
    df: DataFrame, probabilities: Sequence[float], rank_error: float
) -> DataFrame:
    """Return the non-null count `n` and the quantile `estimate` for each column (`measure`) and probability `p`.

    A KLL sketch of size `k` has a standard rank error of about `1 / k`, so the chosen size leaves a wide margin.
    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    k = max(8, round(8 / rank_error))
    partial_aggs, merge_aggs = [], []
    for name in df.columns:
        partial_aggs += [
            f"count(`{name}`) AS `n_{name}`",
            f"kll_sketch_agg_double(double(`{name}`), {k}) AS `{name}`",
        ]
        merge_aggs.append(
            f"('{name}' AS measure, sum(`n_{name}`) AS n, kll_merge_agg_double(`{name}`, {k}) AS sketch)"
        )
    probs_col = lit(list(probabilities))
    return (
        df.withColumn("lot", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lot")
        .agg(*map(expr, partial_aggs))
        .agg(array(*map(expr, merge_aggs)).alias("sketches"))
        .select(inline("sketches"))
        .withColumn(
            "estimates",
            when(col("n") > 0, kll_sketch_get_quantile_double("sketch", probs_col)),
        )
        .select("measure", "n", "estimates", posexplode(probs_col).alias("at", "p"))
        .selectExpr("measure", "p", "coalesce(n, 0) AS n", "estimates[at] AS estimate")
    )


def rating_quantiles(
    ratings: DataFrame,
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of the rating, the timestamp, and the rating counts per user and per movie."""
    measure_dfs = [
        ratings.select("rating", "ts"),
        ratings.groupBy("user_id").count().selectExpr("count AS ratings_per_user"),
        ratings.groupBy("movie_id").count().selectExpr("count AS ratings_per_movie"),
    ]
    return union_by_name(
        *(sketch_quantiles(df, probabilities, rank_error) for df in measure_dfs)
    )


def estimate_genre_audience(
    ratings: DataFrame, movies: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Return exact `n_ratings` and approximate distinct `n_users` and `n_movies` per genre and release decade.

    A theta sketch keeps the `2 ** sketch_bits` smallest hashes, so it is exact up to that cardinality and
    has a standard error of 0.8% above it at the default size. Duplicates and row order do not affect it.
    Partial sketches are merged in two stages so that no single task has to merge all of a group's sketches.
    """
    decade = release_year() - pmod(release_year(), 10)
    metadata_df = movies.select(
        "movie_id", decade.alias("release_decade"), genre_set().alias("labels")
    )
    return (
        lookup_join(ratings.select(*PAIR_KEYS), metadata_df, "movie_id", "inner")
        .withColumn("genre", explode("labels"))
        .withColumn("lot", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("genre", "release_decade", "lot")
        .agg(
            count("*").alias("n"),
            *(theta_sketch_agg(key, sketch_bits).alias(key) for key in PAIR_KEYS),
        )
        .groupBy("genre", "release_decade")
        .agg(
            F.sum("n").alias("n_ratings"),
            theta_sketch_estimate(theta_union_agg("user_id", sketch_bits)).alias(
                "n_users"
            ),
            theta_sketch_estimate(theta_union_agg("movie_id", sketch_bits)).alias(
                "n_movies"
            ),
        )
    )


def find_popular_movies(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the movies that account for at least `min_share` of all ratings, with their count in `n_estimate`.

    The counts are exact: shuffling one partial count per task and movie is cheaper than a sketch's second scan.
    """
    counts_df, metrics = materialize_with_metrics(
        ratings.groupBy("movie_id").count(), total=F.sum("count")
    )
    return counts_df.filter(
        col("count") >= min_share * (metrics["total"] or 0) * (1 - 1e-12)
    ).toDF("movie_id", "n_estimate")
