"""Distribution of ratings across movies and users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, log10

from halfstar.operators.histogram import histogram
from halfstar.operators.ranking import add_row_number, top_rows
from halfstar.operators.skew import repartition_if_large


def rank_movies(movie_stats: DataFrame, k: int | None = None) -> DataFrame:
    """Rank `aggregate_by_movie` output by rating count, breaking ties by lowest id. Keep the top `k` if given."""
    counts_df = movie_stats.select("movie_id", "title", "n_ratings")
    order_by = [desc("n_ratings"), asc("movie_id")]
    ranked_df = (
        add_row_number(counts_df, order_by)
        if k is None
        else top_rows(counts_df, order_by, k)
    )
    return ranked_df.withColumn("place", col("place").cast("bigint"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count and exact distinct movie count."""
    pair_counts = (
        repartition_if_large(ratings, ["user_id"], ratings)
        .groupBy("user_id", "movie_id")
        .count()
    )
    return pair_counts.groupBy("user_id").agg(
        F.sum("count").alias("n_ratings"), count("*").alias("n_movies")
    )


def rating_count_histogram(ratings: DataFrame, key: str, bins: int = 30) -> DataFrame:
    """Compute a histogram of rating counts per `key`, with equal-width bins on a log10 scale."""
    return histogram(ratings.groupBy(key).count(), log10("count"), bins)
