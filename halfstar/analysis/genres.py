"""Per-genre statistics. A rating counts once for each entry in its movie's genre list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from halfstar.analysis.catalog import aggregate_by_movie, per_genre
from halfstar.functions.catalog import genre_set
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import add_row_number
from halfstar.operators.skew import repartition_salted

# Center ratings on the middle of the scale before squaring to avoid catastrophic cancellation in the variance.
_RATING_OFFSET = 3.0


def genre_counts(movie_stats: DataFrame) -> DataFrame:
    """Compute `n_ratings` per `genre` from the output of `aggregate_by_movie`."""
    return (
        per_genre(movie_stats)
        .groupBy("genre")
        .agg(F.sum("n_ratings").alias("n_ratings"))
    )


def rank_genres(movie_stats: DataFrame) -> DataFrame:
    """Return `genre_counts` with each genre's rank (`place`) by descending rating count."""
    ranked_df = add_row_number(
        genre_counts(movie_stats), [desc("n_ratings"), asc_nulls_last("genre")]
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def genre_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's mean rating, standard error, error bars (+/- 2 SE) and rank (`place`) by ascending mean."""
    movie_stats = aggregate_by_movie(
        ratings,
        movies,
        F.sum(F.pow(col("rating") - _RATING_OFFSET, 2)).alias("squares"),
    )
    sums_df = (
        per_genre(movie_stats)
        .groupBy("genre")
        .agg(
            F.sum("n_ratings").alias("n"),
            F.sum("total").alias("total"),
            F.sum("squares").alias("squares"),
        )
    )
    n = col("n")
    mean = col("mean_rating")
    se = col("se")
    sum_sq_dev = greatest(
        col("squares") - F.pow(col("total") - n * _RATING_OFFSET, 2) / n, lit(0.0)
    )
    means_df = sums_df.select(
        "genre",
        n,
        (col("total") / n).alias("mean_rating"),
        sqrt(try_divide(sum_sq_dev, n - 1) / n).alias("se"),
    )
    error_bars_df = means_df.withColumns({"lo": mean - 2 * se, "hi": mean + 2 * se})
    ranked_df = add_row_number(
        error_bars_df, [asc("mean_rating"), asc_nulls_last("genre")]
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def genre_affinity(
    ratings: DataFrame, movies: DataFrame, reg_param: float
) -> DataFrame:
    """Compute each user's regularized affinity for each genre: `sum(rating - user_mean) / (n + reg_param)`.

    Genres are deduplicated per movie here. Each user also gets a subtotal row with a null `genre`, whose
    `n` counts all their ratings. That row provides the user mean without a second pass or a join.
    """
    joined_df = lookup_join(
        ratings.select("user_id", "movie_id", "rating"),
        movies.select("movie_id", "genres"),
        "movie_id",
    )
    genres_with_subtotal = array_append(genre_set(), lit(None).cast("string"))
    sums_df = (
        repartition_salted(joined_df, ["user_id"], keys_as_in=ratings)
        .select("user_id", "rating", explode(genres_with_subtotal).alias("genre"))
        .groupBy("user_id", "genre")
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )
    n, total = col("n"), col("total")
    user_mean = F.max(when(col("genre").isNull(), total / n)).over(
        Window.partitionBy("user_id")
    )
    return sums_df.select(
        "user_id",
        "genre",
        n,
        ((total - n * user_mean) / (n + reg_param)).alias("affinity"),
    )
