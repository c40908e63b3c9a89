"""Rating trends by release year and by movie age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, from_json, lit

from halfstar.analysis.catalog import with_release_year, aggregate_by_movie, per_genre
from halfstar.functions.dates import rating_year
from halfstar.operators.joins import join_evenly
from halfstar.operators.smoothing import loess
from halfstar.storage.scratch import materialize_with_metrics

# Genres shown in the main trend chart, and the exclusive lower bound on release year for the trend charts.
DEFAULT_PLOT_GENRES = ("War", "Sci-Fi", "Animation", "Western")
DEFAULT_PLOT_AFTER_YEAR = 1930


def year_means(movie_stats: DataFrame) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` per `release_year`, including null, from `aggregate_by_movie` output."""
    n = F.sum("n_ratings")
    return movie_stats.groupBy("release_year").agg(
        n.alias("n_ratings"), (F.sum("total") / n).alias("mean_rating")
    )


def smooth_year_means(movie_stats: DataFrame) -> DataFrame:
    """Fit a LOESS curve with a 95% confidence band to the yearly means, weighting all years equally."""
    return loess(
        year_means(movie_stats).selectExpr("release_year AS x", "mean_rating AS y")
    )


def year_genre_grid(
    ratings: DataFrame, movies: DataFrame, fill_gaps: bool = False
) -> DataFrame:
    """Compute `n_ratings` for every combination of release year and genre, filling missing combinations with 0.

    Ratings with a missing value in any column, including catalog columns, are excluded. The grid covers the
    observed years or, with `fill_gaps`, the full range from first to last. Years have at most four characters,
    which bounds the size of the year array exploded for each genre.
    """
    movie_stats = aggregate_by_movie(ratings.dropna(), movies).dropna()
    counts_df, metrics = materialize_with_metrics(
        per_genre(movie_stats)
        .groupBy("release_year", "genre")
        .agg(F.sum("n_ratings").alias("n")),
        years=collect_set("release_year"),
    )
    years = sorted(metrics["years"])
    if fill_gaps and years:
        years = range(years[0], years[-1] + 1)
    return (
        counts_df.groupBy("genre")
        .agg(expr("map_from_entries(collect_list(struct(release_year, n))) AS by_year"))
        .withColumn(
            "release_year", explode(from_json(lit(str(list(years))), "array<int>"))
        )
        .selectExpr(
            "release_year", "genre", "coalesce(by_year[release_year], 0) AS n_ratings"
        )
    )


def filter_year_genre_grid(
    grid: DataFrame,
    genres: Sequence[str] | None = None,
    after_year: int = DEFAULT_PLOT_AFTER_YEAR,
) -> DataFrame:
    """Filter `year_genre_grid` output to years after `after_year` and, if given, to `genres`."""
    recent_df = grid.filter(col("release_year") > after_year)
    return recent_df if genres is None else recent_df.filter(col("genre").isin(*genres))


def mean_rating_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the mean rating and mean deviation from the movie's own mean, by movie age when rated (`age_years`).

    The deviation (`mean_gap`) separates changing opinion of the same movies from changes in which movies get rated.
    """
    n, total = F.sum("n"), F.sum("total")
    movie_year_stats = ratings.groupBy(
        "movie_id", rating_year(col("ts")).alias("rated_in")
    ).agg(count("*").alias("n"), F.sum("rating").alias("total"))
    movie_window = Window.partitionBy("movie_id")
    expected_df = movie_year_stats.withColumn(
        "expected", col("n") * total.over(movie_window) / n.over(movie_window)
    )
    return (
        join_evenly(
            expected_df,
            with_release_year(movies).select("movie_id", "release_year"),
            "movie_id",
            "inner",
        )
        .withColumn("age_years", col("rated_in") - col("release_year"))
        .filter(col("age_years").isNotNull())
        .groupBy("age_years")
        .agg(
            n.alias("n"),
            (total / n).alias("mean_rating"),
            (expr("sum(total - expected)") / n).alias("mean_gap"),
        )
    )
