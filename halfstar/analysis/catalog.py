"""Ratings joined to the movie catalog at rating, rating-genre or movie grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from halfstar.functions.catalog import genre_list, genre_pieces, release_year
from halfstar.operators.joins import join_evenly, lookup_join


def parse_movie_metadata(movies: DataFrame) -> DataFrame:
    """Parse each movie's `release_year` and `genre_list`."""
    return movies.select(
        "movie_id",
        release_year().alias("release_year"),
        genre_list().alias("genre_list"),
    )


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add `release_year` to the catalog. Call before joining so that titles are parsed once per movie, not per row."""
    return movies.select(
        "movie_id", "title", "genres", release_year().alias("release_year")
    )


def with_movie_metadata(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `title`, `genres` and `release_year`, all null for movies missing from the catalog."""
    return lookup_join(rows, with_release_year(movies), "movie_id", bounded=True)


def per_genre(rows: DataFrame) -> DataFrame:
    """Explode `genres` into one row per `genre`. Rows without genres are kept with a null genre."""
    return rows.withColumn("genre", explode(genre_pieces())).drop("genres")


def aggregate_by_movie(
    ratings: DataFrame, movies: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return `n_ratings`, the rating sum `total`, any `extra_aggs` and the catalog columns for each rated movie.

    Year and genre statistics build on this pre-aggregation to avoid joining or exploding the raw ratings.
    """
    aggs = [count("*").alias("n_ratings"), F.sum("rating").alias("total"), *extra_aggs]
    return join_evenly(
        ratings.groupBy("movie_id").agg(*aggs), with_release_year(movies), "movie_id"
    )
