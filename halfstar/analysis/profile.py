"""Data profiling: row counts, previews, column summaries and data quality checks for model assumptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from halfstar.analysis.catalog import with_release_year, aggregate_by_movie
from halfstar.functions.catalog import genre_pieces, release_year
from halfstar.functions.metrics import nan_as_null
from halfstar.functions.stars import SCALE
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.operators.quantiles import QUARTILES, Span, exact_quantiles
from halfstar.operators.ranking import top_rows
from halfstar.session import create_local_df, run_concurrently
from halfstar.storage.scratch import materialize, materialize_with_metrics

SUMMARY_SCHEMA = """column_name string, kind string, n_rows bigint, n_missing bigint,
    min_value double, q1 double, q2 double, q3 double, max_value double, mean_value double"""


def totals(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row with the size of both sets and the train set's exact user count, movie count and mean rating."""
    movie_stats = train.groupBy("movie_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    stats_df = union_by_name(
        movie_stats.selectExpr(
            "coalesce(sum(n), 0) AS n_train",
            "count(*) AS n_movies",
            "sum(total) / sum(n) AS mu",
        ),
        train.selectExpr("count(DISTINCT user_id) AS n_users"),
        holdout.selectExpr("count(*) AS n_holdout"),
    )
    summary_df = stats_df.agg(*(F.max(name).alias(name) for name in stats_df.columns))
    return summary_df.selectExpr(
        "n_train",
        "n_holdout",
        "n_train + n_holdout AS n_total",
        "n_users",
        "n_movies",
        "mu",
    )


def preview_ratings(ratings: DataFrame, movies: DataFrame, n: int = 6) -> DataFrame:
    """Return the first `n` ratings ordered by user, movie, timestamp and rating, with `row_no` and catalog columns."""
    head_df = materialize(
        top_rows(
            ratings,
            ["user_id", "movie_id", asc_nulls_last("ts"), "rating"],
            n,
            "row_no",
        )
    )
    metadata_df = lookup_join(
        with_release_year(movies), head_df.select("movie_id"), "movie_id", "semi"
    )
    return head_df.join(metadata_df, "movie_id", "left").select(
        "row_no", *ratings.columns, *metadata_df.columns[1:]
    )


def preview_by_genre(ratings: DataFrame, movies: DataFrame, n: int = 6) -> DataFrame:
    """Return the first `n` rows of the ratings exploded by genre, preserving each movie's genre order."""
    head_df = preview_ratings(ratings, movies, n).withColumnRenamed(
        "row_no", "rating_no"
    )
    exploded_df = head_df.select(
        "*", posexplode(genre_pieces()).alias("piece_no", "genre")
    )
    numbered_df = top_rows(exploded_df, ["rating_no", "piece_no"], n, "row_no")
    return numbered_df.select(
        "row_no", *ratings.columns, "title", "release_year", "genre"
    )


def summarize_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Run `summarize_columns` on the rating and catalog columns without joining the raw ratings.

    Catalog columns are summarized at movie grain, weighted by each movie's rating count.
    """

    def summarize_catalog() -> DataFrame:
        return summarize_columns(
            materialize(aggregate_by_movie(ratings, movies).drop("movie_id", "total")),
            "n_ratings",
        )

    return union_by_name(
        *run_concurrently(
            ratings.sparkSession, lambda: summarize_columns(ratings), summarize_catalog
        )
    )


def summarize_columns(df: DataFrame, weight_col: str = "1") -> DataFrame:
    """Return one `SUMMARY_SCHEMA` row per column, with exact, interpolated quartiles for numeric columns.

    `weight_col` optionally names a column of frequency weights.
    """
    columns = [name for name in df.columns if name != weight_col]
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    values_df = df.withColumns(
        {name: nan_as_null(col(name).cast("double")) for name in numeric_cols}
    )

    def count_non_null(name: str) -> Column:
        return coalesce(F.sum(when(isnotnull(name), F.expr(weight_col))), lit(0))

    def weighted_mean(name: str) -> Column:
        return try_divide(F.sum(col(name) * F.expr(weight_col)), count_non_null(name))

    n_rows, n_non_null, mins, maxes, means = values_df.agg(
        F.expr(f"coalesce(sum({weight_col}), 0)"),
        struct([count_non_null(name).alias(name) for name in columns]),
        *(
            struct([agg_fn(name).alias(name) for name in numeric_cols])
            for agg_fn in (F.min, F.max, weighted_mean)
        ),
    ).first()
    ranges = {
        name: Span(mins[name], maxes[name], n_non_null[name])
        for name in numeric_cols
        if n_non_null[name]
    }
    stats = {
        name: [
            mins[name],
            *(quartile.value for quartile in quartiles),
            maxes[name],
            means[name],
        ]
        for name, quartiles in exact_quantiles(
            values_df, ranges, QUARTILES, weight_col
        ).items()
    }
    summary_rows = []
    for name in columns:
        kind = "numeric" if name in numeric_cols else "text"
        summary_rows.append(
            (
                name,
                kind,
                n_rows,
                n_rows - n_non_null[name],
                *stats.get(name, [None] * 6),
            )
        )
    return create_local_df(df.sparkSession, summary_rows, SUMMARY_SCHEMA)


def rating_value_counts(ratings: DataFrame) -> DataFrame:
    """Return each distinct rating value with its count `n`."""
    return ratings.groupBy("rating").agg(count("*").alias("n"))


def rating_value_shares(ratings: DataFrame) -> DataFrame:
    """Return `rating_value_counts` with each value's `share` of the non-zero ratings (null for the value 0)."""
    n_nonzero = when(col("rating") != 0, col("n"))
    counts_df, metrics = materialize_with_metrics(
        rating_value_counts(ratings), n_starred=F.sum(n_nonzero)
    )
    return counts_df.withColumn(
        "share", n_nonzero / lit(metrics["n_starred"]).cast("double")
    )


def run_quality_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the ratings that violate each model assumption, returning `check_name`, `n_failed` and `n_rows`.

    Ratings are rolled up to distinct rows, then user-movie pairs, then movies, before being joined to the catalog.
    """

    def sum_columns(columns: Sequence[str]) -> list[Column]:
        return [F.sum(name).alias(name) for name in columns]

    n = col("n")
    distinct_rows = ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(
        count("*").alias("n")
    )
    pair_counts = distinct_rows.groupBy("user_id", "movie_id").agg(
        *sum_columns(["n"]),
        F.sum(n - 1).alias("repeated_row"),
        F.sum(when(~col("rating").isin(SCALE), n)).alias("off_scale"),
        F.sum(when(coalesce("ts", lit(0)) == 0, n)).alias("no_time"),
    )
    movie_counts = pair_counts.groupBy("movie_id").agg(
        *sum_columns(["n", "repeated_row", "off_scale", "no_time"]),
        F.sum(n - 1).alias("repeated_pair"),
    )
    missing_flags_df = movies.select(
        "movie_id",
        release_year().isNull().alias("lacks_year"),
        (coalesce("genres", lit("")) == "").alias("lacks_genres"),
    )
    failure_exprs = {
        name: col(name)
        for name in ("repeated_row", "repeated_pair", "off_scale", "no_time")
    } | {
        "unlisted_movie": when(col("lacks_year").isNull(), n),
        "no_year": when(col("lacks_year"), n),
        "no_genres": when(col("lacks_genres"), n),
    }
    totals_df = movie_counts.join(missing_flags_df, "movie_id", "left").agg(
        *(
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in (failure_exprs | {"n_rows": n}).items()
        )
    )
    checks_df = totals_df.unpivot(
        "n_rows", list(failure_exprs), "check_name", "n_failed"
    )
    return checks_df.select("check_name", "n_failed", "n_rows")
