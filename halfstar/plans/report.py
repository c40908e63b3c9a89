"""Build the exploratory report, with one table per section. A rerun replaces all sections atomically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.analysis import activity, genres, profile, trends
from halfstar.analysis.catalog import aggregate_by_movie
from halfstar.models.effects import TrainingData, fit_movie_user
from halfstar.models.evaluation import effect_spread
from halfstar.operators.joins import union_by_name
from halfstar.session import run_concurrently
from halfstar.storage.publish import OutputFolder, Version
from halfstar.storage.scratch import materialize, scratch_scope

# Maps each headline section to the SQL expressions for its row label (`item`) and value (`figure`).
HEADLINES = {
    "totals": ("item", "figure"),
    "top_movies": ("movie_id", "n_ratings"),
    "stars": ("format_string('%.1f', rating)", "n"),
    "genres": ("genre", "n_ratings"),
    "years": ("release_year", "mean_rating"),
}


@scratch_scope()
def write_report(
    ratings: DataFrame,
    movies: DataFrame,
    folder: OutputFolder,
    sections: Sequence[str] | None = None,
) -> Version:
    """Publish the given sections (all by default). Several share one materialized table of per-movie aggregates."""
    movie_stats = materialize(aggregate_by_movie(ratings, movies))
    builders = {
        "totals": lambda: _totals(ratings, movie_stats),
        "preview": lambda: profile.preview_ratings(ratings, movies),
        "preview_by_genre": lambda: profile.preview_by_genre(ratings, movies),
        "columns": lambda: profile.summarize_ratings(ratings, movies),
        "top_movies": lambda: activity.rank_movies(movie_stats, 10),
        "stars": lambda: profile.rating_value_counts(ratings).filter(
            col("rating") != 0
        ),
        "movie_activity": lambda: activity.rating_count_histogram(ratings, "movie_id"),
        "user_activity": lambda: activity.rating_count_histogram(ratings, "user_id"),
        "genres": lambda: genres.genre_counts(movie_stats),
        "genre_means": lambda: genres.genre_means(ratings, movies),
        "genre_trends": lambda: trends.filter_year_genre_grid(
            trends.year_genre_grid(ratings, movies)
        ),
        "years": lambda: trends.year_means(movie_stats),
        "year_curve": lambda: trends.smooth_year_means(movie_stats),
        "effect_spread": lambda: effect_spread(
            fit_movie_user(TrainingData.of(ratings))
        ),
    }
    names = list(sections or builders)
    tables = run_concurrently(ratings.sparkSession, *(builders[name] for name in names))
    return folder.publish(dict(zip(names, tables, strict=True)))


def headline_figures(report: Version) -> DataFrame:
    """Union the headline sections of a published report into one table of `section`, `item` and `figure`."""
    sections = []
    for name, (item_expr, figure_expr) in HEADLINES.items():
        columns = [
            f"'{name}' AS section",
            f"string({item_expr}) AS item",
            f"double({figure_expr}) AS figure",
        ]
        sections.append(report.table(name).selectExpr(*columns))
    return union_by_name(*sections)


def _totals(ratings: DataFrame, movie_stats: DataFrame) -> DataFrame:
    totals = movie_stats.selectExpr(
        "coalesce(sum(n_ratings), 0) AS ratings",
        "count(*) AS movies",
        "sum(total) / sum(n_ratings) AS mean",
    )
    user_count = ratings.selectExpr(
        "'users' AS item", "double(count(DISTINCT user_id)) AS figure"
    )
    return union_by_name(totals.unpivot([], None, "item", "figure"), user_count)
