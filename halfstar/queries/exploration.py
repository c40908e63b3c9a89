"""Exploratory queries on ratings by genre and release year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis import genres, trends
from halfstar.analysis.catalog import aggregate_by_movie
from halfstar.models.effects import FINAL_PENALTY
from halfstar.plans import report
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import read_tables
from halfstar.storage.publish import OutputFolder


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report's headline tables: totals, top movies, star counts, genre counts and yearly means."""
    folder = OutputFolder.given_or_new(spark, output_dir, "report")
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return report.headline_figures(
        report.write_report(ratings, movies, folder, list(report.HEADLINES))
    )


EXPLORATION_REPORT_SQL = f"""
WITH {sql.EXPLODED}
SELECT 'totals' AS section, unnest(['ratings', 'users', 'movies', 'mean']) AS item,
       unnest([count(*), count(DISTINCT user_id), count(DISTINCT movie_id), avg(rating)]) AS figure
FROM ratings
UNION ALL (
    SELECT 'top_movies', movie_id::VARCHAR, count(*) FROM ratings
    GROUP BY movie_id ORDER BY count(*) DESC, ratings.movie_id LIMIT 10
)
UNION ALL SELECT 'stars', printf('%.1f', rating), count(*) FROM ratings WHERE rating <> 0 GROUP BY rating
UNION ALL SELECT 'genres', genre, count(*) FROM exploded GROUP BY genre
UNION ALL SELECT 'years', release_year::VARCHAR, avg(rating) FROM joined GROUP BY release_year
"""


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the genres of rated movies by rating count."""
    return genres.rank_genres(
        aggregate_by_movie(*read_tables(spark, data_dir, "ratings", "movies"))
    )


GENRE_RANKING_SQL = f"""
WITH {sql.EXPLODED}
SELECT genre, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST)::INT AS place
FROM exploded GROUP BY genre
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and error bars per genre, ranked from lowest to highest mean."""
    return genres.genre_means(*read_tables(spark, data_dir, "ratings", "movies"))


GENRE_RATING_STATS_SQL = f"""
WITH {sql.EXPLODED}
SELECT genre, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(n) AS se,
       mean_rating - 2 * se AS lo, mean_rating + 2 * se AS hi,
       row_number() OVER (ORDER BY mean_rating, genre NULLS LAST)::INT AS place
FROM exploded GROUP BY genre
"""


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's affinity for each genre they rated, as the regularized deviation from their mean rating."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return genres.genre_affinity(ratings, movies, FINAL_PENALTY).dropna(subset="genre")


USER_GENRE_AFFINITY_SQL = f"""
WITH gaps AS (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS gap FROM ratings)
SELECT user_id, genre, count(*) AS n, sum(gap) / (count(*) + 14) AS affinity
FROM (SELECT user_id, gap, {sql.UNNEST_DISTINCT_GENRES} AS genre FROM gaps JOIN movies USING (movie_id))
GROUP BY user_id, genre
"""


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings for every combination of observed release year and genre, excluding rows with null fields."""
    return trends.year_genre_grid(*read_tables(spark, data_dir, "ratings", "movies"))


def _grid_sql(years: str) -> str:
    return f"""
WITH {sql.EXPLODED},
counts AS (
    SELECT release_year, genre, count(*) AS n FROM exploded
    WHERE ts IS NOT NULL AND release_year IS NOT NULL AND genre IS NOT NULL GROUP BY release_year, genre
),
grid AS (SELECT unnest((SELECT {years} FROM counts)) AS release_year, genre FROM (SELECT DISTINCT genre FROM counts))
SELECT release_year::INT AS release_year, genre, coalesce(n, 0) AS n_ratings
FROM grid LEFT JOIN counts USING (release_year, genre)
"""


GENRE_POPULARITY_SQL = _grid_sql("list(DISTINCT release_year)")


def complete_year_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `genre_popularity`, but fill gaps in the year range with zero counts."""
    return trends.year_genre_grid(
        *read_tables(spark, data_dir, "ratings", "movies"), fill_gaps=True
    )


COMPLETE_YEAR_GENRE_SQL = _grid_sql(
    "generate_series(min(release_year), max(release_year))"
)


def genre_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rating counts per genre and release year after 1930, and return those for the four plotted genres."""
    grid = trends.year_genre_grid(*read_tables(spark, data_dir, "ratings", "movies"))
    folder = OutputFolder.given_or_new(spark, output_dir, "genre-trends")
    all_genres = folder.publish(
        {"all_genres": trends.filter_year_genre_grid(grid)}
    ).table("all_genres")
    return trends.filter_year_genre_grid(all_genres, trends.DEFAULT_PLOT_GENRES)


GENRE_TRENDS_SQL = f"""
{GENRE_POPULARITY_SQL} WHERE release_year > 1930 AND genre IN ('War', 'Sci-Fi', 'Animation', 'Western')
"""


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per release year."""
    return trends.year_means(
        aggregate_by_movie(*read_tables(spark, data_dir, "ratings", "movies"))
    )


RATING_BY_YEAR_SQL = f"""
WITH {sql.JOINED}
SELECT release_year, count(*) AS n_ratings, avg(rating) AS mean_rating FROM joined GROUP BY release_year
"""


def rating_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a locally weighted regression with a 95% confidence band to the mean rating per release year."""
    return trends.smooth_year_means(
        aggregate_by_movie(*read_tables(spark, data_dir, "ratings", "movies"))
    )


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by movie age, in years between release and rating."""
    return trends.mean_rating_by_movie_age(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


RATING_BY_MOVIE_AGE_SQL = f"""
WITH {sql.JOINED},
aged AS (
    SELECT rating, rating - avg(rating) OVER (PARTITION BY movie_id) AS gap,
           (year({sql.utc_date("nullif(ts, 0)")}) - release_year)::INT AS age_years
    FROM joined
)
SELECT age_years, count(*) AS n, avg(rating) AS mean_rating, avg(gap) AS mean_gap
FROM aged WHERE age_years IS NOT NULL GROUP BY age_years
"""
