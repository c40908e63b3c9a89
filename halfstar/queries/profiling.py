"""Data profiling queries: row counts, column statistics, data quality, activity and graph connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.analysis import activity, approximate, components, profile, support
from halfstar.analysis.catalog import aggregate_by_movie
from halfstar.operators.joins import union_by_name
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import read_table, read_tables


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and holdout row counts, the distinct user and movie counts, and the mean rating."""
    return profile.totals(*read_tables(spark, data_dir, "ratings", "holdout_ratings"))


DATASET_TOTALS_SQL = """
SELECT count(*) AS n_train, (SELECT count(*) FROM holdout_ratings) AS n_holdout,
       count(*) + (SELECT count(*) FROM holdout_ratings) AS n_total,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mu
FROM ratings
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first six enriched ratings in a deterministic order."""
    return profile.preview_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


HEAD_ROWS_SQL = f"""
WITH {sql.JOINED}
SELECT row_number() OVER (ORDER BY user_id, movie_id, ts NULLS LAST, rating)::INT AS row_no,
       user_id, movie_id, rating, ts, title, genres, release_year
FROM joined QUALIFY row_no <= 6
"""


def head_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first six rows of the ratings exploded by genre."""
    return profile.preview_by_genre(*read_tables(spark, data_dir, "ratings", "movies"))


HEAD_GENRE_ROWS_SQL = f"""
WITH {sql.JOINED},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY user_id, movie_id, ts NULLS LAST, rating) AS rating_no,
           coalesce(string_split(genres, '|'), [NULL]) AS pieces
    FROM joined
)
SELECT row_number() OVER (ORDER BY rating_no, piece_no)::INT AS row_no,
       user_id, movie_id, rating, ts, title, release_year, genre
FROM (SELECT *, unnest(pieces) AS genre, generate_subscripts(pieces, 1) AS piece_no FROM numbered)
QUALIFY row_no <= 6
"""


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the enriched ratings: missing values, range, mean and exact quartiles."""
    return profile.summarize_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


COLUMN_SUMMARY_SQL = f"""
WITH {sql.JOINED},
cells AS (
    SELECT unnest(['user_id', 'movie_id', 'rating', 'ts', 'release_year']) AS column_name, 'numeric' AS kind,
           unnest([user_id::DOUBLE, movie_id, rating, ts, release_year]) AS x, NULL AS words
    FROM joined
    UNION ALL
    SELECT unnest(['title', 'genres']), 'text', NULL, unnest([title, genres]) FROM joined
)
SELECT column_name, kind, count(*) AS n_rows, count(*) - count(x) - count(words) AS n_missing,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value, avg(x) AS mean_value
FROM cells GROUP BY column_name, kind
"""


def rating_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train and holdout rows that fail each data quality check on the models' assumptions."""
    movies = read_table(spark, data_dir, "movies")
    audits = {
        name: profile.run_quality_checks(read_table(spark, data_dir, name), movies)
        for name in ("ratings", "holdout_ratings")
    }
    return union_by_name(
        *(
            checks.select(lit(name).alias("table_name"), "*")
            for name, checks in audits.items()
        )
    )


RATING_DATA_AUDIT_SQL = f"""
WITH {sql.CATALOG},
pooled AS (
    SELECT 'ratings' AS table_name, * FROM ratings UNION ALL SELECT 'holdout_ratings', * FROM holdout_ratings
),
counted AS (
    SELECT table_name, count(*) AS n_rows,
           count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS repeated_row,
           count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair,
           count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
           count(*) FILTER (ts IS NULL OR ts = 0) AS no_time,
           count(*) FILTER (listed IS NULL) AS unlisted_movie,
           count(*) FILTER (listed AND release_year IS NULL) AS no_year,
           count(*) FILTER (listed AND coalesce(genres, '') = '') AS no_genres
    FROM pooled LEFT JOIN catalog USING (movie_id) GROUP BY table_name
)
SELECT table_name, check_name, n_failed, n_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_failed)
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of each rating value and its share of the non-zero ratings."""
    return profile.rating_value_shares(read_table(spark, data_dir, "ratings"))


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n,
       CASE WHEN rating <> 0 THEN count(*) / (SELECT count(*) FROM ratings WHERE rating <> 0) END AS share
FROM ratings GROUP BY rating
"""


def movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by rating count."""
    return activity.rank_movies(
        aggregate_by_movie(*read_tables(spark, data_dir, "ratings", "movies"))
    )


MOVIE_RANKING_SQL = """
SELECT movie_id, title, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title
"""


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by rating count, avoiding a global sort."""
    return activity.rank_movies(
        aggregate_by_movie(*read_tables(spark, data_dir, "ratings", "movies")), 10
    )


TOP_MOVIES_SQL = f"{MOVIE_RANKING_SQL} QUALIFY place <= 10"


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and distinct movies per user."""
    return activity.user_activity(read_table(spark, data_dir, "ratings"))


RATINGS_PER_USER_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies FROM ratings GROUP BY user_id
"""


def movie_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin, log-scale histogram of rating counts per movie."""
    return activity.rating_count_histogram(
        read_table(spark, data_dir, "ratings"), "movie_id"
    )


MOVIE_ACTIVITY_HISTOGRAM_SQL = f"""
SELECT * FROM {sql.histogram("SELECT log10(count(*)) AS x FROM ratings GROUP BY movie_id", 30)}
"""


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin, log-scale histogram of rating counts per user."""
    return activity.rating_count_histogram(
        read_table(spark, data_dir, "ratings"), "user_id"
    )


USER_ACTIVITY_HISTOGRAM_SQL = f"""
SELECT * FROM {sql.histogram("SELECT log10(count(*)) AS x FROM ratings GROUP BY user_id", 30)}
"""


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5-core of the user-movie graph: the largest subgraph where every node has at least five neighbors."""
    return support.find_k_core(read_table(spark, data_dir, "ratings"))


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph."""
    return components.rating_components(read_table(spark, data_dir, "ratings"))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of ratings, timestamps and activity, within 0.1% rank error."""
    return approximate.rating_quantiles(read_table(spark, data_dir, "ratings"))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user and movie counts per genre and release decade."""
    return approximate.estimate_genre_audience(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters, movies with at least 0.2% of all ratings, without counting every movie."""
    return approximate.find_popular_movies(read_table(spark, data_dir, "ratings"))


APPROX_POPULAR_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_estimate
FROM ratings GROUP BY movie_id HAVING 500 * count(*) >= (SELECT count(*) FROM ratings)
"""
