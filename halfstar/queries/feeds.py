"""Batch and streaming queries that update tables and models from the rating feed.

Each streaming query processes all available input and returns the resulting table. To run a job continuously,
call `start(..., every="1 minute")` on its class in `halfstar.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import (
    FINAL_PENALTY,
    EffectModel,
    TrainingData,
    fit_four_effects,
    fit_movie_user,
)
from halfstar.plans.daily_effects import DailyEffects
from halfstar.plans.ledger import RatingLedger
from halfstar.plans.promotion import ModelRegistry
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import read_table, read_tables, stream_table
from halfstar.storage.publish import OutputFolder
from halfstar.streaming.dashboards import DailyError, GenreActivity, TrendingMovies
from halfstar.streaming.ingest import LineIngestion
from halfstar.streaming.ratings import CurrentRatings, LiveMovieEffects
from halfstar.streaming.requests import RequestOutcomes, RequestScoring


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the history, keeping one rating per user and movie."""
    ledger = RatingLedger(OutputFolder.given_or_new(spark, output_dir, "ledger"))
    ledger.start_from(read_table(spark, data_dir, "ratings"))
    ledger.apply(read_table(spark, data_dir, "rating_feed"))
    return ledger.ratings()


MERGE_RATING_FEED_SQL = """
WITH pooled AS (
    SELECT user_id, movie_id, rating, ts, NULL AS event_id, 'history' AS origin FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, ts, event_id, 'feed' FROM rating_feed
)
SELECT user_id, movie_id, rating, ts, origin FROM pooled
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, origin = 'feed' DESC, event_id DESC, rating DESC
) = 1 AND rating IS NOT NULL
"""


def refresh_effects_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the movie effects with each day's new ratings. The results match a full refit."""
    daily_effects = DailyEffects(
        OutputFolder.given_or_new(spark, output_dir, "daily-effects")
    )
    daily_effects.start_from(read_table(spark, data_dir, "ratings"))
    daily_effects.load(read_table(spark, data_dir, "rating_feed"))
    return daily_effects.read()


REFRESH_EFFECTS_DAILY_SQL = f"""
WITH counted AS (
    SELECT DISTINCT event_id, movie_id, rating, {sql.utc_date("epoch(received_at)")} AS since
    FROM rating_feed WHERE rating IS NOT NULL
),
pooled AS (SELECT movie_id, rating, since FROM counted UNION ALL SELECT movie_id, rating, NULL FROM ratings),
training AS (
    SELECT *, avg(rating) OVER (PARTITION BY load_date) AS mu
    FROM (SELECT *, unnest((SELECT list(DISTINCT since) FROM counted)) AS load_date FROM pooled)
    WHERE since IS NULL OR since <= load_date
)
SELECT load_date, movie_id, mu, count(*) AS n, sum(rating - mu) / (count(*) + 14) AS effect
FROM training GROUP BY load_date, movie_id, mu HAVING bool_or(since = load_date)
"""


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the four-effect model with the feed's changes, and promote it only if its holdout RMSE is lower."""
    registry = ModelRegistry(
        OutputFolder.given_or_new(spark, output_dir, "model-registry")
    )
    tables = read_tables(
        spark, data_dir, "ratings", "rating_feed", "holdout_ratings", "movies"
    )
    return registry.retrain(*tables).drop("version")


def _holdout_predictions_sql(training_table: str) -> str:
    return f"""
    WITH ratings AS (FROM {training_table}), {sql.FINAL_MODEL}
    SELECT user_id, movie_id, avg(pred) AS pred FROM {sql.four_effect_predictions("holdout_ratings")}
    WHERE pred IS NOT NULL GROUP BY user_id, movie_id
"""


RETRAIN_AND_PROMOTE_SQL = f"""
WITH history AS (FROM ratings),
updated AS ({MERGE_RATING_FEED_SQL}),
errors AS (
    SELECT count(*) AS n_scored, sqrt(avg((h.rating - a.pred) ** 2)) AS of_current,
           sqrt(avg((h.rating - b.pred) ** 2)) AS of_candidate,
           coalesce(of_candidate < of_current - 1e-12, false) AS promoted
    FROM holdout_ratings h
    ANTI JOIN history USING (user_id, movie_id) ANTI JOIN updated USING (user_id, movie_id)
    JOIN ({_holdout_predictions_sql("history")}) a USING (user_id, movie_id)
    JOIN ({_holdout_predictions_sql("updated")}) b USING (user_id, movie_id)
)
SELECT 'current' AS model, n_train, mu, n_scored, of_current AS rmse, NOT promoted AS is_live
FROM errors, (SELECT count(*) AS n_train, avg(rating) AS mu FROM history)
UNION ALL SELECT 'candidate', n_train, mu, n_scored, of_candidate, promoted
FROM errors, (SELECT count(*) AS n_train, avg(rating) AS mu FROM updated)
"""


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse streamed rating lines, enrich them with title and genres, and append them exactly once."""
    folder = OutputFolder.given_or_new(spark, output_dir, "line-stream")
    job = LineIngestion(folder, read_table(spark, data_dir, "movie_lines"))
    return job.catch_up(stream_table(spark, data_dir, "rating_lines"))


STREAM_INGEST_LINES_SQL = f"""
WITH {sql.PARSED_RATING_LINES}, {sql.PARSED_MOVIE_LINES},
listed AS (
    SELECT movie_id, title, genres FROM parsed_movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id) = 1
)
SELECT line_id, user_id, movie_id, rating, ts, title, genres
FROM parsed_ratings LEFT JOIN listed USING (movie_id) WHERE problem IS NULL
"""


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest event per user and movie, handling late events, duplicates and withdrawals."""
    job = CurrentRatings(
        OutputFolder.given_or_new(spark, output_dir, "current-ratings")
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, event_id, rating, ts, rating IS NULL AS withdrawn FROM rating_feed
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
"""


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain regularized movie effects as users update and withdraw their ratings."""
    job = LiveMovieEffects(OutputFolder.given_or_new(spark, output_dir, "live-effects"))
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_MOVIE_EFFECTS_SQL = f"""
WITH in_force AS (SELECT *, avg(rating) OVER () AS mu FROM ({STREAM_CURRENT_RATINGS_SQL}) WHERE NOT withdrawn)
SELECT movie_id, count(*) AS n, sum(rating - mu) / (count(*) + 14) AS effect FROM in_force GROUP BY movie_id
"""


def stream_genre_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the daily rating count, mean rating and late event count per genre."""
    folder = OutputFolder.given_or_new(spark, output_dir, "genre-activity")
    job = GenreActivity(folder, read_table(spark, data_dir, "movies"))
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


_DATED = f"""
dated AS (
    SELECT DISTINCT event_id, user_id, movie_id, rating, {sql.utc_date("ts")} AS event_date,
           epoch_us(received_at) > (ts + 86400) * 1000000 AS is_late
    FROM rating_feed WHERE rating IS NOT NULL AND ts IS NOT NULL
)"""

STREAM_GENRE_ACTIVITY_SQL = f"""
WITH {_DATED}
SELECT event_date, genre, count(*) AS n, avg(rating) AS mean_rating, count(*) FILTER (is_late) AS n_late
FROM (SELECT *, {sql.UNNEST_GENRES} AS genre FROM dated LEFT JOIN movies USING (movie_id)) GROUP BY event_date, genre
"""


def stream_top_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top ten movies by rating count in each seven-day sliding window."""
    job = TrendingMovies(OutputFolder.given_or_new(spark, output_dir, "trending"))
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


STREAM_TOP_MOVIES_SQL = f"""
WITH {_DATED}
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT AS place,
       movie_id, count(*) AS n
FROM (SELECT movie_id, event_date - unnest(range(7))::INT AS window_start FROM dated)
GROUP BY window_start, movie_id QUALIFY place <= 10
"""


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the daily error and coverage of the deployed movie and user effects model."""
    folder = OutputFolder.given_or_new(spark, output_dir, "daily-error")
    ratings = read_table(spark, data_dir, "ratings")
    model = EffectModel.deploy(
        folder / "model",
        lambda: fit_movie_user(TrainingData.of(ratings), FINAL_PENALTY),
    )
    return DailyError(folder, model).catch_up(
        stream_table(spark, data_dir, "rating_feed")
    )


STREAM_DAILY_RMSE_SQL = f"""
WITH {_DATED}, {sql.two_effects()},
misses AS (
    SELECT event_date, rating - {sql.MU} - b_movie - b_user AS miss
    FROM dated LEFT JOIN movie_fit USING (movie_id) LEFT JOIN user_fit USING (user_id)
)
SELECT event_date, count(*) AS n_events, count(miss) AS n_scored, avg(miss) AS mean_error,
       sqrt(avg(miss * miss)) AS rmse
FROM misses GROUP BY event_date
"""


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of requests with the saved four-effect model, rounding predictions to half stars."""
    folder = OutputFolder.given_or_new(spark, output_dir, "request-scoring")
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    model = EffectModel.deploy(
        folder / "model", lambda: fit_four_effects(TrainingData.of(ratings, movies))
    )
    job = RequestScoring(folder, model.averaged_over_genres(movies))
    return job.catch_up(stream_table(spark, data_dir, "prediction_requests"))


STREAM_SCORE_REQUESTS_SQL = f"""
WITH {sql.FINAL_MODEL}
SELECT request_id, user_id, movie_id, {sql.round_to_half_stars("avg(pred)")} AS pred
FROM {sql.four_effect_predictions("prediction_requests")} GROUP BY request_id, user_id, movie_id
"""


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join each request to the user's first rating of that movie within the next 24 hours."""
    job = RequestOutcomes(
        OutputFolder.given_or_new(spark, output_dir, "request-outcomes")
    )
    return job.catch_up(
        *(
            stream_table(spark, data_dir, name)
            for name in ("prediction_requests", "rating_feed")
        )
    )


STREAM_REQUEST_OUTCOMES_SQL = """
SELECT request_id, event_id, rating, e.ts - r.ts AS wait_seconds
FROM prediction_requests r LEFT JOIN (SELECT * FROM rating_feed WHERE rating IS NOT NULL) e
    ON e.user_id = r.user_id AND e.movie_id = r.movie_id AND e.ts BETWEEN r.ts AND r.ts + 86400
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.ts, event_id) = 1
"""
