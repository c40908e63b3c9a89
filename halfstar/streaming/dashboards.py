"""Event-time metrics over the live rating feed. Late events update the stored rows for their event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from halfstar.analysis.catalog import per_genre
from halfstar.functions.dates import SECONDS_PER_DAY, utc_date
from halfstar.models.effects import EffectModel
from halfstar.operators.joins import join_evenly, union_by_name
from halfstar.operators.ranking import top_per_group
from halfstar.storage.keyed import KeyedTable, SummedTable
from halfstar.storage.publish import OutputFolder
from halfstar.streaming.runner import StreamJob

LATE_AFTER_SECONDS = SECONDS_PER_DAY


def deduplicate_rating_events(feed_df: DataFrame) -> DataFrame:
    """Drop events with a null rating or timestamp, deduplicate on `event_id`, and add `event_date`."""
    valid_df = feed_df.filter(col("rating").isNotNull() & col("ts").isNotNull())
    return valid_df.dropDuplicates(["event_id"]).withColumn(
        "event_date", utc_date(col("ts"))
    )


class GenreActivity(StreamJob):
    """Tracks the rating count, mean rating and number of events over a day late, per day and genre."""

    def __init__(self, folder: OutputFolder, movies: DataFrame) -> None:
        super().__init__(folder)
        self.genres = movies.select("movie_id", "genres")
        schema = "event_date date, genre string, n bigint, total double, n_late bigint"
        self.days = SummedTable(folder / "days", ["event_date", "genre"], schema)

    def writers(self, feed_df: DataFrame) -> list[DataStreamWriter]:
        return [
            self._in_batches(deduplicate_rating_events(feed_df), self._count, self.days)
        ]

    def read(self) -> DataFrame:
        return self.days.read().selectExpr(
            "event_date", "genre", "n", "total / n AS mean_rating", "n_late"
        )

    def _count(self, events_df: DataFrame, batch_id: int) -> None:
        delay_seconds = unix_micros("received_at").cast(
            "decimal(19, 0)"
        ) / 1_000_000 - col("ts")
        movie_totals_df = events_df.groupBy("event_date", "movie_id").agg(
            count("*").alias("n"),
            F.sum("rating").alias("total"),
            count_if(delay_seconds > LATE_AFTER_SECONDS).alias("n_late"),
        )
        exploded_df = per_genre(join_evenly(movie_totals_df, self.genres, "movie_id"))
        sums = (F.sum(name).alias(name) for name in ("n", "total", "n_late"))
        self.days.upsert(exploded_df.groupBy(*self.days.keys).agg(*sums), batch_id)


class DailyError(StreamJob):
    """Tracks a deployed model's daily count of scored ratings, and its bias and RMSE on them."""

    def __init__(self, folder: OutputFolder, model: EffectModel) -> None:
        super().__init__(folder)
        self.model = model
        schema = "event_date date, n_events bigint, n_scored bigint, errors double, squares double"
        self.days = SummedTable(folder / "days", ["event_date"], schema)

    def writers(self, feed_df: DataFrame) -> list[DataStreamWriter]:
        return [
            self._in_batches(deduplicate_rating_events(feed_df), self._score, self.days)
        ]

    def read(self) -> DataFrame:
        return self.days.read().selectExpr(
            "event_date",
            "n_events",
            "n_scored",
            "errors / n_scored AS mean_error",
            "sqrt(squares / n_scored) AS rmse",
        )

    def _score(self, events_df: DataFrame, batch_id: int) -> None:
        error = col("rating") - col("pred")
        daily_totals_df = (
            self.model.predict(events_df)
            .groupBy("event_date")
            .agg(
                count("*").alias("n_events"),
                count(error).alias("n_scored"),
                F.sum(error).alias("errors"),
                F.sum(error * error).alias("squares"),
            )
        )
        self.days.upsert(daily_totals_df, batch_id)


class TrendingMovies(StreamJob):
    """Tracks the top `k` movies by rating count in sliding windows of `window_days` days, starting each UTC midnight.

    The state store holds the counts and emits those that changed. Counts never decrease, so a window's new
    top `k` can be computed from its previous top `k` and the changed counts.
    """

    def __init__(self, folder: OutputFolder, window_days: int = 7, k: int = 10) -> None:
        super().__init__(folder)
        self.days, self.k = window_days, k
        schema = "window_start date, place int, movie_id bigint, n bigint"
        self.charts = KeyedTable(folder / "charts", ["window_start", "place"], schema)

    def writers(self, feed_df: DataFrame) -> list[DataStreamWriter]:
        window_starts = array(
            *(date_sub("event_date", offset) for offset in range(self.days))
        )
        counts_df = (
            deduplicate_rating_events(
                feed_df.select("event_id", "movie_id", "rating", "ts")
            )
            .withColumn("window_start", explode(window_starts))
            .groupBy("window_start", "movie_id")
            .agg(count("*").alias("n"))
        )
        return [self._in_batches(counts_df, self._rechart, self.charts, "update")]

    def read(self) -> DataFrame:
        return self.charts.read()

    def _rechart(self, counts_df: DataFrame, batch_id: int) -> None:
        order_by = [desc("n"), "movie_id"]
        previous_top_df = self.charts.read(
            matching=counts_df.select("window_start").distinct()
        )
        candidates_df = union_by_name(
            previous_top_df,
            top_per_group(counts_df, ["window_start"], order_by, self.k),
        )
        latest_counts_df = candidates_df.groupBy("window_start", "movie_id").agg(
            F.max("n").alias("n")
        )
        self.charts.upsert(
            top_per_group(latest_counts_df, ["window_start"], order_by, self.k),
            batch_id,
        )
