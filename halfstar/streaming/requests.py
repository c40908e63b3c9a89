"""Score prediction requests and join them to the ratings that users submit later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from halfstar.functions.dates import SECONDS_PER_DAY
from halfstar.models.effects import EffectModel
from halfstar.models.serving import predict_stars
from halfstar.operators.asof import join_next_event, time_bucket
from halfstar.operators.joins import union_by_name
from halfstar.sources.tables import PAIR_KEYS
from halfstar.storage.keyed import KeyedTable
from halfstar.storage.publish import OutputFolder
from halfstar.streaming.runner import StreamJob

_BUCKET_KEY_SCHEMA = "user_id bigint, movie_id bigint, stretch bigint"
_EVENT_SCHEMA = "ts bigint, event_id bigint, rating double"


class RequestScoring(StreamJob):
    """Appends a half-star prediction per request to `answers`, using a stored model keyed by movie and user."""

    def __init__(self, folder: OutputFolder, model: EffectModel) -> None:
        super().__init__(folder)
        self.model = model

    def writers(self, requests_df: DataFrame) -> list[DataStreamWriter]:
        return [
            self._appended(
                predict_stars(self.model, requests_df.select("request_id", *PAIR_KEYS)),
                "answers",
            )
        ]

    def read(self) -> DataFrame:
        return self._read_appended(
            "answers", "request_id bigint, user_id bigint, movie_id bigint, pred double"
        )


class RequestOutcomes(StreamJob):
    """Joins each request to the user's first rating of the movie within `horizon_seconds`.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both sides are
    persisted, and each micro-batch matches its new requests and rematches the stored ones that its events may
    affect: those with the same user and movie that are close in time. Both tables are partitioned by time bucket
    (`stretch`), and a micro-batch reads only the buckets it needs, however far apart they are.
    """

    def __init__(
        self, folder: OutputFolder, horizon_seconds: int = SECONDS_PER_DAY
    ) -> None:
        super().__init__(folder)
        self.horizon = horizon_seconds
        self.events = KeyedTable(
            folder / "events",
            ["event_id"],
            f"{_BUCKET_KEY_SCHEMA}, {_EVENT_SCHEMA}",
            partitioned_by="stretch",
        )
        schema = f"{_BUCKET_KEY_SCHEMA}, request_id bigint, ts bigint, event struct<{_EVENT_SCHEMA}>"
        self.outcomes = KeyedTable(
            folder / "outcomes", ["request_id"], schema, partitioned_by="stretch"
        )

    def writers(
        self, requests_df: DataFrame, feed_df: DataFrame
    ) -> list[DataStreamWriter]:
        ratings_df = feed_df.drop("received_at").dropna(subset=["rating", "ts"])
        combined_df = union_by_name(requests_df, ratings_df).withColumn(
            "stretch", time_bucket(self.horizon)
        )
        return [self._in_batches(combined_df, self._match, self.outcomes)]

    def read(self) -> DataFrame:
        delay = col("event.ts") - col("ts")
        return self.outcomes.read().select(
            "request_id", "event.event_id", "event.rating", delay.alias("wait_seconds")
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        new_requests_df = batch_df.dropna(subset="request_id").drop(
            "event_id", "rating"
        )
        new_events_df = batch_df.dropna(subset="event_id").drop("request_id")
        stored_events_df = _read_adjacent_buckets(self.events, new_requests_df, also=+1)
        if not self.events.has_batch(batch_id):
            self.events.upsert(new_events_df.distinct(), batch_id)

        affected_outcomes_df = _read_adjacent_buckets(
            self.outcomes, new_events_df, also=-1
        )
        requests_df = union_by_name(new_requests_df, affected_outcomes_df.drop("event"))
        candidates_df = union_by_name(
            new_events_df,
            stored_events_df,
            affected_outcomes_df.select(*PAIR_KEYS, "event.*"),
        )
        matched_df = join_next_event(
            requests_df,
            candidates_df.select(*PAIR_KEYS, "ts", "event_id", "rating"),
            PAIR_KEYS,
            self.horizon,
        )
        self.outcomes.upsert(matched_df, batch_id)


def _read_adjacent_buckets(table: KeyedTable, df: DataFrame, also: int) -> DataFrame:
    """Read stored rows for the user-movie pairs in `df`, from each row's time bucket and the one at offset `also`."""
    keys_df = df.selectExpr(
        *PAIR_KEYS, f"explode(array(stretch, stretch + {also})) AS stretch"
    )
    return table.read(
        keys_df.distinct(),
        [bucket for (bucket,) in keys_df.select("stretch").distinct().collect()],
    )
