"""The current rating for each user-movie pair, maintained from a change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from halfstar.sources.tables import PAIR_KEYS
from halfstar.storage.keyed import KeyedTable
from halfstar.storage.publish import OutputFolder

_SCHEMA = "user_id bigint, movie_id bigint, event_id bigint, rating double, ts bigint"


def precedence_key() -> Column:
    """Return the ordering key for rows of the same pair. The highest key takes precedence, and nulls sort lowest.

    History rows have no `event_id`, so any event with the same timestamp overrides them.
    """
    return struct("ts", "event_id", "rating")


def latest_per_pair(events_df: DataFrame) -> DataFrame:
    """Return the latest row for each pair, regardless of duplicates or input order. Also works on streams."""
    return (
        events_df.groupBy(*PAIR_KEYS)
        .agg(F.max(precedence_key()).alias("latest"))
        .select(*PAIR_KEYS, "latest.*")
    )


class RatingLedger:
    """A persistent table with one row per user-movie pair.

    A withdrawal is stored as a tombstone (a row with a null rating), so that a late-arriving older event can't
    restore the rating.
    """

    def __init__(self, folder: OutputFolder) -> None:
        self.table = KeyedTable(folder, PAIR_KEYS, _SCHEMA)

    def start_from(self, history_df: DataFrame) -> None:
        """Initialize the ledger from the rating history, unless it already exists."""
        if not self.table.exists():
            self.table.upsert(
                latest_per_pair(
                    history_df.withColumn("event_id", lit(None).cast("bigint"))
                )
            )

    def changes(self, events_df: DataFrame) -> DataFrame:
        """Return the events that add a row or supersede a stored one, with the `replaced_rating`, if any."""
        stored_df = self.table.read(
            matching=events_df.select(*PAIR_KEYS).distinct()
        ).select(*PAIR_KEYS, precedence_key().alias("stored"))
        return (
            latest_per_pair(events_df)
            .join(stored_df, list(PAIR_KEYS), "left")
            .filter(col("stored").isNull() | (precedence_key() > col("stored")))
            .select(
                *PAIR_KEYS,
                "event_id",
                "rating",
                "ts",
                col("stored.rating").alias("replaced_rating"),
            )
        )

    def apply(self, events_df: DataFrame) -> None:
        """Apply a feed's inserts, updates and withdrawals in a single idempotent upsert."""
        self.table.upsert(self.changes(events_df))

    def ratings(self) -> DataFrame:
        """Return the active ratings with their `origin`: `history` or `feed`."""
        origin = when(col("event_id").isNull(), "history").otherwise("feed")
        return (
            self.table.read()
            .dropna(subset="rating")
            .select(*PAIR_KEYS, "rating", "ts", origin.alias("origin"))
        )

    def latest_events(self) -> DataFrame:
        """Return the latest record for each pair, with a `withdrawn` flag marking tombstones."""
        return self.table.read().withColumn("withdrawn", col("rating").isNull())
