"""A forward as-of join that avoids a per-key cross product of probes and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, struct

from halfstar.operators.joins import lookup_join, union_by_name


def time_bucket(horizon: int) -> Column:
    """Return the index of the time bucket containing `ts`. A probe's matching event is in the same or next bucket."""
    return expr(f"ts div {max(horizon, 1)}")


def join_next_event(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Add an `event` struct with the key's earliest event between the probe's `ts` and `horizon` seconds later.

    Timestamps are non-negative whole seconds. The struct holds `ts` followed by the other non-key columns of
    `events`, which break ties in column order. Null keys and timestamps never match.

    Both sides are aggregated to one row per key and second, then split into time buckets one horizon wide.
    A window partition therefore holds at most two horizons' worth of rows, even for a hot key.
    """
    event = struct(
        "ts", *(name for name in events.columns if name not in (*keys, "ts"))
    )
    bucket = time_bucket(horizon)
    timeline = union_by_name(
        probes.select(*keys, "ts", bucket.alias("stretch"), lit(True).alias("probed")),
        events.select(
            *keys,
            "ts",
            explode(array(bucket - 1, bucket)).alias("stretch"),
            event.alias("event"),
        ),
    )
    lookahead_window = (
        Window.partitionBy(*keys, "stretch")
        .orderBy(desc("ts"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        timeline.dropna(subset=[*keys, "ts"])
        .groupBy(*keys, "stretch", "ts")
        .agg(F.max("probed").alias("probed"), F.min("event").alias("event"))
        .withColumn("event", F.min("event").over(lookahead_window))
        .filter(col("probed") & (col("event.ts") - col("ts") <= horizon))
    )
    return lookup_join(probes, matches.select(*keys, "ts", "event"), [*keys, "ts"])
