"""Incremental daily updates of movie effects, equivalent to a full refit without rereading the history."""

from __future__ import annotations

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, unix_seconds

from halfstar.functions.dates import utc_date
from halfstar.models.effects import FINAL_PENALTY
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.session import create_local_df
from halfstar.storage.keyed import KeyedTable
from halfstar.storage.publish import OutputFolder, Version
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_DAY_SCHEMA = "load_date date, movie_id bigint, mu double, n bigint, effect double"
_EVENT_SCHEMA = "load_date date, event_id bigint, movie_id bigint, rating double"


class DailyEffects:
    """Stores each movie's rating count and sum under `totals`, and each load's events and effects under `days`.

    The latest day stays open: it can still receive events, and each load recomputes it. Once a later day has
    been loaded, it is finalized and merged into the totals.
    """

    def __init__(self, folder: OutputFolder, penalty: float = FINAL_PENALTY) -> None:
        self.spark, self.penalty = folder.spark, penalty
        self.totals = KeyedTable(
            folder / "totals", ["movie_id"], "movie_id bigint, n bigint, total double"
        )
        self.days = folder / "days"

    def start_from(self, history_df: DataFrame) -> None:
        """Initialize the totals from the rating history, unless they already exist."""
        if not self.totals.exists():
            self.totals.upsert(
                history_df.groupBy("movie_id").agg(
                    expr("count(*) AS n"), expr("sum(rating) AS total")
                )
            )

    @scratch_scope()
    def load(self, events_df: DataFrame) -> None:
        """Load feed events by the UTC date on which they were received. A day may span several loads.

        Events are deduplicated by `event_id`, and each one with a rating counts as an additional rating. A new event
        dated before the open day raises a ValueError, because it would change finalized rows.
        """
        previous_load = self.days.latest()
        dated_df = events_df.dropna(subset="rating").withColumn(
            "load_date", utc_date(unix_seconds("received_at"))
        )
        date_range_aggs = {"first": F.min("load_date"), "last": F.max("load_date")}
        incoming_df, date_range = materialize_with_metrics(
            dated_df.select("load_date", "event_id", "movie_id", "rating"),
            **date_range_aggs,
        )
        deduplicated_df = incoming_df.dropDuplicates(["event_id"]).join(
            self._events(date_range["first"] or date.max), "event_id", "anti"
        )
        new_events_df, date_range = materialize_with_metrics(
            deduplicated_df, **date_range_aggs
        )
        if date_range["first"] is None:
            return
        open_day = (
            date.fromisoformat(previous_load.notes["open_day"])
            if previous_load
            else date_range["first"]
        )
        if date_range["first"] < open_day:
            raise ValueError(
                f"New events of {date_range['first']} can't be loaded after {open_day}"
            )
        if previous_load:
            self._carry_into_totals(previous_load)

        effects_df = materialize(
            self._effects(union_by_name(new_events_df, self._events(open_day)))
        )
        is_open = col("load_date") == date_range["last"]
        self.days.publish(
            {
                "events": new_events_df,
                "effects": effects_df.filter(~is_open),
                "open_effects": effects_df.filter(is_open),
            },
            {
                "open_day": date_range["last"].isoformat(),
                "load_no": previous_load.notes["load_no"] + 1 if previous_load else 0,
            },
        )

    def read(self) -> DataFrame:
        """Return one row per load date and movie rated that day, with the date's `mu` and the movie's `n` and `effect`."""
        loads = list(self.days.versions())
        paths = [f"{load.path}/effects" for load in loads] + [
            f"{load.path}/open_effects" for load in loads[:1]
        ]
        return self.spark.read.schema(_DAY_SCHEMA).parquet(*paths)

    def _events(self, since: date) -> DataFrame:
        """Return the previously loaded events dated on or after `since`."""
        recent_loads = takewhile(
            lambda load: load.notes["open_day"] >= since.isoformat(),
            self.days.versions(),
        )
        stored_df = self.spark.read.schema(_EVENT_SCHEMA).parquet(
            *(f"{load.path}/events" for load in recent_loads)
        )
        return stored_df.filter(col("load_date") >= since)

    def _carry_into_totals(self, load: Version) -> None:
        """Upsert a load's finalized days into the totals. Publishing commits a load; this is deferred until needed."""
        if not self.totals.has_batch(load.notes["load_no"]):
            by_movie = load.table("effects").groupBy("movie_id")
            latest_totals_df = by_movie.agg(
                F.max("n").alias("n"), max_by("total", "load_date").alias("total")
            )
            self.totals.upsert(latest_totals_df, load.notes["load_no"])

    def _effects(self, events_df: DataFrame) -> DataFrame:
        agg_exprs = [expr("count(*) AS n_new"), expr("sum(rating) AS total_new")]
        increments_df = materialize(
            events_df.groupBy("load_date", "movie_id").agg(*agg_exprs)
        )
        prior_totals_df = self.totals.read()
        n, total = prior_totals_df.selectExpr(
            "coalesce(sum(n), 0)", "coalesce(sum(total), 0)"
        ).first()
        running_means = []
        for load_date, n_new, total_new in sorted(
            increments_df.groupBy("load_date").sum("n_new", "total_new").collect()
        ):
            n, total = n + n_new, total + total_new
            running_means.append((load_date, total / n))
        cumulative_window = Window.partitionBy("movie_id").orderBy("load_date")
        running_totals_df = lookup_join(
            increments_df, prior_totals_df, "movie_id"
        ).withColumns(
            {
                name: coalesce(name, lit(0))
                + F.sum(f"{name}_new").over(cumulative_window)
                for name in ("n", "total")
            }
        )
        joined_df = lookup_join(
            running_totals_df,
            create_local_df(self.spark, running_means, "load_date date, mu double"),
            "load_date",
        )
        effect_expr = f"(total - n * mu) / (n + {self.penalty}D) AS effect"
        return joined_df.selectExpr(
            "load_date", "movie_id", "mu", "n", effect_expr, "total"
        )
