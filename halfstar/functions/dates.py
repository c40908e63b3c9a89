"""UTC date functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    when,
    year,
)

SECONDS_PER_DAY = 86_400


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to whole UTC days since 1970-01-01."""
    return call_function(
        "div", seconds - pmod(seconds, SECONDS_PER_DAY), lit(SECONDS_PER_DAY)
    )


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return date_from_unix_date(epoch_day(seconds).try_cast("int"))


def rating_year(ts: Column) -> Column:
    """Return the UTC year of a rating timestamp. A timestamp of 0 means unknown and returns null."""
    return when(ts != 0, year(utc_date(ts)))
