"""Features parsed from a movie's title and genres strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    split,
    substring,
    trim,
    when,
)


def release_year(title: Column | str = "title") -> Column:
    """Parse the four characters before the title's last character as an integer, or return null if invalid.

    Parsing is purely positional: `A (1995)` gives 1995, and `Winter of 1984` gives 198.
    """
    year_str = trim(substring(title, -5, 4))
    return when(year_str.rlike(r"\A[+-]?[0-9]+\z"), year_str.try_cast("int"))


def genre_list(genres: Column | str = "genres") -> Column:
    """Split genres on `|` without trimming, preserving order, empty entries and duplicates. Null stays null."""
    return split(genres, r"\|")


def genre_pieces(genres: Column | str = "genres") -> Column:
    """Like `genre_list`, but return `[null]` for null genres so that `explode` does not drop the row."""
    return coalesce(genre_list(genres), array(lit(None).cast("string")))


def genre_set(genres: Column | str = "genres") -> Column:
    """Return the distinct genres, or an empty array if `genres` is null."""
    return coalesce(array_distinct(genre_list(genres)), array().cast("array<string>"))
