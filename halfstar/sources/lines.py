"""Readers and parsers for the headerless, `::`-delimited rating and movie files. Fields are never quoted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from halfstar.sources.tables import bounded_stream_reader

DELIMITER = "::"

# Valid field formats, including surrounding spaces. An 18-digit number always fits in a bigint.
_ID_PATTERN = r" *[0-9]{1,18} *"
_RATING_PATTERN = r" *[0-9]+(?:\.[0-9]+)? *"
_TIMESTAMP_PATTERN = r" *(?:[0-9]{1,18} *)?"

RATING_FIELDS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
}
MOVIE_FIELDS = ("movie_id", "title", "genres")

_LINE_COLUMNS = ("_metadata.file_name AS file_name", "value AS raw_line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `file_name` and `raw_line` columns. Large files are split across tasks."""
    return spark.read.text(path).selectExpr(*_LINE_COLUMNS)


def stream_text_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the text files in a directory, with the same schema as `read_text_lines`."""
    return bounded_stream_reader(spark).text(directory).selectExpr(*_LINE_COLUMNS)


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed fields of each `raw_line`, `user::movie::rating::ts`, and its `problem`.

    The problem is the first of `blank`, `field_count`, `bad_id`, `bad_rating` and `bad_ts` that applies.
    A line with a problem has null fields. An empty time is allowed, and the rating's range isn't checked.
    """
    line = col("raw_line")

    def starts_with_fields(*patterns: str) -> Column:
        return line.rlike(r"\A" + DELIMITER.join(patterns))

    # Nearly all lines match the first pattern, so the remaining checks run only on invalid lines.
    error_code = (
        when(
            starts_with_fields(
                _ID_PATTERN, _ID_PATTERN, _RATING_PATTERN, _TIMESTAMP_PATTERN + r"\z"
            ),
            None,
        )
        .when(line.isNull() | (trim(line) == ""), "blank")
        .when(size(split(line, DELIMITER)) != len(RATING_FIELDS), "field_count")
        .when(~starts_with_fields(_ID_PATTERN, _ID_PATTERN, ""), "bad_id")
        .when(
            ~starts_with_fields(_ID_PATTERN, _ID_PATTERN, _RATING_PATTERN, ""),
            "bad_rating",
        )
        .otherwise("bad_ts")
    )
    typed_columns = []
    for position, (name, data_type) in enumerate(RATING_FIELDS.items(), 1):
        raw_value = trim(
            substring_index(substring_index(line, DELIMITER, position), DELIMITER, -1)
        )
        typed_columns.append(
            when(col("problem").isNull(), raw_value.try_cast(data_type)).alias(name)
        )
    return lines_df.withColumn("problem", error_code).select(
        *lines_df.columns, *typed_columns, "problem"
    )


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `raw_line` (`movie::title::genres`) into columns, splitting on the first two delimiters.

    `movie_id` is null unless the first field is a valid ID. Title and genres are verbatim, and empty if missing.
    """
    fields = split("raw_line", DELIMITER, 3)
    raw_id, title, genres = (
        coalesce(get(fields, index), lit("")) for index in range(3)
    )
    movie_id = when(
        raw_id.rlike(rf"\A{_ID_PATTERN}\z"), trim(raw_id).try_cast("bigint")
    )
    return lines_df.withColumns(
        {"movie_id": movie_id, "title": title, "genres": genres}
    )


def deduplicate_movies(movie_lines_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Parse movie lines and keep the first record for each valid `movie_id`, ordered by `order_by`."""
    return (
        parse_movie_lines(movie_lines_df)
        .filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.min(struct(*order_by, "title", "genres")).alias("first"))
        .select("movie_id", "first.title", "first.genres")
    )
