"""Streaming ingestion of rating text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from halfstar.operators.joins import lookup_join
from halfstar.plans.ingest import accepted_rows, rejected_rows
from halfstar.sources.lines import deduplicate_movies, parse_rating_lines
from halfstar.sources.tables import RATINGS_SCHEMA, SCHEMAS
from halfstar.storage.publish import OutputFolder
from halfstar.storage.scratch import materialize
from halfstar.streaming.runner import StreamJob


class LineIngestion(StreamJob):
    """Appends valid lines, enriched with title and genres, to `ratings`, and invalid lines to `rejected`.

    The source is either the `rating_lines` table or `stream_text_lines`, which has no `line_id` column.
    """

    def __init__(self, folder: OutputFolder, movie_lines: DataFrame) -> None:
        super().__init__(folder)
        self.movie_lines = movie_lines

    def writers(self, lines_df: DataFrame) -> list[DataStreamWriter]:
        movies_df = materialize(deduplicate_movies(self.movie_lines, ["line_id"]))
        parsed_df = parse_rating_lines(lines_df)
        return [
            self._appended(
                lookup_join(accepted_rows(parsed_df), movies_df, "movie_id"), "ratings"
            ),
            self._appended(rejected_rows(parsed_df), "rejected"),
        ]

    def read(self) -> DataFrame:
        return self._read_appended(
            "ratings", f"line_id bigint, {RATINGS_SCHEMA}, title string, genres string"
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their source file name and `problem` error code."""
        return self._read_appended(
            "rejected", f"{SCHEMAS['rating_lines']}, problem string"
        )
