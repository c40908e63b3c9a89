"""Queries that ingest raw text lines and zip archives into typed tables, and run the study end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.operators.joins import union_by_name
from halfstar.plans import ingest
from halfstar.plans.study import Study
from halfstar.queries import sql_parts as sql
from halfstar.sources.archives import EXPORT_MEMBERS, list_members
from halfstar.sources.lines import RATING_FIELDS, parse_movie_lines
from halfstar.sources.tables import read_table
from halfstar.storage.publish import OutputFolder


def ratings_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse rating lines into typed columns, with a rejection reason for each invalid line."""
    folder = OutputFolder.given_or_new(spark, output_dir, "rating-lines")
    version = ingest.load_rating_lines(
        read_table(spark, data_dir, "rating_lines"), folder
    )
    return union_by_name(version.table("accepted"), version.table("rejected")).select(
        "line_id", *RATING_FIELDS, "problem"
    )


RATINGS_SCAN_SQL = f"WITH {sql.PARSED_RATING_LINES} SELECT * FROM parsed_ratings"


def movies_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every catalog line into a movie id, a title and genres."""
    return parse_movie_lines(read_table(spark, data_dir, "movie_lines")).drop(
        "raw_line"
    )


MOVIES_SCAN_SQL = f"WITH {sql.PARSED_MOVIE_LINES} SELECT * FROM parsed_movies"


def archive_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the rating and movie members of all archives as numbered lines, and report unreadable archives."""
    folder = OutputFolder.given_or_new(spark, output_dir, "archive-lines")
    return ingest.extract_lines(
        read_table(spark, data_dir, "export_archives"), folder
    ).drop("file_name")


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archive members and flag those that ingestion would load, reading only the zip directories."""
    members = list_members(read_table(spark, data_dir, "export_archives")).drop(
        "bytes_before"
    )
    return members.withColumn(
        "is_wanted", col("member_name").isin(*EXPORT_MEMBERS).eqNullSafe(True)
    )


def ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each archive's ratings exactly once, and join them to the movie catalog from the archives."""
    folder = OutputFolder.given_or_new(spark, output_dir, "ingest")
    return ingest.ingest(read_table(spark, data_dir, "export_archives"), folder)


def archive_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the lines and archives quarantined during ingestion, with their source and rejection reason."""
    folder = OutputFolder.given_or_new(spark, output_dir, "ingest")
    return ingest.load_archives(
        read_table(spark, data_dir, "export_archives"), folder / "loads"
    ).quarantine()


def archives_to_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the resumable pipeline from the archives to half-star predictions for a 10% validation split."""
    folder = OutputFolder.given_or_new(spark, output_dir, "study")
    return Study.open(read_table(spark, data_dir, "export_archives"), folder).predict()


def archives_to_study_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study on the archives, resuming if it was interrupted, and return the leaderboard."""
    folder = OutputFolder.given_or_new(spark, output_dir, "study")
    return Study.open(read_table(spark, data_dir, "export_archives"), folder).run_all()
