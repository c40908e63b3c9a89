"""Schemas and readers for the input tables. Each is stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from halfstar.storage import files

PAIR_KEYS = ("user_id", "movie_id")
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "holdout_ratings": RATINGS_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "rating_feed": f"event_id bigint, {RATINGS_SCHEMA}, received_at timestamp",
    "prediction_requests": "request_id bigint, user_id bigint, movie_id bigint, ts bigint",
    "submitted_predictions": "predictor string, user_id bigint, movie_id bigint, guess double",
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "movie_lines": "line_id bigint, raw_line string",
    "export_archives": "archive_id bigint, file_name string, zip_bytes binary",
}

BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def bounded_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size limit scales with the cluster's parallelism."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    path = f"{data_dir}/{name}.parquet"
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not the path of a single file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return bounded_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)
