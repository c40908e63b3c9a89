"""Movie feature extraction and train/validation splits of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.catalog import (
    parse_movie_metadata,
    per_genre,
    with_movie_metadata,
)
from halfstar.operators.joins import union_by_name
from halfstar.operators.sampling import stratified_holdout
from halfstar.plans import prepare
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import read_table, read_tables
from halfstar.storage.publish import OutputFolder


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie's release year and genre list from its title and genres columns."""
    return parse_movie_metadata(read_table(spark, data_dir, "movies"))


MOVIE_FEATURES_SQL = f"""
WITH {sql.CATALOG} SELECT movie_id, release_year, string_split(genres, '|') AS genre_list FROM catalog
"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join title, genres and release year onto the ratings, keeping ratings with no catalog match."""
    return with_movie_metadata(*read_tables(spark, data_dir, "ratings", "movies"))


ENRICH_RATINGS_SQL = f"""
WITH {sql.JOINED} SELECT user_id, movie_id, rating, ts, title, genres, release_year FROM joined
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the enriched ratings to one row per rating and genre."""
    return per_genre(enrich_ratings(spark, data_dir))


EXPLODE_GENRES_SQL = f"""
WITH {sql.EXPLODED} SELECT user_id, movie_id, rating, ts, title, release_year, genre FROM exploded
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an exact, deterministic 10% sample of the ratings, stratified by quartile."""
    return stratified_holdout(read_table(spark, data_dir, "ratings"))


def warm_start_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move cold-start holdout ratings, whose user or movie is unseen in training, into the train set."""
    output_folder = OutputFolder.given_or_new(spark, output_dir, "repaired-split")
    return prepare.repair_split(
        *read_tables(spark, data_dir, "ratings", "holdout_ratings"), output_folder
    )


WARM_START_SPLIT_SQL = """
WITH flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM ratings) AS has_user,
           movie_id IN (SELECT movie_id FROM ratings) AS has_movie
    FROM holdout_ratings
)
SELECT user_id, movie_id, rating, ts, 'train' AS subset, NULL::VARCHAR AS unseen FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts, if(has_user AND has_movie, 'validation', 'train'),
       CASE WHEN NOT (has_user OR has_movie) THEN 'both' WHEN NOT has_user THEN 'user'
            WHEN NOT has_movie THEN 'movie' END
FROM flagged
"""


def prepare_train_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all variants of the enriched train and validation sets, and return every rating with its subset."""
    output_folder = OutputFolder.given_or_new(spark, output_dir, "modeling-sets")
    datasets = prepare.write_modeling_sets(
        *read_tables(spark, data_dir, "ratings", "movies"), output_folder
    )
    return union_by_name(datasets.table("train"), datasets.table("validation")).select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "title",
        "genres",
        "release_year",
        "drawn",
        "subset",
    )
