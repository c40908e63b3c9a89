"""Train/validation splits with no cold-start users or movies in the validation set."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.operators.sampling import stratified_holdout
from halfstar.operators.skew import repartition_if_large


def flag_cold_start(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add `unseen`, indicating which ids are missing from `train`: `user`, `movie`, `both`, or null if neither."""
    flagged_df = holdout
    # Most users appear only once or twice per file split, so map-side partial aggregation would not help.
    user_ids = repartition_if_large(train.select("user_id"), ["user_id"], train)
    for key, ids in (("user_id", user_ids), ("movie_id", train.select("movie_id"))):
        known_ids = ids.distinct().withColumn(f"_known_{key}", lit(True))
        flagged_df = lookup_join(flagged_df, known_ids, key, keys_as_in=holdout)
    is_new_user = isnull("_known_user_id")
    is_new_movie = isnull("_known_movie_id")
    unseen = (
        when(is_new_user & is_new_movie, "both")
        .when(is_new_user, "user")
        .when(is_new_movie, "movie")
    )
    return flagged_df.select(*holdout.columns, unseen.alias("unseen"))


def assign_splits(train: DataFrame, flagged_holdout: DataFrame) -> DataFrame:
    """Union both sets and add `subset`: `validation` for holdout rows with no unseen ids, otherwise `train`."""
    subset = when(col("unseen").isNull(), "validation").otherwise("train")
    return union_by_name(
        train.withColumn("subset", lit("train")),
        flagged_holdout.withColumn("subset", subset),
    )


def stratified_split(
    ratings: DataFrame, fraction: Fraction = Fraction(1, 10), seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, holdout) by sampling stratified on rating. Both include the holdout flag `drawn`."""
    flagged_df = stratified_holdout(ratings, "rating", fraction, seed)
    flagged_df = flagged_df.drop("stratum").withColumnRenamed("is_holdout", "drawn")
    return flagged_df.filter(~col("drawn")), flagged_df.filter("drawn")


def drop_labels(df: DataFrame) -> DataFrame:
    """Drop the `rating` label to produce the input for a predictor."""
    return df.drop("rating")
