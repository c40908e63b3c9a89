"""Jobs that split ratings into train and validation sets and publish them."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.analysis.catalog import per_genre, with_movie_metadata
from halfstar.analysis.splits import (
    assign_splits,
    stratified_split,
    drop_labels,
    flag_cold_start,
)
from halfstar.storage.publish import OutputFolder, Version
from halfstar.storage.scratch import materialize, scratch_scope


@scratch_scope()
def write_split(
    ratings: DataFrame,
    folder: OutputFolder,
    share: Fraction = Fraction(1, 10),
    seed: int = 1,
) -> Version:
    """Publish a stratified `train`/`validation` split. Rows with an unseen user or movie are moved back to `train`."""
    return folder.publish(
        _split_train_validation(ratings, share, seed),
        before_commit=partial(_validate_row_counts, ratings),
    )


@scratch_scope()
def write_modeling_sets(
    ratings: DataFrame,
    movies: DataFrame,
    folder: OutputFolder,
    share: Fraction = Fraction(1, 10),
    seed: int = 1,
) -> Version:
    """Like `write_split`, but add movie metadata and the derived tables that the models and reports use.

    Publishes `train`, `validation` and `validation_unlabeled`, plus a `<name>_by_genre` variant of each.
    """

    def add_derived_tables(sets: Version) -> None:
        _validate_row_counts(ratings, sets)
        base_tables = {name: sets.table(name) for name in ("train", "validation")}
        unlabeled_tables = {
            "validation_unlabeled": drop_labels(base_tables["validation"])
        }
        sets.add(
            unlabeled_tables
            | {
                f"{name}_by_genre": per_genre(df)
                for name, df in (base_tables | unlabeled_tables).items()
            }
        )

    enriched_tables = {
        name: with_movie_metadata(df, movies)
        for name, df in _split_train_validation(ratings, share, seed).items()
    }
    return folder.publish(enriched_tables, before_commit=add_derived_tables)


def repair_split(
    train_df: DataFrame, holdout_df: DataFrame, folder: OutputFolder
) -> DataFrame:
    """Move cold-start holdout rows back to the training set, and return all rows with their `subset`.

    Rows are checked against the original `train_df`, so moving one row does not affect any other. The remaining
    holdout rows are published without their rating, as `validation_unlabeled`.
    """
    flagged_df = materialize(flag_cold_start(holdout_df, train_df))
    folder.publish(
        {
            "validation_unlabeled": drop_labels(
                flagged_df.filter(col("unseen").isNull()).drop("unseen")
            )
        }
    )
    return assign_splits(train_df, flagged_df)


def _split_train_validation(
    ratings: DataFrame, share: Fraction, seed: int
) -> dict[str, DataFrame]:
    train_df, holdout_df = stratified_split(ratings, share, seed)
    assigned_df = assign_splits(
        train_df, materialize(flag_cold_start(holdout_df, train_df))
    ).drop("unseen")
    return {
        subset: assigned_df.filter(col("subset") == subset)
        for subset in ("train", "validation")
    }


def _validate_row_counts(ratings: DataFrame, sets: Version) -> None:
    n_written = sets.row_counts["train"] + sets.row_counts["validation"]
    n_input = ratings.count()
    if n_written != n_input:
        raise RuntimeError(
            f"Train and validation have {n_written} rows, but the input has {n_input}"
        )
