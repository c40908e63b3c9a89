"""Publishing of the final half-star predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from halfstar.functions.stars import SCALE
from halfstar.models.effects import EffectModel
from halfstar.models.serving import predict_pairs, predict_stars
from halfstar.storage.publish import OutputFolder, TableSpec, Version
from halfstar.storage.scratch import scratch_scope


@scratch_scope()
def write_predictions(
    model: EffectModel, holdout: DataFrame, movies: DataFrame, folder: OutputFolder
) -> Version:
    """Publish `predictions` with one row per user-movie pair in `holdout`. The model never sees the holdout ratings.

    Nothing is published if any prediction is not a valid value on the rating scale.
    """
    predictions_df = predict_pairs(
        partial(predict_stars, model.averaged_over_genres(movies)), holdout
    )
    table_spec = TableSpec(
        predictions_df, measures={"n_off_scale": count_if(~col("pred").isin(SCALE))}
    )
    return folder.publish(
        {"predictions": table_spec}, {"penalty": model.penalty}, _validate_rating_scale
    )


def _validate_rating_scale(version: Version) -> None:
    if n_invalid := version.notes["n_off_scale"]:
        raise RuntimeError(
            f"{n_invalid} predictions in {version.path} are not half stars from 0.5 to 5"
        )
