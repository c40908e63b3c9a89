"""Equal-width histograms as DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit

from halfstar.session import create_local_df
from halfstar.storage.scratch import materialize_with_metrics

# Values within this distance of a bin edge, measured in bin widths, are treated as on the edge.
_EDGE_TOLERANCE = 1e-8
# Columns whose range is smaller than this are treated as constant.
_MIN_SPREAD = 1e-9


def histogram(df: DataFrame, value_col: Column, bins: int) -> DataFrame:
    """Count the non-null values in `bins` bins, returning `bin`, `lo`, `hi` and `n` (0 for an empty bin).

    Bins are right-closed and centered on multiples of the bin width. The first and last bins contain the
    minimum and maximum. A constant column produces a single bin.
    """
    if bins < 2:
        raise ValueError("A histogram needs at least two bins")
    spark = df.sparkSession
    values, metrics = materialize_with_metrics(
        df.select(value_col.cast("double").alias("x")).dropna(),
        low=F.min("x"),
        high=F.max("x"),
        n=count("x"),
    )
    if not metrics["n"] or metrics["high"] - metrics["low"] < _MIN_SPREAD:
        single_bin = (
            [(0, metrics["low"], metrics["high"], metrics["n"])] if metrics["n"] else []
        )
        return create_local_df(
            spark, single_bin, "bin int, lo double, hi double, n bigint"
        )

    width = (metrics["high"] - metrics["low"]) / (bins - 1)
    origin = width / 2 + math.floor((metrics["low"] - width / 2) / width) * width
    bin_index = greatest(
        lit(0), ceil((col("x") - origin) / width - _EDGE_TOLERANCE) - 1
    )
    binned = values.select(bin_index.alias("bin"), lit(1).alias("n"))
    zero_counts = spark.range(bins, numPartitions=1).select(
        col("id").alias("bin"), lit(0).alias("n")
    )
    lo = origin + col("bin") * width
    return (
        binned.unionByName(zero_counts)
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
        .select(col("bin").cast("int"), lo.alias("lo"), (lo + width).alias("hi"), "n")
    )
