"""Row numbering and top-k selection without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from halfstar.operators.joins import lookup_join
from halfstar.session import create_local_df
from halfstar.storage.scratch import materialize_with_metrics

# The lower 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_POSITION_MASK = (1 << 33) - 1


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add a global row number, starting at 1, ordered by `order_by`, which should have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition; per-partition counts give the
    offsets. The partitions are materialized first, because their sampled boundaries could change on recomputation.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_number = monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    numbered, metrics = materialize_with_metrics(
        partitioned.withColumns(
            {"_range": spark_partition_id(), output_col: local_row_number}
        ),
        last_range=F.max("_range"),
    )
    if not metrics["last_range"]:
        return numbered.drop("_range")
    partition_ids, row_counts = zip(
        *sorted(numbered.groupBy("_range").count().collect()), strict=True
    )
    offsets = zip(partition_ids, accumulate(row_counts[:-1], initial=0), strict=True)
    with_offsets = lookup_join(
        numbered,
        create_local_df(df.sparkSession, offsets, "_range int, _start bigint"),
        "_range",
    )
    return with_offsets.withColumn(output_col, col(output_col) + col("_start")).drop(
        "_range", "_start"
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered from 1.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, output_col: str = "place"
) -> DataFrame:
    """Return the first `k` rows by `order_by`, numbered from 1. Only those rows reach the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )
