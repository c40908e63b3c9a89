"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from halfstar.operators.sizing import (
    bounded_task_count,
    broadcast_limit,
    input_bytes,
    shuffle_partitions,
)
from halfstar.session import create_local_df

SLICE = "_slice"

_SAMPLED_ROWS_PER_PARTITION = 2_000
_BYTES_PER_STORED_ROW = 8
_MIN_SIGHTINGS = 20
_REMEMBERED_SAMPLES = 64

_known_hot_keys: OrderedDict[tuple, list[tuple]] = OrderedDict()


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame | None:
    """Return the keys that fill more than half of an average shuffle partition, with a salt count for each.

    There are fewer than two hot keys per partition, regardless of data size. They are detected by sampling,
    which affects only load balancing and never the results. Returns None if there are no hot keys, or if
    the whole input is small enough for a single task. Streams can't be sampled and also return None; their
    micro-batches are bounded in size, and adaptive query execution splits their skewed partitions.

    Pass `n_tasks` if the shuffle uses more partitions than the session default, as that lowers the hot key threshold.
    Samples are cached per table and key columns, regardless of which other columns the caller selects.
    """
    spark = rows.sparkSession
    if rows.isStreaming or (size := input_bytes(rows)) <= max(
        broadcast_limit(spark), 0
    ):
        return None
    keys_df = rows.select(*keys)
    partitions = max(shuffle_partitions(spark), n_tasks or 0)
    plan = keys_df._jdf.queryExecution().optimizedPlan()
    cache_key = (plan.semanticHash(), keys_df.schema.simpleString(), size, partitions)
    if (hot_keys := _known_hot_keys.get(cache_key)) is None:
        hot_keys = _known_hot_keys[cache_key] = _sample_hot_keys(
            keys_df, size, partitions
        )
        if len(_known_hot_keys) > _REMEMBERED_SAMPLES:
            _known_hot_keys.popitem(last=False)
    fields = [StructField(f"_hot_{key}", rows.schema[key].dataType) for key in keys]
    schema = StructType([*fields, StructField("_slices", IntegerType())])
    return create_local_df(spark, hot_keys, schema) if hot_keys else None


def add_salt(rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame) -> DataFrame:
    """Add a salt column that assigns each row to one of its key's salt buckets.

    The salt is a hash of the row's ID columns and its input partition ID, which also separates identical rows.
    Neither depends on row order, so a task retried after an executor failure assigns the same salts.
    """
    row_hash = F.hash(
        spark_partition_id(), *(name for name in rows.columns if name.endswith("_id"))
    )
    return (
        _with_salt_count(rows, keys, hot_keys_df)
        .withColumn(SLICE, pmod(row_hash, "_slices"))
        .drop("_slices")
    )


def replicate_for_salts(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    salt_count_df = _with_salt_count(rows, keys, hot_keys_df)
    return salt_count_df.withColumn(
        SLICE, explode(sequence(lit(0), col("_slices") - 1))
    ).drop("_slices")


def repartition_salted(
    rows: DataFrame, keys: Sequence[str], keys_as_in: DataFrame
) -> DataFrame:
    """Repartition by `keys`, salting hot keys to spread them over several partitions.

    Use before an aggregation with many more columns than its input, so that the narrow rows are shuffled
    instead of the wide partial aggregates. Hot keys are detected in `keys_as_in`, usually the source of `rows`,
    and the partition count scales with its size.
    """
    hot_keys_df = find_hot_keys(keys_as_in, keys)
    if hot_keys_df is None:
        return _repartition_by_keys(rows, keys, keys_as_in)
    return _repartition_by_keys(
        add_salt(rows, keys, hot_keys_df), [*keys, SLICE], keys_as_in
    ).drop(SLICE)


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], keys_as_in: DataFrame
) -> DataFrame:
    """Apply `repartition_salted` before a high-cardinality aggregation. Small inputs are returned unchanged.

    Otherwise Spark partially aggregates each file split or join partition, which has nearly as many groups as rows.
    """
    return (
        repartition_salted(rows, keys, keys_as_in)
        if bounded_task_count(keys_as_in)
        else rows
    )


def with_key_sums(
    rows: DataFrame, key: str, sum_exprs: Mapping[str, Column], keys_as_in: DataFrame
) -> DataFrame:
    """Add a column with the per-key sum of each expression in `sum_exprs`, dropping rows with a null `key`.

    The rows are shuffled once, and the sums need no separate shuffle. Rows with a hot key are not shuffled;
    their sums are broadcast instead.
    """

    def with_window_sums(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(expr).over(Window.partitionBy(key)).alias(name)
            for name, expr in sum_exprs.items()
        )
        return _repartition_by_keys(
            df.filter(isnotnull(key)), [key], keys_as_in
        ).select("*", *sums)

    hot_keys_df = find_hot_keys(keys_as_in, [key], bounded_task_count(keys_as_in))
    if hot_keys_df is None:
        return with_window_sums(rows)
    salt_count_df = _with_salt_count(rows, [key], hot_keys_df)
    skewed_df, unskewed_df = (
        salt_count_df.filter(condition).drop("_slices")
        for condition in ("_slices > 1", "_slices = 1")
    )
    totals_df = skewed_df.groupBy(key).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    return with_window_sums(unskewed_df).unionByName(
        skewed_df.join(broadcast(totals_df), key)
    )


def filter_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs more than once, using a single shuffle. Null keys compare as equal.

    The sample already shows that hot keys are duplicated, so their rows are kept without a shuffle.
    """

    def keep_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_n", count("*").over(Window.partitionBy(*keys)))
            .filter("_n > 1")
            .drop("_n")
        )

    hot_keys_df = find_hot_keys(rows, keys)
    if hot_keys_df is None:
        return keep_duplicates(rows)
    salt_count_df = _with_salt_count(rows, keys, hot_keys_df)
    return (
        salt_count_df.filter("_slices > 1")
        .drop("_slices")
        .union(keep_duplicates(salt_count_df.filter("_slices = 1").drop("_slices")))
    )


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], source: DataFrame
) -> DataFrame:
    n_tasks = bounded_task_count(source)
    return rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)


def _sample_hot_keys(keys_df: DataFrame, size: int, partitions: int) -> list[tuple]:
    keys = keys_df.columns
    fraction = min(
        1.0, partitions * _SAMPLED_ROWS_PER_PARTITION * _BYTES_PER_STORED_ROW / size
    )
    counts = (
        keys_df.sample(max(fraction, 1e-5), seed=0)
        .groupingSets([keys, []], *keys)
        .agg(count("*").alias("_seen"), grouping_id().alias("_is_total"))
        .filter(col("_seen") >= _MIN_SIGHTINGS)
        .orderBy(desc("_is_total"), desc("_seen"))
        .take(2 * partitions + 1)
    )
    hot_keys = []
    for row in counts[1:]:
        n_salts = math.ceil(2 * partitions * row["_seen"] / counts[0]["_seen"])
        if n_salts > 1:
            # Salted keys are hash-partitioned, so use extra salts to even out collisions.
            hot_keys.append((*row[: len(keys)], 4 * n_salts))
    return hot_keys


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys)
    )
    joined_df = rows.join(broadcast(hot_keys_df), join_condition, "left")
    return joined_df.select(*rows.columns, coalesce("_slices", lit(1)).alias("_slices"))
