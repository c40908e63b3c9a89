"""Size estimates for choosing between the cheap and the general implementation of an operator.

Spark plans a broadcast from a table's file size, which can be a thousandth of its in-memory size.
That estimate is therefore only used to rule out a broadcast. Choosing one requires the decoded size:

1. Tables written by this application are measured during the write.
2. Other stored tables are measured once, and the result is cached until their files change.
3. Selecting, renaming, filtering and grouping add no rows or data, so the stored table's size is an upper bound.
4. Anything else, such as a join or a computed string, is measured in a separate pass.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Iterator
from hashlib import sha256
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.footprint import (
    Footprint,
    quoted,
    fixed_row_bytes,
    is_variable_length,
)
from halfstar.storage.parquet import get_cached_footprint
from halfstar.storage.scratch import materialize

# About a million narrow rows, which take roughly 20 times this size in a task's hash table or sort buffer.
STORED_BYTES_PER_TASK = 8 << 20

_MIN_BYTES_PER_TASK = 1 << 19
_REMEMBERED_TABLES = 256

# Logical plan nodes that never duplicate an input row.
_NEVER_REPEATING = {
    "Aggregate",
    "Filter",
    "GlobalLimit",
    "LocalLimit",
    "Project",
    "Repartition",
    "RepartitionByExpression",
    "Sort",
    "Window",
    "WindowGroupLimit",
}

_file_footprint_cache: OrderedDict[bytes, Footprint] = OrderedDict()


class _SizeBound(NamedTuple):
    """Upper bounds on the row count and on the bytes in variable-length columns (strings and arrays)."""

    n_rows: int
    content_bytes: int


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if broadcasts are disabled."""
    return _sql_conf(spark).autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return _sql_conf(spark).numShufflePartitions()


def is_auto_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark would broadcast the table automatically, based on its file size."""
    return not table.isStreaming and _optimized_plan(
        table
    ).stats().sizeInBytes() <= broadcast_limit(table.sparkSession)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the decoded size is within the broadcast threshold. Tables with large files are not scanned."""
    return (
        is_known_to_fit(table)
        or is_auto_broadcastable(table)
        and decoded_bytes(table) <= broadcast_limit(table.sparkSession)
    )


def is_known_to_fit(table: DataFrame) -> bool:
    """Return whether the source tables guarantee that `table` fits the broadcast threshold, without computing it."""
    upper_bound = size_bound(table) if is_auto_broadcastable(table) else None
    return upper_bound is not None and upper_bound <= broadcast_limit(
        table.sparkSession
    )


def materialize_if_size_unknown(table: DataFrame) -> DataFrame:
    """Materialize a table unless it is known to be small, so that joins are planned with its actual size."""
    return table if is_known_to_fit(table) else materialize(table)


def decoded_bytes(table: DataFrame) -> int:
    """Measure the table's in-memory size in a single pass."""
    renamed_df = table.toDF(*map(str, range(len(table.columns))))
    return Footprint.of(renamed_df).decoded_bytes(renamed_df.schema)


def size_bound(table: DataFrame) -> int | None:
    """Return an upper bound on `decoded_bytes` from the source tables' footprints, or None if none can be derived."""
    plan = _optimized_plan(table)
    variable_length_ids = [
        _id(plan.output().apply(i))
        for i, field in enumerate(table.schema)
        if is_variable_length(field.dataType)
    ]
    bound = _estimate_plan_bound(table.sparkSession, plan, variable_length_ids)
    return bound and bound.n_rows * fixed_row_bytes(table.schema) + bound.content_bytes


def require_max_size(table: DataFrame, max_bytes: int, description: str) -> DataFrame:
    """Return the table, or raise if its decoded size exceeds `max_bytes`. Use before a collect or broadcast."""
    upper_bound = size_bound(table)
    if (upper_bound is None or upper_bound > max_bytes) and (
        size := decoded_bytes(table)
    ) > max_bytes:
        raise ValueError(
            f"{description} takes {size:,} bytes, and only {max_bytes:,} are allowed"
        )
    return table


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest source table of `rows`."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(leaf.computeStats().sizeInBytes() for leaf in _iter_scala_seq(leaves))


def bounded_task_count(rows: DataFrame) -> int | None:
    """Return a task count that bounds the input per task, or None if one task is enough or the size is unknown."""
    spark = rows.sparkSession
    size = 0 if rows.isStreaming else input_bytes(rows)
    if not STORED_BYTES_PER_TASK < size < _sql_conf(spark).defaultSizeInBytes():
        return None
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(size / (cores * STORED_BYTES_PER_TASK))


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition an input with few file splits across the cores before expensive work. Skip tiny or large inputs."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = input_bytes(rows)
    n_tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    has_enough_splits = size >= cores * _sql_conf(spark).filesMaxPartitionBytes() // 2
    return rows if n_tasks < 2 or has_enough_splits else rows.repartition(n_tasks)


def has_shuffle(rows: DataFrame) -> bool:
    """Return whether the plan has a shuffle or broadcast exchange, after which row order may be nondeterministic."""

    def has_exchange(step: Any) -> bool:
        if (node_name := step.nodeName()) == "AdaptiveSparkPlan":
            return has_exchange(step.initialPlan())
        if node_name == "InMemoryTableScan":
            return has_exchange(step.relation().cachedPlan())
        return node_name in ("Exchange", "BroadcastExchange") or any(
            map(has_exchange, _iter_scala_seq(step.children()))
        )

    return has_exchange(rows._jdf.queryExecution().executedPlan())


def _estimate_plan_bound(
    spark: SparkSession, step: Any, columns: list[int]
) -> _SizeBound | None:
    """Bound a plan's size by tracing its rows and `columns` (expression IDs) back to the source tables."""
    node_name = step.nodeName()
    if node_name == "LogicalRelation":
        return _estimate_relation_bound(spark, step, columns)
    if node_name in ("LocalRelation", "Range"):
        return None if columns else _SizeBound(step.maxRows().get(), 0)
    if node_name == "Union":
        ordinals = {
            column: i
            for i, column in enumerate(map(_id, _iter_scala_seq(step.output())))
        }
        if not ordinals.keys() >= set(columns):
            return None
        children = _iter_scala_seq(step.children())
        return _sum_bounds(
            [
                _estimate_plan_bound(
                    spark,
                    child,
                    [_id(child.output().apply(ordinals[c])) for c in columns],
                )
                for child in children
            ]
        )
    if node_name == "Join" and step.joinType().sql() in ("LEFT SEMI", "LEFT ANTI"):
        return _estimate_plan_bound(spark, step.left(), columns)
    if node_name not in _NEVER_REPEATING:
        return None
    if columns and node_name in ("Project", "Aggregate"):
        aliases = (
            expression
            for expression in _iter_scala_seq(step.expressions())
            if expression.nodeName() == "Alias"
        )
        source_ids = {
            _id(alias): _id(source)
            for alias in aliases
            if (source := alias.child()).nodeName() == "AttributeReference"
        }
        columns = [source_ids.get(column, column) for column in columns]
    bound = _estimate_plan_bound(spark, step.child(), columns)
    # A global aggregate returns one row even for empty input.
    return bound and bound._replace(
        n_rows=max(bound.n_rows, int(node_name == "Aggregate"))
    )


def _estimate_relation_bound(
    spark: SparkSession, relation: Any, columns: list[int]
) -> _SizeBound | None:
    names_by_id = (
        {_id(column): column.name() for column in _iter_scala_seq(relation.output())}
        if columns
        else {}
    )
    if not names_by_id.keys() >= set(columns):
        return None
    column_names = [names_by_id[column] for column in columns]
    footprints = _get_footprints(spark, relation, set(column_names))
    return _sum_bounds(
        [
            _SizeBound(fp.n_rows, sum(fp.contents[name] for name in column_names))
            for fp in footprints
        ]
    )


def _get_footprints(
    spark: SparkSession, relation: Any, columns: set[str]
) -> list[Footprint]:
    """Return footprints of `columns` that together cover a file-based relation, or an empty list for other sources."""
    source = relation.relation()
    if (
        _class_name(source) != "HadoopFsRelation"
        or _class_name(file_index := source.location()) != "InMemoryFileIndex"
    ):
        return []
    cached_footprints = [
        get_cached_footprint(path.toString())
        for path in _iter_scala_seq(file_index.rootPaths())
    ]
    if cached_footprints and all(
        fp and fp.contents.keys() >= columns for fp in cached_footprints
    ):
        return cached_footprints
    # The listing includes each file's length and modification time, so changed files invalidate the cache entry.
    cache_key = sha256(
        f"{sorted(columns)} {source} {source.options()} {file_index.allFiles().mkString()}".encode()
    ).digest()
    if (footprint := _file_footprint_cache.get(cache_key)) is None:
        jdf = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
            spark._jsparkSession, relation
        )
        footprint = _file_footprint_cache[cache_key] = Footprint.of(
            DataFrame(jdf, spark).select(*map(quoted, columns))
        )
        if len(_file_footprint_cache) > _REMEMBERED_TABLES:
            _file_footprint_cache.popitem(last=False)
    return [footprint]


def _sum_bounds(bounds: list[_SizeBound | None]) -> _SizeBound | None:
    return (
        _SizeBound(*map(sum, zip(*bounds, strict=True)))
        if bounds and all(bounds)
        else None
    )


def _optimized_plan(table: DataFrame) -> Any:
    return table._jdf.queryExecution().optimizedPlan()


def _iter_scala_seq(seq: Any) -> Iterator[Any]:
    return map(seq.apply, range(seq.size()))


def _id(column: Any) -> int:
    return column.exprId().id()


def _class_name(value: Any) -> str:
    return value.getClass().getSimpleName()


def _sql_conf(spark: SparkSession) -> Any:
    """Return the session's JVM SQLConf, which parses values such as `10m` into byte counts."""
    return spark._jsparkSession.sessionState().conf()
