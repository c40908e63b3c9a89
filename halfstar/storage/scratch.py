"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

Writing a table cuts its lineage, outlives any executor, and measures its decoded size, which decides
whether a later join may broadcast it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import is_local
from halfstar.storage.files import resolve_hadoop_path
from halfstar.storage.parquet import write_with_metrics

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("scratch_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory.

    It must be configured on a cluster. Local sessions default to a warehouse subdirectory that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    # Spark creates a uniquely named subdirectory under this path, and only that subdirectory is deleted on exit.
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    file_system, checkpoint_path = resolve_hadoop_path(spark, sc.getCheckpointDir())
    file_system.deleteOnExit(checkpoint_path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/halfstar/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it.

    The table is deleted by `release`, at the end of the enclosing `scratch_scope`, or on application exit.
    It is read back using `read_session`, which defaults to the session of `rows`.
    """
    path = new_scratch_path(rows.sparkSession, "scratch")
    write_with_metrics(rows, path, {})
    return _register_scratch_table(read_session or rows.sparkSession, path, rows.schema)


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the named aggregates, computed in the same pass."""
    path = new_scratch_path(rows.sparkSession, "scratch")
    metrics = write_with_metrics(rows, path, measures)
    return _register_scratch_table(rows.sparkSession, path, rows.schema), metrics


def release(*tables: DataFrame) -> None:
    """Delete the given scratch tables. DataFrames that aren't scratch tables are ignored."""
    for table in tables:
        path = _scratch_paths.pop(table, None)
        if path is not None:
            file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the scratch tables created in a `with` block or decorated function when it exits.

    Use it for work that publishes its results, since DataFrames that depend on those tables must not outlive it.
    """
    tables = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release(*tables)


def detach_from_scope(table: DataFrame) -> DataFrame:
    """Exclude a scratch table from the enclosing `scratch_scope` cleanup, so the block can return it."""
    tables = _scoped_tables.get([])
    tables[:] = [other for other in tables if other is not table]
    return table


def _register_scratch_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a newly written scratch table and register it for cleanup."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    table = spark.read.schema(schema).parquet(path)
    _scratch_paths[table] = path
    _scoped_tables.get([]).append(table)
    return table
