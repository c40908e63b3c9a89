"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
import os
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from threading import Event, Thread
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.session import settings
from halfstar.sources.tables import SCHEMAS
from halfstar.storage import files

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.001`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def write_rows(path: Path, table_name: str, records: Sequence[Sequence]) -> None:
    """Write records to a single Parquet file using the schema of the input table `table_name`."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in records], schema
        ),
        path,
    )


def zip_bytes(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory zip archive with the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted ascending with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


@contextmanager
def stop_before_commit(folder_name: str) -> Iterator[None]:
    """Inject a failure between writing and committing a version of the named folder, and expect the block to raise."""
    original_write_json = files.write_json

    def write_or_fail(spark: SparkSession, path: str, document: dict) -> None:
        if Path(path).parent.parent.name == folder_name:
            raise RuntimeError("stopped by the test")
        original_write_json(spark, path, document)

    with mock.patch.object(files, "write_json", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def losing_shuffles(spark):
    """Simulate the loss of all shuffle output once per job. Yield the set of stage IDs that Spark has retried."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()
    seen_job_ids = set()
    retried_stage_ids = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )

    more_tasks_than_cores = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3 * spark.sparkContext.defaultParallelism,
    }
    thread = Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        with settings(spark, more_tasks_than_cores):
            yield retried_stage_ids
    finally:
        stop_event.set()
        thread.join()


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame written or collected in the block.

    These intermediate plans do not appear in the plan of the final result.
    """
    plans = []

    def patch_action(
        cls: type, method_name: str, get_df: Callable
    ) -> AbstractContextManager:
        action = getattr(cls, method_name)

        def record_and_call(self, *args, **kwargs):
            plans.append(physical_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return mock.patch.object(cls, method_name, record_and_call)

    with (
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_action(ClassicDataFrame, "collect", lambda df: df),
        patch_action(ClassicDataFrame, "toArrow", lambda df: df),
    ):
        yield plans


def get_reference_sql(query: Callable) -> str | None:
    """Return the `<QUERY_NAME>_SQL` constant from the query's module, or None if it is not defined."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect(config={"memory_limit": "6GB"}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(conn.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine decimal places."""
    left, right = (_to_arrow(table) for table in (actual, expected))
    assert left.column_names == right.column_names
    assert left.schema.types == right.schema.types
    assert len(left) == len(right)
    left, right = _sort_rows(left), _sort_rows(right)
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-11, atol=1e-9, err_msg=name
            )
        else:
            assert left[name].equals(right[name]), name


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table, normalizing the nullability of list elements."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    dtypes = (
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))


def _sort_rows(table: pa.Table) -> pa.Table:
    columns = dict(zip(table.column_names, table.columns, strict=True))
    float_cols = [name for name in columns if pa.types.is_floating(columns[name].type)]
    keys = {name: column for name, column in columns.items() if name not in float_cols}
    nested_keys = {
        name: map(str, column.to_pylist())
        for name, column in keys.items()
        if column.type.num_fields
    }
    keys |= {
        name: pa.array(strings, pa.string()) for name, strings in nested_keys.items()
    }
    # The irrational offset keeps simple fractions away from rounding boundaries.
    keys |= {
        name: np.round(columns[name].to_numpy() + np.pi * 1e-8, 7)
        for name in float_cols
    }
    order = pa.table(keys | {"_row": np.arange(len(table))}).sort_by(
        [(name, "ascending") for name in keys]
    )
    return table.take(order["_row"])
