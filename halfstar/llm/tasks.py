"""Helpers for running vectorized code on the Arrow batches of a DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.arrays import text_chunk_slices
from halfstar.llm.documents import whole_text
from halfstar.operators.sizing import has_shuffle
from halfstar.session import get_unset_defaults, settings

# Equal-length columns keyed by name, each an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any]


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter for tasks that lazily builds `factory(*args)` once per worker process and caches it.

    The arguments are broadcast, so their size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `work` to the Arrow batches of each partition and return its output as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(work(batches), arrow_schema), schema
    )


def with_deterministic_order(df: DataFrame) -> DataFrame:
    """Make the row order within each partition deterministic across task retries, without repartitioning.

    File scans already have a stable order and are left unchanged. Shuffle output has no stable order, so it is sorted.
    """
    return df.sortWithinPartitions(xxhash64(*df.columns)) if has_shuffle(df) else df


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup for a block whose steps each write a table and then no longer need those files."""
    return settings(
        spark,
        get_unset_defaults(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ),
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *extra_columns: Column | str,
    column: str = "text",
) -> DataFrame:
    """Add the columns in `schema`, computed by calling `func` on small batches of complete texts from `column`.

    Null texts are passed as empty strings. Any `extra_columns` are passed as additional arguments after the texts.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def compute_columns(*arrays: pa.Array) -> pa.Array:
        outputs = (
            func(*(array[chunk] for array in arrays))
            for chunk in text_chunk_slices(arrays[0])
        )
        return pa.concat_arrays(
            [
                batch.to_struct_array()
                for batch in _to_record_batches(outputs, arrow_schema)
            ]
        )

    # Mark the UDF nondeterministic, or a later filter on one of the new columns would make Spark evaluate it twice.
    result = arrow_udf(compute_columns, struct_type).asNondeterministic()(
        whole_text(column), *extra_columns
    )
    temp_column = f"_{uuid.uuid4().hex}"
    return (
        docs.withColumn(temp_column, result)
        .withColumns({name: col(temp_column)[name] for name in struct_type.names})
        .drop(temp_column)
    )


def _to_record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    for columns in results:
        yield pa.record_batch(
            [to_arrow_array(columns[field.name], field.type) for field in schema],
            schema=schema,
        )
    # Python workers are reused across tasks, and an idle one shouldn't hold memory that the executor needs.
    pa.default_memory_pool().release_unused()
