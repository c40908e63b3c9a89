"""Estimate the in-memory size of a table's decoded rows.

File size is a poor proxy: dictionary and run-length encoding can compress repetitive rows a thousandfold. In
memory, a row consists of a null bitmap, an 8-byte slot per column, and the contents of its strings, arrays and
structs. A row count plus one sum per variable-length column therefore gives the size of any projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    DecimalType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8
# Upper bound on the size of any value, used for types whose length can't be computed in SQL.
_MAX_VALUE_BYTES = 1 << 31
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DatetimeType,
    AnsiIntervalType,
    NullType,
)


class Footprint(NamedTuple):
    """A table's row count and the total content size, in bytes, of each variable-length column."""

    n_rows: int
    contents: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame) -> Footprint:
        """Compute the footprint of `df` in a single pass that reads only the variable-length columns."""
        aggregates = (
            metric.alias(name) for name, metric in footprint_metrics(df.schema).items()
        )
        return cls.from_figures(df.schema, df.agg(*aggregates).collect()[0].asDict())

    @classmethod
    def from_figures(cls, schema: StructType, metrics: Mapping[str, Any]) -> Footprint:
        """Build a footprint from the results of the `footprint_metrics` aggregates."""
        sizes = {
            name: int(metrics[f"_bytes_{index}"] or 0)
            for index, name in enumerate(variable_length_columns(schema))
        }
        return cls(metrics["_n_rows"], sizes)

    def decoded_bytes(self, schema: StructType) -> int:
        """Return an upper bound on the in-memory size, given the schema of the measured columns."""
        return self.n_rows * fixed_row_bytes(schema) + sum(self.contents.values())


def footprint_metrics(schema: StructType) -> dict[str, Column]:
    """Return the named aggregates that make up a footprint, so they can be observed during a write."""
    sizes = filter(
        None,
        (_content_bytes_sql(quoted(field.name), field.dataType) for field in schema),
    )
    return {"_n_rows": F.expr("count(*)")} | {
        f"_bytes_{i}": F.expr(f"sum({size})") for i, size in enumerate(sizes)
    }


def variable_length_columns(schema: StructType) -> list[str]:
    """Return the names of the variable-length columns."""
    return [field.name for field in schema if is_variable_length(field.dataType)]


def is_variable_length(data_type: DataType) -> bool:
    """Return whether a data type is variable-length."""
    return _content_bytes_sql("value", data_type) is not None


def fixed_row_bytes(schema: StructType) -> int:
    """Return the size in bytes of the fixed-width part of a row."""
    return _SLOT_BYTES * math.ceil(len(schema) / 64) + sum(
        _fixed_bytes(field.dataType) for field in schema
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def _fixed_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return _SLOT_BYTES + fixed_row_bytes(data_type)
    return (
        3 * _SLOT_BYTES
        if isinstance(data_type, DecimalType) and data_type.precision > 18
        else _SLOT_BYTES
    )


def _content_bytes_sql(expr: str, data_type: DataType) -> str | None:
    """Return SQL for the byte size of the variable-length part of `expr`, or None for a fixed-width type."""
    if isinstance(data_type, _FIXED_WIDTH_TYPES):
        return None
    if isinstance(data_type, StringType | BinaryType):
        return f"double(coalesce((octet_length({expr}) + {_SLOT_BYTES - 1}L) & -{_SLOT_BYTES}, 0))"
    if isinstance(data_type, StructType):
        return _sum_sql(
            _content_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        accessors = {"map_keys": data_type.keyType, "map_values": data_type.valueType}
        return _sum_sql(
            _content_bytes_sql(f"{func}({expr})", ArrayType(dtype))
            for func, dtype in accessors.items()
        )
    if isinstance(data_type, ArrayType):
        base_sql = f"{3 * _SLOT_BYTES} + array_size({expr}) * {_fixed_bytes(data_type.elementType) + 1 / 8}D"
        item_sql = _content_bytes_sql("item", data_type.elementType)
        return f"coalesce({_sum_sql([base_sql, item_sql and f'aggregate({expr}, 0D, (total, item) -> total + {item_sql})'])}, 0)"
    return f"{_MAX_VALUE_BYTES}D"


def _sum_sql(terms: Iterable[str | None]) -> str | None:
    return " + ".join(filter(None, terms)) or None
