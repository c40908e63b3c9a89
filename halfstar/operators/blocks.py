"""A sparse matrix partitioned once into row blocks, for iterative jobs.

Joining per-column values and then per-row values to the entries shuffles every entry twice per iteration. Instead,
a block receives each of its columns' values once and computes its rows' values locally. Blocks are stored serialized,
with row and column ids replaced by local indices, so only a few bytes per entry are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import collect_list, count, explode, isnull

from halfstar.operators.joins import join_evenly, lookup_join
from halfstar.operators.parcels import (
    Columns,
    as_columns,
    pack,
    unpack,
    whole_partition,
)
from halfstar.operators.skew import find_hot_keys
from halfstar.session import register_pickle_by_value
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

register_pickle_by_value(__name__)

ENTRIES_PER_BLOCK = 3_000_000

_MIN_ENTRIES_PER_CORE = 100_000
_PACKED = "block int, rows binary, entries binary, levels binary, cols array<bigint>"


class Block(NamedTuple):
    """Entries in COO format (`rows`, `cols`, `x`), sorted by row. Indices are zero-based, in ascending id order."""

    row_ids: np.ndarray
    rows: np.ndarray
    cols: np.ndarray
    x: np.ndarray


@dataclass(frozen=True)
class RowBlocks:
    """Serialized blocks (`packed`) and a routing table (`routes`) mapping each column to the blocks that contain it.

    Rows that are hot keys or contain a null are excluded from the blocks. If any exist, `rest` holds their entries
    unchanged.
    """

    n_blocks: int
    packed: DataFrame
    routes: DataFrame
    rest: DataFrame | None

    @classmethod
    def of(cls, entries: DataFrame, n_entries: int) -> RowBlocks:
        """Partition a DataFrame of (row id, column id, value) entries into blocks. Duplicate entries are allowed."""
        row, col, value = entries.columns
        irregular_ids = entries.filter(
            isnull(row) | isnull(col) | isnull(value)
        ).select(row)
        if (hot_keys := find_hot_keys(entries, [row])) is not None:
            irregular_ids = irregular_ids.union(hot_keys.select(hot_keys.columns[0]))
        excluded_ids, metrics = materialize_with_metrics(
            irregular_ids.distinct(), n=count("*")
        )
        included_entries, excluded_entries = entries, None
        if metrics["n"]:
            excluded_entries = materialize(
                lookup_join(entries, excluded_ids, row, "semi", null_safe=True)
            )
            included_entries = lookup_join(
                entries, excluded_ids, row, "anti", null_safe=True
            )

        n_cores = min(
            entries.sparkSession.sparkContext.defaultParallelism,
            1 + n_entries // _MIN_ENTRIES_PER_CORE,
        )
        n_blocks = n_cores * max(
            1, math.ceil(n_entries / (n_cores * ENTRIES_PER_BLOCK))
        )
        packed = materialize(
            included_entries.toDF("row", "col", "x")
            .selectExpr("bigint(row) AS row", "bigint(col) AS col", "double(x) AS x")
            .selectExpr("*", f"int(pmod(xxhash64(row), {n_blocks})) AS block")
            .repartitionById(n_blocks, "block")
            .mapInArrow(_pack_block, _PACKED)
        )
        release(excluded_ids)
        block_cols = packed.select("block", explode("cols").alias("col"))
        routes = materialize(
            block_cols.groupBy("col").agg(collect_list("block").alias("blocks"))
        )
        return cls(n_blocks, packed, routes, excluded_entries)

    @property
    def tables(self) -> list[DataFrame]:
        """The scratch tables to release after the last iteration."""
        return [
            table
            for table in (self.packed, self.routes, self.rest)
            if table is not None
        ]

    def visit(
        self, values: DataFrame, func: Callable[[Block, Columns], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block and the `values` of its columns, which are passed in column index order.

        `values` must have exactly one row per matrix column: its id followed by numeric fields.
        """
        key = values.columns[0]

        def process_block(packed: pa.Table, block_values: pa.Table) -> pa.Table:
            return func(
                _unpack_block(packed),
                as_columns(block_values.drop_columns("block").sort_by(key)),
            )

        def group_by_block(df: DataFrame) -> GroupedData:
            return df.repartitionById(self.n_blocks, "block").groupBy("block")

        routed = join_evenly(self.routes.toDF(key, "blocks"), values, key)
        replicated = routed.select(explode("blocks").alias("block"), *values.columns)
        return (
            group_by_block(self.packed.drop("cols"))
            .cogroup(group_by_block(replicated))
            .applyInArrow(process_block, schema)
        )


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (entries := whole_partition(batches)):
        return
    row_ids, row_indices, row_lengths = np.unique(
        entries["row"], return_inverse=True, return_counts=True
    )
    col_ids, col_indices = np.unique(entries["col"], return_inverse=True)
    distinct_values, value_indices = np.unique(entries["x"], return_inverse=True)
    order = np.argsort(row_indices * len(col_ids) + col_indices)
    yield pa.record_batch(
        {
            "block": entries["block"][:1],
            "rows": [pack({"id": row_ids, "length": row_lengths})],
            "entries": [
                pack(
                    {
                        "col": np.int32(col_indices[order]),
                        "level": np.int32(value_indices[order]),
                    }
                )
            ],
            "levels": [pack({"x": distinct_values})],
            "cols": pa.ListArray.from_arrays([0, len(col_ids)], col_ids),
        }
    )


def _unpack_block(packed: pa.Table) -> Block:
    rows, entries, distinct_values = (
        unpack(packed[name]) for name in ("rows", "entries", "levels")
    )
    row_indices = np.repeat(np.arange(len(rows["id"])), rows["length"])
    return Block(
        rows["id"],
        row_indices,
        entries["col"].astype(np.intp),
        distinct_values["x"][entries["level"]],
    )
