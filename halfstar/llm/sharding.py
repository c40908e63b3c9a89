"""Partition documents into shards of roughly equal byte size, using a k-d tree to co-locate similar documents.

Each node is split at the byte-weighted median of its widest metadata dimension, and the leaves are the shards. All
medians of a level are found together by building byte histograms and repeatedly narrowing to the bucket containing
the median. The search runs on a metadata-only projection, so the texts are shuffled only once, into their shards.
Each split targets a global cumulative byte offset (a multiple of the shard size), so errors don't accumulate across
levels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.documents import document_key
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import add_row_number
from halfstar.session import create_local_df
from halfstar.storage.footprint import quoted
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

TARGET_BYTES = 1 << 30
FILE_BYTES = 64 << 20
MAX_IMBALANCE = 0.25

# Convergence tolerance of the median search, as a fraction of the shard size.
_PRECISION = 0.002

# A document's sort key in each dimension packs its scaled coordinate, a hash of its text, and a hash of its id and
# duplicate number. This allows splitting within a hot value while keeping identical texts adjacent.
_COORDINATE_BITS = 16
_TEXT_BITS = 24
_ID_BITS = 22
_BUCKET_BITS = 8


class Split(NamedTuple):
    """A k-d tree split: documents in node `shard` whose sort key on `axis` is >= `cut` move to node `right`.

    A node is identified by the first shard in its subtree, so the remaining documents keep their node id.
    """

    shard: int
    axis: int
    cut: int
    right: int


class _Search(NamedTuple):
    """Search state for a node: the median lies in the key range [`low`, `high`], at byte offset `wanted` within it."""

    shard: int
    axis: int
    right: int
    low: int
    high: int
    wanted: float

    @property
    def is_one_group(self) -> bool:
        return self.low >> _ID_BITS == self.high >> _ID_BITS


def document_size() -> Column:
    """Return the size of `text` in UTF-8 bytes (0 if null), plus one for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


@dataclass(frozen=True)
class Sharding:
    """The k-d tree splits for each level, and the documents with their assigned `shard` and `slot`."""

    n_shards: int
    levels: list[list[Split]]
    docs: DataFrame

    def write(self, path: str) -> DataFrame:
        """Write one `shard=N` partition per non-empty shard to `path`, which must not exist, and read them back."""
        self.docs.write.partitionBy("shard").parquet(path)
        return self.docs.sparkSession.read.schema(self.docs.schema).parquet(path)


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
    file_bytes: int = FILE_BYTES,
    max_imbalance: float = MAX_IMBALANCE,
) -> Sharding:
    """Assign documents to shards of about `target_bytes`, or to `n_shards` shards of roughly equal size if given.

    `dimensions` may be numeric, date/timestamp or string columns. A node's width in each dimension is normalized by
    the range of the whole table, and ties go to the earlier dimension. Strings are ordered by hash, and null, NaN and
    infinite values sort first. A node with an odd number of shards is split proportionally.

    Each shard's size deviates from the target by at most `max_imbalance` times the target, or by the size of the
    largest document if that is greater. This tolerance is used only to keep documents with identical text and metadata
    in one shard; a group too large to fit is split, even if its rows are exact duplicates. `slot` is the 0-based row
    number within a shard, in deterministic hash order. All rows and columns are preserved, except that existing `shard`
    and `slot` columns are overwritten. Null text counts as empty. Small inputs may leave some shards empty, and empty
    input leaves all of them empty.
    """
    row_struct = struct(*map(quoted, docs.drop("shard", "slot").columns))
    rows = docs.select(
        *_point_columns(docs, dimensions),
        document_size().alias("size"),
        row_struct.alias("row"),
    )
    axes = range(len(dimensions))
    raw_points, metrics = materialize_with_metrics(
        rows.drop("row"),
        total=F.sum("size"),
        **{
            f"{agg_fn.__name__}{axis}": agg_fn(col("coordinates")[axis])
            for axis in axes
            for agg_fn in (F.min, F.max)
        },
    )
    n_shards = n_shards or max(1, math.ceil((metrics["total"] or 0) / target_bytes))
    shard_bytes = (metrics["total"] or 0) / n_shards
    sort_keys = array(
        *(
            _axis_sort_key(
                axis, metrics[f"min{axis}"] or 0.0, metrics[f"max{axis}"] or 0.0
            )
            for axis in axes
        )
    )
    n_files = max(1, math.ceil(shard_bytes / file_bytes))
    routing_cols = {
        "keys": sort_keys,
        "file": pmod(xxhash64("key", "copy"), lit(n_files)).cast("int"),
    }
    # Always evaluates to 0 (the root node). With a literal, Spark would plan the first join as a nested loop join.
    routing_cols["shard"] = expr("int(least(size, 0))")
    rows, points = (
        df.withColumns(routing_cols) for df in _number_duplicates(rows, raw_points)
    )

    levels, leaves = _build_kd_tree(
        points.select(*routing_cols, "size"),
        len(axes),
        n_shards,
        shard_bytes,
        max_imbalance,
    )
    first_slot_expr = (
        "sum(count) OVER (PARTITION BY shard ORDER BY file) - count AS first_slot"
    )
    slot_offsets = materialize(
        leaves.groupBy("shard", "file")
        .count()
        .selectExpr("shard", "file", first_slot_expr)
    )
    release(raw_points, leaves)

    rows = lookup_join(reduce(_descend, levels, rows), slot_offsets, ["shard", "file"])
    rows = rows.withColumn(
        "task", col("shard") * n_files + col("file")
    ).repartitionById(n_shards * n_files, "task")
    file_row_number = row_number().over(
        Window.partitionBy("task").orderBy(xxhash64("key", "copy"), "key", "copy")
    )
    return Sharding(
        n_shards,
        levels,
        rows.select(
            "row.*", "shard", (col("first_slot") + file_row_number - 1).alias("slot")
        ),
    )


def _number_duplicates(rows: DataFrame, points: DataFrame) -> list[DataFrame]:
    """Add a `copy` column to `rows` and `points` to distinguish duplicate keys. Only duplicates are materialized."""
    duplicate_keys, metrics = materialize_with_metrics(
        points.groupBy("key").count().filter("count > 1"), n=count("*")
    )
    dfs = [df.withColumn("copy", expr("0L")) for df in (rows, points)]
    if not metrics["n"]:
        return dfs
    duplicates_df = materialize(
        lookup_join(rows, duplicate_keys, "key", "semi").withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    numbered_df = add_row_number(
        duplicates_df, ["key", "coordinates", "row_no"], "copy"
    )
    release(duplicates_df)
    return [
        lookup_join(df, duplicate_keys, "key", "anti").union(
            numbered_df.select(*df.columns)
        )
        for df in dfs
    ]


def _point_columns(docs: DataFrame, dimensions: Sequence[Column | str]) -> list[Column]:
    """Build the `key` and `coordinates` columns. Non-finite coordinates become null."""
    coordinates = []
    for dimension, (_, dtype) in zip(
        dimensions, docs.select(*dimensions).dtypes, strict=True
    ):
        value = col(dimension) if isinstance(dimension, str) else dimension
        if dtype == "string":
            value = when(value.isNotNull(), xxhash64(value))
        elif dtype.startswith(("date", "timestamp")):
            value = value.cast("timestamp")
        coordinates.append(
            when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
        )
    return [document_key().alias("key"), array(*coordinates).alias("coordinates")]


def _axis_sort_key(axis: int, low: float, high: float) -> Column:
    normalized = (col("coordinates")[axis] / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
    scaled = coalesce(1 + floor(normalized * ((1 << _COORDINATE_BITS) - 2)), lit(0))
    text_bits = shiftrightunsigned("key.text_hash", 64 - _TEXT_BITS)
    id_bits = shiftrightunsigned(xxhash64("key", "copy"), 64 - _ID_BITS)
    return shiftleft(shiftleft(scaled, _TEXT_BITS) + text_bits, _ID_BITS) + id_bits


def _descend(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """Apply one level of splits, setting each row's `shard` to the child node selected by its `keys`."""
    splits_df = create_local_df(
        rows.sparkSession, splits, "shard int, axis int, cut bigint, right int"
    )
    child_shard = expr("IF(keys[coalesce(axis, 0)] >= cut, right, shard)")
    return (
        lookup_join(rows, splits_df, "shard")
        .withColumn("shard", child_shard)
        .drop("axis", "cut", "right")
    )


def _build_kd_tree(
    points: DataFrame,
    n_axes: int,
    n_shards: int,
    shard_bytes: float,
    max_imbalance: float,
) -> tuple[list[list[Split]], DataFrame]:
    """Return the splits for each level and the points assigned to their leaves.

    The points are materialized at each level because the median search scans them several times.
    """
    levels, node_ends, points = [], {0: n_shards}, materialize(points)
    extents = array(
        *(
            array(F.min(col("keys")[axis]), F.max(col("keys")[axis]))
            for axis in range(n_axes)
        )
    )
    while splittable_ends := {
        shard: end for shard, end in node_ends.items() if end - shard > 1
    }:
        nodes = sorted(
            points.groupBy("shard")
            .agg(F.sum("size").alias("size"), extents.alias("extents"))
            .collect()
        )
        searches = [
            _init_median_search(
                node,
                (node.shard + splittable_ends[node.shard]) // 2,
                shard_bytes,
                cumulative_bytes - node.size,
            )
            for node, cumulative_bytes in zip(
                nodes, accumulate(node.size for node in nodes), strict=True
            )
            if node.shard in splittable_ends
        ]
        splits = _find_medians(
            points, searches, shard_bytes * _PRECISION, shard_bytes * max_imbalance / 2
        )
        node_ends = {split.shard: split.right for split in splits} | {
            split.right: node_ends[split.shard] for split in splits
        }
        if splits:
            levels.append(splits)
            previous_points = points
            points = materialize(_descend(points, splits))
            release(previous_points)
    return levels, points


def _init_median_search(
    node: Row, right: int, shard_bytes: float, bytes_before: int
) -> _Search:
    widths = [
        (high >> _TEXT_BITS + _ID_BITS) - (low >> _TEXT_BITS + _ID_BITS)
        for low, high in node.extents
    ]
    axis = widths.index(max(widths))
    target_offset = right * shard_bytes - bytes_before
    return _Search(
        node.shard,
        axis,
        right,
        *node.extents[axis],
        min(max(target_offset, 0), node.size - 0.25),
    )


def _find_medians(
    points: DataFrame, searches: list[_Search], precision: float, group_tolerance: float
) -> list[Split]:
    """Narrow each search until the nearer bound of its range is within `precision` bytes of the median.

    An error of up to `group_tolerance` bytes is accepted if it avoids splitting a group of identical texts.
    """
    splits = []
    while searches:
        shards_splitting_group = {
            search.shard for search in searches if search.is_one_group
        }
        narrowed, searches = _find_median_buckets(points, searches), []
        for search, size in narrowed:
            error, cut = min(
                (search.wanted, search.low), (size - search.wanted, search.high + 1)
            )
            keeps_group_intact = (
                search.is_one_group and search.shard not in shards_splitting_group
            )
            if search.low == search.high or error <= (
                group_tolerance
                if keeps_group_intact
                else min(precision, group_tolerance)
            ):
                splits.append(Split(search.shard, search.axis, cut, search.right))
            else:
                searches.append(search)
    return sorted(splits)


def _find_median_buckets(
    points: DataFrame, searches: list[_Search]
) -> list[tuple[_Search, int]]:
    """Narrow each search to the histogram bucket containing its median in one pass, also returning its byte size."""

    def bucket_shift(search: _Search) -> int:
        return max(
            (search.low ^ search.high).bit_length() - _BUCKET_BITS,
            0 if search.is_one_group else _ID_BITS,
        )

    searches_df = create_local_df(
        points.sparkSession,
        [(*search, bucket_shift(search)) for search in searches],
        "shard int, axis int, right int, low bigint, high bigint, wanted double, shift int",
    )
    buckets_df = (
        lookup_join(
            points.select("shard", "keys", "size"), searches_df, "shard", "inner"
        )
        .withColumn("value", expr("keys[axis]"))
        .filter("value BETWEEN low AND high")
        .groupBy(
            "shard",
            "axis",
            "right",
            "wanted",
            expr("shiftright(value, shift) AS bucket"),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("size").alias("size"),
        )
        .withColumn(
            "wanted",
            expr(
                "wanted - (sum(size) OVER (PARTITION BY shard ORDER BY bucket) - size)"
            ),
        )
        .filter("wanted >= 0 AND wanted < size")
    )
    return [
        (_Search(*search), size)
        for *search, size in buckets_df.select(*_Search._fields, "size").collect()
    ]
