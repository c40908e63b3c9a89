"""Batched top-k search over a sharded vector index, with score thresholds propagated across shards.

A tile pairs one shard with one block of requests, both of bounded size, and is the unit of work for a task. Shards are
searched in waves of increasing size. After each wave, a request's score threshold (`floor`) is raised to its k-th best
score so far, so later tiles can prune more. A score is bounded by the product of the two vector norms, so a tile is
skipped if its shard cannot reach any of its thresholds, and a request is dropped once no remaining shard can reach its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    monotonically_increasing_id,
    size,
    spark_partition_id,
)

from halfstar.llm.tasks import Columns, map_batches
from halfstar.llm.vectors import checked_score, l2_norm
from halfstar.operators.joins import join_evenly, lookup_join, union_by_name
from halfstar.operators.ranking import top_per_group
from halfstar.operators.sizing import shuffle_partitions
from halfstar.session import create_local_df
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

SHARD_COMPONENTS = 1 << 20
# Each tile receives a shard and a block, so shuffle volume is lowest when both are about the same size in bytes.
BLOCK_COMPONENTS = 1 << 19

_WAVE_GROWTH = 8
_HITS_SCHEMA = "request bigint, vec_id bigint, score bigint"

# Takes a shard row and a block of requests; returns each request's top hits in that shard that meet its threshold.
TileSearch = Callable[[pa.StructScalar, pa.RecordBatch], Iterable[Columns]]


class StoredVectors(NamedTuple):
    """A scratch table with `vector`, `length` (L2 norm) and a unique `row_no`, plus its row count and max dimension."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> StoredVectors:
        """Drop rows with a null in any column and materialize the rest."""
        typed_df = df.withColumn("vector", col("vector").cast("array<double>"))
        # Adding the ID first blocks filter pushdown, which would make Spark compute each vector twice.
        valid_df = typed_df.withColumn("row_no", monotonically_increasing_id()).dropna()
        materialized_df, observed = materialize_with_metrics(
            valid_df.withColumn("length", l2_norm("vector")),
            n=F.count("*"),
            width=F.max(size("vector")),
        )
        return cls(materialized_df, observed["n"], observed["width"] or 1)

    def count_parts(self, max_components: int) -> int:
        """Return the number of equal partitions needed to keep each within `max_components` vector components."""
        return max(
            1, min(self.count, math.ceil(self.count * self.width / max_components))
        )


class ShardedIndex(NamedTuple):
    """A materialized index of up to `count` rows, each with a `shard` ID and its maximum vector norm, `longest`."""

    rows: DataFrame
    count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_shards: int,
        sort_key: Column | str,
        build_shard: Callable[[pa.RecordBatch], Columns],
        schema: str,
    ) -> ShardedIndex:
        """Range-partition stored vectors by `sort_key`, splitting ties, and build one row per partition with `build_shard`."""
        partitioned = vectors.repartitionByRange(n_shards, sort_key, "row_no")
        shards = map_batches(
            partitioned,
            partial(_apply_to_partition, work=build_shard),
            f"{schema}, longest double",
        )
        return cls(
            materialize(shards.withColumn("shard", spark_partition_id())), n_shards
        )


class SearchResult(NamedTuple):
    """Search `hits` (`request`, `rank`, `vec_id`, `score`) and the number of tiles searched and skipped."""

    hits: DataFrame
    n_searched: int
    n_skipped: int


def search_in_waves(
    shards: ShardedIndex,
    requests: StoredVectors,
    search: TileSearch,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
    together: Sequence[str] = (),
) -> SearchResult:
    """Return the top `k` hits for each request, breaking ties by the lowest `vec_id`.

    `requests` must have `request` (the key that hits are ranked within), `floor` (the minimum score) and any columns
    `search` reads. Blocks are range-partitioned by the `together` columns, then by the minimum norm a hit requires.
    """
    spark = shards.rows.sparkSession
    top_hits = create_local_df(spark, [], f"{_HITS_SCHEMA}, rank int")
    n_searched = 0
    n_skipped = 0
    for wave in _wave_ranges(shards.count):
        n_blocks = requests.count_parts(block_components)
        n_blocks = max(
            n_blocks,
            min(requests.count, spark.sparkContext.defaultParallelism // len(wave)),
        )
        pending = _filter_pending_requests(
            requests.rows, top_hits.filter(f"rank = {k}"), shards, wave.start
        )
        blocks = materialize(
            _collect_request_blocks(
                pending.repartitionByRange(
                    n_blocks, *together, "needed_length", "row_no"
                )
            )
        )
        tiles, n_tiles = _prune_tiles(blocks, shards, wave)
        if n_tiles:
            new_hits = map_batches(
                _join_tiles(shards.rows, blocks, tiles, n_tiles),
                partial(_search_tiles, search=search),
                _HITS_SCHEMA,
            )
            ranked = top_per_group(
                union_by_name(top_hits.drop("rank"), new_hits),
                ["request"],
                [desc("score"), "vec_id"],
                k,
                "rank",
            )
            previous_hits = top_hits
            top_hits = materialize(ranked)
            release(previous_hits)
        release(blocks, tiles)
        n_searched = n_searched + n_tiles
        n_skipped = n_skipped + n_blocks * len(wave) - n_tiles
    return SearchResult(
        top_hits.select(
            "request", "rank", "vec_id", checked_score("score").alias("score")
        ),
        n_searched,
        n_skipped,
    )


def _wave_ranges(n_shards: int) -> Iterator[range]:
    start = 0
    while start < n_shards:
        yield range(start, start := min(n_shards, max(1, start * _WAVE_GROWTH)))


def _filter_pending_requests(
    requests: DataFrame, kth_hits: DataFrame, shards: ShardedIndex, next_shard: int
) -> DataFrame:
    """Return requests whose hits could still change from `next_shard` on, with updated `floor` and `needed_length`."""
    min_norm = expr("IF(floor > 0, floor / greatest(length, 1), 0)")
    if not next_shard:
        return requests.withColumn("needed_length", min_norm)
    (max_norm,) = (
        shards.rows.filter(col("shard") >= next_shard).agg(F.max("longest")).first()
    )
    return (
        lookup_join(requests, kth_hits.select("request", "score"), "request")
        .withColumn("floor", greatest("floor", "score"))
        .withColumn("needed_length", min_norm)
        .filter(col("needed_length") <= max_norm)
        .drop("score")
    )


def _collect_request_blocks(requests: DataFrame) -> DataFrame:
    """Collapse each partition into one row with its `block` ID, its `requests` and their minimum `needed_length`."""

    def build_block(batch: pa.RecordBatch) -> Columns:
        block = pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())
        return {
            "requests": block,
            "needed_length": [batch["needed_length"].to_numpy().min()],
        }

    schema = f"requests array<{requests.schema.simpleString()}>, needed_length double"
    blocks = map_batches(
        requests, partial(_apply_to_partition, work=build_block), schema
    )
    return blocks.withColumn("block", spark_partition_id())


def _prune_tiles(
    blocks: DataFrame, shards: ShardedIndex, wave: range
) -> tuple[DataFrame, int]:
    """Return the wave's (`shard`, `block`) pairs that pass the norm bound, and their count."""
    tiles = blocks.selectExpr(
        "block", "needed_length", f"explode(sequence({wave[0]}, {wave[-1]})) AS shard"
    )
    candidates = lookup_join(
        tiles, shards.rows.select("shard", "longest"), "shard"
    ).filter("longest >= needed_length")
    materialized_df, observed = materialize_with_metrics(
        candidates.select("shard", "block"), n=F.count("*")
    )
    return materialized_df, observed["n"]


def _join_tiles(
    shards: DataFrame, blocks: DataFrame, tiles: DataFrame, n_tiles: int
) -> DataFrame:
    n_tasks = min(n_tiles, shuffle_partitions(tiles.sparkSession))
    left, right = (
        join_evenly(df, tiles, join_key, "inner").repartition(n_tasks, "shard", "block")
        for df, join_key in ((shards, "shard"), (blocks, "block"))
    )
    return left.join(right.hint("merge"), ["shard", "block"])


def _apply_to_partition(
    batches: Iterator[pa.RecordBatch], work: Callable[[pa.RecordBatch], Columns]
) -> Iterator[Columns]:
    if batch_list := list(batches):
        yield work(pa.concat_batches(batch_list))


def _search_tiles(
    batches: Iterator[pa.RecordBatch], search: TileSearch
) -> Iterator[Columns]:
    for batch in batches:
        for tile in batch.to_struct_array():
            yield from search(
                tile, pa.RecordBatch.from_struct_array(tile["requests"].values)
            )
