"""K-core filtering of the bipartite user-movie rating graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from halfstar.operators.components import connected_components
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.session import register_pickle_by_value
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

register_pickle_by_value(__name__)

LINKS_PER_SHARD = 500_000

_KINDS = ("user", "movie")


def find_k_core(
    ratings: DataFrame, min_links: int = 5, links_per_shard: int = LINKS_PER_SHARD
) -> DataFrame:
    """Return `kind`, `id` and degree (`n_links`) for the largest subgraph with a minimum degree of `min_links`.

    Each iteration removes the nodes below the minimum, any nodes certain to fall below it as a result, and their
    edges. These cascading removals are traced through the fringe: the nodes whose degree is near the minimum. The
    fringe threshold doubles each iteration, so cascades through higher-degree nodes are soon covered too.
    """
    edges, fringe_threshold = (
        materialize(ratings.select("user_id", "movie_id").distinct()),
        2.0 * min_links,
    )
    while True:
        degrees = union_by_name(*(_compute_degrees(edges, kind) for kind in _KINDS))
        nodes, metrics = materialize_with_metrics(
            degrees, n_weak=count_if(col("n_links") < min_links)
        )
        if not metrics["n_weak"]:
            release(edges)
            return nodes
        to_remove = _find_leaving(
            edges,
            nodes.filter(col("n_links") < fringe_threshold),
            min_links,
            links_per_shard,
        )
        stale_dfs, edges = [edges, nodes, to_remove], materialize(
            _join_on_endpoints(edges, to_remove, "anti")
        )
        release(*stale_dfs)
        fringe_threshold *= 2


def _compute_degrees(links: DataFrame, kind: str) -> DataFrame:
    degrees = links.groupBy(f"{kind}_id").count()
    return degrees.selectExpr(
        f"'{kind}' AS kind", f"{kind}_id AS id", "count AS n_links"
    )


def _join_on_endpoints(links: DataFrame, members: DataFrame, how: str) -> DataFrame:
    joined_df = links
    for kind in _KINDS:
        renames = {"id": f"{kind}_id", "n_links": f"{kind}_links"}
        endpoints = (
            members.filter(col("kind") == kind).drop("kind").withColumnsRenamed(renames)
        )
        joined_df = lookup_join(
            joined_df, endpoints, f"{kind}_id", how, keys_as_in=links
        )
    return joined_df


def _find_leaving(
    links: DataFrame, fringe: DataFrame, min_links: int, links_per_shard: int
) -> DataFrame:
    """Return `kind` and `id` of the fringe nodes that cannot be in the k-core.

    Edges within the fringe are partitioned into shards. Each shard assumes that all edges outside it survive, so any
    node that still falls below `min_links` is safe to remove.
    """
    fringe_edges, metrics = materialize_with_metrics(
        _join_on_endpoints(links, fringe, "inner"), n=count("*")
    )
    shards = _assign_shards(
        fringe_edges, 1 + metrics["n"] // links_per_shard, links_per_shard
    )

    def peel(shard: pa.Table) -> pa.Table:
        return _peel_shard(shard, min_links)

    below_min = fringe.filter(col("n_links") < min_links).select("kind", "id")
    to_remove = materialize(
        union_by_name(
            below_min,
            shards.groupBy("shard").applyInArrow(peel, "kind string, id bigint"),
        )
    )
    release(fringe_edges, shards)
    return to_remove


def _assign_shards(links: DataFrame, n_shards: int, links_per_shard: int) -> DataFrame:
    """Add `shard`, co-locating each connected component so cascades are only split if it exceeds the shard size."""
    if n_shards == 1:
        return links.withColumn("shard", lit(0))
    anchors = materialize(links.groupBy("user_id").agg(F.min("movie_id").alias("home")))
    components = connected_components(
        lookup_join(links, anchors, "user_id").selectExpr("movie_id AS a", "home AS b")
    )
    edges = lookup_join(links, components.toDF("movie_id", "piece"), "movie_id")
    edges = edges.withColumn("piece", coalesce("piece", "movie_id"))
    salt_counts = (
        edges.groupBy("piece")
        .agg(ceil(count("*") / links_per_shard).alias("n_cuts"))
        .filter("n_cuts > 1")
    )
    salted_hash = xxhash64("piece", pmod(xxhash64("user_id"), "n_cuts"))
    sharded_df = materialize(
        lookup_join(edges, salt_counts, "piece").select(
            *links.columns, pmod(salted_hash, n_shards).alias("shard")
        )
    )
    release(anchors, components)
    return sharded_df


def _peel_shard(shard: pa.Table, min_links: int) -> pa.Table:
    """Iteratively remove the shard's nodes with degree below `min_links` and return the removed nodes."""
    (users, user_idx), (movies, movie_idx) = (
        np.unique(shard[f"{kind}_id"], return_inverse=True) for kind in _KINDS
    )
    endpoints = np.concatenate([user_idx, len(users) + movie_idx])
    degrees = np.empty(len(users) + len(movies), np.int64)
    degrees[endpoints] = np.concatenate([shard[f"{kind}_links"] for kind in _KINDS])
    neighbors = np.roll(endpoints, len(shard))[np.argsort(endpoints)]
    local_degrees = np.bincount(endpoints)
    end_offsets = np.cumsum(local_degrees)
    is_removed = degrees < min_links
    frontier = np.flatnonzero(is_removed)
    while len(frontier):
        cum_degrees = np.cumsum(local_degrees[frontier])
        positions = np.arange(cum_degrees[-1]) + np.repeat(
            end_offsets[frontier] - cum_degrees, local_degrees[frontier]
        )
        affected, decrements = np.unique(neighbors[positions], return_counts=True)
        degrees[affected] -= decrements
        frontier = affected[(degrees[affected] < min_links) & ~is_removed[affected]]
        is_removed[frontier] = True
    nodes = pa.table(
        {
            "kind": np.repeat(_KINDS, [len(users), len(movies)]),
            "id": np.concatenate([users, movies]),
        }
    )
    return nodes.filter(is_removed)
