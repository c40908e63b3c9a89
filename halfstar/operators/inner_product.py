"""Exact top-k maximum inner product search without a cross join of queries and items.

Items are split into pages by descending vector norm. An inner product is at most the product of the two norms, so
a query is finished once its k-th best score reaches that bound for the next page (Teflioudi, Gemulla and
Mykytiuk, 2015). Pages are searched in waves of increasing size, each for the unfinished queries only.

Norm-based pruning alone is too weak for a large catalog. Within a page, queries are therefore bisected recursively
by direction, and each group keeps only the items that could still enter the top k of one of its queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    get,
    lit,
    posexplode,
)

from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.operators.ranking import add_row_number
from halfstar.operators.sizing import materialize_if_size_unknown
from halfstar.session import register_pickle_by_value
from halfstar.storage.scratch import materialize_with_metrics

register_pickle_by_value(__name__)

ITEMS_PER_PAGE = 65_536
QUERIES_PER_SHARD = 50_000
MAX_PAGES_PER_WAVE = 1_024

_QUERIES_PER_PRODUCT = 256
_ITEMS_PER_PRODUCT = 2_048
_FIRST_ITEMS = 128
# Tolerance that prevents rounding errors from pruning an item that lies exactly on a bound.
_SLACK = 1e-9
# A hit's cost is its negated score, so an ascending sort puts the best first and breaks ties by lowest item ID.
_HITS = "array<struct<cost: double, item: bigint>>"
_LENGTH = "sqrt(aggregate(vector, 0D, (total, value) -> total + value * value))"


def top_inner_products(
    queries: DataFrame, items: DataFrame, exclusions: DataFrame, k: int
) -> DataFrame:
    """Return `query`, `place`, `item` and `score` for each query's top `k` items, omitting excluded pairs.

    The input schemas are (`query`, `vector`), (`item`, `vector`) and (`query`, `item`), with bigint IDs. Any extra
    columns of `queries` are appended to the result.
    """
    paged_items = add_row_number(
        items.withColumn("length", expr(_LENGTH)), [desc("length"), "item"], "rank"
    ).selectExpr(
        "*",
        f"(rank - 1) div {ITEMS_PER_PAGE} AS page",
        f"int((rank - 1) % {ITEMS_PER_PAGE}) AS slot",
    )
    n_pages = math.ceil(paged_items.count() / ITEMS_PER_PAGE)
    pending = queries.withColumn("hits", array().cast(_HITS))
    n_pending = queries.count()
    start = 0
    finished = [pending.limit(0)]
    while n_pending and start < n_pages:
        pages = range(start, min(4 * start + 1, start + MAX_PAGES_PER_WAVE, n_pages))
        (max_remaining_norm,) = (
            paged_items.filter(col("page") == pages.stop).agg(F.max("length")).first()
        )
        is_finished = (
            lit(True)
            if max_remaining_norm is None
            else -_kth_best_cost(k) >= expr(_LENGTH) * max_remaining_norm
        )
        if start == 0:
            merged = _search_pages(
                pending, n_pending, paged_items, pages, exclusions, k, queries.columns
            )
        else:
            page_hits = _search_pages(
                pending, n_pending, paged_items, pages, exclusions, k, ["query"]
            ).filter("size(hits) > 0")
            new_hits = page_hits.groupBy("query").agg(
                expr("flatten(collect_list(hits)) AS more")
            )
            top_k_sql = (
                f"coalesce(slice(sort_array(hits || more), 1, {k}), hits) AS hits"
            )
            merged = pending.join(new_hits, "query", "left").select(
                *queries.columns, expr(top_k_sql)
            )
        state, metrics = materialize_with_metrics(
            merged.withColumn("settled", is_finished),
            n_waiting=count_if(~col("settled")),
        )
        finished.append(state.filter("settled"))
        pending = state.filter("NOT settled")
        n_pending = metrics["n_waiting"]
        start = pages.stop
    extra_cols = queries.drop("query", "vector").columns
    exploded = union_by_name(*finished).select(
        "query", *extra_cols, posexplode("hits").alias("at", "hit")
    )
    return exploded.select(
        "query",
        expr("at + 1 AS place"),
        "hit.item",
        expr("-hit.cost AS score"),
        *extra_cols,
    )


def _kth_best_cost(k: int) -> Column:
    return coalesce(get("hits", k - 1)["cost"], lit(math.inf))


def _search_pages(
    queries: DataFrame,
    n_queries: int,
    paged_items: DataFrame,
    pages: range,
    exclusions: DataFrame,
    k: int,
    keep_cols: list[str],
) -> DataFrame:
    """Return `keep_cols` and the new `hits` per query and page. Each task processes one page and one query shard."""
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(max(n_queries / QUERIES_PER_SHARD, cores / len(pages)))
    shard = expr(f"pmod(xxhash64(query), {n_shards}) AS shard")
    items = materialize_if_size_unknown(
        paged_items.filter(col("page").between(pages[0], pages[-1]))
    )
    excluded_slots = lookup_join(
        exclusions.dropna(subset="query"),
        items.select("item", "page", "slot"),
        "item",
        "inner",
    )
    query_pages = queries.select(
        *dict.fromkeys([*keep_cols, "vector"]),
        _kth_best_cost(k).alias("to_beat"),
        shard,
        expr(f"explode(sequence({pages[0]}L, {pages[-1]}L)) AS page"),
    )
    replicated_items = items.selectExpr(
        "page",
        "slot",
        "item",
        "vector",
        f"explode(sequence(0L, {n_shards - 1}L)) AS shard",
    )

    def group_by_task(df: DataFrame) -> GroupedData:
        task_id = ((col("page") - pages[0]) * n_shards + col("shard")).cast("int")
        with_task = df.withColumn("task", task_id).drop("page", "shard")
        return with_task.repartitionById(n_shards * len(pages), "task").groupBy("task")

    def search_page(batch: pa.Table, page: pa.Table) -> pa.Table:
        is_query = batch["slot"].is_null()
        shard_queries = batch.filter(is_query)
        shard_exclusions = batch.select(["query", "slot"]).filter(pc.invert(is_query))
        if not len(shard_queries):
            return pa.table({})
        return shard_queries.select(keep_cols).append_column(
            "hits",
            _top_k_in_page(shard_queries, shard_exclusions, page.sort_by("slot"), k),
        )

    # Give exclusion rows an empty vector, because Spark is very slow to convert long runs of null arrays to Arrow.
    exclusion_rows = excluded_slots.select(
        "query", "page", "slot", shard, array().alias("vector")
    )
    cogrouped = group_by_task(union_by_name(query_pages, exclusion_rows)).cogroup(
        group_by_task(replicated_items)
    )
    return cogrouped.applyInArrow(
        search_page, queries.select(*keep_cols, "hits").schema.toNullable()
    )


def _top_k_in_page(
    queries: pa.Table, exclusions: pa.Table, page: pa.Table, k: int
) -> pa.ListArray:
    """Return up to `k` non-excluded items per query with a cost below its `to_beat` threshold, best first."""
    query_vectors = (
        pc.list_flatten(queries["vector"])
        .to_numpy()
        .reshape(len(queries), -1)
        .astype(float)
    )
    item_vectors = (
        pc.list_flatten(page["vector"]).to_numpy().reshape(len(page), -1).astype(float)
    )
    norms = np.linalg.norm(query_vectors, axis=1)
    scales = np.where(norms > 0, norms, 1)
    directions = query_vectors / scales[:, None]
    thresholds = queries["to_beat"].to_numpy().copy()
    slots_by_query = exclusions.group_by("query", use_threads=False).aggregate(
        [("slot", "list")]
    )
    exclusion_lists = (
        slots_by_query["slot_list"]
        .take(pc.index_in(queries["query"], slots_by_query["query"]))
        .combine_chunks()
    )

    slots = np.zeros((len(queries), k), int)
    costs = np.full((len(queries), k), np.inf)
    active = _sort_by_direction(directions, np.arange(len(queries)))
    start = 0
    while start < len(page):
        # Score the highest-norm items first; their results tighten the bounds for the larger chunks that follow.
        chunk = np.arange(start, min(max(8 * start, _FIRST_ITEMS), len(page)))
        active = active[
            ~(
                -thresholds[active]
                > norms[active] * np.linalg.norm(item_vectors[start]) * (1 + _SLACK)
            )
        ]
        for query_idx, candidates in _worth_scoring(
            directions, -thresholds / scales, item_vectors, active, chunk
        ):
            batch_costs = -query_vectors[query_idx] @ item_vectors[candidates].T
            batch_exclusions = exclusion_lists.take(query_idx)
            row_idx = pc.list_parent_indices(batch_exclusions).to_numpy()
            excluded_slots = pc.list_flatten(batch_exclusions).to_numpy()
            col_idx = np.searchsorted(candidates, excluded_slots) % len(candidates)
            is_candidate = candidates[col_idx] == excluded_slots
            batch_costs[row_idx[is_candidate], col_idx[is_candidate]] = np.inf
            is_better = batch_costs < thresholds[query_idx, None]
            improved = is_better.any(axis=1)
            query_idx = query_idx[improved]
            batch_costs = np.where(is_better[improved], batch_costs[improved], np.inf)
            costs[query_idx], slots[query_idx] = _select_lowest_k(
                np.hstack([costs[query_idx], batch_costs]),
                np.hstack(
                    [slots[query_idx], np.broadcast_to(candidates, batch_costs.shape)]
                ),
                k,
            )
            thresholds[query_idx] = np.minimum(
                thresholds[query_idx], costs[query_idx].max(axis=1)
            )
        start += len(chunk)

    item_ids = page["item"].to_numpy()[slots]
    order = np.lexsort((item_ids, costs))
    costs = np.take_along_axis(costs, order, 1)
    slots = np.take_along_axis(slots, order, 1)
    is_hit = costs < np.inf
    hit_items = page["item"].take(slots[is_hit]).combine_chunks()
    hits = pa.StructArray.from_arrays([costs[is_hit], hit_items], ["cost", "item"])
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(is_hit.sum(axis=1))], hits)


def _sort_by_direction(directions: np.ndarray, who: np.ndarray) -> np.ndarray:
    """Sort the query indices `who` in k-d tree order, so that recursive halving groups similar directions."""
    if len(who) <= _QUERIES_PER_PRODUCT:
        return who
    split_dim = np.ptp(directions[who], axis=0).argmax()
    halves = np.array_split(who[np.argsort(directions[who, split_dim])], 2)
    return np.concatenate([_sort_by_direction(directions, half) for half in halves])


def _worth_scoring(
    directions: np.ndarray,
    floors: np.ndarray,
    items: np.ndarray,
    who: np.ndarray,
    slots: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the query indices `who`, each with the candidate `slots` that may score above a query's floor.

    For any `pivot`, `direction @ item - floor` equals `direction @ (item - pivot) + (direction @ pivot - floor)`. The
    bounding box of the directions bounds the first term, and the pivot is fitted to keep the second nearly constant.
    """
    if not len(who):
        return
    group_directions = directions[who]
    group_floors = floors[who]
    if np.isfinite(group_floors).all() and np.isfinite(group_directions).all():
        low = group_directions.min(axis=0)
        high = group_directions.max(axis=0)
        pivot = np.linalg.solve(
            group_directions.T @ group_directions + 1e-3 * np.eye(len(low)),
            group_directions.T @ group_floors,
        )
        offsets = items[slots] - pivot
        bounds = offsets @ ((high + low) / 2) + np.abs(offsets) @ (
            (high - low) / 2 + _SLACK
        )
        slots = slots[
            ~(
                bounds + (group_directions @ pivot - group_floors).max()
                < -_SLACK * np.abs(pivot).sum()
            )
        ]
    if len(who) <= _QUERIES_PER_PRODUCT:
        for start in range(0, len(slots), _ITEMS_PER_PRODUCT):
            yield who, slots[start : start + _ITEMS_PER_PRODUCT]
    elif len(slots):
        for half in np.array_split(who, 2):
            yield from _worth_scoring(directions, floors, items, half, slots)


def _select_lowest_k(
    costs: np.ndarray, slots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` lowest costs per row and their slots, preserving input order. Ties keep the earliest entries."""
    kth_cost = np.partition(costs, k - 1, axis=1)[:, k - 1, None]
    is_below = costs < kth_cost
    is_tied = costs == kth_cost
    mask = is_below | is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32)
        <= k - is_below.sum(axis=1, keepdims=True)
    )
    return costs[mask].reshape(-1, k), slots[mask].reshape(-1, k)
