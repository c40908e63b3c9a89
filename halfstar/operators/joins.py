"""Shared helpers for joining a lookup table to a large, possibly skewed fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from halfstar.operators.bloom import bloom_prefilter
from halfstar.operators.sizing import (
    bounded_task_count,
    fits_broadcast,
    is_known_to_fit,
    is_auto_broadcastable,
)
from halfstar.operators.skew import SLICE, add_salt, replicate_for_salts, find_hot_keys


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_as_in: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join `table` to `facts`, handling skew so that a hot key in `facts` is spread over multiple tasks.

    `table` is broadcast if its decoded size is within the session's broadcast threshold. Otherwise a shuffle join is
    used, salting the hot keys in `facts` and replicating the matching rows of `table` for each salt.
    Hot keys are detected in `facts`; if that is expensive to compute, pass a cheaper DataFrame as `keys_as_in`.
    With `bounded`, the shuffle partition count scales with the input size of that DataFrame or of `table`, which bounds
    the sort in each task. Use it when the inputs aren't already partitioned by the join key.

    `how` is `left`, `inner`, `semi` or `anti`. With `null_safe`, null keys match each other. The
    result has the columns of `facts`, followed by the non-key columns of `table`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup can't be a {how} join")
    if fits_broadcast(table):
        return _join_on_keys(facts, broadcast(table), keys, how, null_safe)
    if how == "inner" and is_known_to_fit(facts):
        return _join_on_keys(broadcast(facts), table, keys, how, null_safe)
    key_source = facts if keys_as_in is None else keys_as_in
    # Spark partitions a null-safe join by derived expressions, so repartitioning by key would add a second shuffle.
    n_tasks = (
        max(bounded_task_count(side) or 0 for side in (key_source, table))
        if bounded and not null_safe
        else None
    )
    if (hot_keys := find_hot_keys(key_source, keys, n_tasks)) is not None:
        facts, table = add_salt(facts, keys, hot_keys), replicate_for_salts(
            table, keys, hot_keys
        )
        keys = [*keys, SLICE]
    if n_tasks:
        facts, table = facts.repartition(n_tasks, *keys), table.repartition(
            n_tasks, *keys
        )
    joined = _join_on_keys(
        facts, _apply_shuffle_hint(table, facts, how), keys, how, null_safe
    )
    return joined if hot_keys is None else joined.drop(SLICE)


def selective_lookup_join(facts: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Run an inner `lookup_join` of a materialized table to wide fact rows, such as text, of which only a few match.

    If `table` exceeds the broadcast threshold, a Bloom filter on its keys, sized to fit that threshold, drops most
    unmatched rows before the shuffle.
    """
    prefiltered = (
        facts if fits_broadcast(table) else bloom_prefilter(facts, table, keys)
    )
    return lookup_join(prefiltered, table, keys, "inner", keys_as_in=facts)


def join_evenly(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `table` to unskewed `rows`, such as per-key aggregates, using the broadcast size check of `lookup_join`."""
    return rows.join(
        (
            broadcast(table)
            if fits_broadcast(table)
            else _apply_shuffle_hint(table, rows, how)
        ),
        on,
        how,
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _apply_shuffle_hint(table: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Force a sort-merge join if small file sizes would make Spark auto-broadcast a side that isn't known to fit."""
    return (
        table.hint("merge")
        if is_auto_broadcastable(table)
        or how == "inner"
        and is_auto_broadcastable(facts)
        else table
    )


def _join_on_keys(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    join_condition = reduce(
        and_,
        (
            expr(f"`{key}` {equality_op} `{alias}`")
            for key, alias in key_aliases.items()
        ),
    )
    return facts.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
