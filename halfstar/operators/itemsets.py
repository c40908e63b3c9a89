"""Frequent itemset and association rule mining by intersecting basket ID lists (Eclat; Zaki, 2000).

Items are ordered by ascending support, and an itemset is only extended with a later item. The work per itemset is
therefore bounded by the support of its rarest item, and an item that occurs in most baskets is never expanded.

Baskets are never collected into one row or exploded into pairs: frequent pairs come from tiled sparse matrix products.
Itemsets then grow by one item per iteration. Each has a basket list, hash-partitioned into slices of bounded length.
Itemsets with the same rarest item are partitioned identically, so their lists are intersected per slice, in parallel.

The number of itemsets grows faster than the number of entries. Entries and lists are therefore shuffled once and
replicated per itemset only inside the receiving task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from halfstar.operators.cosine import column_similarities
from halfstar.operators.joins import join_evenly, lookup_join, union_by_name
from halfstar.operators.sizing import size_bound
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    detach_from_scope,
    release,
    scratch_scope,
)

# Spark reads Parquet in batches of 4,096 rows, so that many slices must fit comfortably in memory.
SLICE_BASKETS = 1024
# Target decoded size of the entries or basket lists in each task's hash table.
HELD_BYTES_PER_TASK = 32 << 20


@scratch_scope()
def frequent_itemsets(
    entries: DataFrame, min_support: int, slice_baskets: int = SLICE_BASKETS
) -> DataFrame:
    """Return `items` (rarest first) and `support` for all itemsets that occur in at least `min_support` baskets.

    `entries` has bigint columns `basket` and `item`. Entries are deduplicated, and those with nulls are dropped.
    Every subset of a frequent itemset is frequent, so one itemset of `n` items alone produces `2 ** n - 1` rows.
    `slice_baskets` limits memory per task and does not affect the result.
    """
    if min_support < 1:
        raise ValueError("A frequent set must be in at least one basket")
    distinct_entries = materialize(entries.select("basket", "item").dropna().distinct())
    is_frequent = col("support") >= min_support
    item_supports = materialize(
        distinct_entries.groupBy("item")
        .agg(count("*").alias("support"))
        .filter(is_frequent)
    )
    frequent_entries = materialize(
        lookup_join(distinct_entries, item_supports.select("item"), "item", "semi")
    )
    release(distinct_entries)

    pairs = _frequent_pairs(frequent_entries, item_supports, min_support, slice_baskets)
    levels = [item_supports.selectExpr("array(item) AS items", "support"), pairs]
    lists = None
    while (candidates := _candidates(levels[-1], pairs)) is not None:
        parent_lists = (
            _build_pair_basket_lists(candidates, frequent_entries)
            if lists is None
            else lists
        )
        lists = _intersect(candidates, parent_lists)
        release(candidates, parent_lists)
        candidate_supports = lists.groupBy("items", "n_slices").agg(
            F.sum("n_baskets").alias("support")
        )
        levels.append(materialize(candidate_supports.filter(is_frequent)))
    return detach_from_scope(
        materialize(union_by_name(*levels).select("items", "support"))
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: Fraction
) -> DataFrame:
    """Derive rules from `frequent_itemsets`, with antecedent `given` (sorted ascending) and consequent `item`.

    `confidence` is `n_both / n_given` and is compared with `min_confidence` exactly. `lift` is the confidence divided
    by the item's relative frequency in `n_baskets`. A rule is kept even if a smaller antecedent implies the same item.
    """
    if not 0 <= min_confidence <= 1:
        raise ValueError("A confidence must be from 0 to 1")
    candidate_rules = (
        itemsets.filter("size(items) > 1")
        .selectExpr("items", "explode(items) AS item", "support")
        .selectExpr("array_remove(items, item) AS given", "item", "support AS n_both")
    )
    numerator, denominator = min_confidence.as_integer_ratio()
    rules = lookup_join(
        candidate_rules,
        itemsets.selectExpr("items AS given", "support AS n_given"),
        "given",
        "inner",
    )
    item_supports = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS item", "support AS n_item"
    )
    confidence = col("n_both") / col("n_given")
    return lookup_join(
        rules.filter(f"n_both * {denominator} >= n_given * {numerator}"),
        item_supports,
        "item",
        keys_as_in=candidate_rules,
    ).select(
        sort_array("given").alias("given"),
        "item",
        "n_given",
        "n_both",
        confidence.alias("confidence"),
        (confidence / (col("n_item") / n_baskets)).alias("lift"),
    )


def _frequent_pairs(
    entries: DataFrame, item_supports: DataFrame, min_support: int, slice_baskets: int
) -> DataFrame:
    """Return `items` and `support` for each frequent pair, plus `n_slices` for the rarer item's basket list."""
    pairs = materialize(
        column_similarities(
            entries.selectExpr("basket AS row", "item AS col", "1D AS x"), min_support
        )
    )
    with_supports = pairs
    for side in ("a", "b"):
        with_supports = lookup_join(
            with_supports, item_supports.toDF(side, f"n_{side}"), side, keys_as_in=pairs
        )
    return materialize(
        with_supports.selectExpr(
            "IF(n_a < n_b OR n_a = n_b AND a < b, array(a, b), array(b, a)) AS items",
            "n_common AS support",
            f"ceil(least(n_a, n_b) / {slice_baskets}) AS n_slices",
        )
    )


def _candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame | None:
    """Generate the next level's candidate itemsets whose subsets are all frequent, or return None if there are none.

    Each candidate is the union of `left` and `right`, which omit its last and second-to-last item respectively.
    Itemsets are extended using the frequent pairs of their last item, which avoids a self-join on the shared prefix.
    """
    with_last_item = itemsets.selectExpr(
        "items AS left", "n_slices", "element_at(items, -1) AS last"
    )
    subsets = (
        lookup_join(
            with_last_item,
            pairs.selectExpr("items[0] AS last", "items[1] AS next"),
            "last",
            "inner",
        )
        .withColumn("left_out", explode("left"))
        .withColumn("subset", expr("array_append(array_remove(left, left_out), next)"))
    )
    candidates, metrics = materialize_with_metrics(
        lookup_join(subsets, itemsets.selectExpr("items AS subset"), "subset", "semi")
        .groupBy("left", "last", "next", "n_slices")
        .count()
        .filter("count = size(left)")
        .selectExpr(
            "left", "array_append(array_remove(left, last), next) AS right", "n_slices"
        ),
        n=count("*"),
    )
    return candidates if metrics["n"] else None


def _build_pair_basket_lists(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Build basket lists for the candidates' parent pairs by probing the rarer item's baskets for the other item."""
    parent_pairs = candidates.selectExpr(
        "explode(array(left, right)) AS items", "n_slices"
    )
    paired_items = materialize(
        parent_pairs.groupBy(expr("items[0] AS item"), "n_slices").agg(
            expr("collect_set(items[1]) AS others")
        )
    )
    n_tasks = _count_tasks(entries)
    with_task = entries.withColumn("task", _task_id(n_tasks, "basket"))
    replicated_pairs = join_evenly(
        with_task.select("item", "task").distinct(), paired_items, "item", "inner"
    )
    partitioned = with_task.repartitionById(n_tasks, "task")
    return materialize(
        partitioned.join(
            replicated_pairs.repartitionById(n_tasks, "task").hint("shuffle_hash"),
            ["task", "item"],
        )
        .selectExpr(
            "task",
            "basket",
            "item",
            "explode(others) AS other",
            "pmod(xxhash64(basket), n_slices) AS slice",
        )
        .join(
            partitioned.toDF("basket", "other", "task").hint("shuffle_hash"),
            ["task", "basket", "other"],
            "semi",
        )
        .repartition(n_tasks, "item", "other", "slice")
        .groupBy("item", "other", "slice")
        .agg(collect_list("basket").alias("baskets"))
        .selectExpr("array(item, other) AS items", "slice", "baskets")
    )


def _intersect(candidates: DataFrame, lists: DataFrame) -> DataFrame:
    """Intersect each candidate's parent basket lists, adding `n_baskets` per slice and dropping empty slices."""
    n_tasks = _count_tasks(lists)

    def repartition_by_prefix(df: DataFrame, items_col: str) -> DataFrame:
        task_id = _task_id(
            n_tasks, expr(f"slice({items_col}, 1, size({items_col}) - 1)"), "slice"
        )
        return df.withColumn("task", task_id).repartitionById(n_tasks, "task")

    candidate_slices = repartition_by_prefix(
        candidates.selectExpr("*", "explode(sequence(0L, n_slices - 1)) AS slice"),
        "left",
    )
    partitioned_lists = repartition_by_prefix(lists, "items")
    for side in ("left", "right"):
        side_lists = partitioned_lists.selectExpr(
            "task", f"items AS {side}", "slice", f"baskets AS {side}_baskets"
        )
        candidate_slices = candidate_slices.join(
            side_lists.hint("shuffle_hash"), ["task", side, "slice"]
        )
    # Wrap the intersection in a generator so that Spark evaluates it once instead of once per reference.
    intersection_sql = (
        "explode(array(array_intersect(left_baskets, right_baskets))) AS baskets"
    )
    intersected = candidate_slices.selectExpr(
        "array_union(left, right) AS items", "n_slices", "slice", intersection_sql
    )
    return materialize(
        intersected.withColumn("n_baskets", size("baskets")).filter("n_baskets > 0")
    )


def _count_tasks(materialized_df: DataFrame) -> int:
    cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return cores * max(
        1, math.ceil((size_bound(materialized_df) or 0) / (cores * HELD_BYTES_PER_TASK))
    )


def _task_id(n_tasks: int, *keys: Column | str) -> Column:
    return pmod(xxhash64(*keys), lit(n_tasks)).cast("int")
