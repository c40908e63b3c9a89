"""Tests comparing frequent itemsets and association rules with brute-force subset counts."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from halfstar.models.rules import mine_movie_rules
from halfstar.operators import itemsets
from halfstar.operators.itemsets import association_rules, frequent_itemsets
from halfstar.session import settings
from halfstar.storage.scratch import get_checkpoint_dir
from tests.helpers import NO_BROADCAST, recorded_plans, rows

BASKET_ITEMS_SCHEMA = "basket bigint, item bigint"


def brute_force_frequent_itemsets(baskets, min_support):
    subsets = (
        items
        for basket in baskets
        for n in range(len(basket))
        for items in combinations(sorted(basket), n + 1)
    )
    return {
        items: support
        for items, support in Counter(subsets).items()
        if support >= min_support
    }


def brute_force_association_rules(supports, n_baskets, min_confidence):
    for items, n_both in supports.items():
        for rhs in items:
            lhs = [item for item in items if item != rhs]
            if lhs and n_both >= min_confidence * (n_lhs := supports[tuple(lhs)]):
                yield lhs, rhs, n_lhs, n_both, n_both / n_lhs, n_both / n_lhs / (
                    supports[rhs,] / n_baskets
                )


def collect_supports(itemsets_df):
    supports = [
        (tuple(sorted(items)), support) for items, support in itemsets_df.collect()
    ]
    assert len(supports) == len(dict(supports))
    return dict(supports)


def test_long_itemsets_match_brute_force_across_shards_without_broadcast(spark, table):
    rng = random.Random(0)
    item_probs = {-3: 0.9, 0: 0.6, 2**62: 0.5, **dict.fromkeys(range(1, 8), 0.3)}
    baskets = [
        {item for item, prob in item_probs.items() if rng.random() < prob}
        for _ in range(300)
    ]
    # Items 1 and 9 appear in exactly the same baskets, so their support counts always tie.
    baskets = [basket | {9} if 1 in basket else basket for basket in baskets]
    basket_items = [
        (index - 5, item) for index, basket in enumerate(baskets) for item in basket
    ]
    basket_items += [
        *basket_items[:200],
        *[(None, 4)] * 20,
        *((index, None) for index in range(20)),
    ]
    expected = brute_force_frequent_itemsets(baskets, 14)
    with settings(spark, NO_BROADCAST):
        itemsets_df = frequent_itemsets(
            table(BASKET_ITEMS_SCHEMA, basket_items), 14, slice_baskets=10
        )
        rules = rows(association_rules(itemsets_df, 300, Fraction(2, 3)))
    assert collect_supports(itemsets_df) == expected and max(map(len, expected)) >= 5
    assert rules == sorted(brute_force_association_rules(expected, 300, Fraction(2, 3)))


def test_basket_lists_stay_bounded_with_hot_items_and_oversized_basket(
    spark, monkeypatch
):
    max_lengths = []
    original_intersect = itemsets._intersect

    def intersect_spy(candidates, basket_lists):
        max_lengths.append(basket_lists.agg(F.max(size("baskets"))).first()[0])
        return original_intersect(candidates, basket_lists)

    monkeypatch.setattr(itemsets, "_intersect", intersect_spy)
    hot_df = spark.range(30_000).selectExpr(
        "id AS basket", "explode(array(-1L, -2L, -3L)) AS item"
    )
    rare_df = spark.range(60_000).selectExpr("id + 30000 AS basket", "id div 3 AS item")
    oversized_basket_df = spark.range(-3, 20_000).selectExpr(
        "-1L AS basket", "id AS item"
    )
    itemsets_df = frequent_itemsets(
        hot_df.union(rare_df).union(oversized_basket_df), 3, slice_baskets=100
    )
    hot_supports = dict.fromkeys(
        brute_force_frequent_itemsets([{-1, -2, -3}], 1), 30_001
    )
    assert collect_supports(itemsets_df) == hot_supports | {
        (item,): 4 for item in range(20_000)
    }
    assert 0 < max(max_lengths) < 150


def test_movie_rules_use_inclusive_thresholds_and_only_positive_ratings(table):
    liked_by = {1: range(4), 2: range(2), 3: range(5), 4: [0]}
    ratings = [
        (user, movie, 4.0, None) for movie, users in liked_by.items() for user in users
    ]
    ratings += [(0, 4, 5.0, 1), (0, 2, 0.5, 9), (2, 2, 3.5, 1), (7, 1, 1.0, 1)]
    assert rows(mine_movie_rules(table("ratings", ratings), min_users=2)) == [
        ([1], 2, 4, 2, 0.5, 1.5),
        ([1], 3, 4, 4, 1.0, 1.2),
        ([1, 2], 3, 2, 2, 1.0, 1.2),
        ([1, 3], 2, 4, 2, 0.5, 1.5),
        ([2], 1, 2, 2, 1.0, 1.5),
        ([2], 3, 2, 2, 1.0, 1.2),
        ([2, 3], 1, 2, 2, 1.0, 1.5),
        ([3], 1, 5, 4, 0.8, pytest.approx(1.2)),
    ]


def test_empty_ratings_yield_no_rules_and_leave_no_intermediate_tables(spark, table):
    paths_before = set(Path(get_checkpoint_dir(spark)).glob("halfstar/*"))
    assert rows(mine_movie_rules(table("ratings", []))) == []
    assert (
        len(set(Path(get_checkpoint_dir(spark)).glob("halfstar/*")) - paths_before) == 1
    )


def test_rejects_invalid_support_and_confidence_thresholds(table):
    with pytest.raises(ValueError, match="at least one basket"):
        frequent_itemsets(table(BASKET_ITEMS_SCHEMA, []), 0)
    with pytest.raises(ValueError, match="confidence"):
        association_rules(
            table("items array<bigint>, support bigint", []), 1, Fraction(3, 2)
        )


def test_basket_items_and_lists_are_replicated_only_after_shuffle(spark):
    basket_items = spark.range(40).selectExpr("id div 4 AS basket", "id % 4 AS item")
    with settings(spark, NO_BROADCAST), recorded_plans() as plans:
        assert [
            support
            for _, support in rows(frequent_itemsets(basket_items, 10, slice_baskets=4))
        ] == [10] * 15
    basket_list_plans = [
        plan for plan in plans if "collect_list" in plan or "array_intersect" in plan
    ]
    assert len(basket_list_plans) == 3
    assert not any(
        re.search(r"hashpartitioning\((basket|right)#", plan)
        for plan in basket_list_plans
    )
