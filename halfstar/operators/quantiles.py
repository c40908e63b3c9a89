"""Exact order statistics without sorting, shuffling or collecting the values.

Each pass builds an equal-width histogram over the range known to contain a target rank, then narrows the
range to one bucket. A pass shuffles only bucket counts and shrinks the range by a factor of many thousands,
so any column converges in a few scans, regardless of how many duplicate values it has.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BUCKETS = 1 << 14
QUARTILES = (0.25, 0.5, 0.75)

# A column name and a zero-based rank among its sorted values.
Target = tuple[str, int]


class Span(NamedTuple):
    """A range from `low` to `high` that contains `size` values and is preceded by `below` smaller values."""

    low: float
    high: float
    size: int
    below: int = 0


class Quantile(NamedTuple):
    """A quantile's value and the number of values less than or equal to it."""

    value: float
    n_up_to: int


def select_ranks(
    rows: DataFrame,
    extents: Mapping[str, Span],
    ranks_for_size: Callable[[int], Iterable[int]],
    weight_col: str = "1",
    range_hints: Mapping[str, tuple[float, float]] | None = None,
) -> dict[Target, Span]:
    """Find the values at the given ranks in multiple columns at once, returning each as a span of equal values.

    `extents` maps each numeric column, which must not contain NaN, to a span covering all its non-null values.
    `ranks_for_size` maps a column's value count to its target ranks. `weight_col` optionally names a column of
    frequency weights. `range_hints` optionally gives the range per column in which its ranks are expected. The
    first pass then buckets that range, which saves a pass if the hint is right and adds one if it is wrong.
    """
    spans = {
        (name, rank): extent
        for name, extent in extents.items()
        for rank in ranks_for_size(extent.size)
    }
    while unresolved := {
        target: span for target, span in spans.items() if span.low < span.high
    }:
        spans |= _narrow_spans(rows, unresolved, weight_col, range_hints or {})
        range_hints = None
    return spans


def exact_quantiles(
    rows: DataFrame,
    extents: Mapping[str, Span],
    probabilities: Sequence[float],
    weight_col: str = "1",
) -> dict[str, list[Quantile]]:
    """Return the quantiles of each column in `extents`, linearly interpolated at position `p * (size - 1)`."""

    def get_adjacent_ranks(size: int) -> set[int]:
        return {
            round_fn(p * (size - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }

    rank_spans = select_ranks(rows, extents, get_adjacent_ranks, weight_col)

    def interpolate(name: str, position: float) -> Quantile:
        lower = rank_spans[name, math.floor(position)]
        upper = rank_spans[name, math.ceil(position)]
        value = (
            lower.low
            if lower == upper
            else lower.low + (upper.low - lower.low) * (position % 1)
        )
        last_included = upper if value >= upper.low else lower
        return Quantile(value, last_included.below + last_included.size)

    return {
        name: [interpolate(name, p * (span.size - 1)) for p in probabilities]
        for name, span in extents.items()
    }


def _narrow_spans(
    rows: DataFrame,
    spans: Mapping[Target, Span],
    weight_col: str,
    range_hints: Mapping[str, tuple[float, float]],
) -> dict[Target, Span]:
    """Scan the rows once and narrow each target's span to the bucket that contains its rank."""
    ranks_by_search = defaultdict(list)
    for (name, rank), span in spans.items():
        ranks_by_search[name, span].append(rank)

    stride = BUCKETS + 3
    case_branches = defaultdict(str)
    predicates = []
    for search_id, ((name, span), ranks) in enumerate(ranks_by_search.items()):
        value = f"double(`{name}`)"
        case_branches[value] += _bucket_case_sql(
            value,
            span,
            range_hints.get(name, span[:2]),
            first_bucket=search_id * stride,
        )
        predicates += [
            f"search = {search_id} AND {rank - span.below} BETWEEN end - size AND end - 1"
            for rank in ranks
        ]
    stack_args = ", ".join(
        f"CASE {cases} END, {value}" for value, cases in case_branches.items()
    )
    matched_buckets = (
        rows.selectExpr(
            f"stack({len(case_branches)}, {stack_args}) AS (bucket, value)",
            f"{weight_col} AS weight",
        )
        .filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("sum(weight) AS size"),
        )
        .selectExpr("*", f"bucket div {stride} AS search")
        .selectExpr("*", "sum(size) OVER (PARTITION BY search ORDER BY bucket) AS end")
        .filter(" OR ".join(predicates))
        .collect()
    )

    narrowed, search_keys = {}, list(ranks_by_search)
    for row in matched_buckets:
        name, span = search_keys[row.search]
        bucket = Span(row.low, row.high, row.size, span.below + row.end - row.size)
        narrowed |= {
            (name, rank): bucket
            for rank in ranks_by_search[name, span]
            if 0 <= rank - bucket.below < bucket.size
        }
    if narrowed.keys() != spans.keys():
        raise ValueError(
            "The rows don't have the stated extents; they may have changed between two passes"
        )
    return narrowed


def _bucket_case_sql(
    value: str, span: Span, bucket_range: tuple[float, float], first_bucket: int
) -> str:
    """Build the SQL WHEN clause that assigns the values in `span` to buckets.

    Each endpoint of `bucket_range` gets its own bucket, including the values beyond it, so every pass makes progress.
    """
    low, high, start, end = (
        f"double('{bound}')" for bound in (span.low, span.high, *bucket_range)
    )
    return f"""
        WHEN {value} >= {low} AND {value} <= {high} THEN {first_bucket} + CASE
            WHEN {value} <= {start} THEN 0
            WHEN {value} >= {end} THEN {BUCKETS + 2}
            ELSE 1 + floor(({value} - {start}) / ({end} - {start}) * {BUCKETS})
        END"""
