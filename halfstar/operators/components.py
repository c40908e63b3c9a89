"""Connected components by iterative graph contraction, for graphs of any size and shape."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from halfstar.operators.joins import lookup_join
from halfstar.session import create_local_df
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

_PASSES_PER_ORDER = 3
_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node connected to another by `edges` (`a` and `b`, both bigint).

    A component is labeled with the id of one of its nodes. In each iteration, every node merges into whichever of
    itself and its neighbors has the lowest hash, until no edges remain. The hash seed stays fixed for a few
    iterations so that a hub absorbs all its neighbors, then changes so that even a long chain shrinks by a constant
    fraction. The number of tasks and files per iteration decreases as the graph shrinks.
    """
    next_edges = _deduplicate_edges(edges)
    to_release = []
    merge_history = []
    for iteration in itertools.count():
        current_edges, metrics = materialize_with_metrics(next_edges, n=count("*"))
        release(*to_release)
        if not metrics["n"]:
            break
        n_tasks = 1 + metrics["n"] // _EDGES_PER_TASK
        component_expr = f"min_by(neighbor, xxhash64({iteration // _PASSES_PER_ORDER}, neighbor)) AS component"
        neighbors = current_edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbor)"
        )
        merge_history.append(
            materialize(
                neighbors.groupBy("node").agg(expr(component_expr)).coalesce(n_tasks)
            )
        )
        next_edges = current_edges
        to_release = [current_edges]
        for endpoint in ("a", "b"):
            relabeled = lookup_join(
                next_edges,
                merge_history[-1].withColumnRenamed("node", endpoint),
                endpoint,
                keys_as_in=current_edges,
            )
            next_edges = relabeled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        next_edges = _deduplicate_edges(next_edges).coalesce(n_tasks)

    labels = (
        merge_history.pop()
        if merge_history
        else create_local_df(edges.sparkSession, [], "node bigint, component bigint")
    )
    for merges in reversed(merge_history):
        resolved = lookup_join(merges, labels.toDF("component", "final"), "component")
        old_labels = labels
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
        release(old_labels, merges)
    release(current_edges)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
