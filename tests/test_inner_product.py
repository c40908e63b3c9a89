"""Tests that top-k inner product search prunes most pairs and still matches brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar.operators import inner_product
from tests.helpers import rows


def test_equal_norm_items_are_pruned_by_direction(monkeypatch):
    rng = np.random.default_rng(0)
    queries, items = rng.normal(size=(20_000, 3)), rng.normal(size=(10_000, 3))
    items /= np.linalg.norm(items, axis=1, keepdims=True)
    queries[0] = 0
    scores = queries[:300] @ items.T
    excluded = [
        (query, item_idx)
        for query in range(1, 300, 30)
        for item_idx in np.argsort(-scores[query])[: query // 3]
    ]
    excluded += [(2, item_idx) for item_idx in range(3, len(items))]
    scores[tuple(zip(*excluded, strict=True))] = -np.inf

    generate_candidates = inner_product._worth_scoring
    candidate_groups = set()

    def record_candidates(*args):
        for query_indices, item_indices in generate_candidates(*args):
            candidate_groups.add(
                (
                    query_indices[0],
                    item_indices[0],
                    len(query_indices) * len(item_indices),
                )
            )
            yield query_indices, item_indices

    monkeypatch.setattr(inner_product, "_worth_scoring", record_candidates)
    hits = inner_product._top_k_in_page(
        pa.table(
            {
                "query": range(len(queries)),
                "vector": queries.tolist(),
                "to_beat": [np.inf] * len(queries),
            }
        ),
        pa.table(list(np.transpose(excluded)), ["query", "slot"]),
        pa.table({"item": range(len(items)), "vector": items.tolist()}),
        5,
    )
    expected = [
        [item for item in np.argsort(-row, kind="stable")[:5] if row[item] > -np.inf]
        for row in scores
    ]
    assert [
        [hit["item"] for hit in query_hits] for query_hits in hits[:300].to_pylist()
    ] == expected
    assert sum(n_pairs for *_, n_pairs in candidate_groups) < 0.15 * len(queries) * len(
        items
    )


@pytest.mark.parametrize("items_per_page", [1, 10])
def test_preserves_extra_query_columns(table, monkeypatch, items_per_page):
    monkeypatch.setattr(inner_product, "ITEMS_PER_PAGE", items_per_page)
    actual = inner_product.top_inner_products(
        table(
            "query bigint, vector array<double>, label string",
            [(1, [1.0], "up"), (2, [-1.0], None)],
        ),
        table(
            "item bigint, vector array<double>", [(7, [3.0]), (8, [2.0]), (9, [-1.0])]
        ),
        table("query bigint, item bigint", [(1, 7), (None, 9), (3, 8)]),
        1,
    )
    assert rows(actual) == [(1, 1, 8, 2.0, "up"), (2, 1, 9, 1.0, None)]
