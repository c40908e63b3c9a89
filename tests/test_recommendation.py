"""Tests comparing top-k recommendations and inner product search with brute-force scoring."""

import re

import numpy as np
import pytest

from halfstar.models import charts
from halfstar.operators import inner_product
from tests.helpers import rows


def test_recommends_lower_ranked_movies_when_top_movies_are_already_rated(table):
    rng = np.random.default_rng(0)
    scores = {movie: float(rng.integers(40)) for movie in range(150)}
    ranked = sorted(scores, key=lambda movie: (-scores[movie], movie))
    histories = [ranked[:n] for n in (1, 52, 53, 62, 100, 145, 150)] + [
        ranked[::2],
        ranked[3:],
        ranked[-1:] * 99,
    ]
    ratings = [
        (user, movie) for user, history in enumerate(histories) for movie in history
    ]
    recommendations = charts.recommend_top_unrated(
        table("user_id bigint, movie_id bigint", ratings),
        table("movie_id bigint, score double", scores.items()),
    )
    assert rows(recommendations) == [
        (user, rank, movie, scores[movie])
        for user, history in enumerate(histories)
        for rank, movie in enumerate(
            [movie for movie in ranked if movie not in history][:10], 1
        )
    ]


def test_paged_inner_product_search_matches_brute_force(table, monkeypatch):
    monkeypatch.setattr(inner_product, "ITEMS_PER_PAGE", 8)
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(30, 3))
    items = rng.normal(size=(70, 3)) * rng.random((70, 1))
    excluded = rng.random((30, 70)) < 0.2
    excluded[0], excluded[1, 3:] = True, True
    scores = queries @ items.T
    expected = [
        (query, rank, item, pytest.approx(scores[query, item]))
        for query in range(30)
        for rank, item in enumerate(
            [item for item in np.argsort(-scores[query]) if not excluded[query, item]][
                :5
            ],
            1,
        )
    ]
    result_df = inner_product.top_inner_products(
        table("query bigint, vector array<double>", enumerate(queries.tolist())),
        table("item bigint, vector array<double>", enumerate(items.tolist())),
        table("query bigint, item bigint", np.argwhere(excluded).tolist() * 2),
        5,
    )
    assert rows(result_df) == expected
