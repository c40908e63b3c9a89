"""Tests for latent factor recommendations and user clustering."""

import numpy as np
import pytest
from halfstar.models.audiences import cluster_users
from halfstar.models.evaluation import score
from halfstar.models.factors import FactorModel, FactorSettings
from halfstar.models.trees import ForestModel
from halfstar.sources.tables import read_table
from tests.helpers import load, rows


def test_factor_model_recommends_top_unrated_movies(spark, odd):
    ratings = read_table(spark, odd, "ratings")
    model = FactorModel.fit(ratings, FactorSettings(rank=2, iterations=2))
    rated_pairs = set(rows(ratings.select("user_id", "movie_id")))
    movies = model.movies.collect()
    expected = []
    for user in sorted(model.users.collect()):
        preds = {
            movie.movie_id: model.mu
            + user.bias
            + movie.bias
            + user.f1 * movie.f1
            + user.f2 * movie.f2
            for movie in movies
            if (user.user_id, movie.movie_id) not in rated_pairs
        }
        for rank, movie_id in enumerate(
            sorted(preds, key=preds.get, reverse=True)[:10], 1
        ):
            expected.append(
                (user.user_id, rank, movie_id, pytest.approx(min(5, preds[movie_id])))
            )
    assert rows(model.recommend(ratings)) == expected


def test_cluster_users_handles_over_five_thousand_genres(spark):
    genres_expr = "'Camp ' || id % 4 || '|Label ' || id AS genres"
    movies = spark.range(5_000).selectExpr(
        "id AS movie_id", "'A' AS title", genres_expr
    )
    ratings = spark.range(20_000).selectExpr(
        "id div 40 AS user_id",
        "id % 5000 AS movie_id",
        "IF(user_id % 4 = movie_id % 4, 5D, 2D) AS rating",
    )
    clusters = cluster_users(ratings, movies, k=4)
    cluster_group_pairs = rows(
        clusters.members.selectExpr("cluster_no", "user_id % 4").distinct()
    )
    assert [sorted(ids) for ids in zip(*cluster_group_pairs, strict=True)] == [
        [0, 1, 2, 3]
    ] * 2
    assert clusters.centers.count() == 4 * 5_004


@pytest.mark.parametrize("n_tastes", [1, 3, 8])
def test_rare_preference_profiles_form_separate_clusters(table, n_tastes):
    neutral = [(user, 1, 3.0, 0) for user in range(100, 400)]
    outliers = [
        (user, movie, 1.0 + (movie == 1) / 8**user, 0)
        for user in range(n_tastes - 1)
        for movie in (1, 2)
    ]
    clusters = cluster_users(
        table("ratings", neutral + outliers), table("movies", [(1, "A", "War")])
    )
    assert rows(clusters.members.select("cluster_no").distinct()) == list(
        zip(range(n_tastes))
    )
