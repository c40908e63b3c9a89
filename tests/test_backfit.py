"""Tests that the joint fit processes users in blocks and converges to the ridge solution."""

import numpy as np
import pytest

from halfstar.models.backfit import fit_jointly
from halfstar.operators import blocks
from halfstar.session import settings
from halfstar.sources.tables import read_table
from tests.helpers import NO_BROADCAST, recorded_plans, rows, write_rows


@pytest.mark.parametrize("n_of_one_user", [0, 300])
def test_iterations_join_only_hot_user_ratings(
    spark, tmp_path, monkeypatch, n_of_one_user
):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BLOCK", 200)
    rng = np.random.default_rng(0)
    users = np.r_[np.arange(400) % 100, np.zeros(n_of_one_user, int)]
    movies = rng.integers(20, size=len(users))
    ratings = rng.integers(1, 11, len(users)) / 2
    write_rows(
        tmp_path / "ratings.parquet",
        "ratings",
        list(zip(users, movies, ratings, users, strict=True)),
    )
    with settings(spark, NO_BROADCAST), recorded_plans() as plans:
        model, solution = fit_jointly(read_table(spark, str(tmp_path), "ratings"))
    iteration_plans = [plan for plan in plans if "echo" in plan]
    assert len(iteration_plans) == solution.iterations > 1
    assert all(
        ("movie_id:bigint" in plan) == (n_of_one_user > 0) for plan in iteration_plans
    )

    design = np.c_[np.eye(20)[movies], np.eye(100)[users]]
    expected = np.linalg.solve(
        design.T @ design + 14 * np.eye(120), design.T @ (ratings - ratings.mean())
    )
    np.testing.assert_allclose(
        [effect for *_, effect in rows(model.by_id())], expected, atol=5e-4
    )
