"""Tests for the factor model against a reference that solves each user and movie separately."""

import numpy as np
import pytest

from halfstar.models import factors
from halfstar.models.effects import TrainingData
from halfstar.operators import blocks
from halfstar.session import settings
from halfstar.sources.tables import read_table
from tests.helpers import NO_BROADCAST, recorded_plans, write_rows


def solve_reference_factors(residuals, fixed_factors, config):
    solved_factors = {}
    for key in {key for key, _, _ in residuals}:
        key_residuals = [
            (other_key, residual)
            for row_key, other_key, residual in residuals
            if row_key == key
        ]
        gram = np.diag([config.bias_penalty] + [config.vector_penalty] * config.rank)
        rhs = np.zeros(config.rank + 1)
        for other_key, residual in key_residuals:
            if other_key is None:
                gram[0, 0] += 1
                continue
            bias, *vector, variance = fixed_factors[other_key]
            features = np.array([1, *vector])
            gram += np.outer(features, features) + np.diag(
                [0] + [variance] * config.rank
            )
            rhs += features * (residual - bias)
        inverse = np.linalg.inv(gram)
        solved_factors[key] = [
            *(inverse @ rhs),
            config.noise * np.diag(inverse)[1:].mean(),
        ]
    return solved_factors


@pytest.mark.parametrize(
    "irregular",
    [[], [(0, n % 40, 4.0, 0) for n in range(300)] + [(10**10, None, 1.0, 0)]],
)
def test_blockwise_fit_matches_reference_solution(spark, table, monkeypatch, irregular):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BLOCK", 200)
    rng = np.random.default_rng(0)
    columns = (
        rng.integers(-50, 50, 900) * 10**10,
        rng.geometric(0.08, 900),
        rng.integers(1, 11, 900) / 2,
    )
    records = [(*row, 0) for row in zip(*columns, strict=True)] + irregular
    ratings = table("ratings", records)
    config = factors.FactorSettings(rank=2, iterations=2)
    with settings(spark, NO_BROADCAST):
        model = factors.FactorModel.fit(ratings, config)

    movies = {
        key: values
        for key, *values in factors._init_movie_factors(
            TrainingData.of(ratings), config
        ).collect()
    }
    for _ in range(config.iterations):
        users = solve_reference_factors(
            [(user, movie, rating - model.mu) for user, movie, rating, _ in records],
            movies,
            config,
        )
        movies = solve_reference_factors(
            [(movie, user, rating - model.mu) for user, movie, rating, _ in records],
            users,
            config,
        )
    for actual, expected in (
        (model.users.collect(), users),
        (model.movies.collect(), movies),
    ):
        assert len(actual) == len(expected)
        np.testing.assert_allclose(
            [row[1:] for row in actual], [expected[row[0]] for row in actual], atol=1e-5
        )


def test_extra_iterations_do_not_rescan_ratings(spark, tmp_path):
    write_rows(
        tmp_path / "ratings.parquet",
        "ratings",
        [(n % 50, n % 7, 1 + n % 5, 0) for n in range(200)],
    )
    scan_counts = []
    for iterations in (1, 3):
        with recorded_plans() as plans:
            config = factors.FactorSettings(iterations=iterations)
            factors.FactorModel.fit(read_table(spark, str(tmp_path), "ratings"), config)
        scan_counts.append(sum("rating:double" in plan for plan in plans))
    assert 0 < scan_counts[0] == scan_counts[1]
