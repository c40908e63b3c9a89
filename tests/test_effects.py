"""Tests for the additive models on fourteen ratings, with expected values derived using exact fractions."""

import re
from collections import OrderedDict
from datetime import UTC, datetime

import numpy as np
import pytest

from halfstar.models import refits, sweeps
from halfstar.models.effects import (
    EffectModel,
    TrainingData,
    fit_four_effects,
    fit_movie_user,
)
from halfstar.models.evaluation import score, score_stepwise
from halfstar.operators import skew
from halfstar.plans import predictions
from halfstar.plans.tuning import (
    ChainedSearchResult,
    refit_four_effects,
    write_leaderboard,
)
from halfstar.session import settings
from halfstar.sources.tables import read_tables
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    physical_plan,
    recorded_plans,
    rows,
)

MOVIES = [
    (10, "Alpha (1995)", "Action|War"),
    (20, "Beta (1995)", "Comedy"),
    (30, "Gamma (1998)", "Action|Comedy|Sci-Fi"),
    (40, "Delta (1930)", "Western"),
]
TRAIN = {
    1: {10: 5.0, 20: 3.0, 40: 4.0},
    2: {10: 4.0, 30: 2.0},
    3: {20: 2.5, 30: 1.0, 40: 3.0},
    4: {10: 4.5, 20: 4.0},
}
HOLDOUT = [(1, 30, 3.0, 0), (2, 20, 3.5, 0), (3, 10, 3.5, 0), (4, 40, 4.5, 0)]


@pytest.fixture(scope="module")
def movies(table):
    return table("movies", MOVIES)


@pytest.fixture(scope="module")
def holdout(table):
    return table("ratings", HOLDOUT)


@pytest.fixture(scope="module")
def training(table, movies):
    return TrainingData.of(
        table(
            "ratings",
            [(user, *entry, 0) for user in TRAIN for entry in TRAIN[user].items()],
        ),
        movies,
    )


@pytest.fixture(scope="module")
def final_model(training):
    return fit_four_effects(training)


def approx(expected):
    return pytest.approx(expected, abs=1e-6)


def collect_last_column(df):
    return [row[-1] for row in rows(df)]


def test_unpenalized_models(training, holdout):
    model = fit_movie_user(training)
    assert collect_last_column(model.effects["movie"]) == approx(
        [1.2, -0.133333, -1.8, 0.2]
    )
    assert collect_last_column(model.effects["user"]) == approx(
        [0.277778, 0, -0.555556, 0.416667]
    )
    assert collect_last_column(
        score_stepwise(model, holdout).drop("n_scored")
    ) == approx([0.634429, 1.044164, 0.731906])


def test_penalty_shrinks_both_effects(training, holdout):
    model = fit_movie_user(training, 1)
    assert collect_last_column(model.effects["movie"]) == approx(
        [0.9, -0.1, -1.2, 0.133333]
    )
    assert collect_last_column(model.effects["user"]) == approx(
        [0.291667, -0.1, -0.558333, 0.366667]
    )
    assert score(model.predict(holdout)).first().rmse == approx(0.509936)


def test_final_predictions(final_model, holdout, movies, folder):
    averaged = final_model.averaged_over_genres(movies).predict(holdout)
    assert collect_last_column(averaged) == approx(
        [2.549102, 3.255410, 3.568057, 3.526717]
    )
    written = predictions.write_predictions(final_model, holdout, movies, folder).table(
        "predictions"
    )
    assert rows(written) == [(1, 30, 2.5), (2, 20, 3.5), (3, 10, 3.5), (4, 40, 3.5)]


def test_saved_model_is_loaded_without_refitting(final_model, folder):
    final_model.save(folder)
    deployed = EffectModel.deploy(folder, lambda: pytest.fail("fitted again"))
    assert deployed.penalty == 14
    assert_same_rows(deployed.as_rows(), final_model.as_rows())


def test_chained_search_freezes_year_and_genre_but_refits_all_effects(
    training, holdout, movies, folder
):
    search = ChainedSearchResult.run(training, holdout)
    assert (search.two_effects.penalty, search.four_effects.penalty) == (2.25, 3)
    assert search.two_effects.curve.filter("lam = 2.25").first().rmse == approx(
        0.465447
    )
    assert search.four_effects.curve.filter("lam = 3").first().rmse == approx(0.627448)
    unfrozen_curve = sweeps.four_effect_curve(search.cells)
    assert sweeps.best_penalty(unfrozen_curve) == 20
    assert unfrozen_curve.filter("lam = 14").first().rmse == approx(0.484098)

    refit_four_effects(training, holdout, movies, search, folder)
    leaderboard = write_leaderboard(training, holdout, search, folder / "board")
    assert leaderboard.row_counts == {
        "leaderboard": 5,
        "two_effect_curve": 41,
        "four_effect_curve": 21,
    }
    assert (folder / "model").current().row_counts == {
        "movie": 4,
        "user": 4,
        "year": 3,
        "genre": 5,
    }
    reported_rmse = (folder / "scores").current().notes["rmse"]
    assert leaderboard.table("leaderboard").filter(
        "model_no = 5"
    ).first().rmse == pytest.approx(reported_rmse, abs=1e-12)


def test_best_penalty_skips_null_rmse_and_picks_smallest_on_tie(table):
    curve = table(
        "lam double, rmse double", [(2.0, 1.0), (0.0, None), (1.0, 1.0 + 2**-52)]
    )
    assert sweeps.best_penalty(curve) == 1
    assert collect_last_column(sweeps.mark_best(curve)) == [False, True, False]


def test_no_penalty_is_marked_best_without_scorable_rows(training, table):
    cold_start_holdout = table("ratings", [(9, 10, 3.0, 0), (1, 99, 3.0, 0)])
    search = ChainedSearchResult.run(training, cold_start_holdout)
    assert set(rows(sweeps.mark_best(search.two_effects.curve).drop("lam"))) == {
        (None, 0, False)
    }
    assert rows(search.four_effects.curve) == [(lam, None, 0) for lam in range(21)]
    assert (search.two_effects.penalty, search.four_effects.penalty) == (0, 0)


def test_larger_grid_adds_no_scan_join_or_shuffle(spark, sample):
    ratings, holdout = read_tables(spark, sample, "ratings", "holdout_ratings")
    training = TrainingData.of(ratings)
    small_grid_plan, large_grid_plan = (
        physical_plan(sweeps.sweep_movie_user(training, holdout, range(size)))
        for size in (5, 60)
    )
    for operator in ("FileScan", "Join", "Exchange"):
        assert small_grid_plan.count(operator) == large_grid_plan.count(operator)
    assert "ts:bigint" not in large_grid_plan


def test_backtest_skips_years_without_ratings(table):
    def timestamp_in_year(year):
        return int(datetime(year, 6, 1, tzinfo=UTC).timestamp())

    ratings = [
        (1, 1, 4.0, timestamp_in_year(2000)),
        (2, 1, 2.0, timestamp_in_year(2001)),
        (1, 1, 5.0, timestamp_in_year(2065)),
    ]
    assert rows(refits.backtest(table("ratings", ratings), 1)) == [
        (2001, 1, 1, 0, None),
        (2065, 2, 1, 1, 1.5),
    ]


def test_backtest_matches_reference_over_two_thousand_years(table):
    rng = np.random.default_rng(0)
    years, users, movies, half_stars = np.arange(4_000) // 2, *rng.integers(
        [[300], [40], [10]], size=(3, 4_000)
    )
    ts = years.astype("datetime64[Y]").astype("datetime64[s]").astype(int) + 1
    expected = []
    for year in range(1, 2_000):
        is_train = years < year
        residuals = half_stars / 2 - half_stars[is_train].mean() / 2
        is_scored = years == year
        for keys in (movies, users):
            counts = np.bincount(keys, is_train)
            residuals -= (np.bincount(keys, residuals * is_train) / (counts + 14))[keys]
            is_scored &= counts[keys] > 0
        rmse = (
            pytest.approx(np.sqrt(np.mean(residuals[is_scored] ** 2)))
            if is_scored.any()
            else None
        )
        expected.append((1970 + year, is_train.sum(), 2, is_scored.sum(), rmse))
    assert (
        rows(
            refits.backtest(
                table("ratings", zip(users, movies, half_stars / 2, ts, strict=True))
            )
        )
        == expected
    )


def test_both_searches_share_one_movie_join_and_sample_each_key_once(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(skew, "_known_hot_keys", OrderedDict())
    ratings, holdout, movies = read_tables(
        spark, sample, "ratings", "holdout_ratings", "movies"
    )
    training = TrainingData.of(ratings, movies)
    with settings(spark, NO_BROADCAST):
        with recorded_plans() as search_plans:
            ChainedSearchResult.run(training, holdout)
        with recorded_plans() as refit_plans:
            fit_four_effects(training)
    movie_joins = [
        re.findall(r"Join \[movie_id#\d+L, _slice", plan) for plan in search_plans
    ]
    assert sum(map(len, movie_joins)) == 2
    assert any("Sample" in plan for plan in search_plans)
    assert not any("Sample" in plan for plan in refit_plans)
