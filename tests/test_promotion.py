"""Tests that model promotion requires a lower holdout RMSE and is atomic and idempotent."""

from pathlib import Path

import pytest

from halfstar.operators.digest import content_digest
from halfstar.plans.promotion import ModelRegistry
from tests.helpers import rows, stop_before_commit

MOVIES = [(1, "Alpha (1995)", "Drama|War"), (2, "Beta", None), (3, "Gamma (2001)", "")]
# With all ratings equal, the current model predicts exactly 3.
HISTORY = [
    (1, 1, 3.0, 10),
    (2, 1, 3.0, 10),
    (2, 2, 3.0, 10),
    (2, 3, 3.0, 10),
    (1, 3, 3.0, 10),
    (3, 3, 3.0, None),
]
HOLDOUT = [(1, 2, 5.0, 30)]
PRAISE = (1, 2, 2, 5.0, 20, None)
SCORN = (2, 2, 2, 0.5, 15, None)


@pytest.fixture
def registry(folder):
    return ModelRegistry(folder)


@pytest.fixture
def retrain(registry, table):
    def run(feed, holdout=HOLDOUT, history=HISTORY):
        inputs = {
            "ratings": history,
            "rating_feed": feed,
            "holdout_ratings": holdout,
            "movies": MOVIES,
        }
        return {
            row.model: row
            for row in registry.retrain(*map(table, inputs, inputs.values())).collect()
        }

    return run


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("*")}


def test_better_model_is_promoted_atomically_and_idempotently(
    registry, retrain, folder, table
):
    first = retrain([SCORN])
    assert (
        first["current"].rmse,
        first["current"].is_live,
        first["candidate"].is_live,
    ) == (2.0, True, False)

    for step in ("models", "decisions"):
        with stop_before_commit(step):
            retrain([SCORN, PRAISE])
        assert registry.live().mu == 3.0

    second = retrain([SCORN, PRAISE])
    assert (second["current"].is_live, second["candidate"].is_live) == (False, True)
    assert second["current"].version == first["current"].version
    versions = list(registry.models.versions())
    assert {version.name for version in versions} == {
        row.version for row in [*first.values(), *second.values()]
    }
    assert [set(version.schemas) for version in versions] == 3 * [
        {"movie", "user", "year", "genre"}
    ]

    live_model = registry.live().averaged_over_genres(table("movies", MOVIES))
    ((*_, predicted),) = rows(live_model.predict(table("ratings", HOLDOUT)))
    assert 5.0 - predicted == pytest.approx(second["candidate"].rmse)

    mtimes_before = get_file_mtimes(folder)
    assert retrain([PRAISE, SCORN]) == second
    assert get_file_mtimes(folder) == mtimes_before


def test_evaluation_excludes_training_and_cold_start_rows_of_either_model(retrain):
    deletes = [
        (3, 1, 3, None, 10, None),
        (4, 3, 3, None, 0, None),
        (5, 1, 2, None, 20, None),
    ]
    new_user_rating = (6, 4, 1, 4.0, 20, None)
    in_both = (1, 1)
    in_current = (1, 3)
    in_candidate = (4, 1)
    deleted_user = (3, 1)
    new_user = (4, 2)
    excluded = [
        (*pair, 1.0, 30)
        for pair in (in_both, in_current, in_candidate, deleted_user, new_user)
    ]
    result = retrain([*deletes, new_user_rating], holdout=2 * HOLDOUT + excluded)
    assert result["current"][1:5] == (6, 3.0, 2, 2.0)
    assert result["candidate"][1:4] == (5, 3.2, 2)


def test_current_model_stays_live_on_rmse_tie(retrain):
    assert [(row.rmse, row.is_live) for row in retrain([]).values()] == [
        (2.0, True),
        (2.0, False),
    ]


def test_current_model_stays_live_when_no_rows_can_be_scored(retrain):
    result = retrain([PRAISE], history=[])
    assert [row[1:6] for row in result.values()] == [
        (0, None, 0, None, True),
        (1, 5.0, 0, None, False),
    ]


def test_digest_is_sensitive_to_duplicates_and_nulls_but_not_row_order(table):
    def digest(*records):
        return content_digest(table("a bigint, b bigint", records))

    assert digest((1, 2), (3, 4)) == digest((3, 4), (1, 2))
    datasets = [
        [],
        [(1, None)],
        [(None, 1)],
        [(1, 2), (1, 2), (3, 4)],
        [(1, 2), (3, 4), (3, 4)],
    ]
    assert len({digest(*records) for records in datasets}) == len(datasets)
