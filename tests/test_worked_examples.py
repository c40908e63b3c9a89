"""Query tests on small inputs with hand-calculated expected results."""

import pytest

from halfstar.queries import effects, exploration, profiling, submissions, tuning
from tests.helpers import rows, write_rows

LAST_SECOND_OF_2009 = 1_262_303_999


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on input tables passed as keyword arguments."""

    def run_query(query, **tables):
        for name, records in tables.items():
            write_rows(tmp_path / f"{name}.parquet", name, records)
        return [pytest.approx(row) for row in rows(query(spark, str(tmp_path)))]

    return run_query


def test_rating_data_audit_counts_failures_per_check(ask):
    movies = [(1, "A (1999)", "War"), (2, "No year", "War"), (3, "C (2001)", "")]
    ratings = [
        (1, 1, 4.0, None),
        (1, 1, 4.0, None),
        (1, 1, 0.0, 0),
        (1, 2, 3.0, 5),
        (2, 2, 3.0, 5),
        (1, 3, 3.0, 5),
    ]
    result = ask(
        profiling.rating_data_audit,
        movies=movies,
        ratings=ratings,
        holdout_ratings=[(1, 9, 3.25, 5)],
    )
    checks = [
        "no_genres",
        "no_time",
        "no_year",
        "off_scale",
        "repeated_pair",
        "repeated_row",
        "unlisted_movie",
    ]
    failure_counts = {
        ("holdout_ratings", 1): [0, 0, 0, 1, 0, 0, 1],
        ("ratings", 6): [1, 3, 2, 1, 2, 1, 0],
    }
    assert result == [
        (name, *check, n)
        for (name, n), counts in failure_counts.items()
        for check in zip(checks, counts, strict=True)
    ]


def test_rating_by_movie_age(ask):
    """Movie 1 has a mean of 3, including its rating with no valid timestamp."""
    movies = [(1, "A (2010)", None), (2, "B (2009)", None), (3, "No year", None)]
    ratings = [
        (1, 1, 5.0, LAST_SECOND_OF_2009),
        (2, 1, 3.5, LAST_SECOND_OF_2009 + 1),
        (3, 1, 0.5, 0),
    ]
    ratings += [(1, 2, 2.5, LAST_SECOND_OF_2009), (1, 3, 1.0, LAST_SECOND_OF_2009)]
    assert ask(exploration.rating_by_movie_age, movies=movies, ratings=ratings) == [
        (-1, 1, 5, 2),
        (0, 2, 3, 0.25),
    ]


def test_score_submissions(ask):
    """Submission `a` predicts a mean of 3 for the pair rated 4 and 1; a NaN invalidates its other labelled pair."""
    labels = [(1, 1, 4.0, 0), (1, 1, 1.0, 0), (2, 1, 3.0, 0)]
    predictions = [
        ("a", 1, 1, 2.0),
        ("a", 1, 1, 2.0),
        ("a", 1, 1, 5.0),
        ("a", 2, 1, 3.0),
        ("a", 2, 1, float("nan")),
    ]
    predictions += [("A", 7, 7, None), ("A", 7, 7, 1.0)]
    result = ask(
        submissions.score_submissions,
        holdout_ratings=labels,
        submitted_predictions=predictions,
    )
    assert result == [("A", 0, 3, 1, None, None), ("a", 2, 1, 0, 2.5**0.5, 1.5)]


def test_cross_validation(ask):
    """Each rating falls in its own fold and is predicted from the other three."""
    ratings = [(0, 0, 5.0, 0), (0, 1, 3.0, 0), (2, 0, 3.0, 0), (2, 1, 3.0, 0)]
    rmse_curve = ask(tuning.cross_validated_lambda, ratings=ratings)
    assert rmse_curve[0] == (0, ((2**2 + 1**2 + 2**2 + 1**2) / 4) ** 0.5, 4, False)
    assert rmse_curve[4] == (
        1,
        ((2**2 + (8 / 9) ** 2 + (11 / 9) ** 2 + (1 / 9) ** 2) / 4) ** 0.5,
        4,
        False,
    )


def test_cold_start_predictions(ask):
    """With 14 ratings per key, each effect is half the residual: 1, 1/2, 1/4 and 1/8 above a global mean of 3."""
    movies = [
        (1, "A (1990)", "War"),
        (2, "B (2000)", "Noir"),
        (3, "New (1990)", "War|Unheard of"),
    ]
    ratings = [(1, 1, 5.0, 0), (2, 2, 1.0, 0)] * 14
    requests = [(1, 1, 1, 0), (2, None, 1, 0), (3, 2, 3, 0), (4, 9, 9, 0)]
    assert ask(
        effects.cold_start_predictions,
        movies=movies,
        ratings=ratings,
        prediction_requests=requests,
    ) == [
        (1, True, True, 4.875),
        (2, False, True, 4.375),
        (3, True, False, 3 - 1 / 2 + 1 / 4 + 1 / 16),
        (4, False, False, 3),
    ]
