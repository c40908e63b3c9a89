"""Tests comparing the jointly fitted models with dense least-squares solutions."""

import numpy as np
import pandas as pd
import pytest

from halfstar.analysis.submissions import fit_blend_weights
from halfstar.models.backfit import fit_jointly
from halfstar.operators import linear
from halfstar.queries import effects, submissions
from tests.helpers import load, rows, run_sql

EXAMPLES_SCHEMA = (
    "terms array<struct<feature: string, x: double>>, n bigint, total double"
)


def solve_dense_ridge(design, targets, penalty=14):
    matrix = np.asarray(design, dtype=float)
    weights = np.linalg.solve(
        matrix.T @ matrix + penalty * np.eye(matrix.shape[1]),
        matrix.T @ np.asarray(targets),
    )
    return pd.Series(weights, design.columns)


def fit_joint_effects(ratings):
    design = pd.concat(
        {
            entity: pd.get_dummies(ratings[f"{entity}_id"])
            for entity in ("movie", "user")
        },
        axis=1,
    )
    return (
        solve_dense_ridge(design, ratings.rating - ratings.rating.mean()),
        design.sum(),
    )


def test_backfitted_effects_are_within_reported_error_bound(spark, data, folder):
    expected, counts = fit_joint_effects(load(data, "ratings"))
    fitted = rows(effects.backfit_effects(spark, data, folder.path))
    assert [row[:3] for row in fitted] == [(*key, n) for key, n in counts.items()]
    report = folder.current().notes
    assert (
        abs(expected - [row[3] for row in fitted]).max()
        <= report["error_bound"]
        <= 0.001
    )
    assert report["iterations"] > 0
    assert report["last_change"] > 0


def test_backfitting_converges_with_collinear_effects(table):
    """Alternating updates would change these effects by under 0.002 per iteration while the error is still 0.5."""
    ratings = table(
        "ratings",
        [(1, 1, 5.0, 0)] * 20_000 + [(user, 2, 2.0, 0) for user in range(2, 42)] * 500,
    )
    model, solver = fit_jointly(ratings)
    fitted = [
        row[-1] for entity in ("movie", "user") for row in rows(model.effects[entity])
    ]
    assert abs(fit_joint_effects(ratings.toPandas())[0] - fitted).max() < 0.001
    assert solver.iterations <= 3


def test_blend_weights_match_ridge_solution(spark, data):
    labels = load(data, "holdout_ratings").set_index(["user_id", "movie_id"]).rating
    predictions = run_sql(submissions.HALF_STAR_SUBMISSIONS_SQL, data).to_pandas()
    by_pair = predictions.pivot(
        index=["user_id", "movie_id"], columns="predictor", values="mean_guess"
    )
    design = (by_pair.reindex(labels.index) - labels.mean()).fillna(0)
    centered_labels = labels - labels.mean()
    weights = solve_dense_ridge(design, centered_labels)
    rmse = pytest.approx(
        np.sqrt(((centered_labels - design @ weights) ** 2).mean()), abs=1e-10
    )
    expected = [
        (name, pytest.approx(weight, abs=1e-10), rmse)
        for name, weight in sorted(weights.items())
    ]
    assert rows(submissions.blend_submissions(spark, data)) == expected


def test_blend_handles_empty_labels_or_predictions(table):
    predictions = table("submitted_predictions", [("a", 1, 1, 3.0)])
    labels = table("ratings", [(1, 1, 3.0, 0)])
    assert rows(fit_blend_weights(predictions, labels.limit(0), 14)) == [
        ("a", 0.0, None)
    ]
    assert rows(fit_blend_weights(predictions.limit(0), labels, 14)) == []


def test_ridge_weights_are_independent_of_block_size(table):
    examples = table(
        EXAMPLES_SCHEMA,
        [
            ([("a", 1.0), ("b", 2.0)], 3, 4.0),
            ([("b", -1.0), ("c", 1.0)], 1, 2.0),
            ([("a", 0.5)], 9, -1.0),
            ([], 2, 1.0),
        ],
    )
    design = pd.DataFrame(
        [[1, 2, 0]] * 3 + [[0, -1, 1]] + [[0.5, 0, 0]] * 9, columns=list("abc")
    )
    expected = solve_dense_ridge(design, [4 / 3] * 3 + [2] + [-1 / 9] * 9, 2).to_dict()
    for block_size in (2, 3):
        assert dict(
            linear.fit_ridge(examples, 2.0, block_size).collect()
        ) == pytest.approx(expected, abs=1e-10)


def test_ridge_handles_over_a_thousand_features(table):
    rng = np.random.default_rng(0)
    features = [{f"year {n % 7}": 1.0, f"rare {n}": 1.0} for n in range(1_200)]
    targets = rng.normal(size=len(features))
    records = [
        (list(terms.items()), 1, target)
        for terms, target in zip(features, targets, strict=True)
    ]
    weights = linear.fit_ridge(table(EXAMPLES_SCHEMA, records), 14)
    expected = solve_dense_ridge(pd.DataFrame(features).fillna(0), targets).to_dict()
    assert dict(weights.collect()) == pytest.approx(expected, abs=1e-9)


def test_conjugate_gradient_raises_at_max_iterations(table):
    system = table(
        "key int, rhs double, diagonal double, scale double",
        [(1, 1.0, 1.0, 1.0), (2, 1.0, 1.0, 1.0)],
    )
    with pytest.raises(ArithmeticError, match="after 1 iterations"):
        linear.conjugate_gradient(
            system,
            lambda vector: vector.selectExpr("key", "key * value AS product"),
            1e-9,
            1,
        )
