"""Edge case tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from halfstar.functions import catalog, dates, metrics


@pytest.fixture
def evaluate(table):
    def evaluate_expression(expression, data_type, values):
        return dict(
            table(f"x {data_type}", zip(values))
            .select("x", expression(col("x")))
            .collect()
        )

    return evaluate_expression


def test_release_year_is_extracted_by_position(evaluate):
    cases = {
        "A (1995)": 1995,
        "A (1995) ": None,
        "Class of 1984": 198,
        "Span (1952-1955)": 1955,
        "🎬 (2002–)": None,
        "A (1.50)": None,
        "123": 12,
        "1": None,
        "": None,
        None: None,
    }
    assert evaluate(catalog.release_year, "string", cases) == cases


def test_genre_parsers_handle_duplicate_empty_and_null_values(evaluate):
    values = ["B|a||B", "", None]
    assert list(evaluate(catalog.genre_list, "string", values).values()) == [
        ["B", "a", "", "B"],
        [""],
        None,
    ]
    assert list(evaluate(catalog.genre_pieces, "string", values).values()) == [
        ["B", "a", "", "B"],
        [""],
        [None],
    ]
    assert list(evaluate(catalog.genre_set, "string", values).values()) == [
        ["B", "a", ""],
        [""],
        [],
    ]


def test_utc_date_floors_and_returns_null_when_out_of_range(evaluate):
    cases = {
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        86_400: date(1970, 1, 2),
        10**18: None,
        None: None,
    }
    assert evaluate(dates.utc_date, "bigint", cases) == cases


def test_error_metrics_skip_null_and_nan(table):
    pairs = table(
        "actual double, pred double",
        [(4.0, 3.0), (5.0, None), (2.0, math.nan), (None, 1.0)],
    )
    agg_exprs = (
        metric(col("actual"), col("pred"))
        for metric in (metrics.rmse, metrics.mae, metrics.n_scored)
    )
    assert tuple(pairs.agg(*agg_exprs).first()) == (1.0, 1.0, 1)


def test_strict_mean_is_null_if_any_value_is_null_or_nan(table):
    values = table(
        "key int, x double",
        [(1, 1.0), (1, 2.0), (2, 1.0), (2, None), (3, 1.0), (3, math.nan)],
    )
    assert dict(values.groupBy("key").agg(metrics.strict_mean(col("x"))).collect()) == {
        1: 1.5,
        2: None,
        3: None,
    }
