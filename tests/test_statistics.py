"""Tests comparing ranks, quantiles, histograms, smoothing and resampling with reference computations."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, log10

from halfstar.analysis.profile import summarize_columns
from halfstar.operators import bootstrap, quantiles, smoothing
from halfstar.operators.histogram import histogram
from halfstar.operators.ranking import add_row_number, top_per_group
from halfstar.queries import exploration
from halfstar.session import settings
from tests.helpers import physical_plan, rows, run_sql

QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


def test_row_numbers_are_consecutive_across_range_partitions_and_ties(spark):
    df = spark.range(5_000).selectExpr(
        "id", "IF(id % 3 = 0, 1, hash(id) % 100) AS score"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_number(df, [desc("score"), "id"])
    assert len(numbered_df.inputFiles()) == 8
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: (-row.score, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 5_001))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS side", "id"), ["side"], [desc("id")], 2
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert rows(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]


@examples(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e18, 1e18) | st.sampled_from([0.0, 1.0, 1.0 + 2**-52]),
        min_size=1,
        max_size=40,
    )
)
def test_exact_quantiles_match_numpy(table, values):
    df = table("x double", zip([*values, None]))
    span = quantiles.Span(min(values), max(values), len(values))
    actual, cumulative_counts = zip(
        *quantiles.exact_quantiles(df, {"x": span}, QUANTILES)["x"], strict=True
    )
    np.testing.assert_allclose(
        actual, np.quantile(values, QUANTILES), rtol=1e-9, atol=1e-300
    )
    assert list(cumulative_counts) == [
        sum(value <= quantile for value in values) for quantile in actual
    ]


def test_multi_column_quantiles_match_pandas_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS", 8)
    df = spark.range(3_000).selectExpr(
        "id % 4 AS few", "IF(id % 50 = 0, 5000000000 + id, id) AS gapped"
    )
    actual = {
        row.column_name: list(row[4:9]) for row in summarize_columns(df).collect()
    }
    assert actual == df.toPandas().quantile(QUANTILES).to_dict("list")


def test_exact_quantiles_rejects_span_inconsistent_with_data(spark):
    with pytest.raises(ValueError, match="stated extents"):
        quantiles.exact_quantiles(
            spark.range(5), {"id": quantiles.Span(0, 4, 50)}, QUANTILES
        )


def test_summarizes_text_and_all_null_columns(table):
    assert rows(summarize_columns(table("words string", [("",), (None,)]))) == [
        ("words", "text", 2, 1, *[None] * 6)
    ]
    assert rows(summarize_columns(table("x int", [(None,)]))) == [
        ("x", "numeric", 1, 1, *[None] * 6)
    ]


def test_histogram_assigns_boundary_values_to_lower_bin(table):
    bins = rows(histogram(table("n int", zip([1, 7, 8, 49, None])), log10("n"), 30))
    assert [bin_index for bin_index, *_ in bins] == list(range(30))
    assert [bin_index for bin_index, _, _, n in bins if n] == [0, 14, 15, 29]


def test_histogram_handles_constant_and_empty_input(table):
    assert rows(histogram(table("x double", zip([2.0, 2.0])), col("x"), 30)) == [
        (0, 2.0, 2.0, 2)
    ]
    assert rows(histogram(table("x double", []), col("x"), 30)) == []


def test_loess_matches_weighted_least_squares(spark, data):
    means = run_sql(exploration.RATING_BY_YEAR_SQL, data).to_pandas().dropna()
    x = means.release_year.to_numpy()
    y = means.mean_rating.to_numpy()

    def compute_hat_row(x0):
        scaled = (x - x0) / np.sort(abs(x - x0))[int(0.75 * len(x)) - 1]
        sqrt_weights = np.sqrt(np.clip(1 - abs(scaled) ** 3, 0, None) ** 3)
        return (
            np.linalg.pinv(np.vander(scaled, 3) * sqrt_weights[:, None])[-1]
            * sqrt_weights
        )

    grid = np.linspace(x.min(), x.max(), 80)
    hat_matrix = np.array([*map(compute_hat_row, x)])
    grid_matrix = np.array([*map(compute_hat_row, grid)])
    variance = ((y - hat_matrix @ y) ** 2).sum() / (
        len(x) - 2 * hat_matrix.trace() + (hat_matrix**2).sum()
    )
    fit = grid_matrix @ y
    se = np.sqrt(variance * (grid_matrix**2).sum(axis=1))
    expected = np.c_[
        np.arange(80), grid, fit, se, fit - 1.95996398454 * se, fit + 1.95996398454 * se
    ]
    np.testing.assert_allclose(
        rows(exploration.rating_trend_smooth(spark, data)), expected, rtol=1e-8
    )


def test_loess_reproduces_quadratic_across_wide_gap(table):
    points = [(x, 3 + x / 500 - (x / 900) ** 2) for x in (198, *range(1990, 2020))]
    for point in smoothing.loess(table("x int, y double", points)).collect():
        assert point.fit == pytest.approx(
            3 + point.x / 500 - (point.x / 900) ** 2, abs=1e-7
        )


def test_loess_requires_at_least_seven_points(spark):
    def smooth(n):
        return (
            smoothing.loess(spark.range(n).selectExpr("id AS x", "id % 3 AS y"))
            .dropna()
            .collect()
        )

    assert (len(smooth(6)), len(smooth(7))) == (0, 80)


def test_sharded_bootstrap_has_expected_stddev_and_is_independent_of_partitioning(
    spark,
):
    df = spark.range(10_000).selectExpr("id", "1 AS one", "id % 10 AS x")
    totals = rows(bootstrap.bootstrap_totals(df, "id", ["one", "x"], 10_000))
    _, sample_sizes, sums = np.transpose(totals)
    assert set(sample_sizes) == {10_000}
    assert sums.std() == pytest.approx(100 * np.arange(10).std(), rel=0.1)
    assert (
        rows(bootstrap.bootstrap_totals(df.repartition(3), "id", ["one", "x"], 10_000))
        == totals
    )
