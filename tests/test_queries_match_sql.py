"""Tests that every query with a reference SQL implementation returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.cli import available_queries
from halfstar.session import settings
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    physical_plan,
    get_reference_sql,
    recorded_plans,
    run_sql,
)

EXPENSIVE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
QUERIES_WITH_SQL = {
    name: query
    for name, query in available_queries().items()
    if get_reference_sql(query)
}


def run_all(spark, data_dir):
    """Return a future per query with its plan and rows, or its error. The queries are small, so run concurrently."""

    def run_query(query):
        result = query(spark, data_dir)
        return physical_plan(result), result.toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, query in QUERIES_WITH_SQL.items()
        }


@pytest.fixture(scope="module")
def on_sample(spark, sample):
    with recorded_plans() as intermediate_plans:
        return run_all(spark, sample), intermediate_plans


@pytest.fixture(scope="module")
def on_odd(spark, odd):
    with settings(
        spark, NO_BROADCAST | {"spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        return run_all(spark, odd)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample, sample, name):
    plan, result = on_sample[0][name].result()
    for operator in EXPENSIVE_OPERATORS:
        assert operator not in plan
    assert_same_rows(result, run_sql(get_reference_sql(QUERIES_WITH_SQL[name]), sample))


def test_intermediate_plans_avoid_expensive_operators(on_sample):
    _, plans = on_sample
    assert len(plans) > 2 * len(QUERIES_WITH_SQL)
    assert [
        plan
        for plan in plans
        if any(operator in plan for operator in EXPENSIVE_OPERATORS)
    ] == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_salted_joins_and_non_utc_time_zone(
    on_odd, odd, name
):
    _, result = on_odd[name].result()
    assert_same_rows(result, run_sql(get_reference_sql(QUERIES_WITH_SQL[name]), odd))
