"""Tests that results stay correct when shuffle output is lost, as happens on executor failure."""

from halfstar.queries import preparation, profiling
from halfstar.session import settings
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    losing_shuffles,
    get_reference_sql,
    run_sql,
)


def test_salted_joins_row_numbers_and_metrics_are_exact_after_shuffle_loss(
    spark, sample
):
    with settings(spark, NO_BROADCAST), losing_shuffles(spark) as retries:
        for query in (
            preparation.enrich_ratings,
            profiling.movie_ranking,
            profiling.rating_distribution,
        ):
            assert_same_rows(
                query(spark, sample), run_sql(get_reference_sql(query), sample)
            )
    assert retries
