"""Test that token offsets, shard slots, duplicate groups, deduplicated lines and mined triples are unchanged by shuffle output loss."""

from halfstar.llm import queries
from tests.helpers import assert_same_rows, losing_shuffles


def test_results_are_unchanged_after_shuffle_output_loss(spark, sample):
    shuffle_queries = (
        queries.token_files,
        queries.balanced_shards,
        queries.simhash_groups,
        queries.deduplicated_lines,
    )
    shuffle_queries += (queries.jaccard_groups, queries.hard_negatives)
    baselines = {query: query(spark, sample).toArrow() for query in shuffle_queries}
    with losing_shuffles(spark) as retries:
        for query, expected in baselines.items():
            assert_same_rows(query(spark, sample), expected)
    assert retries
