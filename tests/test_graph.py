"""Tests for k-core and connected components against reference implementations."""

from collections import Counter
from unittest import mock

import pytest

from halfstar.analysis import components, support
from halfstar.queries import profiling
from tests.helpers import load, rows


def load_edges(data_dir):
    return list(
        load(data_dir, "ratings")[["user_id", "movie_id"]].itertuples(
            index=False, name=None
        )
    )


def compute_reference_k_core(edges, k):
    edges = {(("user", user), ("movie", movie)) for user, movie in edges}
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        if all(degree >= k for degree in degrees.values()):
            return sorted((*node, degree) for node, degree in degrees.items())
        edges = {edge for edge in edges if all(degrees[node] >= k for node in edge)}


def compute_reference_components(edges):
    summaries = []
    while edges:
        component_edges, expanded_edges = [], edges[:1]
        while len(expanded_edges) > len(component_edges):
            component_edges = expanded_edges
            users, movies = map(set, zip(*component_edges, strict=True))
            expanded_edges = [
                (user, movie)
                for user, movie in edges
                if user in users or movie in movies
            ]
        summaries.append((min(movies), len(users), len(movies), len(component_edges)))
        edges = [edge for edge in edges if edge[0] not in users]
    return sorted(summaries)


def build_chain_edges(start, length):
    return [(start + i, start + i + offset) for i in range(length) for offset in (0, 1)]


@pytest.fixture
def as_ratings(table):
    return lambda edges: table("user_id bigint, movie_id bigint", edges)


def test_k_core_matches_reference(spark, data):
    assert rows(profiling.dense_core(spark, data)) == compute_reference_k_core(
        load_edges(data), 5
    )


def test_k_core_handles_a_thousand_cascading_removals(as_ratings):
    edges = [(0, 0), (0, 1), (-1, 0), (-1, 1), *build_chain_edges(1, 500)]
    assert (
        rows(support.find_k_core(as_ratings(edges), 2))
        == compute_reference_k_core(edges, 2)
        != []
    )


def test_k_core_prunes_sharded_band_graphs_in_one_pass(as_ratings):
    """Interior nodes of a band have degree 8 and drop below k=5 only through cascading removals."""
    bands = [
        (i, i + offset) for i in range(600) for offset in range(8) if i % 150 < 100
    ]
    clique = [(-user, -movie) for user in range(1, 6) for movie in range(1, 6)]
    with mock.patch.object(
        support, "_find_leaving", wraps=support._find_leaving
    ) as prune_spy:
        assert rows(
            support.find_k_core(as_ratings(bands + clique), links_per_shard=800)
        ) == compute_reference_k_core(clique, 5)
    assert prune_spy.call_count == 1


def test_k_core_matches_reference_with_many_shards(as_ratings, odd):
    edges = load_edges(odd)
    assert (
        rows(support.find_k_core(as_ratings(edges), 7, links_per_shard=40))
        == compute_reference_k_core(edges, 7)
        != []
    )


def test_k_core_can_be_empty(as_ratings):
    assert rows(support.find_k_core(as_ratings([(1, 1)] * 9))) == []


def test_connected_components_match_reference(spark, data):
    assert rows(
        profiling.rating_components(spark, data)
    ) == compute_reference_components(load_edges(data))


def test_contraction_converges_on_long_chains(as_ratings):
    edges = [
        *build_chain_edges(0, 80),
        *build_chain_edges(200, 30),
        (500, 600),
        (500, 600),
        (600, 500),
    ]
    assert rows(
        components.rating_components(as_ratings(edges))
    ) == compute_reference_components(edges)
