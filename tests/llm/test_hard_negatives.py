"""Test the multi-index and hard negative mining against brute-force pairwise scoring."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from halfstar.llm import queries
from halfstar.llm.hard_negatives import NEGATIVE_SCORE_RANGE, mine_hard_negatives
from halfstar.llm.multi_index import CellIndex, Codebooks, multi_sequence
from halfstar.session import settings
from tests.helpers import NO_BROADCAST, assert_same_rows, load, rows, run_sql
from tests.llm.corpus import with_conflicting_columns

LABELLED_SCHEMA = "vec_id bigint, label string, vector array<bigint>"


def reference_hard_negatives(
    anchors, corpus, n_positives=5, n_negatives=10, score_range=NEGATIVE_SCORE_RANGE
):
    for anchor_id, anchor_label, query in anchors:
        scored = sorted(
            (
                -sum(x * y for x, y in zip(query, vector, strict=False)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in corpus
            if vec_id != anchor_id
        )
        positives, negatives = (
            [
                (vec_id, -score)
                for score, vec_id, same_label in scored
                if same_label == is_positive
            ]
            for is_positive in (True, False)
        )
        for positive_id, positive_score in positives[:n_positives]:
            in_range = [
                negative
                for negative in negatives
                if score_range[0] * positive_score
                <= negative[1]
                <= score_range[1] * positive_score
            ]
            for rank, (negative_id, score) in enumerate(in_range[:n_negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def check_window_searches(vectors, n_centroids, get_score_ranges, k=4):
    """Check score-range searches on one shard against brute force, and return the mean fraction of rows visited."""
    codebooks = Codebooks.fit(vectors.astype(float), n_centroids)
    cells = codebooks.cells(vectors)
    ids = np.argsort(cells)
    index = CellIndex(codebooks, cells[ids], ids, vectors[ids].astype(float))
    for query in vectors[:20]:
        scores = vectors @ query
        score_ranges, ranking = np.array(get_score_ranges(scores)), np.argsort(
            -scores, kind="stable"
        )
        actual = index.search(
            query.astype(float),
            *score_ranges.T,
            k,
            lambda positions: ids[positions] % 3 > 0,
        )
        expected_ids = (
            [n for n in ranking if n % 3 and low <= scores[n] <= high][:k]
            for low, high in score_ranges
        )
        assert list(zip(*actual, strict=True)) == [
            (range_idx, n, scores[n])
            for range_idx, hit_ids in enumerate(expected_ids)
            for n in hit_ids
        ]
    return index.rows_visited / 20 / len(vectors)


def test_sample_embeddings_match_sql_and_python_references(spark, sample):
    actual_df = queries.hard_negatives(spark, sample)
    embeddings_pdf = load(sample, "embeddings")
    assert_same_rows(actual_df, run_sql(queries.HARD_NEGATIVES_SQL, sample))
    corpus = [
        (row.vec_id, row.label, np.floor(256 * row.embedding).astype(int).tolist())
        for row in embeddings_pdf.itertuples()
    ]
    expected = sorted(
        reference_hard_negatives([row for row in corpus if row[0] % 100 == 0], corpus)
    )
    assert expected and rows(actual_df) == expected


def test_multi_sequence_yields_each_cell_once_in_descending_sum_order():
    first_scores = np.array([1.0, 7, 7, -2])
    second_scores = np.array([0.0, 5, 3])
    visited = list(multi_sequence(first_scores, second_scores))
    assert sorted(visited) == sorted(
        (x + y, i, j)
        for i, x in enumerate(first_scores)
        for j, y in enumerate(second_scores)
    )
    assert (np.diff([bound for bound, _, _ in visited]) <= 0).all()


@pytest.mark.parametrize("spread", [0, 1, 50, 10**9])
@pytest.mark.parametrize(("n_vectors", "width"), [(1, 4), (700, 1), (700, 5)])
def test_range_search_handles_ties_zeros_and_large_values(spread, n_vectors, width):
    def get_score_ranges(scores):
        quantiles = np.sort(scores)[np.array([0, 50, 60, 99]) * len(scores) // 100]
        return [
            quantiles[[1, 2]],
            quantiles[[2, 2]],
            quantiles[[0, 3]],
            (scores.max() + 1, scores.max() + 2),
        ]

    check_window_searches(
        np.random.default_rng(width).integers(-spread, spread + 1, (n_vectors, width)),
        6,
        get_score_ranges,
    )


def test_range_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(0)
    subvectors = [
        rng.integers(-200, 200, (10, 8))[rng.integers(10, size=6_000)] for _ in range(2)
    ]
    vectors = np.hstack(subvectors) + rng.integers(-4, 5, (6_000, 16))
    assert (
        check_window_searches(
            vectors,
            40,
            lambda scores: [(scores.max() * 3 // 10, scores.max() * 9 // 10)],
        )
        < 0.1
    )
    assert (
        check_window_searches(
            vectors, 40, lambda scores: [(scores.min(), int(np.median(scores)))]
        )
        < 0.15
    )


@pytest.mark.parametrize(
    ("window", "sizes"),
    [(NEGATIVE_SCORE_RANGE, ()), ((Fraction(1, 2), Fraction(1)), (30, 200, 60))],
)
def test_edge_case_rows_and_skew_with_single_and_multiple_shards(
    spark, table, window, sizes
):
    rng = np.random.default_rng(1)
    vectors = (
        [5, 5, -5] if n % 3 == 0 else rng.integers(-9, 10, rng.integers(6)).tolist()
        for n in range(400)
    )
    corpus = [(n - 20, "aabbc"[n % 5], vector) for n, vector in enumerate(vectors)]
    corpus += [
        (600, "alone", [1]),
        (601, "far", [1, 2]),
        (602, "far", [-3, -1]),
        (603, "big", [2 * 10**9, 1]),
    ]
    corpus += [
        (604, "big", [2 * 10**9 + 1, 1]),
        (605, "a", [10**9 + 1, 1]),
        corpus[7],
        (corpus[14][0], "b", [9, 9]),
    ]
    anchors = corpus[::7] + corpus[-8:]
    invalid_records = [(None, "a", [50]), (500, "a", None), (501, None, [50])]
    input_dfs = (
        with_conflicting_columns(table(LABELLED_SCHEMA, records + invalid_records))
        for records in (anchors, corpus)
    )
    with settings(spark, NO_BROADCAST if sizes else {}):
        actual = rows(mine_hard_negatives(*input_dfs, 3, 4, window, *sizes))
    assert Counter(actual) == Counter(
        reference_hard_negatives(anchors, corpus, 3, 4, window)
    )


def test_empty_tables(table):
    empty_df = table(LABELLED_SCHEMA, [])
    single_row_df = table(LABELLED_SCHEMA, [(1, "a", [1])])
    assert (
        rows(mine_hard_negatives(empty_df, single_row_df))
        == rows(mine_hard_negatives(single_row_df, empty_df))
        == []
    )


def test_rejects_inverted_score_range(table):
    with pytest.raises(ValueError, match="window"):
        mine_hard_negatives(
            table(LABELLED_SCHEMA, []),
            table(LABELLED_SCHEMA, []),
            window=NEGATIVE_SCORE_RANGE[::-1],
        )
