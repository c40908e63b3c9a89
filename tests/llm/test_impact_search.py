"""Test impact-ordered search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.impact_search import (
    ImpactShard,
    ShardSearcher,
    build_impact_index,
    search_impact_index,
    top_inner_products,
)
from halfstar.llm.vectors import MAX_SCORE, quantize
from tests.helpers import assert_same_rows, load, rows, run_sql
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_search(query_records, corpus, k):
    for query_id in sorted({query_id for query_id, _ in query_records}):
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for record_id, query in query_records
            for vec_id, vector in corpus
            if record_id == query_id != vec_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def search_one_shard(vectors, n_queries, k, floor=-MAX_SCORE):
    ids = np.arange(len(vectors))
    arrow_vectors = pa.array(vectors.astype(float).tolist())
    searcher = ShardSearcher(ImpactShard.of(ids, arrow_vectors))
    corpus = list(enumerate(vectors.tolist()))
    actual = searcher.search(
        ids[:n_queries],
        arrow_vectors[:n_queries],
        np.full_like(ids[:n_queries], floor),
        k,
    )
    expected = [
        (query_id, *hit)
        for query_id, _, *hit in reference_search(corpus[:n_queries], corpus, k)
    ]
    assert list(zip(*actual.values(), strict=True)) == [
        hit for hit in expected if hit[2] >= floor
    ]
    return searcher


def test_sample_embeddings_match_sql_and_python_references(spark, sample):
    actual_df = queries.nearest_embeddings(spark, sample)
    embeddings_pdf = load(sample, "embeddings")
    assert_same_rows(actual_df, run_sql(queries.NEAREST_EMBEDDINGS_SQL, sample))
    corpus = [
        (row.vec_id, [math.floor(64 * float(x)) for x in row.embedding])
        for row in embeddings_pdf.itertuples()
    ]
    assert rows(actual_df) == list(
        reference_search([row for row in corpus if row[0] % 20 == 0], corpus, 20)
    )


@pytest.mark.parametrize("spread", [0, 1, 30, 10**5, 10**8])
@pytest.mark.parametrize(
    ("n_vectors", "k"), [(1, 3), (4, 3), (5, 3), (400, 1), (400, 20)]
)
def test_handles_ties_zeros_and_large_values(spread, n_vectors, k):
    search_one_shard(
        np.random.default_rng(k).integers(-spread, spread + 1, (n_vectors, 6)), 12, k
    )


def test_early_termination_accounts_for_low_impact_postings():
    vectors = np.random.default_rng(0).integers(-1, 2, (2000, 16))
    vectors[0], vectors[1], vectors[2:8, 0] = 1, 3, 40
    searcher = search_one_shard(vectors, 1, 3)
    assert searcher.postings_read < len(searcher.postings) / 100


def test_initial_score_threshold_reduces_postings_read():
    vectors = np.random.default_rng(0).normal(0, 8, (3000, 16)).astype(int)
    baseline = search_one_shard(vectors, 3, 40)
    assert (
        search_one_shard(vectors, 3, 40, floor=1200).postings_read
        < baseline.postings_read / 2
    )


def test_prunes_tiles_of_low_norm_vectors(table):
    rng = np.random.default_rng(2)
    corpus = list(
        enumerate(
            (rng.normal(size=(2000, 8)) * 30 * rng.lognormal(size=(2000, 1)))
            .astype(int)
            .tolist()
        )
    )
    query_records = corpus[::50]
    result = search_impact_index(
        build_impact_index(table(VECTORS_SCHEMA, corpus), 800),
        table(VECTORS_SCHEMA, query_records),
        5,
        80,
    )
    assert rows(result.hits) == list(reference_search(query_records, corpus, 5))
    assert result.n_skipped > 3 * result.n_searched


def test_ranks_large_finite_vectors_and_raises_only_if_top_k_score_overflows(table):
    def check_search(embeddings, k):
        embeddings_df = table(
            "vec_id bigint, embedding array<float>", enumerate(embeddings)
        )
        vectors_df = embeddings_df.withColumn("vector", quantize("embedding", 64))
        corpus = [
            (n, [math.floor(64 * float(np.float32(x))) for x in embedding])
            for n, embedding in enumerate(embeddings)
        ]
        actual_df = top_inner_products(vectors_df.filter("vec_id < 2"), vectors_df, k)
        assert rows(actual_df) == list(reference_search(corpus[:2], corpus, k))

    embeddings = [
        [3e7, 0.02, 0],
        [0.5, -0.3, 0],
        [2.9e7, 0.05, 0],
        [0.1, 0.7, 1e38],
        [-1e30, 0, 0],
    ]
    check_search(embeddings, 3)
    with pytest.raises(Exception, match="overflows 64 bits"):
        check_search(embeddings, 4)


def test_edge_case_vectors_across_multiple_shards_and_blocks(table):
    rng = np.random.default_rng(1)
    corpus = [
        (
            n - 20,
            [2, 2, -1] if n % 3 == 0 else rng.integers(-4, 5, rng.integers(6)).tolist(),
        )
        for n in range(150)
    ]
    corpus += [corpus[5], (corpus[10][0], [9, 9])]
    query_records = corpus[::5]
    invalid_records = [(None, [50]), (500, None)]
    input_dfs = (
        with_conflicting_columns(table(VECTORS_SCHEMA, records + invalid_records))
        for records in (query_records, corpus)
    )
    actual_df = top_inner_products(*input_dfs, 7, 100, 40)
    assert rows(actual_df) == list(reference_search(query_records, corpus, 7))


def test_quantize_rounds_down_and_returns_null_for_invalid_embeddings(table):
    cases = [
        ([0.5, -0.01, 0.999], [32, -1, 63]),
        ([], []),
        (None, None),
        ([0.5, None], None),
    ]
    cases += [([2.0**100, -1e-30], [2**106, -1])]
    cases += [([0.1, float(value)], None) for value in ("nan", "inf", "-inf")]
    embeddings_df = table(
        "n int, embedding array<float>", enumerate(embedding for embedding, _ in cases)
    )
    quantized_df = embeddings_df.select("n", quantize("embedding", 64))
    assert [row[1] for row in rows(quantized_df)] == [expected for _, expected in cases]


def test_empty_tables(table):
    empty_df = table(VECTORS_SCHEMA, [])
    single_row_df = table(VECTORS_SCHEMA, [(1, [1])])
    assert (
        rows(top_inner_products(empty_df, single_row_df, 3))
        == rows(top_inner_products(single_row_df, empty_df, 3))
        == []
    )
