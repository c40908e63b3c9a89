"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash

from halfstar.llm import queries, simhash
from halfstar.llm.bk_trees import BKForest, hamming_distances, build_trees
from halfstar.session import settings
from tests.helpers import NO_BROADCAST, load, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    generate_text,
)


@cache
def fingerprint_by_hand(text, width=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_hamming_groups(values, radius=4):
    groups, unvisited = [], set(values)
    while unvisited:
        groups.append(group := [unvisited.pop()])
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= radius
            }
            group += neighbors
            unvisited -= neighbors
    return groups


def brute_force_components(documents):
    fingerprints = [(doc_id, fingerprint_by_hand(text)) for doc_id, text in documents]
    for group in brute_force_hamming_groups(value for _, value in fingerprints):
        members = [member for member in fingerprints if member[1] in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, component_id) for member in members)


def flip_random_bits(rng, value, n_bits, among=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_sample_documents(spark, sample):
    documents = load(sample, "documents")[["doc_id", "text"]].itertuples(index=False)
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_components(documents)
    ]
    assert rows(queries.simhash_groups(spark, sample)) == sorted(expected)
    assert any(doc_id != component_id for doc_id, _, component_id in expected)


def test_edge_case_documents(docs):
    actual = [
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in simhash.near_duplicate_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(brute_force_components(edge_case_documents()))


@pytest.mark.parametrize("width", [1, 7])
def test_custom_shingle_widths(docs, width):
    for text, value in (
        simhash.with_fingerprints(docs, width).select("text", "fingerprint").collect()
    ):
        assert value % 2**64 == fingerprint_by_hand(text, width)


def test_dedup_keeps_exactly_one_row_per_group(docs):
    deduped_df = simhash.drop_near_duplicates(docs)
    component_by_fingerprint = {
        value: component_id
        for _, value, component_id in brute_force_components(edge_case_documents())
    }
    expected_ids = [
        component_by_fingerprint[group[0]]
        for group in brute_force_hamming_groups(component_by_fingerprint)
    ]
    assert deduped_df.columns == docs.columns
    assert Counter((row[0], row[2:]) for row in deduped_df.collect()) == Counter(
        (doc_id, CONFLICTING_COLUMNS) for doc_id in expected_ids
    )


def test_dedup_does_not_shuffle_text(table):
    texts = [generate_text(seed, 40) for seed in range(5)]
    deduped_df = simhash.drop_near_duplicates(
        table(DOCUMENTS_SCHEMA, enumerate(texts + texts))
    )
    assert sorted(map(tuple, deduped_df.collect())) == list(enumerate(texts))
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_heavily_duplicated_row_is_kept_once_without_broadcast_joins(spark, table):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    docs = table(
        DOCUMENTS_SCHEMA,
        [(1, text_a)] * 300
        + [(2, text_a), (2, text_a), (None, text_b), (None, text_b), (3, None)],
    )
    with settings(spark, NO_BROADCAST):
        deduped_rows = simhash.drop_near_duplicates(docs).collect()
    assert Counter(map(tuple, deduped_rows)) == Counter(
        [(1, text_a), (None, text_b), (3, None)]
    )


def test_empty_input(no_docs):
    assert rows(simhash.near_duplicate_groups(no_docs)) == []


def test_skewed_buckets_and_chains_match_brute_force_without_broadcast_joins(
    spark, table
):
    rng = random.Random(1)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(40):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step % 10 == 9 else 4))
    values = to_signed_int64(
        {*chain, *(flip_random_bits(rng, center, 6, among=36) for _ in range(400))}
    ).tolist()
    with settings(spark, NO_BROADCAST):
        components_df = simhash.fingerprint_components(
            table("fingerprint bigint", zip(values)), len(values), tree_size=8
        )
    groups = components_df.toPandas().groupby("component").fingerprint.agg(frozenset)
    assert set(groups) == {
        frozenset(group)
        for group in brute_force_hamming_groups(values)
        if len(group) > 1
    }
    assert len(groups) > 20


def test_large_component_needs_few_cross_tree_probes(table, monkeypatch):
    rng = random.Random(5)
    original_fn = simhash._outsiders
    probe_counts = []

    def count_probes(*args):
        blocks = original_fn(*args)
        probe_counts.append(sum(len(block.probes) for block in blocks.collect()))
        return blocks

    monkeypatch.setattr(simhash, "_outsiders", count_probes)
    values = to_signed_int64(
        {
            flip_random_bits(rng, 2**64 - 1, rng.randrange(6), among=20)
            for _ in range(5_000)
        }
    ).tolist()
    components_df = simhash.fingerprint_components(
        table("fingerprint bigint", zip(values)), len(values), tree_size=64
    )
    assert rows(components_df.groupBy("component").count().drop("component")) == [
        (len(values),)
    ]
    assert probe_counts[0] < len(values) / 100


@pytest.mark.parametrize("count", [0, 10**4, 10**8, 10**10, 10**13])
@pytest.mark.parametrize("radius", [0, 4, 7])
def test_values_within_radius_share_a_bucket_at_every_corpus_size(count, radius):
    rng = random.Random(2)
    masks = simhash.bucket_masks(count, radius)
    assert len(masks) <= 128
    for diff_bits in (flip_random_bits(rng, 0, radius) for _ in range(2000)):
        assert any(diff_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_returns_exactly_the_values_within_radius(radius):
    rng = random.Random(3)
    trees = [
        to_signed_int64(
            {
                0,
                2**64 - 1,
                *(flip_random_bits(rng, 0, rng.randrange(9), 20) for _ in range(n)),
            }
        )
        for n in (300, 0, 40)
    ]
    values = np.concatenate([*trees, [7]])
    sizes = np.array([*map(len, trees), 1])
    value_tree_ids = np.repeat(np.arange(len(sizes)), sizes)
    probes = to_signed_int64(
        flip_random_bits(rng, 0, rng.randrange(9), 20) for _ in range(200)
    )
    probe_tree_ids = np.arange(200) % len(sizes)
    levels = BKForest(values, build_trees(values, sizes), sizes).search(
        probes, probe_tree_ids, radius
    )
    is_match = (hamming_distances(probes[:, None], values) <= radius) & (
        probe_tree_ids[:, None] == value_tree_ids
    )
    assert (
        sorted(np.hstack([np.stack(level) for level in levels]).T.tolist())
        == np.argwhere(is_match).tolist()
    )


def test_bk_tree_nodes_have_at_most_one_child_per_distance():
    values = np.unique(np.random.default_rng(4).integers(0, 1 << 16, 500))
    parents = build_trees(values, np.array([len(values)]))
    assert len(
        set(zip(parents, hamming_distances(values, values[parents]), strict=True))
    ) == len(values)
