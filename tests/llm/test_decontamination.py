"""Test benchmark decontamination against brute-force n-gram matching. All benchmark items are synthetic."""

import random
import re
import string
import tracemalloc
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from halfstar.llm import decontamination, queries
from halfstar.llm.automaton import NO_WORD, WindowAutomaton
from halfstar.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_same_rows, load, physical_plan, rows, run_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    generate_text,
    sha256,
)

ITEMS_SCHEMA = "item_id bigint, text string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_words(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


@cache
def windows_by_hand(items):
    """Map each word n-gram to the IDs of the benchmark items that contain it, grouped by n-gram length."""
    ngrams_by_width = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = [match[0] for match in find_words(text)]
        width = min(13, len(words))
        for start in range(len(words) - width + bool(words)):
            ngrams_by_width[width][tuple(words[start : start + width])].add(item_id)
    return ngrams_by_width


def reference_findings(text, items):
    matches = find_words(text)
    hit_positions = set()
    matched_ids = set()
    words = [match[0] for match in matches]
    for width, ngrams in windows_by_hand(tuple(items)).items():
        for start in range(len(words)):
            if item_ids := ngrams.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids
    runs = zip(
        sorted(hit_positions - {i + 1 for i in hit_positions}),
        sorted(hit_positions - {i - 1 for i in hit_positions}),
        strict=True,
    )
    spans = [
        (matches[first].start(), matches[last].end(), first, last - first + 1)
        for first, last in runs
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        spans,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_sample_documents_match_sql_reference(spark, sample):
    expected = run_sql(queries.CONTAMINATION_SQL, sample)
    assert_same_rows(queries.contamination(spark, sample), expected)
    assert set(expected["contaminated"].to_pylist()) == {False, True}


def test_sample_documents_match_python_reference(spark, sample):
    items = list(load(sample, "benchmark").itertuples(index=False))
    expected = []
    for doc_id, text in sorted(
        load(sample, "documents")[["doc_id", "text"]].itertuples(index=False)
    ):
        n_words, n_hit, item_ids, _, is_contaminated = reference_findings(text, items)
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                sha256(",".join(item_ids)),
                is_contaminated,
            )
        )
    assert rows(queries.contamination(spark, sample)) == expected


def test_edge_case_documents_and_items_match_reference(docs, table):
    items = [
        (10, generate_text(20, 200)[300:600]),
        (9, generate_text(20, 200)[450:800].upper()),
        (9, generate_text(52, 30_000)[-200:]),
    ]
    items += [
        (None, "ONE"),
        (3, "🎬, 日本語 x"),
        (3, "drei"),
        (4, None),
        (5, "?!"),
        (6, "ünï"),
        (7, "ka lo"),
    ] * 2
    actual = find_contamination(docs, table(ITEMS_SCHEMA, items)).collect()
    assert len(actual) == docs.count()
    for row in actual:
        assert row[2:] == (*CONFLICTING_COLUMNS, *reference_findings(row.text, items))


@pytest.mark.parametrize(("n_ids", "width"), [(1, 4), (2, 1), (2, 6), (3, 13), (9, 3)])
def test_automaton_finds_all_ngrams_in_repetitive_text_with_small_vocabulary(
    n_ids, width
):
    rng = random.Random(width)
    texts = [
        list(range(n_ids)),
        *(rng.choices(range(n_ids), k=rng.randrange(25)) for _ in range(25)),
    ]
    words = [
        word
        for _ in range(100)
        for word in rng.choice([*texts, [NO_WORD]])[rng.randrange(3) :]
    ]
    expected = [
        (end - 1, size, text_idx)
        for text_idx, text in enumerate(texts)
        if (size := min(width, len(text)))
        for start in range(len(text) - size + 1)
        for end in range(size, len(words) + 1)
        if words[end - size : end] == text[start : start + size]
    ]
    automaton = WindowAutomaton(
        np.array(sum(texts, [])), np.array(list(map(len, texts))), width
    )
    end_positions, sizes, patterns = automaton.scan(np.array(words, np.int32))
    counts, text_indices = automaton.texts_of(patterns)
    assert sorted(
        zip(
            np.repeat(end_positions, counts),
            np.repeat(sizes, counts),
            text_indices,
            strict=True,
        )
    ) == sorted(expected)


def test_automaton_for_20_mb_benchmark_stays_within_memory_bounds():
    vocabulary = np.array([f"w{i:04x}" for i in range(100_000)], object)
    texts = list(
        map(
            " ".join,
            vocabulary[
                np.random.default_rng(0).zipf(1.1, (70_000, 50)) % len(vocabulary)
            ],
        )
    )
    items = pa.table({"item_id": list(map(str, range(len(texts)))), "text": texts})
    tracemalloc.start()
    try:
        scanner = decontamination._ContaminationScanner(items, 13)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    input_bytes = sum(map(len, texts))
    assert (
        input_bytes > 20e6
        and scanner.automaton.n_bytes < 8 * input_bytes
        and peak_bytes < 20 * input_bytes
    )

    leaked_items = list(enumerate(texts))[::997]
    documents = [
        f"é {text[6 * (item_id % 45) :]} unknown {text[:77]}"
        for item_id, text in leaked_items
    ]
    actual = pa.table(scanner.scan(pa.array(documents))).select(
        ["n_words", "n_hit", "item_ids"]
    )
    expected = [
        reference_findings(document, leaked_items)[:3] for document in documents
    ]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


def test_rejects_benchmark_over_size_limit(docs, table):
    with pytest.raises(ValueError, match="The benchmark takes"):
        find_contamination(
            docs,
            table(ITEMS_SCHEMA, [(1, generate_text(1, 500))]),
            max_benchmark_bytes=1_000,
        )


def test_spans_locate_questions_and_answers_in_original_text(table):
    item = ("q1", "What is six times seven?", "Forty-two")
    benchmark_df = table("item_id string, question string, answer string", [item])
    texts = [
        "Été 🎬 — WHAT is\n six...times seven? It's forty two!",
        "seven forty",
        "two forty twos",
    ]
    actual_df = find_contamination(
        table(DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(1),
        benchmark_df,
        ["question", "answer"],
    )
    passages = [
        [row.text[span.start : span.end] for span in row.spans]
        for row in actual_df.collect()
    ]
    assert passages == [["WHAT is\n six...times seven", "forty two"], [], []]


def test_drops_documents_at_five_percent_threshold_in_single_scan(table):
    docs_df = table(
        DOCUMENTS_SCHEMA, [(n, "secret" + " filler" * (n - 1)) for n in (20, 21)]
    ).withColumn("n_hit", lit("mine"))
    clean_df = drop_contaminated(docs_df, table(ITEMS_SCHEMA, [(1, "secret")]))
    assert physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(clean_df)
    assert rows(clean_df.drop("text")) == [(21, "mine")]


def test_empty_tables(docs, no_docs, table):
    assert rows(drop_contaminated(docs, table(ITEMS_SCHEMA, []))) == rows(docs)
    assert rows(find_contamination(no_docs, table(ITEMS_SCHEMA, [(1, "word")]))) == []
