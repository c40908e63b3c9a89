"""Test line deduplication against a brute-force pairwise edit distance reference."""

import random
from collections import Counter, defaultdict

import pytest

from halfstar.llm import line_dedup, queries
from halfstar.llm.documents import document_key
from halfstar.llm.line_dedup import remove_repeated_lines
from halfstar.session import settings
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    load,
    physical_plan,
    recorded_plans,
    rows,
    run_sql,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    generate_text,
)


def is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    first_diff = next(
        (pos for pos, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    return first_diff is None or any(
        is_within_edit_distance(a[first_diff + i :], b[first_diff + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def reference_line_dedup(texts, max_edits=1):
    """Return (deduplicated text, non-blank line count, removed line count) for each text, in input order."""
    seen_by_length, results = defaultdict(set), []
    for text in texts:
        kept_lines, n_lines, n_removed = [], 0, 0
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip(" \t\r")
            lengths = range(max(len(line) - max_edits, 1), len(line) + max_edits + 1)
            if line and any(
                is_within_edit_distance(line, other, max_edits)
                for length in lengths
                for other in seen_by_length[length]
            ):
                n_removed += 1
            else:
                kept_lines.append(raw_line)
            n_lines += bool(line)
            seen_by_length[len(line)].add(line)
        results.append((text and "\n".join(kept_lines), n_lines, n_removed))
    return results


def test_sample_documents_match_sql_and_reference_using_native_operators(spark, sample):
    with recorded_plans() as plans:
        deduped_df = queries.deduplicated_lines(spark, sample)
    assert_same_rows(deduped_df, run_sql(queries.DEDUPLICATED_LINES_SQL, sample))
    assert [row[1:] for row in rows(deduped_df)] == reference_line_dedup(
        load(sample, "documents").sort_values("doc_id").text
    )
    for forbidden_operator in (
        "Python",
        "Arrow",
        "Pandas",
        "RDD",
        "CartesianProduct",
        "NestedLoop",
    ):
        assert not any(
            forbidden_operator in plan for plan in [*plans, physical_plan(deduped_df)]
        )


def test_handles_each_edit_type_on_short_and_long_lines(table):
    long_line = generate_text(1, 20_000).replace("\n", " ")
    repeated_chars = "x" * 50_000
    cases = [
        ("Page 1 of 100\n\nshort", "Page 1 of 100\n\nshort"),
        (
            "Page 2 of 100\nPage 12 of 100\nPage 1 of 10\n\nPage 34 of 100",
            "\nPage 34 of 100",
        ),
        (" short\r\nshirt\na\nb\n🎬age 1 of 100\nPgae 1 of 100", "a\nPgae 1 of 100"),
        (
            f"{long_line}\n{long_line[:70_000]}é{long_line[70_001:]}\n?{long_line}!",
            f"{long_line}\n?{long_line}!",
        ),
        (f"{repeated_chars}\n{repeated_chars}x", repeated_chars),
    ]
    deduped_df = remove_repeated_lines(
        table(DOCUMENTS_SCHEMA, enumerate(text for text, _ in cases))
    )
    assert [row[1] for row in rows(deduped_df)] == [text for _, text in cases]


def test_edge_case_documents(docs):
    ordered_docs = list(
        dict.fromkeys(
            map(tuple, docs.orderBy(document_key()).select("doc_id", "text").collect())
        )
    )
    results = dict(
        zip(
            ordered_docs,
            reference_line_dedup(text for _, text in ordered_docs),
            strict=True,
        )
    )
    expected = [
        (row[0], results[row][0], *CONFLICTING_COLUMNS, *results[row][1:])
        for row in edge_case_documents()
    ]
    assert Counter(rows(remove_repeated_lines(docs))) == Counter(expected)


@pytest.mark.parametrize(("edits", "alphabet"), [(0, "ab"), (1, "abé"), (2, "abcdé🎬")])
def test_dense_near_duplicates_and_hot_key_match_reference(
    spark, table, monkeypatch, edits, alphabet
):
    monkeypatch.setattr(line_dedup, "_RUN_CHARS", 4)
    rng = random.Random(edits)
    lines = [
        "".join(rng.choices(alphabet, k=rng.randrange(10))) if n % 3 else "abba"
        for n in range(600)
    ]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    with settings(spark, NO_BROADCAST if edits == 1 else {}):
        deduped_rows = rows(
            remove_repeated_lines(table(DOCUMENTS_SCHEMA, enumerate(texts)), edits)
        )
    assert [row[1:] for row in deduped_rows] == reference_line_dedup(texts, edits)


def test_empty_input(no_docs):
    assert rows(remove_repeated_lines(no_docs)) == []
