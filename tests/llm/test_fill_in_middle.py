"""Test scatter-based fill-in-the-middle (FIM) against a string-slicing reference and for exact round trips.

All texts are synthetic.
"""

import hashlib
import random
import re
import struct

import pytest
from pyspark.sql.functions import lit

from halfstar.llm import queries
from halfstar.llm.fill_in_middle import SENTINELS, Sentinels, apply_fim, invert_fim
from tests.helpers import assert_same_rows, physical_plan, rows, run_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


def reference_fill_in_middle(
    doc_id, text, percents=(90, 20), seed=1, sentinels=SENTINELS
):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    hashes = struct.unpack(
        ">8I",
        hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest(),
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or hashes[2] % 100 >= percents[0]
    ):
        return len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    segments = [
        "".join(segment_units)
        for segment_units in (units[:start], units[start:end], units[end:])
    ]
    prefix, middle, suffix = map(str.__add__, sentinels, segments)
    form, context = (
        ("spm", suffix + prefix)
        if hashes[3] % 100 < percents[1]
        else ("psm", prefix + suffix)
    )
    return len(units), form, len(segments[0]), len(segments[1]), context + middle, text


def test_sample_documents_match_sql_reference_without_shuffle(spark, sample):
    actual_df = queries.infilling_digests(spark, sample)
    assert_same_rows(actual_df, run_sql(queries.INFILLING_DIGESTS_SQL, sample))
    assert "Exchange" not in physical_plan(actual_df)


def test_edge_case_documents_match_reference(docs):
    actual = invert_fim(apply_fim(docs.withColumn("n_units", lit("mine")))).collect()
    assert len(actual) == docs.count()
    for row in actual:
        assert row[2:] == (
            *CONFLICTING_COLUMNS,
            *reference_fill_in_middle(row.doc_id, row.text),
        )


@pytest.mark.parametrize(
    "sentinels", [SENTINELS, Sentinels("⟦pre⟧", "#", "<|suffix|>")]
)
def test_short_texts_with_partial_sentinels_match_reference(table, sentinels):
    rng = random.Random(0)
    fragments = [
        *"<>PSM|⟦⟧@[`{ \n\0é🎬",
        "<P",
        "S>",
        "ab",
        "Zz",
        "<|suffix",
        "<M>",
        "é",
    ]
    records = [
        (n - 500, "".join(rng.choices(fragments, k=rng.randrange(7))))
        for n in range(3_000)
    ]
    actual_df = invert_fim(
        apply_fim(table(DOCUMENTS_SCHEMA, records), 80, 50, 7, sentinels), sentinels
    )
    expected = [
        (*record, *reference_fill_in_middle(*record, (80, 50), 7, sentinels))
        for record in records
    ]
    assert rows(actual_df) == expected
    assert {row[3] for row in expected} == {"plain", "psm", "spm"}


def test_invert_returns_null_for_malformed_output(table):
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<S>c<P>a<M>b", "spm", "abc"),
        (None, "plain", ""),
    ]
    cases += [("<P>a<S>c<M>b", form, None) for form in ("spm", "other", None)]
    cases += [
        (output, "psm", None)
        for output in (None, "", "x<P>a<S>c<M>b", "<P>a<M>b<S>c", "<P>a<S>c", "<P><M>")
    ]
    input_df = table("output string, form string, expected string", cases).coalesce(1)
    assert [row.restored for row in invert_fim(input_df).collect()] == [
        case[2] for case in cases
    ]


@pytest.mark.parametrize(
    "sentinels",
    [("a", "a", "b"), ("", "m", "s"), ("##", "m", "s"), ("<a|", "|b>", "s")],
)
def test_rejects_ambiguous_sentinels(no_docs, sentinels):
    with pytest.raises(ValueError, match="Sentinels"):
        apply_fim(no_docs, sentinels=Sentinels(*sentinels))


def test_empty_input_and_null_text(no_docs, table):
    assert rows(invert_fim(apply_fim(no_docs))) == []
    null_text_df = invert_fim(apply_fim(table(DOCUMENTS_SCHEMA, [(1, None)])))
    assert rows(null_text_df) == [(1, None, 0, "plain", None, None, "", "")]
