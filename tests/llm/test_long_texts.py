"""Test that every text operator processes a 20 MB document without truncating it.

The text is synthetic: one repeated passage, a longer stretch in a second language, and a unique final line.
Expected results can therefore be derived from the three short parts, and would differ for any prefix of the text.
"""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import inline

from halfstar.llm import queries
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.language import fit_language_model
from halfstar.llm.line_dedup import remove_repeated_lines
from halfstar.llm.quality import score_quality
from halfstar.llm.simhash import with_fingerprints
from halfstar.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.helpers import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    reference_token_ids,
    generate_text,
    sha256,
)

SYLLABLES = {"first": "ation ment ing ness able", "second": "berg stein burg land mann"}
ENDING = " the very last words"
PARTS = [
    (f" {generate_text(1, 300, SYLLABLES['first'])}\nend", 2_000),
    (f" {generate_text(2, 300, SYLLABLES['second'])}\nend", 4_000),
]
PARTS += [(ENDING, 1)]


@pytest.fixture(scope="module")
def text():
    full_text = "".join(part * repeats for part, repeats in PARTS)
    assert len(full_text) > 20_000_000
    return full_text


@pytest.fixture(scope="module")
def shingles(text):
    words = text.split()
    return Counter(
        map(" ".join, zip(words, words[1:], words[2:], words[3:], strict=False))
    )


@pytest.fixture(scope="module")
def corpus(table, text, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("long")
    table(DOCUMENTS_SCHEMA, [(1, text)]).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


@pytest.fixture
def long_docs(spark, corpus):
    return queries.read_corpus_table(spark, corpus, "documents")


def expected_token_ids(tokenizer_name):
    part_ids = (
        np.tile(reference_token_ids(tokenizer_name, part), repeats)
        for part, repeats in PARTS
    )
    return np.concatenate([*part_ids, [1]]).astype("<u4")


def test_fingerprint(long_docs, shingles):
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority_bits = np.packbits(
        2 * (list(shingles.values()) @ bits) > shingles.total(), bitorder="little"
    )
    assert rows(with_fingerprints(long_docs).select("fingerprint")) == [
        tuple(majority_bits.view("<i8"))
    ]


def test_jaccard_join(spark, corpus, shingles):
    assert rows(queries.jaccard_groups(spark, corpus)) == [(1, len(shingles), 1)]


def test_decontamination(long_docs, table, text):
    contamination_df = find_contamination(
        long_docs, table("item_id bigint, text string", [(7, ENDING)])
    )
    expected_span = (len(text) - len(ENDING) + 1, len(text), len(text.split()) - 4, 4)
    assert rows(contamination_df.select(inline("spans"))) == [expected_span]


def test_language(long_docs, table):
    labelled = [
        (0, generate_text(3, 500, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    model = fit_language_model(
        table(f"{DOCUMENTS_SCHEMA}, lang string", labelled), None
    )
    assert rows(model.identify(long_docs).select("lang_pred")) == [("second",)]


def test_quality(long_docs, table):
    examples = table(
        DOCUMENTS_SCHEMA,
        [(n, generate_text(n, 30 * n) if n % 2 else "$ 1 " * n) for n in range(2, 30)],
    )
    labels = examples.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    assert rows(
        score_quality(examples.union(long_docs), labels)
        .filter("doc_id = 1")
        .select("predicted")
    ) == [(1,)]


def test_line_dedup(long_docs, text):
    expected_text = "\n".join(
        {line.strip(): line for line in text.split("\n")}.values()
    )
    assert rows(remove_repeated_lines(long_docs, max_edits=0).select("text")) == [
        (expected_text,)
    ]


def test_token_files(spark, corpus):
    ids = expected_token_ids(WORD_TOKENIZER)
    assert rows(queries.token_files(spark, corpus)) == [
        (1, 0, len(ids), zlib.crc32(ids))
    ]


def test_packing(spark, corpus):
    ids = expected_token_ids(BYTE_TOKENIZER)
    segments = rows(queries.packed_pieces(spark, corpus))
    assert [segment[1] for segment in segments] + [len(ids)] == [0] + [
        segment[1] + segment[2] for segment in segments
    ]
    assert all(
        crc32 == zlib.crc32(ids[start : start + length])
        for _, start, length, crc32, *_ in segments
    )


def test_sharding(spark, corpus, text):
    sharded_df = queries.balanced_shards(spark, corpus)
    assert rows(sharded_df.select("size", "text_crc32")) == [
        (len(text) + 1, zlib.crc32(text.encode()))
    ]


def test_fill_in_the_middle(spark, corpus, text):
    n_units = sum(
        len(re.findall("[A-Za-z]+|[^A-Za-z]", part)) * repeats
        for part, repeats in PARTS
    )
    (row,) = queries.infilling_digests(spark, corpus).collect()
    assert (row.n, row.restored_sha256) == (
        n_units,
        sha256(text),
    ) and row.form != "plain"


def test_chat(long_docs, text):
    turns = long_docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'assistant' AS role", "text"
    )
    assert rows(queries.chat_round_trip(turns).select("loss_chars", "loss_sha256")) == [
        (len(text), sha256(text))
    ]
