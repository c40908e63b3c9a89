"""A small synthetic corpus covering every edge case for which the operators define a result."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from halfstar.llm.tokens import get_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus some that need careful quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "rest",
    "line",
    "lines",
    "size",
    "keys",
    "file",
    "cut",
    "component",
    "_slice",
    "a.b",
    "c `d`",
)
CONFLICTING_COLUMNS += (
    "request",
    "floor",
    "length",
    "row_no",
    "rank",
    "cell",
    "digest",
    "prefix",
    "pivot",
    "set_id",
    "copy",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as a literal value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa te vo"
) -> str:
    """Generate lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0] for word in words
    ).strip()


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return regular documents plus exact and near duplicates, duplicate rows and IDs, null IDs and edge-case texts."""
    base_docs = [
        (doc_id, generate_text(doc_id, 20 + 9 * doc_id)) for doc_id in range(30)
    ]
    duplicates = [
        (40, base_docs[20][1]),
        (41, base_docs[20][1].upper()),
        (42, base_docs[29][1] + " ka"),
        (-5, base_docs[7][1]),
    ]
    id_edge_cases = [
        base_docs[3],
        base_docs[3],
        (4, generate_text(50, 40)),
        (None, generate_text(51, 40)),
        (None, base_docs[9][1]),
        (None, None),
    ]
    text_edge_cases = [
        None,
        "",
        " \n\t ",
        "one",
        "12 34 !!",
        "Ünï ÇÖDÉ 🎬 日本語 x\r\nzwei\x00drei",
        "a" * 5000,
    ]
    return [
        *base_docs,
        *duplicates,
        *id_edge_cases,
        *enumerate(text_edge_cases, 60),
        (2**63 - 1, generate_text(52, 30_000)),
    ]


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of a string."""
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly from its file, bypassing the library's cache."""
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs produced by encoding the whole text directly with the tokenizer."""
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids
