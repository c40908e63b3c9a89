"""Column expressions shared by all operators: a document's text, unique key and holdout split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def document_key() -> Column:
    """Return a non-null, sortable key that identifies a document.

    Keys sort by `doc_id`, nulls last. Different texts with the same id are distinct documents, ordered by text
    hash. Rows with the same id and text are the same document.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def is_held_out() -> Column:
    """Return true for the third of documents held out from training. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
