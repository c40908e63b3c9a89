"""On-disk format for a tokenized corpus: compressed blocks that can be verified and decoded independently.

    corpus/_manifest.json           written last: format version, end token id, and each part's token offset
    corpus/blocks/part-*.parquet    one row per block, in ascending order of `doc_id`

Parquet is only the container. It provides atomic commits on any file system, splittable files, and data skipping by
id range. Each row's `block` holds complete documents in this little-endian layout:

    "HSTB", CRC-32 of the rest of the block
    CRC-32 of the token ids, document count n       uint32 each
    n entries: doc_id, null flag, n_tokens          int64, int8, uint32
    the token ids, compressed by `range_coder.compress`
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from halfstar.llm.arrays import sizes_to_offsets
from halfstar.llm.documents import document_key, whole_text
from halfstar.llm.range_coder import compress, decompress
from halfstar.llm.tasks import Columns, map_batches
from halfstar.llm.tokens import END_ID, ID_TYPE, Encoder, broadcast_encoder
from halfstar.storage import files
from halfstar.storage.publish import MANIFEST

BLOCK_TOKENS = 1 << 22
FORMAT_VERSION = 1

_MAGIC = b"HSTB"
_PREAMBLE_FORMAT = "<4sI"
_HEADER_FORMAT = "<II"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])

_BLOCKS_SCHEMA = "start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, block binary"
# Blocks are large and already compressed, so Parquet should store them as is, in small row groups.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or its decoded token ids don't match their checksum."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to the new directory `path` in `doc_id` order.

    A null or empty text produces only `end_id`. Null ids sort last, ties on id are broken by the text's hash, and
    duplicate rows are preserved. Documents are never split across blocks, so a text of any length is held in memory
    and encoded in full. Other columns are ignored, and empty input writes files that read back as an empty DataFrame.
    """
    spark = docs.sparkSession
    sorted_docs = (
        docs.select(document_key().alias("key"), whole_text().alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select("key.doc_id", "text")
    )
    encode = partial(
        _encode_partition,
        encoder=broadcast_encoder(spark, tokenizer_path),
        end_id=end_id,
        limit=block_tokens,
    )
    blocks = map_batches(sorted_docs, encode, _BLOCKS_SCHEMA).select(
        spark_partition_id().alias("part"), "*"
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/blocks")

    part_sizes = dict(
        _read_blocks(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    offsets = list(
        accumulate(
            (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)),
            initial=0,
        )
    )
    manifest = {
        "format": FORMAT_VERSION,
        "end_id": end_id,
        "n_tokens": offsets[-1],
        "part_starts": offsets[:-1],
    }
    files.write_json(spark, f"{path}/{MANIFEST}", manifest)


def read_token_files(
    spark: SparkSession, path: str, block_filter: Column | str = "true"
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 values. `block_filter` can select blocks by `first_doc_id`
    and `last_doc_id`; other blocks are not decoded. A corrupt block fails the read with `CorruptBlockError`.
    """
    manifest = files.read_json(spark, f"{path}/{MANIFEST}")
    if manifest["format"] != FORMAT_VERSION:
        raise ValueError(
            f"{path} is in format {manifest['format']}, not {FORMAT_VERSION}"
        )
    blocks = (
        _read_blocks(spark, path)
        .filter(block_filter)
        .select("part", "start_in_part", "block")
    )
    decode = partial(
        _decode_rows, part_starts=np.array(manifest["part_starts"], np.int64)
    )
    return map_batches(
        blocks, decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def encode_block(
    doc_ids: Sequence[int | None], documents: Sequence[np.ndarray]
) -> bytes:
    """Serialize the token ids of the given documents into one block."""
    entries = [
        (doc_id or 0, doc_id is None, len(ids))
        for doc_id, ids in zip(doc_ids, documents, strict=True)
    ]
    ids = np.concatenate(documents, dtype=ID_TYPE)
    body = (
        struct.pack(_HEADER_FORMAT, zlib.crc32(ids), len(entries))
        + np.array(entries, _DOCUMENT_DTYPE).tobytes()
        + compress(ids)
    )
    return struct.pack(_PREAMBLE_FORMAT, _MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    """Decode the output of `encode_block`. Blocks are self-contained, so a data loader can call this without Spark."""
    body = memoryview(block)[struct.calcsize(_PREAMBLE_FORMAT) :]
    if block[: struct.calcsize(_PREAMBLE_FORMAT)] != struct.pack(
        _PREAMBLE_FORMAT, _MAGIC, zlib.crc32(body)
    ):
        raise CorruptBlockError("A token block is damaged")
    ids_crc, n_documents = struct.unpack_from(_HEADER_FORMAT, body)
    entries = np.frombuffer(
        body, _DOCUMENT_DTYPE, n_documents, struct.calcsize(_HEADER_FORMAT)
    )
    ids = decompress(body[struct.calcsize(_HEADER_FORMAT) + entries.nbytes :])
    if zlib.crc32(ids) != ids_crc:
        raise CorruptBlockError("A token block decodes to other ids than were written")
    doc_ids = [None if is_null else doc_id for doc_id, is_null, _ in entries.tolist()]
    return doc_ids, [
        ids[start:end] for start, end in pairwise(sizes_to_offsets(entries["n_tokens"]))
    ]


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"part int, {_BLOCKS_SCHEMA}").parquet(f"{path}/blocks")


def _encode_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    end_id: int,
    limit: int,
) -> Iterator[Columns]:
    encoded_docs = encoder().encode_documents(batches, end_id)
    start = 0
    while True:
        doc_ids, documents, n_tokens = [], [], 0
        for doc_id, ids in encoded_docs:
            doc_ids.append(doc_id)
            documents.append(ids)
            if (n_tokens := n_tokens + len(ids)) >= limit:
                break
        if not documents:
            return
        non_null_doc_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [
            None
        ]
        yield {
            "start_in_part": [start],
            "n_tokens": [n_tokens],
            "first_doc_id": non_null_doc_ids[:1],
            "last_doc_id": non_null_doc_ids[-1:],
            "block": [encode_block(doc_ids, documents)],
        }
        start += n_tokens


def _decode_rows(
    batches: Iterator[pa.RecordBatch], part_starts: np.ndarray
) -> Iterator[Columns]:
    for batch in batches:
        starts = (
            part_starts[batch["part"].to_numpy()] + batch["start_in_part"].to_numpy()
        )
        for start, block in zip(starts, batch["block"], strict=True):
            doc_ids, documents = decode_block(block.as_py())
            sizes = np.array([len(ids) for ids in documents])
            ids = [ids.tobytes() for ids in documents]
            yield {
                "doc_id": doc_ids,
                "start": start + sizes_to_offsets(sizes)[:-1],
                "n_tokens": sizes,
                "ids": ids,
            }
