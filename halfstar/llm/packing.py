"""Pack examples into training sequences under simultaneous limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011). Among the buffered
segments that fit, each step picks the one whose demand vector has the largest dot product with the sequence's remaining
capacity, both normalized by the limits. A sequence with many loss tokens to spare therefore favors long answers, and
one with few segments left favors long examples. Each task packs its own rows from a bounded pool, avoiding a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    crc32,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from halfstar.llm.arrays import sizes_to_offsets, list_sizes
from halfstar.llm.documents import whole_text
from halfstar.llm.tasks import Columns, with_deterministic_order, map_batches
from halfstar.llm.tokens import END_ID, ID_TYPE, broadcast_encoder
from halfstar.operators.sizing import repartition_to_cores

_POOL_SIZE = 1024
_SEQUENCES_PER_BATCH = 512
_SEQUENCES_SCHEMA = """
    n_tokens bigint, n_loss_tokens bigint, input_ids binary, loss_mask binary,
    pieces array<struct<example_id: bigint, start: bigint, length: bigint, example_tokens: bigint, offset: bigint>>
"""


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for a single sequence.

    An example that exceeds a limit is split. Other examples stay intact unless `max_padding` is set, in which case one
    is split to fill any sequence that would otherwise have more than `max_padding` padding tokens.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


# Plain text can be split anywhere, so padding can be kept under 1% of a sequence.
PRETRAINING_LIMITS = PackingLimits(max_padding=16)


class Segment(NamedTuple):
    """A slice of an example's token ids beginning at `start`, with its loss mask."""

    example_id: int | None
    example_tokens: int
    start: int
    ids: np.ndarray
    mask: np.ndarray

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Segment, Segment]:
        """Split into the longest prefix within both limits and the remainder."""
        length = min(max_tokens, len(self.ids))
        if np.count_nonzero(self.mask[:length]) > max_loss_tokens:
            length = int(np.flatnonzero(self.mask[:length])[max_loss_tokens])
        remainder = self._replace(
            start=self.start + length, ids=self.ids[length:], mask=self.mask[length:]
        )
        return self._replace(ids=self.ids[:length], mask=self.mask[:length]), remainder


def pack_examples(
    examples: DataFrame, limits: PackingLimits, id_column: str, pad_id: int = 0
) -> DataFrame:
    """Pack rows with `input_ids` and `loss_mask` arrays, such as formatted conversations, into sequences.

    Returns one row per sequence with a unique `sequence_id`, `n_tokens`, `n_loss_tokens` and `pieces`, which maps the
    segment at each `offset` to its source example and `start`. `input_ids` (little-endian uint32) and `loss_mask` (one
    byte per token) are binary and padded to the token limit. Every input token belongs to exactly one segment.

    If the input also has `n_parts`, `start` and `example_tokens`, an example may span several rows. Only those rows are
    shuffled, to reassemble them into sequence-length chunks. Duplicate parts are counted once.

    Null or empty examples produce no segments. Null token ids become `pad_id`, and tokens not set in the mask are
    excluded from the loss. Duplicate rows are each packed. Which examples share a sequence depends on the input
    partitioning. Ties go to the lowest pool slot, and each freed slot is refilled with the next segment. Other columns
    are ignored, and empty input gives empty output.
    """
    ids = coalesce(col("input_ids").cast("array<bigint>"), array())
    raw_mask = coalesce(col("loss_mask").cast("array<boolean>"), array())
    mask = F.slice(
        concat(raw_mask, array_repeat(lit(False), size(ids) - size(raw_mask))),
        1,
        size(ids),
    )
    base_cols = [
        col(id_column).cast("bigint").alias("id"),
        ids.alias("ids"),
        mask.alias("mask"),
    ]
    single_part_cols = [
        *base_cols,
        expr("0L AS start"),
        size(ids).cast("bigint").alias("example_tokens"),
    ]
    if {"n_parts", "start", "example_tokens"} <= set(examples.columns):
        is_multipart = expr("try_cast(n_parts AS int) > 1").eqNullSafe(True)
        parts = examples.filter(is_multipart).select(
            *base_cols, expr("bigint(start)"), expr("bigint(example_tokens)")
        )
        df = (
            examples.filter(~is_multipart)
            .select(single_part_cols)
            .unionByName(_rechunk_examples(parts, limits.tokens))
        )
    else:
        df = examples.select(single_part_cols)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        for batch in batches:
            flat_ids = (
                batch["ids"].flatten().fill_null(pad_id).cast(pa.uint32()).to_numpy()
            )
            flat_mask = (
                batch["mask"].flatten().fill_null(False).to_numpy(zero_copy_only=False)
            )
            spans = pairwise(sizes_to_offsets(list_sizes(batch["ids"])).tolist())
            metadata_cols = (
                batch[name].to_pylist() for name in ("id", "example_tokens", "start")
            )
            for *metadata, (start, end) in zip(*metadata_cols, spans, strict=True):
                yield Segment(*metadata, flat_ids[start:end], flat_mask[start:end])

    return _pack_rows(df, read_segments, limits, pad_id)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: PackingLimits,
    end_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and pack as in `pack_examples`, with loss on every token.

    A null or empty text produces only `end_id`. `example_id` is the `doc_id`, even if null or duplicated. Texts of any
    length are tokenized in full before being split.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        for doc_id, ids in get_encoder().encode_documents(batches, end_id):
            yield Segment(doc_id, len(ids), 0, ids, np.ones(len(ids), bool))

    return _pack_rows(
        docs.select(col("doc_id").cast("bigint"), whole_text().alias("text")),
        read_segments,
        limits,
        pad_id,
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per packed document segment, with its `ids` as stored in the sequence and their CRC-32."""
    ids = expr(
        f"substring(input_ids, int(offset) * {ID_TYPE.itemsize} + 1, int(length) * {ID_TYPE.itemsize})"
    )
    return sequences.select("sequence_id", "input_ids", inline("pieces")).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def fill_sequences(
    examples: Iterable[Segment], limits: PackingLimits
) -> Iterator[list[Segment]]:
    """Yield the segments of each sequence in turn, until all examples are packed."""
    pool = _SegmentPool(
        chain.from_iterable(_split_example(example, limits) for example in examples),
        limits,
    )
    while pool.pieces:
        sequence, remaining = [], pool.capacity.copy()
        while remaining[0] and (slot := pool.best(remaining, whole=True)) is not None:
            remaining -= pool.demands[:, slot]
            sequence.append(pool.take(slot))
        free_tokens, free_segments, free_loss_tokens = map(int, remaining)
        if (
            limits.max_padding is not None
            and free_tokens > limits.max_padding
            and free_segments
            and pool.pieces
        ):
            slot = pool.best(remaining, whole=False)
            prefix, remainder = pool.pieces[slot].cut(free_tokens, free_loss_tokens)
            if len(prefix.ids):
                sequence.append(prefix)
                pool.put(slot, remainder)
        yield sequence


def _rechunk_examples(parts: DataFrame, chunk_size: int) -> DataFrame:
    """Reassemble multipart examples into chunks that are split only at multiples of `chunk_size` tokens."""
    start_expr = f"greatest(start, stretch * {chunk_size})"
    slice_args = f"int({start_expr} - start) + 1, int((stretch + 1) * {chunk_size} - {start_expr})"
    segment_expr = f"struct({start_expr} AS start, slice(ids, {slice_args}) AS ids, slice(mask, {slice_args}) AS mask)"
    chunk_indices = (
        f"sequence(start div {chunk_size}, (start + size(ids) - 1) div {chunk_size})"
    )
    return (
        parts.filter("size(ids) > 0")
        .selectExpr(
            "id",
            "example_tokens",
            f"explode(transform({chunk_indices}, stretch -> {segment_expr})) AS piece",
        )
        .groupBy("id", "example_tokens", expr(f"piece.start div {chunk_size}"))
        .agg(sort_array(collect_set("piece")).alias("own"))
        .selectExpr(
            "id",
            "flatten(own.ids) AS ids",
            "flatten(own.mask) AS mask",
            "own[0].start",
            "example_tokens",
        )
        .toDF(*parts.columns)
    )


def _split_example(example: Segment, limits: PackingLimits) -> Iterator[Segment]:
    """Yield segments that each fit an empty sequence. They are copied so they don't keep the whole batch in memory."""
    while len(example.ids):
        segment, example = example.cut(limits.tokens, limits.loss_tokens)
        yield segment._replace(ids=segment.ids.copy(), mask=segment.mask.copy())


class _SegmentPool:
    """A buffer of unpacked segments with their token, segment and loss-token demands, refilled as they are taken."""

    def __init__(self, segments: Iterator[Segment], limits: PackingLimits) -> None:
        self._supply = segments
        self.capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], np.float64
        )
        self._scale = 1 / self.capacity**2
        self.pieces = list(islice(segments, _POOL_SIZE))
        self.demands = np.empty((3, len(self.pieces)))
        for slot, segment in enumerate(self.pieces):
            self.put(slot, segment)

    def best(self, remaining: np.ndarray, whole: bool) -> int | None:
        """Return the slot with the largest dot product of demand and remaining capacity. If `whole`, it must fit."""
        if not self.pieces:
            return None
        scores = (remaining * self._scale) @ self.demands
        if whole:
            scores *= (self.demands <= remaining[:, None]).all(axis=0)
        slot = int(scores.argmax())
        return slot if scores[slot] > 0 else None

    def put(self, slot: int, segment: Segment) -> None:
        self.pieces[slot] = segment
        self.demands[:, slot] = len(segment.ids), 1, np.count_nonzero(segment.mask)

    def take(self, slot: int) -> Segment:
        segment = self.pieces[slot]
        replacement = next(self._supply, None)
        self.put(slot, replacement or self.pieces[-1])
        if replacement is None:
            self.pieces.pop()
            self.demands = self.demands[:, :-1]
        return segment


def _pack_rows(
    df: DataFrame,
    read_segments: Callable[[Iterator[pa.RecordBatch]], Iterator[Segment]],
    limits: PackingLimits,
    pad_id: int,
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for sequences in batched(
            fill_sequences(read_segments(batches), limits), _SEQUENCES_PER_BATCH
        ):
            yield _sequences_to_columns(sequences, limits.tokens, pad_id)

    # Row order must be deterministic so that a task retried after executor loss produces the same splits and ids.
    packed_df = map_batches(
        with_deterministic_order(repartition_to_cores(df)),
        pack_partition,
        _SEQUENCES_SCHEMA,
    )
    return packed_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def _sequences_to_columns(
    sequences: tuple[list[Segment], ...], width: int, pad_id: int
) -> Columns:
    ids = np.full((len(sequences), width), pad_id, ID_TYPE)
    masks = np.zeros((len(sequences), width), bool)
    layouts, n_tokens = [], []
    for row, segments in enumerate(sequences):
        offsets = list(
            accumulate((len(segment.ids) for segment in segments), initial=0)
        )
        layout = []
        for segment, (offset, end) in zip(segments, pairwise(offsets), strict=True):
            ids[row, offset:end], masks[row, offset:end] = segment.ids, segment.mask
            layout.append(
                (
                    segment.example_id,
                    segment.start,
                    end - offset,
                    segment.example_tokens,
                    offset,
                )
            )
        layouts.append(layout)
        n_tokens.append(offsets[-1])
    return {
        "n_tokens": n_tokens,
        "n_loss_tokens": masks.sum(axis=1),
        "input_ids": [row.tobytes() for row in ids],
        "loss_mask": [row.tobytes() for row in masks],
        "pieces": layouts,
    }
