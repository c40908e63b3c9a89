"""Encode conversations as token ids with a loss mask, and decode them again.

A turn is formatted as `<turn>` role `<says>` text `</turn>`. Roles and texts are tokenized separately and the three
markers are inserted as reserved ids, so no token crosses a turn or mask boundary and no text can inject a fake turn.
Control strings inside roles and texts are also escaped, which keeps the human-readable form unambiguous too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
)
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    list_sizes,
    concat_ranges,
)
from halfstar.llm.documents import whole_text
from halfstar.llm.tasks import Columns, map_batches
from halfstar.llm.tokens import Encoder, broadcast_encoder
from halfstar.operators.joins import join_evenly, lookup_join
from halfstar.operators.ranking import add_row_number
from halfstar.storage.scratch import materialize, materialize_with_metrics

MARKERS = ("<turn>", "<says>", "</turn>")
PART_TURNS = 512

_CHUNK_SIZE = 1 << 20
_PART = "conv_id bigint, part int, n_parts int"
_PART_COLUMNS = ("conv_id", "part", "n_parts")
_PARTS_PER_STRETCH = 4096
_DIGESTS = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""


@dataclass(frozen=True)
class ChatTemplate:
    """A tokenizer plus the markers for start of turn, end of role and end of turn.

    The markers use the three ids after the tokenizer's vocabulary. Decoding is lossless with a byte-level tokenizer.
    """

    tokenizer_path: str
    markers: tuple[str, str, str]
    marker_ids: tuple[int, int, int]
    control_strings: tuple[str, ...]

    @classmethod
    def for_tokenizer(
        cls, tokenizer_path: str, markers: tuple[str, str, str] = MARKERS
    ) -> ChatTemplate:
        """Create a template whose control strings are the markers and the tokenizer's special tokens."""
        tokenizer = Tokenizer.from_file(tokenizer_path)
        special_tokens = [
            token.content
            for token in tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *special_tokens)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        first_id = max(tokenizer.get_vocab().values()) + 1
        return cls(
            tokenizer_path,
            markers,
            (first_id, first_id + 1, first_id + 2),
            (*markers, *special_tokens),
        )

    def escape(self, text: Column) -> Column:
        r"""Double each backslash and insert one after the first character of each control string, e.g. `<\/turn>`."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, returning the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    loss_role: str = "assistant",
    loss_on_end: bool = True,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Encode `conv_id`, `turn`, `role` and `text` rows as one row per conversation with `input_ids` and `loss_mask`.

    The mask covers the texts of `loss_role`. With `loss_on_end` it also covers their end-of-turn markers, which
    teaches the model to stop.

    Each conversation is one training example of `example_tokens` ids, regardless of length. To limit task memory, a
    conversation with more than `part_turns` turns is split into `n_parts` rows, each with a zero-based `part` index
    and the ids beginning at token offset `start`. `pack_examples` reassembles the parts, so the split points do not
    affect the result.

    Null roles and texts are treated as empty. Turns are ordered by `turn` (nulls last), with ties broken by role and
    text. Duplicate rows count as separate turns, and rows with a null `conv_id` form one conversation. Other columns
    are ignored, and empty input gives empty output. Texts are never truncated.
    """
    turns_df = turns.select(
        col("conv_id").cast("bigint"),
        struct(
            isnull("turn"),
            "turn",
            whole_text("role").alias("role"),
            whole_text().alias("text"),
        ).alias("turn"),
    )

    def escape_turn(turn: Column) -> Column:
        role, text = (
            template.escape(turn[name]).alias(name) for name in ("role", "text")
        )
        return struct(role, text, (turn["role"] == loss_role).alias("bears_loss"))

    def encode_parts(df: DataFrame) -> DataFrame:
        sorted_turns = transform(sort_array(collect_list("turn")), escape_turn)
        parts = df.groupBy(*_PART_COLUMNS).agg(sorted_turns.alias("turns"))
        return map_batches(
            parts,
            encode_fn,
            f"{_PART}, n_turns bigint, input_ids array<int>, loss_mask array<boolean>",
        )

    def encode_single_part(df: DataFrame) -> DataFrame:
        part_cols = {"part": lit(0), "n_parts": lit(1)}
        offset_cols = {
            "start": expr("0L"),
            "example_tokens": expr("bigint(size(input_ids))"),
        }
        # Reapply the literals so Spark can prune this branch when a query filters for multi-part conversations.
        return encode_parts(df.withColumns(part_cols)).withColumns(
            part_cols | offset_cols
        )

    encoder = broadcast_encoder(turns.sparkSession, template.tokenizer_path)
    encode_fn = partial(
        _encode_batches,
        encoder=encoder,
        marker_ids=template.marker_ids,
        loss_on_end=loss_on_end,
    )
    part_counts = turns_df.groupBy("conv_id").agg(
        ceil(count("*") / part_turns).cast("int").alias("n_parts")
    )
    multipart_df, metrics = materialize_with_metrics(
        part_counts.filter("n_parts > 1"), n=count("*")
    )
    if not metrics["n"]:
        return encode_single_part(turns_df)
    split_df = _with_part_ids(
        lookup_join(turns_df, multipart_df, "conv_id", "inner", null_safe=True),
        part_turns,
    )
    return encode_single_part(
        lookup_join(turns_df, multipart_df, "conv_id", "anti", null_safe=True)
    ).unionByName(_with_token_offsets(encode_parts(split_df)))


def decode_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each row of `format_conversations` output using only its token ids and loss mask.

    `turns` holds the original roles and texts, `loss_text` all text covered by the mask, and `formatted_text` the
    human-readable form with markers and escapes.
    """
    encoder = broadcast_encoder(formatted.sparkSession, template.tokenizer_path)
    decoded = map_batches(
        formatted.select(*_PART_COLUMNS, "input_ids", "loss_mask"),
        partial(_decode_batches, encoder=encoder, marker_ids=template.marker_ids),
        f"{_PART}, turns array<struct<role: string, text: string>>, loss_texts array<string>",
    )
    turn_start, role_end, turn_end = map(lit, template.markers)

    def unescape_turn(turn: Column) -> Column:
        return struct(
            *(template.unescape(turn[name]).alias(name) for name in ("role", "text"))
        )

    rendered = transform(
        "turns",
        lambda turn: concat(turn_start, turn["role"], role_end, turn["text"], turn_end),
    )
    return decoded.select(
        *_PART_COLUMNS,
        transform("turns", unescape_turn).alias("turns"),
        template.unescape(array_join("loss_texts", "")).alias("loss_text"),
        array_join(rendered, "").alias("formatted_text"),
    )


def digest_conversations(decoded: DataFrame) -> DataFrame:
    """Checksum each conversation from `decode_conversations`, so a round trip can be verified without the texts.

    Returns one row per conversation. `turns_sha256` hashes each turn's role and text, each followed by a newline, and
    `loss_sha256` hashes `loss_text`. `n_turns`, `loss_chars` and `formatted_chars` report the sizes.
    """
    transcript = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    parts = materialize(
        decoded.withColumn("transcript", expr(transcript)).selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            "sha2(transcript, 256) AS turns_sha256",
            "bigint(length(loss_text)) AS loss_chars",
            "sha2(loss_text, 256) AS loss_sha256",
            "bigint(length(formatted_text)) AS formatted_chars",
            "IF(n_parts > 1, struct(part, transcript, loss_text), NULL) AS unfinished",
        )
    )
    # Partial SHA-256 digests can't be merged, so stream each multi-part conversation through one task in order.
    multipart_df = (
        parts.dropna(subset="unfinished")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "unfinished.part")
    )
    return (
        parts.filter("unfinished IS NULL")
        .drop("unfinished")
        .unionByName(map_batches(multipart_df, _digest_parts, _DIGESTS))
    )


def _with_part_ids(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add the `part` column. Row numbering is distributed across tasks, even within a single conversation."""
    numbered = add_row_number(turns, ["conv_id", "turn"])
    first_row_numbers = materialize(
        numbered.groupBy("conv_id").agg(F.min("place").alias("first_place"))
    )
    part = f"int((place - first_place) div {part_turns}) AS part"
    return lookup_join(
        numbered, first_row_numbers, "conv_id", null_safe=True
    ).selectExpr("conv_id", "turn", part, "n_parts")


def _with_token_offsets(parts: DataFrame) -> DataFrame:
    """Add `start` and `example_tokens` using a two-level prefix sum: within blocks of parts, then across blocks."""
    parts_df = materialize(
        parts.withColumn("n_ids", size("input_ids")).withColumn(
            "owner", struct("conv_id")
        )
    )
    sizes = parts_df.selectExpr(
        "owner", "part", "n_ids", f"part div {_PARTS_PER_STRETCH} AS stretch"
    )
    blocks = (
        sizes.groupBy("owner", "stretch")
        .agg(F.sum("n_ids").alias("n"))
        .selectExpr(
            "owner",
            "stretch",
            "sum(n) OVER (PARTITION BY owner ORDER BY stretch) - n AS n_before",
            "sum(n) OVER (PARTITION BY owner) AS example_tokens",
        )
    )
    start = "n_before + sum(n_ids) OVER (PARTITION BY owner, stretch ORDER BY part) - n_ids AS start"
    offsets = sizes.join(blocks, ["owner", "stretch"]).selectExpr(
        "owner", "part", start, "example_tokens"
    )
    return join_evenly(parts_df, materialize(offsets), ["owner", "part"]).drop(
        "owner", "n_ids"
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            turns_hash.update(part["unfinished"]["transcript"].encode())
            loss_hash.update(part["unfinished"]["loss_text"].encode())
        row = totals | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {name: [value] for name, value in row.items()}


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    marker_ids: tuple[int, ...],
    loss_on_end: bool,
) -> Iterator[Columns]:
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch["turns"].flatten().field("text")).to_numpy()
        )
        for chunk in chunk_slices(
            np.diff(byte_offsets[sizes_to_offsets(list_sizes(batch["turns"]))]),
            _CHUNK_SIZE,
        ):
            turns, n_turns = batch["turns"][chunk].flatten(), list_sizes(
                batch["turns"][chunk]
            )
            (role_ids, role_offsets), (text_ids, text_offsets) = (
                encoder().encode(turns.field(n)) for n in ("role", "text")
            )

            # Each turn has five segments. A prefix sum of their lengths gives their start offsets.
            sizes = np.ones((len(turns), 5), np.int64)
            sizes[:, 1], sizes[:, 3] = np.diff(role_offsets), np.diff(text_offsets)
            starts = sizes_to_offsets(sizes.ravel())
            turn_start, role_start, role_end, text_start, turn_end = (
                starts[:-1].reshape(-1, 5).T
            )
            ids = np.empty(starts[-1], np.int32)
            ids[turn_start], ids[role_end], ids[turn_end] = marker_ids
            (
                ids[concat_ranges(role_start, sizes[:, 1])],
                ids[concat_ranges(text_start, sizes[:, 3])],
            ) = (role_ids, text_ids)

            # Build the mask as the prefix sum of a difference array: +1 where a loss span starts, -1 where it ends.
            is_loss_turn = turns.field("bears_loss").to_numpy(zero_copy_only=False)
            deltas = np.zeros(len(ids) + 1, np.int8)
            deltas[text_start[is_loss_turn]] += 1
            deltas[turn_end[is_loss_turn] + loss_on_end] -= 1
            mask = np.cumsum(deltas[:-1], dtype=np.int8).astype(bool)

            row_offsets = starts[5 * sizes_to_offsets(n_turns)]
            yield {name: batch[name][chunk] for name in _PART_COLUMNS} | {
                "n_turns": n_turns,
                "input_ids": pa.ListArray.from_arrays(row_offsets, ids),
                "loss_mask": pa.ListArray.from_arrays(row_offsets, mask),
            }


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    marker_ids: tuple[int, ...],
) -> Iterator[Columns]:
    def decode(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        segments = [
            ids[start:end].tolist() for start, end in zip(starts, ends, strict=True)
        ]
        return pa.array(
            encoder().tokenizer.decode_batch(segments, skip_special_tokens=False),
            pa.string(),
        )

    for batch in batches:
        for chunk in chunk_slices(list_sizes(batch["input_ids"]), _CHUNK_SIZE):
            ids = batch["input_ids"][chunk].flatten().to_numpy()
            row_offsets = sizes_to_offsets(list_sizes(batch["input_ids"][chunk]))
            turn_start, role_end, turn_end = (
                np.flatnonzero(ids == marker_id) for marker_id in marker_ids
            )
            roles = decode(ids, turn_start + 1, role_end)
            texts = decode(ids, role_end + 1, turn_end)
            turns = pa.StructArray.from_arrays([roles, texts], ["role", "text"])

            is_loss_text = batch["loss_mask"][chunk].flatten().to_numpy(
                zero_copy_only=False
            ) & (ids < min(marker_ids))
            starts, ends = (
                np.flatnonzero(np.diff(is_loss_text, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            yield {name: batch[name][chunk] for name in _PART_COLUMNS} | {
                "turns": pa.ListArray.from_arrays(
                    np.searchsorted(turn_start, row_offsets), turns
                ),
                "loss_texts": pa.ListArray.from_arrays(
                    np.searchsorted(starts, row_offsets), decode(ids, starts, ends)
                ),
            }
