"""The fill-in-the-middle (FIM) transform and its inverse, for teaching causal models to infill (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix, and the middle is moved to the end. Segments are never materialized
as strings. All bytes in a segment shift by the same amount, so the prefix sum of a difference array with one entry per
split point gives the output position of every byte in a batch. A single scatter then builds all outputs, and a gather
from the same positions inverts it. No shuffle is required.
"""

from __future__ import annotations

from functools import partial
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, sha2, unhex

from halfstar.llm.arrays import (
    sizes_to_offsets,
    from_bytes,
    is_char_start,
    to_bytes,
    translate,
)
from halfstar.llm.tasks import Columns, with_text_columns

FORMS = ("plain", "psm", "spm")
FIM_PERCENT = 90
SPM_PERCENT = 20

_PLAIN, _PSM, _SPM = range(3)
_PREFIX, _MIDDLE, _SUFFIX = range(3)
# Output order of the segments for each form.
_SEGMENT_ORDERS = np.array(
    [
        [_PREFIX, _MIDDLE, _SUFFIX],
        [_PREFIX, _SUFFIX, _MIDDLE],
        [_SUFFIX, _PREFIX, _MIDDLE],
    ]
)
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_FIM_SCHEMA = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class Sentinels(NamedTuple):
    """The sentinel strings that precede the prefix, middle and suffix."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def encoded(self) -> list[bytes]:
        """Encode as bytes. Rejects nested or overlapping sentinels, as adjacent text could form a false match."""
        is_nested = any(sentinel in other for sentinel, other in permutations(self, 2))
        tails = (
            sentinel[start:] for sentinel in self for start in range(1, len(sentinel))
        )
        if is_nested or any(
            other.startswith(tail) for tail, other in product(tails, self)
        ):
            raise ValueError(
                "Sentinels must differ, and none may hold or overlap itself or another"
            )
        return [sentinel.encode() for sentinel in self]


SENTINELS = Sentinels()


def apply_fim(
    docs: DataFrame,
    fim_percent: int = FIM_PERCENT,
    spm_percent: int = SPM_PERCENT,
    seed: int = 1,
    sentinels: Sentinels = SENTINELS,
) -> DataFrame:
    """Add the FIM `output`, its `form`, the text's `n_units`, and `prefix_chars` and `middle_chars` in code points.

    A unit is a run of ASCII letters or any other single character. The SHA-256 of `seed:doc_id` determines the form
    and two split points on unit boundaries, so results are deterministic and a different seed gives a new epoch. `psm`
    is prefix, suffix, middle, each preceded by its sentinel, and `spm` puts the suffix first. `plain` is the unchanged
    text, with both lengths null.

    Null texts are treated as empty. Texts that are empty or contain a sentinel stay plain. Equal split points give an
    empty middle. A null id is hashed as an empty string, so rows with null ids share their random values, as do rows
    with duplicate ids. All rows are preserved, and empty input gives empty output. Existing columns with the output
    names are overwritten. Texts are never truncated, and processing one takes about 12 times its size in memory.
    """
    if not (0 <= fim_percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("A percentage must be from 0 to 100")
    digests = unhex(
        sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    )
    batch_fn = partial(
        _apply_fim_batch,
        percents=(fim_percent, spm_percent),
        sentinels=sentinels.encoded(),
    )
    return with_text_columns(docs, batch_fn, _FIM_SCHEMA, digests)


def invert_fim(df: DataFrame, sentinels: Sentinels = SENTINELS) -> DataFrame:
    """Add `restored`, the exact original text, recovered from the `output` and `form` columns of `apply_fim`.

    The result is null if the form is null or unknown, or if that form's sentinels are missing or out of order.
    """
    batch_fn = partial(_invert_fim_batch, sentinels=sentinels.encoded())
    return with_text_columns(df, batch_fn, "restored string", "form", column="output")


class _OffsetMap:
    """Maps input bytes to output positions, given each text's form and the byte sizes of its three segments."""

    def __init__(
        self, sizes: np.ndarray, forms: np.ndarray, sentinels: list[bytes]
    ) -> None:
        output_sizes = sizes + np.outer(forms != _PLAIN, list(map(len, sentinels)))
        order = _SEGMENT_ORDERS[forms]
        offsets = sizes_to_offsets(
            np.take_along_axis(output_sizes, order, axis=1).ravel()
        )
        ends = np.take_along_axis(
            offsets[1:].reshape(-1, 3), order.argsort(axis=1), axis=1
        )
        self.output_bounds = offsets[::3]
        self.sentinel_starts = (ends - output_sizes)[forms != _PLAIN]
        self.piece_bounds = sizes_to_offsets(sizes.ravel())

        # The output position advances by one per byte, plus the change in shift at the start of each segment.
        deltas = np.ones(self.piece_bounds[-1] + 1, np.int64)
        np.add.at(
            deltas,
            self.piece_bounds[:-1],
            np.diff(ends.ravel() - self.piece_bounds[1:], prepend=1),
        )
        self.places = np.cumsum(deltas, out=deltas)[:-1]


def _apply_fim_batch(
    texts: pa.Array,
    digests: pa.Array,
    percents: tuple[int, int],
    sentinels: list[bytes],
) -> Columns:
    data, offsets = to_bytes(texts)
    random_ints = to_bytes(digests)[0].view(">u4").reshape(-1, 8).astype(np.int64)
    n_units, split_points = _find_split_points(data, offsets, random_ints[:, :2])
    has_sentinel = (_find_sentinels(texts, sentinels) >= 0).any(axis=1)
    use_fim, use_spm = (random_ints[:, 2:4] % 100 < percents).T
    forms = np.where(
        use_fim & (n_units > 0) & ~has_sentinel, np.where(use_spm, _SPM, _PSM), _PLAIN
    )

    offset_map = _OffsetMap(
        np.diff(np.column_stack([offsets[:-1], split_points, offsets[1:]])),
        forms,
        sentinels,
    )
    output = np.empty(offset_map.output_bounds[-1], np.uint8)
    output[offset_map.places] = data
    for starts, sentinel in zip(offset_map.sentinel_starts.T, sentinels, strict=True):
        output[starts[:, None] + np.arange(len(sentinel))] = np.frombuffer(
            sentinel, np.uint8
        )

    n_chars = (
        pc.utf8_length(from_bytes(data, offset_map.piece_bounds))
        .to_numpy()
        .reshape(-1, 3)
    )
    return {
        "n_units": n_units,
        "form": pa.array(FORMS).take(forms),
        "prefix_chars": pa.array(n_chars[:, _PREFIX], mask=forms == _PLAIN),
        "middle_chars": pa.array(n_chars[:, _MIDDLE], mask=forms == _PLAIN),
        "output": from_bytes(output, offset_map.output_bounds),
    }


def _find_split_points(
    data: np.ndarray, offsets: np.ndarray, random_ints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit count and the byte offsets of the two unit boundaries selected by `random_ints`."""
    is_letter = translate(data, _IS_LETTER).view(bool)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_char_start(data[1:]) & ~(is_letter[1:] & is_letter[:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    unit_offsets = np.searchsorted(boundaries, offsets)
    n_units = np.diff(unit_offsets)
    return (
        n_units,
        boundaries[
            unit_offsets[:-1, None] + np.sort(random_ints % (n_units[:, None] + 1))
        ],
    )


def _invert_fim_batch(
    outputs: pa.Array, form_names: pa.Array, sentinels: list[bytes]
) -> Columns:
    data, offsets = to_bytes(outputs)
    forms = (
        pc.index_in(form_names, pa.array(FORMS, form_names.type))
        .fill_null(-1)
        .to_numpy()
    )
    order = _SEGMENT_ORDERS[forms]
    starts = np.take_along_axis(_find_sentinels(outputs, sentinels), order, axis=1)
    output_sizes = np.diff(starts, append=np.diff(offsets)[:, None])
    sizes = np.take_along_axis(output_sizes, order.argsort(axis=1), axis=1) - list(
        map(len, sentinels)
    )
    is_valid_fim = (forms > _PLAIN) & (starts[:, 0] == 0) & (sizes >= 0).all(axis=1)
    sizes[~is_valid_fim] = np.outer(np.diff(offsets)[~is_valid_fim], [1, 0, 0])

    offset_map = _OffsetMap(sizes, np.where(is_valid_fim, forms, _PLAIN), sentinels)
    texts = from_bytes(data[offset_map.places], offset_map.piece_bounds[::3])
    return {"restored": pc.if_else(is_valid_fim | (forms == _PLAIN), texts, None)}


def _find_sentinels(texts: pa.Array, sentinels: list[bytes]) -> np.ndarray:
    """Return the byte offset of each sentinel's first occurrence in each text, or -1 if it is absent."""
    return np.column_stack(
        [pc.find_substring(texts, sentinel).to_numpy() for sentinel in sentinels]
    )
