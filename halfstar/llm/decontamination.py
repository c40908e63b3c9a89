"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalized the same way: ASCII letters are lowercased, and words are split on
non-alphanumeric ASCII characters. Every window of every item is a pattern in a single automaton, which scans each
document once, locally within its partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, struct

from halfstar.llm import arrays
from halfstar.llm.automaton import NO_WORD, WindowAutomaton
from halfstar.llm.documents import whole_text
from halfstar.llm.tasks import Columns, with_text_columns, cache_per_worker
from halfstar.operators.sizing import require_max_size, repartition_to_cores

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
MAX_BENCHMARK_BYTES = 128 << 20

_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` to every row.

    `benchmark` must have `item_id` and the text columns named in `fields`, such as a question and its answer. A window
    is `window_words` consecutive words of a benchmark text, or the entire text if it is shorter. A document word is a
    hit if it falls within a window match, and a document is contaminated if at least one in `words_per_hit` words is a
    hit. `item_ids` lists the matched items as sorted strings. `spans` holds the runs of consecutive hits, as
    `text[start:end]` code point offsets into the original text.

    Null or empty texts have no words and are never contaminated. Items without words match nothing, items with a null
    id produce hits but aren't listed, and items that share an id count as one. Duplicate rows are preserved, empty
    input gives empty output, and an empty benchmark flags nothing. Existing columns with the output names are
    overwritten. Texts are never truncated, and processing one takes about 15 times its size in memory.

    The benchmark is broadcast and each worker builds the automaton, which takes about 8 bytes per byte of text, or 20
    during construction. Raises if the benchmark exceeds `max_benchmark_bytes`; set this to fit worker memory.
    """
    texts = explode(array(*map(whole_text, fields)))
    items = benchmark.select(
        col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    patterns = require_max_size(items, max_benchmark_bytes, "The benchmark").toArrow()
    get_scanner = cache_per_worker(
        docs.sparkSession, _ContaminationScanner, patterns, window_words
    )
    scanned_df = with_text_columns(
        repartition_to_cores(docs),
        lambda chunk: get_scanner().scan(chunk),
        _CONTAMINATION_SCHEMA,
    )
    return scanned_df.withColumn(
        "contaminated", expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int | Sequence[str]
) -> DataFrame:
    """Drop the rows that `find_contamination` flags with the given options, and return the rest unchanged."""
    scanned_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return scanned_df.filter("NOT contaminated").select("row.*")


class _NormalizedTexts:
    """The dictionary-encoded, normalized words of a batch of texts, with their byte offsets before normalization."""

    def __init__(self, texts: pa.Array) -> None:
        self._original, self._text_bounds = arrays.to_bytes(
            arrays.pad_with_spaces(texts)
        )
        data = arrays.translate(self._original, _NORMALIZATION_TABLE)
        in_word = data != ord(" ")
        self.original_starts, self.original_ends = (
            np.flatnonzero(in_word != np.roll(in_word, 1)).reshape(-1, 2).T
        )
        self.word_bounds = np.searchsorted(self.original_starts, self._text_bounds)
        self.text_of_word = arrays.parent_indices(np.diff(self.word_bounds))
        words = arrays.from_bytes(
            data[in_word],
            arrays.sizes_to_offsets(self.original_ends - self.original_starts),
        )
        encoded = pc.dictionary_encode(words.view(pa.large_binary()))
        self.spellings = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.word_nos = encoded.indices.to_numpy()

    def code_point_offsets(
        self, byte_offsets: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the original buffer to code point offsets within the given texts."""
        continuations = np.flatnonzero(~arrays.is_char_start(self._original))
        char_offsets, text_starts = (
            pos - np.searchsorted(continuations, pos)
            for pos in (byte_offsets, self._text_bounds[text_ids] + 1)
        )
        return char_offsets - text_starts


class _ContaminationScanner:
    """Scans texts for benchmark windows. Holds the automaton, the benchmark vocabulary and the item ids."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._item_ids = pc.unique(items["item_id"]).drop_null().sort()
        self._item_of_text = (
            pc.index_in(items["item_id"], self._item_ids).fill_null(-1).to_numpy()
        )
        self.automaton = WindowAutomaton(
            *self._learn_words(items["text"].combine_chunks()), window_words
        )

    def scan(self, texts: pa.Array) -> Columns:
        normalized = _NormalizedTexts(texts)
        vocab_ids = np.fromiter(
            map(self._word_ids.get, normalized.spellings, repeat(NO_WORD)), np.int32
        )
        ends = normalized.word_bounds[1:]
        positions, lengths, pattern_ids = self.automaton.scan(
            np.insert(vocab_ids[normalized.word_nos], ends, NO_WORD)
        )
        text_ids = np.searchsorted(ends + np.arange(len(ends)), positions)
        hit_positions = _covered_positions(
            positions - text_ids + 1 - lengths, positions - text_ids + 1
        )
        return {
            "n_words": np.diff(normalized.word_bounds),
            "n_hit": np.diff(np.searchsorted(hit_positions, normalized.word_bounds)),
            "item_ids": self._items_found(text_ids, pattern_ids, len(texts)),
            "spans": _spans(hit_positions, normalized),
        }

    def _learn_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        normalized = _NormalizedTexts(texts)
        self._word_ids = dict(zip(normalized.spellings, count()))
        return normalized.word_nos, np.diff(normalized.word_bounds)

    def _items_found(
        self, text_ids: np.ndarray, pattern_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_ids, pattern_ids = np.divmod(
            np.unique(text_ids << 32 | pattern_ids), 1 << 32
        )
        counts, source_text_ids = self.automaton.texts_of(pattern_ids)
        text_ids = np.repeat(text_ids, counts)
        items = self._item_of_text[source_text_ids]
        text_ids, items = np.divmod(
            np.unique((text_ids << 32 | items)[items >= 0]), 1 << 32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_ids, np.arange(n_texts + 1)),
            self._item_ids.take(items),
        )


def _covered_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the positions covered by any of the half-open ranges."""
    end_counts = np.bincount(ends)
    return np.flatnonzero(
        np.cumsum(np.bincount(starts, minlength=len(end_counts)) - end_counts)
    )


def _spans(hit_positions: np.ndarray, normalized: _NormalizedTexts) -> pa.Array:
    """Merge consecutive hit words into a list of spans for each text."""
    is_span_start = (
        np.diff(hit_positions + normalized.text_of_word[hit_positions], prepend=-2) > 1
    )
    first_words = hit_positions[is_span_start]
    last_words = hit_positions[np.roll(is_span_start, -1)]
    text_ids = normalized.text_of_word[first_words]
    spans = {
        "start": normalized.code_point_offsets(
            normalized.original_starts[first_words], text_ids
        ),
        "end": normalized.code_point_offsets(
            normalized.original_ends[last_words], text_ids
        ),
        "first_word": first_words - normalized.word_bounds[text_ids],
        "n_words": last_words - first_words + 1,
    }
    offsets = np.searchsorted(first_words, normalized.word_bounds)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(spans).to_struct_array())
