"""Text tokenization with the `tokenizers` library, using a cache so that each distinct word is tokenized once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from halfstar.llm.arrays import from_bytes, text_chunk_slices, to_bytes, translate
from halfstar.llm.tasks import cache_per_worker

ID_TYPE = np.dtype("<u4")
END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_MEMO_BYTES = 160 << 20
_BYTES_PER_ENTRY = 130
_CHUNK_BYTES = 4 << 20

# Punctuation, excluding the apostrophe and characters commonly used in special tokens.
_PUNCTUATION = b'.,;:!?"#$%&()*+-=@'
# Per-byte flags for whether a byte can start a word, and whether it can end the previous one. Flag 1 marks a boundary
# between a visible character and whitespace; flag 2 marks one between an alphanumeric character and punctuation.
_BEGINS = bytes(
    1 if byte in b" \n" else 2 if byte in _PUNCTUATION else 0 for byte in range(256)
)
_ENDS = bytes(
    3 if bytes([byte]).isalnum() else 1 if 0x20 < byte < 0x7F else 0
    for byte in range(256)
)
# UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_LEADS_VISIBLE_PAIR = bytes(0xC3 <= byte <= 0xDF for byte in range(256))

# Latin, Greek and Cyrillic letters, no two of which combine under Unicode normalization.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Covers every kind of word boundary, plus mixed-case and mixed-script words.
_TRIAL_TEXT = "It's 3.14, no?  Yes: été\n\nOK; x1!\n (a) 'b'. .\n\tÜß iPhone McDonald aΣΣ яz x-ray end?.com,and \n"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer's JSON file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a getter for the current worker's cached encoder. The tokenizer file only needs to exist on the driver."""
    return cache_per_worker(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Texts are split at boundaries that common pre-tokenizers also use, and each word's ids are stored in a bounded
    cache. On a cache miss, an alphabetic word goes directly to the tokenizer's model, with the character mapping that
    the normalizer and pre-tokenizer would apply. If either optimization changes the ids of a sample text, the encoder
    falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0
        self._spellings = _infer_char_mappings(self.tokenizer)
        self._is_plain = re.compile(
            f" ?[{''.join(map(chr, self._spellings)).strip()}]+"
        ).fullmatch
        self.cuts_words = True
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        sample_text = " ".join(
            [_TRIAL_TEXT, *(token.content for token in added_tokens)]
        )
        expected_ids = self.tokenizer.encode(sample_text, add_special_tokens=False).ids
        self.cuts_words = (
            self.encode(pa.array([sample_text]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, text_offsets = to_bytes(texts)
        word_offsets = (
            _word_offsets(data, text_offsets)
            if self.cuts_words
            else np.unique(text_offsets)
        )
        words = pc.dictionary_encode(from_bytes(data, word_offsets))
        encoded_words = pa.array(
            self._recall(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, id_offsets = to_bytes(encoded_words.take(words.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's `doc_id` and the token ids of its `text`, followed by `end_id`."""
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = self.encode(batch["text"][chunk])
                documents = np.split(
                    np.insert(ids, offsets[1:], end_id),
                    (offsets + np.arange(len(offsets)))[1:-1],
                )
                yield from zip(
                    batch["doc_id"][chunk].to_pylist(), documents, strict=True
                )

    def _recall(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids as packed bytes, tokenizing and caching any cache misses."""
        if self._memo_bytes > _MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while self._memo_bytes > _MEMO_BYTES * 3 // 4:
                self._memo_bytes -= _BYTES_PER_ENTRY + sum(
                    map(len, self._memo.popitem())
                )
        encoded_words = list(map(self._memo.get, words))
        tokenize = self.tokenizer.model.tokenize
        for index in [
            index for index, cached in enumerate(encoded_words) if cached is None
        ]:
            word = words[index]
            if self.cuts_words and self._is_plain(word):
                ids = [token.id for token in tokenize(word.translate(self._spellings))]
            else:
                ids = self.tokenizer.encode_batch_fast(
                    [word], add_special_tokens=False
                )[0].ids
            encoded_words[index] = self._memo[word] = packed = pack(
                f"<{len(ids)}I", *ids
            )
            self._memo_bytes += _BYTES_PER_ENTRY + len(word) + len(packed)
        return encoded_words


def _infer_char_mappings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that doesn't split a word, to its normalized and pre-tokenized form."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    mappings = {
        ord(letter): pieces[0][1:-1]
        for letter in _PLAIN_LETTERS
        if len(pieces := pre_tokenize(f"a{letter}a")) == 1
    }
    return mappings | {ord(" "): pre_tokenize("a a")[-1][:-1]}


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    end_flags = translate(data, _ENDS).copy()
    lead_flags = translate(data, _LEADS_VISIBLE_PAIR)
    end_flags[1:] |= lead_flags[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = translate(data, _BEGINS)[1:] & end_flags[:-1]
    # A single newline between two visible characters is treated as a separate word.
    newlines = np.flatnonzero(data[:-1] == ord("\n"))
    is_boundary[newlines + 1] |= is_boundary[newlines] & (
        end_flags[newlines + 1] | lead_flags[newlines + 1] > 0
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
