"""Test that encoding with the per-word cache gives the same token IDs as tokenizing the full text."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from halfstar.llm import tokens
from halfstar.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, Encoder
from tests.helpers import load
from tests.llm.corpus import reference_token_ids, plain_tokenizer

TEXT_FRAGMENTS = [
    *" \n\t\r.,;:!?'<|>aZ7éΣßİ̸́ \u0085 \x00\x1c日🎬",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def encoder_for(name):
    return Encoder(plain_tokenizer(name).to_str())


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
def test_cached_encoding_matches_full_text_tokenization(name, texts):
    assert encoder_for(name).cuts_words
    assert encode(encoder_for(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(sample, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 20_000)
    encoder = encoder_for(BYTE_TOKENIZER)
    for text in [*load(sample, "documents").text[:30], ""]:
        assert encode(encoder, [text]) == [reference_token_ids(BYTE_TOKENIZER, text)]
    assert len(encoder._memo) < 200


def test_split_sensitive_tokenizer_falls_back_to_full_text():
    tokenizer = Tokenizer.from_str(plain_tokenizer(BYTE_TOKENIZER).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["one, two.\nthree", ""]
    assert encode(Encoder(tokenizer.to_str()), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokens.get_tokenizer_path(BYTE_TOKENIZER)
