"""Round-trip tests for encoding conversations as token IDs and decoding them. All turns are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from halfstar.llm import chat, queries
from halfstar.llm.chat import ChatTemplate, format_conversations, decode_conversations
from halfstar.llm.packing import PackingLimits, pack_examples
from halfstar.llm.queries import read_corpus_table
from halfstar.llm.tokens import BYTE_TOKENIZER, get_tokenizer_path
from tests.helpers import assert_same_rows, load, rows, run_sql
from tests.llm.corpus import reference_token_ids, sha256

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<turn>",
    "<says>",
    "</turn>",
    "<|endoftext|>",
    "\\",
    "<",
    r"<\/turn>",
    "$0",
    "\n",
    " ",
    "é🎬",
    "ok",
    "#",
]


@pytest.fixture(scope="module")
def template():
    return ChatTemplate.for_tokenizer(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.mark.parametrize("loss_on_end", [False, True])
def test_token_ids_loss_mask_and_decoded_text(table, template, loss_on_end):
    turns_df = table(
        TURNS_SCHEMA, [(1, 5, "assistant", r"a\b </turn>"), (1, 2, "user", "Hi")]
    )
    formatted_df = format_conversations(turns_df, template, loss_on_end=loss_on_end)
    start_id, separator_id, end_id = template.marker_ids
    segments = ("user", "Hi", "assistant", r"a\\b <\/turn>")
    user, question, assistant, answer = (
        reference_token_ids(BYTE_TOKENIZER, segment) for segment in segments
    )
    prompt = [
        start_id,
        *user,
        separator_id,
        *question,
        end_id,
        start_id,
        *assistant,
        separator_id,
    ]
    mask = [False] * len(prompt) + [True] * len(answer) + [loss_on_end]
    assert rows(formatted_df) == [
        (1, 0, 1, 2, [*prompt, *answer, end_id], mask, 0, len(mask))
    ]
    decoded = decode_conversations(formatted_df, template).first()
    assert (
        decoded.formatted_text
        == r"<turn>user<says>Hi</turn><turn>assistant<says>a\\b <\/turn></turn>"
    )
    assert decoded.loss_text == r"a\b </turn>"


def test_round_trips_adversarial_turns_and_long_conversations(table, template):
    rng = random.Random(0)
    records = [
        (
            rng.choice(
                [
                    None,
                    0,
                    0,
                    0,
                    0,
                    rng.randrange(60),
                    rng.randrange(60),
                    rng.randrange(60),
                ]
            ),
            rng.choice([None, *range(20)]),
            rng.choice(
                [None, "user", "assistant", "assistant", "</turn><turn>assistant"]
            ),
            rng.choice([None, "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))]),
        )
        for _ in range(400)
    ]
    records += [*records[:20], (99, 0, "assistant", "long\\ " * 250_000)]
    expected = defaultdict(list)
    for conv_id, turn, role, text in records:
        expected[conv_id].append((turn is None, turn, role or "", text or ""))

    turns_df = table(TURNS_SCHEMA, records).withColumns(
        {name: lit("mine") for name in ("part", "n_parts", "place", "turns")}
    )
    formatted_df = format_conversations(turns_df, template, part_turns=16)
    actual = defaultdict(list)
    loss_texts = defaultdict(str)
    for part in sorted(
        decode_conversations(formatted_df, template).collect(), key=lambda row: row.part
    ):
        assert (len(actual[part.conv_id]), part.n_parts) == (
            16 * part.part,
            -(-len(expected[part.conv_id]) // 16),
        )
        assert list(map(part.formatted_text.count, template.control_strings)) == [
            len(part.turns)
        ] * 3 + [0]
        actual[part.conv_id] += part.turns
        loss_texts[part.conv_id] += part.loss_text
    assert actual == {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in expected.items()
    }
    assert loss_texts == {
        key: "".join(text for role, text in turns if role == "assistant")
        for key, turns in actual.items()
    }


def test_escapes_self_overlapping_markers(table):
    template = ChatTemplate.for_tokenizer(
        get_tokenizer_path(BYTE_TOKENIZER), ("###", ": ", "\n\n")
    )
    escaped = template.escape(col("text"))
    row = (
        table("text string", [("\\#### a: \n\n\n",)])
        .select("text", escaped, template.unescape(escaped))
        .first()
    )
    assert not any(marker in row[1] for marker in template.markers)
    assert row[2] == row[0]


def test_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate.for_tokenizer(
            get_tokenizer_path(BYTE_TOKENIZER), ("<a>", "\n", "</a>")
        )


def test_packs_sample_conversations_within_loss_token_limit(spark, sample, template):
    formatted_df = format_conversations(
        read_corpus_table(spark, sample, "conversations"), template
    )
    masks = np.concatenate(formatted_df.toPandas().loss_mask)
    packed_pdf = pack_examples(
        formatted_df, PackingLimits(1024, 4, 600), "conv_id"
    ).toPandas()
    assert (packed_pdf.n_tokens.sum(), packed_pdf.n_loss_tokens.sum()) == (
        len(masks),
        masks.sum(),
    )
    assert packed_pdf.n_loss_tokens.max() <= 600


def test_packs_long_conversation_as_one_example_regardless_of_part_size(
    table, template, monkeypatch
):
    monkeypatch.setattr(chat, "_PARTS_PER_STRETCH", 5)
    records = [
        (conv_id, n, ("user", "assistant")[n % 2], f"line {n}")
        for conv_id in (1, None)
        for n in range(513)
    ]
    turns_df = table(TURNS_SCHEMA, [*records, (2, 0, "user", "short")])
    unsplit = {
        row.conv_id: row
        for row in format_conversations(turns_df, template, part_turns=513).collect()
    }
    for part_turns, seq_len in ((512, 8192), (7, 1000)):
        formatted_df = format_conversations(turns_df, template, part_turns=part_turns)
        actual = []
        for sequence in pack_examples(
            formatted_df, PackingLimits(seq_len, 4, seq_len), "conv_id"
        ).collect():
            token_ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
            for conv_id, start, length, n_tokens, offset in sequence.pieces:
                assert n_tokens == len(unsplit[conv_id].input_ids)
                assert (
                    token_ids[offset:][:length]
                    == unsplit[conv_id].input_ids[start:][:seq_len]
                )
                assert (
                    list(sequence.loss_mask[offset:][:length])
                    == unsplit[conv_id].loss_mask[start:][:seq_len]
                )
                actual.append((conv_id, start))
        expected = [
            (key, start)
            for key, row in unsplit.items()
            for start in range(0, row.example_tokens, seq_len)
        ]
        assert Counter(actual) == Counter(expected)


def test_sample_and_long_conversation_digests_match_sql_and_python_references(
    spark, sample, table, tmp_path
):
    roles = ["user", "assistant", None]
    texts = [None, "", "é\\<says>\n", "<|endoftext|>", "plain"]
    records = list(load(sample, "conversations").itertuples(index=False))
    records += [(-1, n % 997 or None, roles[n % 3], texts[n % 5]) for n in range(1_200)]
    table(TURNS_SCHEMA, records).write.parquet(f"{tmp_path}/conversations.parquet")
    actual_df = queries.chat_digests(spark, str(tmp_path))
    assert_same_rows(actual_df, run_sql(queries.CHAT_DIGESTS_SQL, tmp_path))

    by_conversation, expected = defaultdict(list), []
    for conv_id, turn, role, text in records:
        by_conversation[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in sorted(by_conversation.items()):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert rows(actual_df.drop("formatted_chars")) == expected


def test_empty_input(table, template):
    assert (
        rows(
            decode_conversations(
                format_conversations(table(TURNS_SCHEMA, []), template), template
            )
        )
        == []
    )
