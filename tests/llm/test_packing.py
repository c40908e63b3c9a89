"""Test that packing emits every token exactly once, respects all three limits and adds little padding."""

import math
import operator
import random
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from halfstar.llm import queries
from halfstar.llm.packing import (
    PackingLimits,
    Segment,
    fill_sequences,
    explode_segments,
    pack_documents,
    pack_examples,
)
from halfstar.llm.tokens import BYTE_TOKENIZER, get_tokenizer_path
from tests.helpers import load, physical_plan, rows, sample_data_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    reference_token_ids,
    generate_text,
)


def make_examples(token_counts):
    """Build examples from (token count, loss token count) pairs, with the loss tokens at the end."""
    masks = (
        np.arange(n_tokens) >= n_tokens - n_loss for n_tokens, n_loss in token_counts
    )
    return [
        Segment(example_id, len(mask), 0, np.arange(len(mask)), mask)
        for example_id, mask in enumerate(masks)
    ]


def is_contiguous(segments, position_col):
    ordered = segments.sort_values(position_col)
    return (ordered[position_col] == ordered.length.cumsum() - ordered.length).all()


def test_sample_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    segments = queries.packed_pieces(spark, data_dir).toPandas()
    texts = load(data_dir, "documents").set_index("doc_id").text
    assert set(segments.doc_id) == set(texts.index)
    for doc_id, doc_segments in segments.groupby("doc_id"):
        ids = np.array([*reference_token_ids(BYTE_TOKENIZER, texts[doc_id]), 1], "<u4")
        assert is_contiguous(doc_segments, "start")
        assert {doc_segments.length.sum(), *doc_segments.doc_tokens} == {len(ids)}
        assert list(doc_segments.ids_crc32) == [
            zlib.crc32(ids[row.start :][: row.length])
            for row in doc_segments.itertuples()
        ]
    sequences = segments.groupby("sequence_id")
    assert all(
        is_contiguous(sequence_segments, "offset") for _, sequence_segments in sequences
    )
    assert (
        0.99 * 2048
        < sequences.length.sum().mean()
        <= sequences.length.sum().max()
        <= 2048
    )


@pytest.mark.parametrize(
    "limits",
    [
        PackingLimits(64, 4, 24),
        PackingLimits(64, 4, 24, 0),
        PackingLimits(100, 1, 100, 5),
        PackingLimits(9, 3, 1, 0),
    ],
)
def test_respects_all_limits_and_preserves_tokens(limits):
    rng = np.random.default_rng(0)
    examples = make_examples(
        (n_tokens, rng.integers(n_tokens + 1))
        for n_tokens in rng.geometric(0.04, 1_500) - 1
    )
    segments_by_example = {example.example_id: [] for example in examples}
    for sequence in fill_sequences(examples, limits):
        assert 0 < len(sequence) <= limits.segments
        assert sum(len(segment.ids) for segment in sequence) <= limits.tokens
        assert sum(segment.mask.sum() for segment in sequence) <= limits.loss_tokens
        for segment in sequence:
            assert segment.ids[0] == segment.start
            segments_by_example[segment.example_id].append(segment)
    for example in examples:
        segments = sorted(
            segments_by_example[example.example_id], key=lambda segment: segment.start
        )
        assert [value for segment in segments for value in segment.ids] == list(
            example.ids
        )
        assert [value for segment in segments for value in segment.mask] == list(
            example.mask
        )
        fits_in_one_sequence = (
            len(example.ids) <= limits.tokens
            and example.mask.sum() <= limits.loss_tokens
        )
        if fits_in_one_sequence and limits.max_padding is None:
            assert len(segments) <= 1


def reference_packing(token_counts, limits):
    """Yield each sequence's example IDs and remaining capacity, scoring all pending examples at every step."""
    pending = {
        example_id: (n_tokens, 1, n_loss)
        for example_id, (n_tokens, n_loss) in enumerate(token_counts)
    }
    while pending:
        selected, capacity = [], limits
        while candidates := [
            example_id
            for example_id, demand in pending.items()
            if all(map(operator.le, demand, capacity))
        ]:
            weights = [
                Fraction(remaining, limit**2)
                for remaining, limit in zip(capacity, limits, strict=True)
            ]
            selected.append(
                max(
                    (math.sumprod(pending[example_id], weights), example_id)
                    for example_id in candidates
                )[1]
            )
            capacity = tuple(map(operator.sub, capacity, pending.pop(selected[-1])))
        yield selected, capacity


def test_matches_naive_dot_product_packer_under_three_binding_limits():
    rng, limits = random.Random(0), (1009, 5, 401)
    token_counts = [
        (n_tokens, rng.randrange(min(n_tokens, 400) + 1))
        for n_tokens in rng.sample(range(1, 600), 400)
    ]
    expected, remaining_capacities = zip(
        *reference_packing(token_counts, limits), strict=True
    )
    packed = fill_sequences(make_examples(token_counts), PackingLimits(*limits))
    assert [
        [segment.example_id for segment in sequence] for sequence in packed
    ] == list(expected)
    assert np.min(remaining_capacities, axis=0).tolist() == [0, 0, 0]


def test_long_prompts_are_paired_with_long_answers():
    """Packing by length alone would put two prompts in a sequence and each answer in its own, for 75 sequences in total."""
    sequences = list(
        fill_sequences(
            make_examples([(50, 1)] * 50 + [(45, 39)] * 50), PackingLimits(100, 8, 40)
        )
    )
    assert [
        sorted(len(segment.ids) for segment in sequence) for sequence in sequences
    ] == [[45, 50]] * 50


def test_preserves_loss_masks_and_handles_malformed_examples(table):
    records = [(1, [5, 6, 7], [False, True, True]), (None, [8, None], [True])]
    records += [(3, None, None), (4, [], []), (5, [9], None)]
    examples = table(
        "conv_id int, input_ids array<int>, loss_mask array<boolean>", records
    ).coalesce(1)
    (sequence,) = pack_examples(
        examples, PackingLimits(8, 3, 3), "conv_id", pad_id=2
    ).collect()
    assert np.frombuffer(sequence.input_ids, "<u4").tolist() == [5, 6, 7, 8, 2, 9, 2, 2]
    assert list(sequence.loss_mask) == [0, 1, 1, 1, 0, 0, 0, 0]
    assert sequence.pieces == [(1, 0, 3, 3, 0), (None, 0, 2, 2, 3), (5, 0, 1, 1, 5)]
    assert (sequence.n_tokens, sequence.n_loss_tokens) == (6, 3)


def test_edge_case_documents_are_packed_without_a_shuffle(docs):
    packed_df = pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), PackingLimits(256, 5, 256, 3)
    )
    assert "Exchange" not in physical_plan(packed_df)
    segments = explode_segments(packed_df).collect()
    actual = [
        (row.doc_id, *indexed_token)
        for row in segments
        for indexed_token in enumerate(
            np.frombuffer(row.ids, "<u4").tolist(), row.start
        )
    ]
    encoded = [
        (doc_id, [*reference_token_ids(BYTE_TOKENIZER, text), 1])
        for doc_id, text in edge_case_documents()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )


def test_packing_is_independent_of_row_order_after_shuffle(table):
    def repartition_and_pack(records):
        shuffled_df = table(DOCUMENTS_SCHEMA, records).repartition(2, "doc_id")
        return pack_documents(
            shuffled_df,
            get_tokenizer_path(BYTE_TOKENIZER),
            PackingLimits(256, 5, 256, 3),
        ).collect()

    records = [(doc_id, generate_text(doc_id % 5, 30)) for doc_id in range(60)]
    assert repartition_and_pack(records) == repartition_and_pack(records[::-1])


def test_empty_input(no_docs):
    assert (
        rows(
            pack_documents(no_docs, get_tokenizer_path(BYTE_TOKENIZER), PackingLimits())
        )
        == []
    )


def test_zero_limit_raises():
    with pytest.raises(ValueError, match="at least 1"):
        PackingLimits(loss_tokens=0)
