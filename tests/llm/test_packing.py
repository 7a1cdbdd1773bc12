"""Tests for sequence packing: tokenizer round trips, length tier invariants and step balancing."""

import itertools
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_rows
from tillwatch.llm.packing import TIERS, balance_steps, pack_documents, explode_pieces
from tillwatch.llm.queries import BYTE_VOCABULARY
from tillwatch.llm.ragged import Ragged
from tillwatch.llm.tiers import Piece, pack_pool
from tillwatch.llm.tokens import WordEncoder

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "a",
    "the",
    "é",
    "😀",
    "漢",
]
FRAGMENTS += ["'s", "'", "7", "!", ".", "×", "ß", "\0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path(vocabulary):
    return vocabulary(BYTE_VOCABULARY)


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, "word_bpe_49k.json"])
def encoders(request, vocabulary):
    tokenizer_json = Path(vocabulary(request.param)).read_text("utf-8")
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def rows():
    short_texts = {doc_id: prose(doc_id, 3 + doc_id**3 % 97) for doc_id in range(800)}
    return list((dict(make_edge_case_rows()) | short_texts).items())


@pytest.fixture(scope="module")
def sequences(spark, rows, path):
    return pack_documents(documents(spark, rows, 5), path, 1, pool_tokens=20_000)


def make_piece_pool(lengths):
    return [
        Piece(doc_id, length, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def split_into_chunks(values, size):
    return [values[i : i + size] for i in range(0, len(values), size)]


def make_two_piece_sequences(spark, splits):
    """Build a full two-piece sequence for each (tier, first piece length) pair."""
    rows = [
        (sequence_id, tier, [(split,), (tier - split,)])
        for sequence_id, (tier, split) in enumerate(splits)
    ]
    schema = "sequence_id long, tier int, pieces array<struct<length: long>>"
    return spark.createDataFrame(rows, schema)


def collect_balanced_steps(sequences, batch_size):
    steps = sequences.join(balance_steps(sequences, batch_size), "sequence_id")
    return steps.orderBy("sequence_id").toPandas()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(Ragged.of_bytes(pa.array(texts)))
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 150)), st.sets(st.integers(1, 64), min_size=1, max_size=4)
)
def test_packs_each_token_once_and_pads_only_last_sequence(lengths, tiers):
    packed = list(pack_pool(make_piece_pool(lengths), tiers))
    assert all(seq.gap == 0 for seq in packed[:-1])
    assert all(
        sum(p.length for p in seq.pieces) == seq.tier - seq.gap for seq in packed
    )
    pieces = [piece for seq in packed for piece in seq.pieces]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted((piece.doc_id, pos) for piece in pieces for pos in piece.ids)
    assert packed_tokens == [
        (doc_id, pos) for doc_id, length in enumerate(lengths) for pos in range(length)
    ]


def test_short_documents_fill_long_sequences_before_using_short_tiers():
    packed = pack_pool(make_piece_pool([13, 9, 7, 3, 2, 2, 4]), (4, 16))
    layout = [(seq.tier, [piece.length for piece in seq.pieces]) for seq in packed]
    assert layout == [(16, [9, 7]), (16, [13, 3]), (4, [4]), (4, [2, 2])]


def test_pieces_reassemble_into_document_token_ids(sequences, rows, path):
    tokenizer = Tokenizer.from_file(path)
    reassembled = defaultdict(list)
    expected = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in rows
    }
    for piece in explode_pieces(sequences).orderBy("start").collect():
        assert piece.start == len(reassembled[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id]) + 1
        reassembled[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reassembled == {doc_id: [*ids, 1] for doc_id, ids in expected.items()}


def test_uses_all_tiers_and_pads_at_most_one_sequence(sequences):
    packed = sequences.collect()
    assert {row.tier for row in packed} == set(TIERS)
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert sum(row.padding > 0 for row in packed) <= 1
    for row in packed:
        *offsets, end = itertools.accumulate(
            (piece.length for piece in row.pieces), initial=0
        )
        assert [piece.offset for piece in row.pieces] == offsets
        assert end == row.tier - row.padding == len(row.ids) // 4 <= row.tier


def test_steps_group_sequences_by_tier_and_attention_cost(sequences):
    steps = collect_balanced_steps(sequences, 4)
    by_step = steps.groupby("step_id")
    assert len(steps) == sequences.count() and by_step.tier.nunique().max() == 1
    assert by_step.size().max() == 4 and (by_step.size() < 4).sum() <= len(TIERS)
    for _, tier in steps.groupby("tier"):
        costs = sorted(tier.attention_cost, reverse=True)
        step_costs = [
            sorted(step, reverse=True)
            for _, step in tier.groupby("step_id").attention_cost
        ]
        assert sorted(step_costs) == sorted(split_into_chunks(costs, 4))


def test_balancing_minimizes_total_step_cost(spark):
    steps = collect_balanced_steps(
        make_two_piece_sequences(
            spark, [(64, split) for split in (1, 1, 2, 9, 20, 30, 32)]
        ),
        3,
    )
    orderings = itertools.permutations(steps.attention_cost)
    min_cost = min(
        sum(map(max, split_into_chunks(ordering, 3))) for ordering in orderings
    )
    assert steps.groupby("step_id").attention_cost.max().sum() == min_cost


def test_balanced_steps_have_less_idle_time_than_random_steps(spark):
    splits = [(tier, 1 + i**3 % (tier - 1)) for tier in TIERS for i in range(130)]
    steps = collect_balanced_steps(make_two_piece_sequences(spark, splits), 4)

    def compute_idle_time(group_keys):
        max_cost = steps.groupby(group_keys).attention_cost.transform("max")
        return (max_cost - steps.attention_cost).sum()

    random_step_ids = (
        steps.sample(frac=1, random_state=1).groupby("tier").cumcount() // 4
    )
    assert (
        compute_idle_time("step_id") < compute_idle_time(["tier", random_step_ids]) / 2
    )


def test_packs_duplicate_rows_and_handles_empty_input(spark, path):
    packed_df = pack_documents(
        documents(spark, [(1, None), (1, None), (None, "")]), path, 9
    )
    expected = [(doc_id, b"\x09\0\0\0") for doc_id in (1, 1, None)]
    assert_rows(explode_pieces(packed_df).select("doc_id", "ids"), expected)
    assert packed_df.count() == 1
    assert balance_steps(pack_documents(documents(spark, []), path, 1)).collect() == []
