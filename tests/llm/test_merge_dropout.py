"""Tests for BPE-dropout: parity with SentencePiece and a reference encoder, and round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_rows, collect_rows
from tillwatch.llm.agenda import decode_block, encode_block, is_dropped, read_vocabulary
from tillwatch.llm.merge_dropout import decode_ids, encode_documents
from tillwatch.llm.queries import PIECE_VOCABULARY
from tillwatch.llm.ragged import Ragged, mix64

TEXTS = [
    "",
    " ",
    "The quick brown fox  jumps\tover the\n\nlazy dog.  ",
    "internationalization" * 9,
    " " * 70 + "=" * 131 + "a" * 9,
    "Привет, мир! 你好，世界。😀 \0 <s> <0x41>",
    "".join(random.Random(4).choices("etaoinshr", k=300)),
    prose(4, 60),
]


@pytest.fixture(scope="module")
def model_path(vocabulary):
    return vocabulary(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def model(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def tables(model_path):
    return read_vocabulary(model_path)


def encode(tables, texts, rate):
    block = Ragged.of_bytes(pa.array(texts))
    return encode_block(tables, block, 10**6 * np.arange(len(texts)), rate)


def reference_bpe_encode(model, salts, text, key, rate):
    """Encode the whole text by repeatedly applying the top-scoring merge that is not dropped."""
    symbols = list(enumerate(model.normalize(text)))
    position_hashes = mix64(
        np.arange(key, key + len(symbols), dtype=np.uint64)
    ).tolist()
    while True:
        candidates = []
        for i, ((start, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = model.piece_to_id(left + right)
            is_mergeable = not (
                model.is_unknown(piece_id) or model.is_control(piece_id)
            )
            if is_mergeable and not is_dropped(
                position_hashes[start], salts.item(piece_id), rate
            ):
                candidates.append((-model.get_score(piece_id), i, start, left + right))
        if not candidates:
            break
        _, i, *merged = min(candidates)
        symbols[i : i + 2] = [merged]
    pieces = []
    for _, symbol in symbols:
        byte_pieces = [f"<0x{byte:02X}>" for byte in symbol.encode()]
        pieces += (
            byte_pieces if model.is_unknown(model.piece_to_id(symbol)) else [symbol]
        )
    return [model.piece_to_id(piece) for piece in pieces]


def test_encoding_matches_sentencepiece_without_dropout(model, tables):
    texts = [*TEXTS, prose(5, 5000)]
    assert [ids.tolist() for ids in encode(tables, texts, 0)] == model.encode(texts)


@pytest.mark.parametrize("rate", [0.1, 0.5, 1])
def test_vectorized_and_heap_merges_match_reference_encoder(model, tables, rate):
    keys = range(0, 10**6 * len(TEXTS), 10**6)
    expected = [
        reference_bpe_encode(model, tables.salts, *text_and_key, rate)
        for text_and_key in zip(TEXTS, keys)
    ]
    assert [ids.tolist() for ids in encode(tables, TEXTS, rate)] == expected


def test_single_merge_is_dropped_at_configured_rate(tables):
    (ids,) = encode(tables, [" ".join("a" * 10_000)], 0.1)
    assert len(ids) == pytest.approx(11_000, abs=120)


def test_token_count_is_close_to_sentencepiece_dropout(model, tables):
    text = prose(7, 20_000)
    sampled_ids = model.encode(text, enable_sampling=True, alpha=0.3)
    assert len(encode(tables, [text], 0.3).values) == pytest.approx(
        len(sampled_ids), rel=0.015
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.binary() | st.text().map(str.encode), min_size=1), st.floats(0, 1))
def test_arbitrary_bytes_round_trip(tables, texts, rate):
    assert [
        row.tobytes() for row in decode_block(tables, encode(tables, texts, rate))
    ] == texts


def test_edge_case_rows_round_trip(spark, model_path):
    encoded_df = encode_documents(documents(spark, make_edge_case_rows()), model_path)
    decoded_df = encoded_df.select(
        "doc_id", decode_ids(col("ids"), model_path), "is_lossless"
    )
    assert_rows(
        decoded_df,
        [(doc_id, text or "", True) for doc_id, text in make_edge_case_rows()],
    )
    assert encode_documents(documents(spark, []), model_path).collect() == []


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(
    spark, model, model_path
):
    rows = [(doc_id, prose(6)) for doc_id in range(4)]

    def collect_token_ids(num_partitions, seed):
        encoded_df = encode_documents(
            documents(spark, rows, num_partitions), model_path, seed=seed
        )
        return dict(collect_rows(encoded_df.select("doc_id", "ids")))

    baseline = collect_token_ids(1, 0)
    repartitioned = collect_token_ids(3, 0)
    reseeded = collect_token_ids(1, 1)
    assert baseline == repartitioned
    segmentations = {tuple(ids) for ids in (*baseline.values(), *reseeded.values())}
    assert len(segmentations) == 8 and {
        model.decode(ids) for ids in baseline.values()
    } == {prose(6)}


def test_decoding_skips_null_control_and_out_of_range_ids(spark, model, model_path):
    rows = [(None,), ([],), ([1, None, -5, *model.encode("so be it"), 10**6, 2],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode_ids(col("ids"), model_path)
    )
    assert collect_rows(decoded_df) == [("",), ("",), ("so be it",)]
