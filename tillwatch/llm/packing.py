"""Pack documents into training sequences of several context lengths, with load-balanced steps.

This follows hierarchical balance packing (Yao et al., 2025). Each task packs its own partition,
one pool at a time, to avoid shuffling token ids. A task leaves at most one partially filled
sequence, and only these are shuffled and repacked in a second pass.
"""

from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    inline,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.corpus import select_texts
from tillwatch.llm.ragged import Ragged
from tillwatch.llm.tiers import PackedSequence, Piece, pack_pool
from tillwatch.llm.tokens import TOKEN_DTYPE, WordEncoder
from tillwatch.sources.workspace import materialize

TIERS = (128, 512, 2048)
POOL_TOKENS = 1 << 19
SEQUENCES_PER_STEP = 8

_ENCODE_BLOCK_BYTES = 1 << 20
_REPACKED_PER_TASK = 1024
_SEQUENCES_PER_SHARD = 8192

_PIECE_FIELDS = ("doc_id", "doc_tokens", "start", "length", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "tier": pa.int32(),
        "padding": pa.int32(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `tier`, `padding`, `pieces` and `ids`.

    Each document is tokenized in full and followed by `eos_id`; each token belongs to exactly one
    piece. `ids` holds the token ids as little-endian unsigned 32-bit integers, unpadded, and
    `padding` is the number of pad tokens needed. All sequences fill their tier exactly, except
    for about one per thousand tasks. `tokenizer_path` points to a `tokenizers` file on the
    driver, and `pool_tokens` limits memory per task.

    A null or empty text produces only `eos_id`, and a long text spans multiple sequences. Every
    row is packed, including duplicates and rows with a null id. Other columns are ignored, and
    empty input gives empty output.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("There must be at least one tier, and each must hold a token.")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_pieces(
            _tokenize_documents(batches, tokenizer_json.value, eos_id),
            tiers,
            pool_tokens,
        )

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        pieces = (
            Piece(**row | {"ids": np.frombuffer(row["ids"], TOKEN_DTYPE)})
            for row in rows
        )
        return _pack_pieces(pieces, tiers, pool_tokens)

    def run_packing_pass(df: DataFrame, pack_func, pass_index: int) -> DataFrame:
        sequence_id = (2 * monotonically_increasing_id() + pass_index).alias(
            "sequence_id"
        )
        sequences = df.mapInArrow(pack_func, from_arrow_schema(_SEQUENCE_SCHEMA))
        return materialize(sequences.select(sequence_id, "*"), "sequences")

    first_pass = run_packing_pass(select_texts(docs), pack, 0)
    # This predicate is pushed down to the scan, which can skip row groups of full sequences.
    unfilled = first_pass.where(col("padding") > 0)
    if (unfilled_count := unfilled.count()) < 2:
        return first_pass
    remaining_pieces = explode_pieces(unfilled).select(*Piece._fields)
    second_pass = run_packing_pass(
        remaining_pieces.repartition(1 + unfilled_count // _REPACKED_PER_TASK),
        repack,
        1,
    )
    return first_pass.where(col("padding") == 0).unionByName(second_pass)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its sequence, sequence and document offsets, and `ids`."""
    byte_offset, byte_length = (
        col(name) * TOKEN_DTYPE.itemsize for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", "tier", "ids", inline("pieces"))
    return pieces.withColumn(
        "ids", substring("ids", byte_offset.cast("int") + 1, byte_length.cast("int"))
    )


def balance_steps(
    sequences: DataFrame, sequences_per_step: int = SEQUENCES_PER_STEP
) -> DataFrame:
    """Assign a `step_id` to each `sequence_id`, balancing each step's load across devices.

    A step has `sequences_per_step` sequences of one tier with similar `attention_cost`, the sum
    of their squared piece lengths. Its id is that of its most expensive sequence. Sequences are
    sorted within hash shards of a few thousand, and a shard's cheapest step may be incomplete.
    """
    cost = aggregate("pieces.length", lit(0).cast("long"), lambda acc, n: acc + n * n)
    num_shards = 1 + sequences.count() // _SEQUENCES_PER_SHARD
    cost_window = Window.partitionBy("tier", "shard").orderBy(
        desc("attention_cost"), "sequence_id"
    )
    is_step_start = (row_number().over(cost_window) - 1) % sequences_per_step == 0
    return (
        sequences.select("sequence_id", "tier", cost.alias("attention_cost"))
        .withColumn("shard", pmod(xxhash64("sequence_id"), lit(num_shards)))
        .withColumn("opener", when(is_step_start, col("sequence_id")))
        .withColumn("step_id", last("opener", ignorenulls=True).over(cost_window))
        .select("sequence_id", "attention_cost", "step_id")
    )


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[Piece]:
    encoder = None
    for batch in batches:
        encoder = encoder or WordEncoder(tokenizer_json)
        doc_ids = iter(batch["doc_id"].to_pylist())
        for block in Ragged.of_bytes(batch["text"]).blocks(_ENCODE_BLOCK_BYTES):
            encoded = encoder.encode(block)
            pa.default_memory_pool().release_unused()
            ids_with_eos = np.insert(encoded.values, encoded.offsets[1:], eos_id)
            for ids in Ragged.of_lengths(ids_with_eos, encoded.lengths + 1):
                yield Piece(next(doc_ids), len(ids), 0, len(ids), ids)


def _pack_pieces(
    pieces: Iterable[Piece], tiers: Sequence[int], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Pack one pool at a time, carrying an unfilled sequence's pieces over to the next pool."""
    pool, token_count = [], 0
    for piece in pieces:
        pool.append(piece)
        token_count += piece.length
        if token_count >= pool_tokens:
            sequences = list(pack_pool(pool, tiers))
            pool = sequences.pop().pieces if sequences[-1].gap else []
            token_count = 0
            yield _to_record_batch(sequences)
    yield _to_record_batch(pack_pool(pool, tiers))


def _to_record_batch(sequences: Iterable[PackedSequence]) -> pa.RecordBatch:
    rows = []
    for sequence in sequences:
        piece_metadata, offset = [], 0
        for piece in sequence.pieces:
            piece_metadata.append(
                (piece.doc_id, piece.doc_tokens, piece.start, piece.length, offset)
            )
            offset += piece.length
        ids = b"".join(piece.ids for piece in sequence.pieces)
        rows.append(
            {
                "tier": sequence.tier,
                "padding": sequence.gap,
                "pieces": piece_metadata,
                "ids": ids,
            }
        )
    return pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
