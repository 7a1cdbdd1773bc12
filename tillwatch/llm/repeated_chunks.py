"""Deduplicate passages by finding runs of content-defined chunks with previously seen digests.

Texts are split at local maxima of the gear hash. A boundary depends only on the few bytes around
it, so a passage is chunked the same way anywhere, and an insertion moves only nearby boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    rank,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.arrays import let
from tillwatch.llm.corpus import select_texts
from tillwatch.llm.ragged import Ragged, hash_spans, mix64
from tillwatch.operators.keyed import join_lookup

CHUNK_RADIUS = 20
MIN_PASSAGE_BYTES = 120

# One random value per byte. The hash has 16 bits, so a byte stops affecting it after 16 shifts.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_STARTS_WORD = np.uint32(1 << 16)
_STARTS_CHARACTER = np.uint32(1 << 17)

_DOCUMENT_KEY = ["doc_id", "version"]
_CHUNK_SCHEMA = (
    "doc_id long, version int, start int, length int, digest long, is_repeat boolean"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_passage_bytes: int = MIN_PASSAGE_BYTES,
    radius: int = CHUNK_RADIUS,
) -> DataFrame:
    """Return `doc_id`, the remaining `text`, `removed_bytes` and `removed_spans` per input row.

    A chunk is a duplicate if one with the same digest and length occurs earlier in the same text
    or in a document with a smaller id. Runs of duplicates of at least `min_passage_bytes` are
    removed, so first occurrences and common phrases are preserved. Chunks average `2 * radius`
    bytes, and about one remains at each end of a repeated passage. A span's `start` and `end` are
    UTF-8 byte offsets into the original text. A long run of one word or short line duplicates
    itself, so only its ends remain, even in its first occurrence.

    Texts are not truncated, and null is treated as empty. Null ids sort first. Rows with the same
    id and text count as one document and get the same result. Other columns are ignored, and
    empty input gives empty output.
    """
    if radius < 1:
        raise ValueError("The radius must be at least one byte.")
    texts = select_texts(docs).withColumn("version", F.hash("text"))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_chunk_batch(batch, radius) for batch in batches)

    # Salt known duplicates to avoid skew: a frequent chunk has only one unsalted row per batch.
    salt = when(col("is_repeat"), xxhash64(*_DOCUMENT_KEY, "start"))
    occurrence_window = Window.partitionBy("digest", "length", salt).orderBy(
        *_DOCUMENT_KEY, "start"
    )
    chunk_span = struct("start", (col("start") + col("length")).alias("end"))
    passages = (
        texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA)
        .withColumn("copy_no", rank().over(occurrence_window))
        .where(col("is_repeat") | (col("copy_no") > 1))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            let(
                collect_set(chunk_span),
                lambda chunks: _merge_adjacent_chunks(chunks, min_passage_bytes),
            ).alias("spans")
        )
        .where(size("spans") > 0)
    )
    spans = coalesce("spans", array())
    removed_bytes = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return join_lookup(texts, passages, _DOCUMENT_KEY, "left").select(
        "doc_id",
        _remove_spans(col("text"), col("spans")).alias("text"),
        removed_bytes.cast("long").alias("removed_bytes"),
        spans.alias("removed_spans"),
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at each byte, using recursive doubling."""
    hashes = GEAR_TABLE.take(data)
    for distance in (1, 2, 4, 8):
        hashes[distance:] += hashes[:-distance] << distance
    return hashes


def find_chunk_starts(texts: Ragged, radius: int) -> np.ndarray:
    """Return chunk start offsets: each text's start and each local maximum within `radius` bytes.

    Word starts score higher than other positions, and UTF-8 characters are never split. A tie
    with the maximum on either side is also a boundary, so short-period text is split every period.
    """
    # Padding stops adjacent texts from affecting each other's hashes and local maxima.
    padding = np.zeros(radius + 16, np.uint8)
    data = np.concatenate(
        [part for text in texts for part in (padding, text)] + [padding]
    )
    scores = np.zeros(len(data), np.uint32)
    scores[1:] = (
        compute_gear_hashes(data[:-1])
        + (data[:-1] <= 32) * (data[1:] > 32) * _STARTS_WORD
    )
    scores += _STARTS_CHARACTER
    scores *= data & 0xC0 != 0x80
    padding_starts = texts.offsets + np.arange(len(texts) + 1) * len(padding)
    scores[padding_starts[:, None] + np.arange(len(padding))] = 0
    rolling_max, window_size = scores, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        window_size = window_size + step
    left_max = rolling_max[: -radius - 1]
    current = scores[radius:-radius]
    right_max = rolling_max[radius + 1 :]
    is_tied = ((current == left_max) | (current == right_max)) & (current > 0)
    peaks = (
        np.flatnonzero((current > np.maximum(left_max, right_max)) | is_tied) + radius
    )
    cumulative_padding = np.arange(1, len(texts) + 1) * len(padding)
    text_indices = (
        np.searchsorted(texts.offsets[:-1] + cumulative_padding, peaks, "right") - 1
    )
    return np.union1d(
        peaks - cumulative_padding[text_indices], texts.offsets[:-1][texts.lengths > 0]
    )


def _chunk_batch(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Chunk a batch's distinct documents, flagging all but the first of each digest as duplicates.

    Adjacent duplicates are merged into one row, so runs of tiny chunks add little to the shuffle.
    """
    indexed_keys = (
        pa.table(batch)
        .select(_DOCUMENT_KEY)
        .append_column("row", [np.arange(len(batch))])
    )
    distinct_keys = indexed_keys.group_by(_DOCUMENT_KEY, use_threads=False).aggregate(
        [("row", "min")]
    )
    sort_order = [(name, "ascending") for name in _DOCUMENT_KEY]
    batch = batch.take(
        distinct_keys.sort_by(sort_order, null_placement="at_start")[
            "row_min"
        ].to_numpy()
    )
    texts = Ragged.of_bytes(batch["text"])
    lengths, digests = [], []
    for block in texts.blocks():
        boundaries = np.append(find_chunk_starts(block, radius), len(block.values))
        lengths.append(np.diff(boundaries))
        digests.append(hash_spans(block.values, boundaries[:-1], boundaries[1:]))
    lengths = np.concatenate(lengths)
    digests = np.concatenate(digests)
    starts = np.cumsum(lengths) - lengths
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    is_repeat = np.ones(len(digests), bool)
    is_repeat[np.unique(digests, return_index=True)[1]] = False
    starts -= texts.offsets[text_indices]
    run_starts = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1)) | (starts == 0))
    return pa.record_batch(
        {
            **{
                name: batch[name].take(text_indices[run_starts])
                for name in _DOCUMENT_KEY
            },
            "start": starts[run_starts].astype(np.int32),
            "length": np.add.reduceat(lengths, run_starts).astype(np.int32),
            "digest": digests[run_starts].view(np.int64),
            "is_repeat": is_repeat[run_starts],
        }
    )


def _merge_adjacent_chunks(chunks: Column, min_bytes: int) -> Column:
    """Merge adjacent chunks into spans, and keep those at least `min_bytes` long."""
    starts = sort_array(array_except(chunks["start"], chunks["end"]))
    ends = sort_array(array_except(chunks["end"], chunks["start"]))
    spans = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(spans, lambda span: span["end"] - span["start"] >= min_bytes)


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_remaining_segments(data: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    remaining = array_join(let(text.cast("binary"), extract_remaining_segments), "")
    return when(spans.isNull(), text).otherwise(remaining)
