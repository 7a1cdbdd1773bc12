"""Test chunking and passage deduplication against sequential reference implementations."""

import itertools
import re

import numpy as np
import pyarrow as pa

from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_rows, settings
from tillwatch.llm.ragged import Ragged
from tillwatch.llm.repeated_chunks import (
    GEAR_TABLE,
    MIN_PASSAGE_BYTES,
    CHUNK_RADIUS,
    find_chunk_starts,
    compute_gear_hashes,
    remove_repeated_passages,
)


def chunk_texts(*texts):
    text_bytes = Ragged.of_bytes(pa.array(texts, pa.string()))
    offsets = np.append(
        find_chunk_starts(text_bytes, CHUNK_RADIUS), len(text_bytes.values)
    )
    return [chunk.tobytes() for chunk in Ragged(text_bytes.values, offsets)]


def reference_remove_passages(rows):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        flagged_chunks, cleaned = [], b""
        for chunk in chunk_texts(row[1]):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        for is_duplicate, run in itertools.groupby(
            flagged_chunks, key=lambda pair: pair[0]
        ):
            passage = b"".join(chunk for _, chunk in run)
            cleaned += (
                b"" if is_duplicate and len(passage) >= MIN_PASSAGE_BYTES else passage
            )
        results[row] = (
            row[0],
            cleaned.decode(),
            len((row[1] or "").encode()) - len(cleaned),
        )
    return [results[row] for row in rows]


def make_duplicate_passage_rows():
    """Build 60 documents sharing twenty 51-word passages (3 copies each), plus 40 unique ones."""
    duplicate_rows = [
        (n, f"{prose(n, n + 1)} {prose(f'p{n % 20}', 51)} {prose(n + 500)}")
        for n in range(60)
    ]
    return duplicate_rows + [(doc_id, prose(doc_id, 400)) for doc_id in range(60, 100)]


def find_duplicate_windows(rows, window_size=51):
    """Yield the document ID and byte span of each previously seen word window, by brute force."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = text.encode()
        spans = [word.span() for word in re.finditer(rb"\S+", data)]
        for (start, _), (_, end) in zip(spans, spans[window_size - 1 :]):
            if data[start:end] in seen:
                yield doc_id, start, end
            seen.add(data[start:end])


def test_gear_hashes_match_rolling_reference():
    data = np.frombuffer(prose(1).encode(), np.uint8)
    expected = itertools.accumulate(
        GEAR_TABLE[data].tolist(), lambda acc, gear: (2 * acc + gear) % 2**16
    )
    assert compute_gear_hashes(data).tolist() == list(expected)


def test_insertion_changes_only_nearby_chunks():
    text = prose(2, 3000)
    before = chunk_texts(text)
    after = chunk_texts(f"x{text[:5000]}inserted{text[5000:]}")
    assert b"".join(before).decode() == text
    assert len(set(before) - set(after)) <= 5
    assert 1.5 * CHUNK_RADIUS < np.mean([*map(len, before)]) < 2.5 * CHUNK_RADIUS


def test_chunks_respect_utf8_and_document_boundaries():
    cjk_text = "".join(chr(0x4E00 + i * i % 5000) for i in range(500))
    texts = [cjk_text, "", "a", prose(3), None, "ab" * 100, prose(4)]
    assert chunk_texts(*texts) == [
        chunk for text in texts for chunk in chunk_texts(text)
    ]
    assert len([chunk.decode() for chunk in chunk_texts(cjk_text)]) > 20


def test_removes_only_later_occurrences_of_duplicate_passages(spark):
    texts = dict(make_duplicate_passage_rows())
    for row in remove_repeated_passages(
        documents(spark, make_duplicate_passage_rows())
    ).collect():
        assert len(row.removed_spans) == (20 <= row.doc_id < 60)
        original = texts[row.doc_id].encode()
        start, end = row.removed_spans[0] if row.removed_spans else (0, 0)
        assert row.text.encode() == original[:start] + original[end:]
        assert original[start:end].decode().strip() in texts[row.doc_id % 20]


def test_removes_repeated_words_and_short_lines_regardless_of_run_length_and_context(
    spark,
):
    patterns = [
        "the ",
        "of ",
        "再び ",
        "click here\n",
        "all rights reserved\n",
        "no no no no, not me\n",
    ]
    runs = [pattern * count for pattern in patterns for count in (252, 262, 51, 77)]
    rows = [
        (n, f"{prose(n, n + 1)} {run}{prose(n + 500)}") for n, run in enumerate(runs)
    ]
    windows = list(find_duplicate_windows(rows))
    for row in remove_repeated_passages(documents(spark, rows * 2)).collect():
        starts, ends = zip(*(span for doc_id, *span in windows if doc_id == row.doc_id))
        assert len(row.removed_spans) == 1
        start, end = row.removed_spans[0]
        assert (
            abs(start - min(starts)) <= 3 * CHUNK_RADIUS
            and abs(end - max(ends)) <= 2 * CHUNK_RADIUS
        )


def test_chunk_size_is_bounded_for_periodic_text():
    patterns = [
        "x",
        " ",
        "\0",
        "漢",
        *(prose(period)[:period] for period in range(2, 3 * CHUNK_RADIUS)),
    ]
    assert (
        max(map(len, chunk_texts(*(pattern * 300 for pattern in patterns))))
        <= 5 * CHUNK_RADIUS
    )


def test_matches_reference_with_small_batches_and_edge_case_rows(spark):
    rows = (
        make_duplicate_passage_rows()
        + make_edge_case_rows()
        + [(doc_id, prose("hot")) for doc_id in range(100, 160)]
    )
    rows += [(160, f"{prose('twice')} {prose('twice')}"), (161, prose("no id"))]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        cleaned_df = remove_repeated_passages(documents(spark, rows))
        assert_rows(cleaned_df.drop("removed_spans"), reference_remove_passages(rows))


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    assert_rows(
        remove_repeated_passages(documents(spark, [(1, None)])), [(1, "", 0, [])]
    )
