"""Test winnowing fingerprints against a sequential rolling hash and brute-force window search."""

import itertools
import re

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpora import documents, make_edge_case_rows, get_executed_plan, prose
from tillwatch.llm.arrays import prefix_sums
from tillwatch.llm.winnowing import (
    format_fingerprint,
    jaccard_similarity,
    with_fingerprint,
)


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def winnow(text, gram, window):
    words = re.findall(
        r"[^\s\u0e00-\u0eff\u3040-\u9fff]+|\S", (text or "").lower(), re.ASCII
    )
    token_hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words]
    token_hashes += [0] * (gram - len(token_hashes)) if token_hashes else []
    ngram_hashes, rolling_hash = [], 0
    for pos, token_hash in enumerate(token_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token_hash
            ^ (rotate_left(token_hashes[pos - gram], gram) if pos >= gram else 0)
        )
        if pos >= gram - 1:
            ngram_hashes.append(rolling_hash - 2**64 * (rolling_hash >= 2**63))
    selected_positions = set()
    for start in range(max(len(ngram_hashes) - window + 1, bool(ngram_hashes))):
        window_positions = range(start, min(start + window, len(ngram_hashes)))
        selected_positions.add(
            min(window_positions, key=lambda pos: (ngram_hashes[pos], -pos))
        )
    return [(ngram_hashes[pos], pos) for pos in sorted(selected_positions)]


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (1, 1), (2, 7)])
def test_fingerprint_selects_rightmost_minimum_hash_per_window(spark, gram, window):
    rows = [
        (word_count, prose(word_count, word_count))
        for word_count in (*range(1, 16), 200)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows).withColumn("fingerprint", lit("to be replaced"))
    fingerprinted_df = with_fingerprint(docs_df, gram=gram, window=window)
    assert fingerprinted_df.columns == docs_df.columns
    results = fingerprinted_df.select("text", "fingerprint").collect()
    assert len(results) == len(rows)
    for text, fingerprint in results:
        assert [tuple(entry) for entry in fingerprint] == winnow(text, gram, window)


def test_twelve_shared_tokens_guarantee_matching_hash_at_aligned_position(spark):
    rows = [
        (
            prefix_len,
            f"{prose(1000 * prefix_len + seed, prefix_len)} {prose(seed, 12)} {prose(100 * prefix_len + seed, 9)}",
        )
        for seed in range(1, 41)
        for prefix_len in (7, 30)
    ]
    fingerprinted_df = with_fingerprint(documents(spark, rows)).select(
        "text", "fingerprint"
    )
    fingerprints = dict(fingerprinted_df.collect())
    for pair in zip(rows[::2], rows[1::2]):
        aligned = [
            {(value, pos - prefix_len) for value, pos in fingerprints[text]}
            for prefix_len, text in pair
        ]
        assert any(0 <= pos <= 7 for _, pos in aligned[0] & aligned[1])


def test_jaccard_similarity_reflects_text_overlap(spark):
    base_text = prose(1, 600)
    other_text = prose(2, 600)
    pairs = [
        (base_text, base_text.upper()),
        (base_text, other_text),
        (None, " "),
        (base_text, ""),
    ]
    pairs.append(
        (
            base_text,
            base_text[: len(base_text) // 2] + other_text[len(other_text) // 2 :],
        )
    )
    pairs_df = with_fingerprint(
        spark.createDataFrame(pairs, "a string, b string"), "a", "a"
    )
    pairs_df = with_fingerprint(pairs_df, "b", "b")
    fingerprints_match = format_fingerprint(col("a")) == format_fingerprint(col("b"))
    *exact_results, (half_overlap_similarity, _) = map(
        tuple,
        pairs_df.select(
            jaccard_similarity(pairs_df.a, pairs_df.b), fingerprints_match
        ).collect(),
    )
    assert exact_results == [(1.0, True), (0.0, False), (1.0, True), (0.0, False)]
    assert half_overlap_similarity == pytest.approx(1 / 3, abs=0.08)


def test_fingerprinting_avoids_udfs_and_shuffles_and_handles_edge_cases(spark):
    docs_df = spark.range(5).select(col("id").cast("string").alias("text"))
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(with_fingerprint(docs_df))
    )
    assert with_fingerprint(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        with_fingerprint(docs_df, window=0)


def test_prefix_sums_handle_varying_array_lengths(spark):
    arrays = [(list(range(3, 3 + length)),) for length in range(19)]
    sums_df = spark.createDataFrame(arrays, "a array<int>").select(
        prefix_sums(col("a"))
    )
    assert [row[0] for row in sums_df.collect()] == [
        [*itertools.accumulate(a)] for (a,) in arrays
    ]
