"""Tests for near-duplicate grouping against a brute-force reference, and for sketch properties."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_rows
from tillwatch.llm import near_copies
from tillwatch.llm.near_copies import drop_near_duplicates, find_near_duplicate_groups
from tillwatch.llm.ragged import Ragged, mix64
from tillwatch.llm.sketches import (
    EMPTY_BIN,
    SimilarityConfig,
    compute_fast_sketches,
    label_connected_components,
    compute_intersection_sizes,
    shingle_sets,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(rows, similarity):
    doc_shingles = [
        (doc_id, shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        candidates, 2
    ):
        overlap = len(left_set & right_set)
        if 100 * overlap >= similarity.percent * (
            len(left_set) + len(right_set) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    min_ids = {doc_id: min(group) for doc_id, group in groups.items()}
    return [
        (doc_id, len(shingle_set), min_ids[doc_id], min_ids[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(("", "new", f"w{rng.randrange(999)}"))
    return " ".join(words)


def make_near_duplicate_rows():
    """Return a near-threshold cluster, an edit chain, texts sharing a passage, and duplicates."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(prose("crowd", 150), rng.randrange(7), rng)
        for _ in range(150)
    ]
    texts.append(prose("chain", 150))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        f"{prose(seed, seed % 30 + 1)} {prose('passage', 70)}" for seed in range(90)
    ]
    texts += [prose("copied")] * 60 + [
        prose("copied").replace(" ", "\v").replace("t", "T")
    ]
    texts += ["Word", "one two", "ONE\ttwo", "two one", "É", "é", "a\u00a0b", "a b"]
    texts.append(prose("second text of an id") + " more")
    return [
        *zip(rng.sample(range(len(texts)), len(texts)), texts),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(SimilarityConfig(), 1 << 20), (SimilarityConfig(3, 85), 8000)],
)
def test_groups_match_brute_force(spark, similarity, block_shingles):
    groups = find_near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()), similarity, block_shingles
    )
    assert_rows(
        groups, brute_force_duplicate_groups(make_near_duplicate_rows(), similarity)
    )


def test_deduplicates_documents_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(300)]
    word_slices = [
        (2, words[:104]),
        (1, words[:84]),
        (3, words[150:254]),
        (4, words[150:233]),
    ]
    rows = [(doc_id, " ".join(doc_words)) for doc_id, doc_words in word_slices]
    docs = documents(spark, [*rows, rows[1], (None, rows[0][1]), (5, None), (6, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id"), zip([1, 1, 3, 4, 5, 6, None]))


@pytest.mark.parametrize("own_words", [1, 25], ids=["near copies", "shared passage"])
def test_large_cluster_is_resolved_without_block_comparison(
    spark, monkeypatch, own_words
):
    suffixes = (" ".join(f"w{i}x{j}" for j in range(own_words)) for i in range(300))
    rows = list(enumerate(f"{prose(0, 150)} {suffix}" for suffix in suffixes))
    original_fn = near_copies._stray_links
    unmatched_counts = []

    def record_unmatched_count(unresolved_df, *args):
        unmatched_counts.append(unresolved_df.where("is_stray").count())
        return original_fn(unresolved_df, *args)

    monkeypatch.setattr(near_copies, "_stray_links", record_unmatched_count)
    groups = find_near_duplicate_groups(documents(spark, rows), block_shingles=8000)
    assert_rows(groups, brute_force_duplicate_groups(rows, SimilarityConfig()))
    assert unmatched_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sketches_are_dense_batch_independent_and_mergeable():
    sets = Ragged.of_lengths(
        mix64(np.arange(1, 5015, dtype=np.uint64)), [1, 3, 0, 10, 5000]
    )
    batch_sketches = compute_fast_sketches(sets, 96)
    assert (batch_sketches == EMPTY_BIN).any(axis=1).tolist() == [
        False,
        False,
        True,
        False,
        False,
    ]
    individual_sketches = [
        compute_fast_sketches(sets.rows(i, i + 1), 96)[0] for i in range(len(sets))
    ]
    assert np.array_equal(batch_sketches, individual_sketches)
    union = Ragged(sets.values, sets.offsets[[0, 4]]).rows(0, 1)
    assert np.array_equal(
        compute_fast_sketches(union, 96)[0], batch_sketches[:4].min(axis=0)
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_jaccard_estimate_is_unbiased_with_at_most_binomial_variance(size):
    pairs = mix64(np.arange(1, 1 + 300 * 4 * size // 3, dtype=np.uint64)).reshape(
        300, -1
    )
    left_sketches, right_sketches = (
        compute_fast_sketches(Ragged.of_lengths(side.ravel(), [size] * 300), 128)
        for side in (pairs[:, :size], pairs[:, -size:])
    )
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.15 * (0.25 / 128) ** 0.5


def test_lsh_band_count_satisfies_miss_rate():
    for similarity in (
        SimilarityConfig(),
        SimilarityConfig(3, 85),
        SimilarityConfig(percent=100),
    ):
        band_match_prob = (similarity.percent / 100) ** similarity.band_width
        assert (1 - band_match_prob) ** similarity.bands <= similarity.miss_rate
    with pytest.raises(ValueError, match="percentage"):
        SimilarityConfig(percent=0)


def test_shingle_intersection_sizes_are_exact():
    texts = [
        prose(seed % 3, 400 * seed) + " " + "y" * 200 + str(seed % 2)
        for seed in range(7)
    ]
    sets = shingle_sets(Ragged.of_bytes(pa.array(texts)), 2)
    expected = np.array(
        [[len(shingles(a, 2) & shingles(b, 2)) for b in texts] for a in texts]
    )
    assert np.array_equal(compute_intersection_sizes(sets, sets), expected)
    assert np.array_equal(
        compute_intersection_sizes(sets.rows(0, 3), sets.rows(3, 7)), expected[:3, 3:]
    )


def test_connected_components_label_shuffled_path_with_min_node():
    path = np.random.default_rng(1).permutation(np.arange(1, 200))
    assert label_connected_components(201, path[:-1], path[1:]).tolist() == [
        0,
        *[1] * 199,
        200,
    ]
