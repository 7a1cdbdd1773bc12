"""Shingling, fast similarity sketches, and exact pairwise comparison of two blocks of sets."""

import math
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.ragged import ODD_MULTIPLIER, Ragged, hash_tokens, mix64, translate

_LOWER_CASE = bytes(range(256)).lower()
_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

EMPTY_BIN = np.iinfo(np.uint64).max

# A coordinate stores this many random low bits, with the round that filled it in the high bits.
_VALUE_BITS = np.uint64(44)

_SHINGLES_PER_PRODUCT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Texts are near-duplicates if their `shingle_words`-word shingle sets have a Jaccard similarity
    of at least `percent`. Enough bands of `band_width` coordinates are used that a pair at the
    threshold shares none with probability `miss_rate`; closer pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    band_width: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.band_width > 0
        ):
            raise ValueError(
                "The percentage must be 1 to 100, and the widths at least 1."
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def holds(self, intersection_size, first_size, second_size):
        """Check whether the Jaccard threshold is met. Accepts numbers, NumPy arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            first_size + second_size - intersection_size
        )


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `width` words forms a single shingle. Words are separated by ASCII
    whitespace, and only A to Z are lower-cased.
    """
    words = hash_tokens(
        Ragged(translate(texts.values, _LOWER_CASE), texts.offsets), _IS_WORD_BYTE
    )
    words_left = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values
    for shift in range(1, width):
        hashes = hashes * ODD_MULTIPLIER + np.roll(words.values, -shift) * (
            words_left > shift
        )
    is_complete = words_left >= np.repeat(
        np.minimum(words.lengths, width), words.lengths
    )
    shingles = Ragged(mix64(hashes), words.offsets).where(is_complete)
    for row in shingles:
        row.sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)


def compute_fast_sketches(sets: Ragged, size: int) -> np.ndarray:
    """Compute a `size`-coordinate sketch of each set (Dahlgaard, Knudsen and Thorup, 2017).

    Each round hashes every element to a bin and a value. A bin keeps its minimum value, and
    earlier rounds take precedence, so a set is done once all its bins are filled. Round
    `size + b` sends every element to bin `b`, so no bin stays empty unless the set is empty.
    Two sketches agree in a coordinate with probability equal to the sets' Jaccard similarity, and
    the number of agreements obeys the same Chernoff bounds as with independent hash functions.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN)
    elements = sets.values
    set_ids = sets.owners
    rounds_done = 0
    while elements.size:
        # Extra rounds do not change the result, so batch them for the few small sets that remain.
        rounds = np.arange(
            rounds_done,
            min(rounds_done + 1 + rounds_done // 2, 2 * size),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + rounds * ODD_MULTIPLIER)
        random_bins = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(
            32
        )
        bins = np.where(rounds < size, random_bins, rounds % np.uint64(size)).view(
            np.int64
        )
        values = rounds << _VALUE_BITS | hashes >> (np.uint64(64) - _VALUE_BITS)
        np.minimum.at(
            sketches.reshape(-1), (set_ids * size + bins).ravel(), values.ravel()
        )
        is_active = (sketches.max(axis=1) == EMPTY_BIN)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        rounds_done = rounds_done + len(rounds)
    return sketches


def compute_band_keys(sets: Ragged, config: SimilarityConfig) -> Ragged:
    """Return one hash per LSH band of each set's sketch."""
    bands, width = config.bands, config.band_width
    keys = np.tile(np.arange(bands, dtype=np.uint64), len(sets))
    for coordinates in compute_fast_sketches(sets, bands * width).reshape(-1, width).T:
        keys = mix64(keys) ^ coordinates
    return Ragged(keys.view(np.int64), np.arange(len(sets) + 1) * bands)


def compute_intersection_sizes(first: Ragged, second: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two blocks of sets."""
    common, frequencies = np.unique(first.values, return_counts=True)
    common = (
        common[frequencies > 1]
        if second is first
        else np.intersect1d(common, second.values)
    )
    counts = np.zeros((len(first), len(second)), np.int64)
    for left, right in zip(
        _iter_incidence_matrices(first, common),
        _iter_incidence_matrices(second, common),
    ):
        np.add(counts, left @ right.T, out=counts, casting="unsafe")
    if second is first:
        np.fill_diagonal(counts, first.lengths)
    return counts


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _iter_incidence_matrices(sets: Ragged, elements: np.ndarray):
    """Yield the incidence matrix of `sets` by sorted `elements` in bounded chunks of columns."""
    filtered_sets = sets.where(np.isin(sets.values, elements))
    order = np.argsort(filtered_sets.values)
    rows = filtered_sets.owners[order]
    columns = np.searchsorted(elements, filtered_sets.values[order])
    for start in range(0, len(elements), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(elements) - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        yield matrix
