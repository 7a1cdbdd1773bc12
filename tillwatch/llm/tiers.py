"""Pack a bounded pool of token spans into full sequences of several context lengths."""

import bisect
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_LENGTH_KEY = attrgetter("length")


class Piece(NamedTuple):
    """A span of `length` token ids at offset `start` in a document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: np.ndarray

    def part(self, begin: int, end: int | None = None) -> "Piece":
        ids = self.ids[begin:end]
        return Piece(self.doc_id, self.doc_tokens, self.start + begin, len(ids), ids)


class PackedSequence:
    """A sequence being packed, with remaining capacity for `gap` tokens."""

    def __init__(self, tier: int):
        self.tier = self.gap = tier
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length


def pack_pool(pool: Iterable[Piece], tiers: Sequence[int]) -> Iterator[PackedSequence]:
    """Yield sequences containing every token exactly once. Only the last may be partly filled.

    Each piece is assigned to the smallest tier it fits. Tiers are packed by best fit, longest
    first, and gaps are filled with the longest pieces from smaller tiers that fit. A piece is
    split only if it exceeds the tier, or to fill a gap that no whole piece fits.
    """
    pending = sorted(pool, key=_LENGTH_KEY)
    tiers_desc = sorted(tiers, reverse=True)
    for tier, next_tier in zip(tiers_desc, [*tiers_desc[1:], 0]):
        while (split := bisect.bisect_right(pending, next_tier, key=_LENGTH_KEY)) < len(
            pending
        ):
            pending, tier_pieces = pending[:split], pending[split:]
            yield from _fill_gaps(_pack_best_fit_decreasing(tier_pieces, tier), pending)


def _fill_gaps(
    sequences: list[PackedSequence], pending: list[Piece]
) -> Iterator[PackedSequence]:
    """Fill gaps from `pending`, unpacking the emptiest sequence into it whenever it runs out."""
    by_gap = deque(sorted(sequences, key=attrgetter("gap")))
    while by_gap:
        fullest = by_gap.popleft()
        while fullest.gap and (pending or by_gap):
            if not pending:
                pending.extend(sorted(by_gap.pop().pieces, key=_LENGTH_KEY))
            fullest.add(_pop_piece_for_gap(pending, fullest.gap))
        yield fullest


def _pack_best_fit_decreasing(pieces: list[Piece], tier: int) -> list[PackedSequence]:
    """Put each piece, longest first, into the sequence where it leaves the smallest gap."""
    chunks = [
        piece.part(start, start + tier)
        for piece in pieces
        for start in range(0, piece.length, tier)
    ]
    sequences: list[PackedSequence] = []
    gaps: list[tuple[int, int]] = []
    for piece in sorted(chunks, key=_LENGTH_KEY, reverse=True):
        gap_index = bisect.bisect_left(gaps, (piece.length, 0))
        if gap_index < len(gaps):
            _, sequence_index = gaps.pop(gap_index)
        else:
            sequence_index = len(sequences)
            sequences.append(PackedSequence(tier))
        sequences[sequence_index].add(piece)
        if sequences[sequence_index].gap:
            bisect.insort(gaps, (sequences[sequence_index].gap, sequence_index))
    return sequences


def _pop_piece_for_gap(pending: list[Piece], gap: int) -> Piece:
    """Pop the longest piece that fits, or split `gap` tokens off the shortest if none does."""
    if num_fitting := bisect.bisect_right(pending, gap, key=_LENGTH_KEY):
        return pending.pop(num_fitting - 1)
    head, pending[0] = pending[0].part(0, gap), pending[0].part(gap)
    return head
