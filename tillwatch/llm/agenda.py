"""Vectorised SentencePiece BPE encoding with dropout, over all words in a block of texts."""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tillwatch.llm.ragged import Ragged, mix64

_SPACE_MARK = "▁"

# Words are bucketed by length for vectorised merging. Longer words fall back to a per-word heap.
_WIDTHS = (4, 8, 16, 64)
_WORDS_PER_BATCH = 1 << 15

# The agenda is the priority queue of candidate merges. Each entry packs the merge rank into the
# high bits and the position in the word into the low bits, so the leftmost merge wins a tie.
_POSITION_BITS = 7
_NO_MERGE = 1 << 30

_NORMALISATION_PROBE = " ﬁ  A\t"


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE model, indexed by piece id. A pair's key is `left * size + right`.

    `merges` maps each known pair to its merged piece, or to the unknown id if it does not merge.
    `pairs` and `merged` hold the same mapping for vectorised lookups. The last element of `merged`
    is a sentinel for pairs missing from the index.
    """

    surfaces: Ragged
    spans: np.ndarray
    ranks: np.ndarray
    salts: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    merges: dict[int, int]
    pairs: pd.Index
    merged: np.ndarray
    unknown: int
    adds_space: bool

    def pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index into `merged`, or -1 if the pair is not found."""
        return self.pairs.get_indexer(left * len(self.spans) + right)


def read_vocabulary(model_path: str) -> Vocabulary:
    """Load a BPE model. Lossless encoding requires byte fallback and no text normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = model.get_piece_size()
    unk_id = model.unk_id()
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    probe = model.normalize(_NORMALISATION_PROBE).replace(_SPACE_MARK, " ")
    if unk_id in byte_ids or not probe.endswith(_NORMALISATION_PROBE):
        raise ValueError(
            f"{model_path} lacks byte fallback or normalises, so it would lose text."
        )

    special_ids = {unk_id, *byte_ids, *filter(model.is_control, range(size))}
    pieces = [
        piece.replace(_SPACE_MARK, " ")
        for piece in model.id_to_piece(list(range(size)))
    ]
    ids = {piece: idx for idx, piece in enumerate(pieces) if idx not in special_ids}
    surfaces = [
        b"" if idx in special_ids else piece.encode()
        for idx, piece in enumerate(pieces)
    ]
    for byte, idx in enumerate(byte_ids):
        surfaces[idx] = bytes([byte])
    code_point_to_id = {
        ord(piece): idx for piece, idx in ids.items() if len(piece) == 1
    }
    character_ids = np.full(max(code_point_to_id) + 2, unk_id)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

    # Index every character pair that is adjacent in some piece, even if it does not merge.
    merges = {
        ids[a] * size + ids[b]: unk_id
        for piece in ids
        for a, b in zip(piece, piece[1:])
    }
    for piece, idx in ids.items():
        splits = ((piece[:pos], piece[pos:]) for pos in range(1, len(piece)))
        merges |= {
            ids[a] * size + ids[b]: idx for a, b in splits if a in ids and b in ids
        }
    scores = np.array(model.get_score(list(range(size))))
    ranks = (
        np.unique(-scores, return_inverse=True)[1].astype(np.int32) << _POSITION_BITS
    )
    ranks[unk_id] = _NO_MERGE
    return Vocabulary(
        surfaces=Ragged.of_bytes(pa.array(surfaces)),
        spans=np.array([len(piece) if piece in ids else 1 for piece in pieces]),
        ranks=ranks,
        salts=mix64(np.arange(1, size + 1, dtype=np.uint64)) | 1,
        character_ids=character_ids,
        byte_ids=np.array(byte_ids, np.int32),
        merges=merges,
        pairs=pd.Index(list(merges)),
        merged=np.array([*merges.values(), unk_id]),
        unknown=unk_id,
        adds_space=probe != _NORMALISATION_PROBE,
    )


def encode_block(
    vocab: Vocabulary, texts: Ragged, keys: np.ndarray, dropout: float
) -> Ragged:
    """Encode each text as piece ids. Merge dropout is decided by a hash seeded with its key."""
    if vocab.adds_space:
        has_text = texts.lengths > 0
        prefixed = np.insert(texts.values, texts.offsets[:-1][has_text], ord(" "))
        texts = Ragged.of_lengths(prefixed, texts.lengths + has_text)
    characters, byte_counts = _decode_code_points(texts)
    symbols = vocab.character_ids.take(characters.values, mode="clip")
    pair_indices = vocab.pair_numbers(symbols, np.roll(symbols, -1))
    pair_indices[characters.offsets[1:][characters.lengths > 0] - 1] = -1
    positions = np.arange(len(symbols)) - np.repeat(
        characters.offsets[:-1], characters.lengths
    )
    hashes = mix64((np.repeat(keys, characters.lengths) + positions).view(np.uint64))

    # No piece spans a character pair missing from the index, so treat it as a word boundary.
    ends = np.flatnonzero(pair_indices < 0) + 1
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    is_unknown = symbols == vocab.unknown
    for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
        bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        for batch_start in range(0, len(bucket), _WORDS_PER_BATCH):
            batch = bucket[batch_start : batch_start + _WORDS_PER_BATCH]
            words = (starts[batch], lengths[batch])
            _merge_vectorised(vocab, symbols, pair_indices, hashes, *words, dropout)
    for start, end in zip(starts[lengths > _WIDTHS[-1]], ends[lengths > _WIDTHS[-1]]):
        symbols[start:end] = _merge_by_heap(
            vocab, symbols[start:end], hashes[start:end], dropout
        )

    piece_starts = np.flatnonzero(symbols != vocab.unknown)
    byte_offsets = (np.cumsum(byte_counts) - byte_counts)[piece_starts]
    ids = vocab.byte_ids.take(texts.values)
    output_mask = np.repeat(is_unknown, byte_counts)
    ids[byte_offsets], output_mask[byte_offsets] = symbols[piece_starts], True
    return Ragged(ids, texts.offsets).where(output_mask)


def decode_block(vocab: Vocabulary, ids: Ragged) -> Ragged:
    """Decode each row of piece ids to UTF-8 bytes."""
    texts = ids.expand(vocab.surfaces)
    if not vocab.adds_space:
        return texts
    starts = texts.offsets[:-1][texts.lengths > 0]
    prefix_positions = starts[texts.values[starts] == ord(" ")]
    offsets = texts.offsets - np.searchsorted(prefix_positions, texts.offsets)
    return Ragged(np.delete(texts.values, prefix_positions), offsets)


def is_dropped(position_hash, piece_salt, dropout: float):
    """Return whether dropout skips a merge at a position. Accepts integers or unsigned arrays."""
    return position_hash * piece_salt & (1 << 63) - 1 < int(dropout * 2**63)


def _decode_code_points(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's code points and their byte sizes. An invalid byte is one code point."""
    decoded = [text.tobytes().decode(errors="surrogateescape") for text in texts]
    code_points = np.frombuffer(
        "".join(decoded).encode("utf-32-le", "surrogatepass"), "<u4"
    )
    byte_counts = np.ones(len(code_points), np.int64)
    non_ascii = np.flatnonzero(code_points >= 0x80)
    bounds = [0x800, 0xD800, 0xE000, 0x10000]
    size_by_range = np.array([2, 3, 1, 3, 4])
    byte_counts[non_ascii] = size_by_range[
        np.searchsorted(bounds, code_points[non_ascii], "right")
    ]
    return Ragged.of_lengths(code_points, list(map(len, decoded))), byte_counts


def _merge_vectorised(
    vocab, symbols, pair_indices, hashes, starts, lengths, dropout
) -> None:
    """Merge a batch of words in place, popping each word's best candidate until none remain.

    Each word is a matrix column, padded at both ends with the unknown id. A piece id is stored in
    its first and last cell so that both neighbours can look it up. In `symbols`, every position
    of a piece except the first is set to the unknown id.
    """
    n_words = len(starts)
    unk_id = vocab.unknown
    spans = vocab.spans
    rows = np.arange(lengths.max() + 2, dtype=np.int32)[:, None]
    is_piece_start = ((rows > 0) & (rows <= lengths)).ravel()
    cell_idx = np.flatnonzero(is_piece_start)
    src_idx = (starts + (rows - 1)).ravel()[cell_idx]
    cells, candidates = np.full((2, len(is_piece_start)), unk_id)
    cells[cell_idx], candidates[cell_idx] = (
        symbols[src_idx],
        vocab.merged[pair_indices[src_idx]],
    )
    agendas = vocab.ranks[candidates].reshape(-1, n_words) | rows
    priorities = agendas.reshape(-1)

    def update_candidates(cell, row, left, right):
        candidates[cell] = pieces = vocab.merged[vocab.pair_numbers(left, right)]
        priorities[cell] = vocab.ranks[pieces] | row

    while (
        active_words := np.flatnonzero((best := agendas.min(axis=0)) < _NO_MERGE)
    ).size:
        row = (best[active_words] & (1 << _POSITION_BITS) - 1).astype(np.int64)
        cell = row * n_words + active_words
        piece, priorities[cell] = candidates[cell], _NO_MERGE
        dropped = is_dropped(
            hashes[starts[active_words] + row - 1], vocab.salts[piece], dropout
        )
        accepted = np.flatnonzero(~dropped)
        row, cell, piece = row[accepted], cell[accepted], piece[accepted]
        right_cell = cell + spans[cells[cell]] * n_words
        next_cell = cell + spans[piece] * n_words
        priorities[right_cell], is_piece_start[right_cell] = _NO_MERGE, False
        cells[cell] = cells[next_cell - n_words] = piece
        prev_piece = cells[cell - n_words]
        prev_span = spans[prev_piece]
        update_candidates(cell, row, piece, cells[next_cell])
        update_candidates(
            cell - prev_span * n_words, row - prev_span, prev_piece, piece
        )
    symbols[src_idx] = np.where(is_piece_start, cells, unk_id)[cell_idx]


def _merge_by_heap(vocab, symbols, hashes, dropout) -> list[int]:
    """Apply BPE merges with dropout to one long word, using a heap to avoid quadratic time."""
    unk_id = vocab.unknown
    spans = vocab.spans.data
    merges = vocab.merges
    id_by_start = [*symbols.tolist(), unk_id]
    id_by_end = [unk_id, *symbols.tolist()]
    agenda = []

    def push_candidate(start: int) -> None:
        left = id_by_start[start]
        right = id_by_start[start + spans[left]]
        if (piece := merges.get(left * len(spans) + right, unk_id)) != unk_id:
            heapq.heappush(agenda, (vocab.ranks.item(piece), start, left, right, piece))

    for start in range(len(symbols)):
        push_candidate(start)
    while agenda:
        _, start, left, right, piece = heapq.heappop(agenda)
        is_current = (
            id_by_start[start] == left and id_by_start[start + spans[left]] == right
        )
        if is_current and not is_dropped(
            hashes.item(start), vocab.salts.item(piece), dropout
        ):
            id_by_start[start] = id_by_end[start + spans[piece]] = piece
            id_by_start[start + spans[left]] = unk_id
            push_candidate(start)
            if start:
                push_candidate(start - spans[id_by_end[start]])
    return id_by_start[:-1]
