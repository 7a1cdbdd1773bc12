"""Ragged arrays backed by flat NumPy arrays, for vectorised processing of Arrow batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Blocks of this size keep a task's temporary arrays in the CPU cache.
BLOCK_BYTES = 1 << 18

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_LONGEST_VECTORISED_SPAN = 128


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build one row of bytes per string or binary value. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        unsliced = cls(
            np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)
        )
        return unsliced.rows(texts.offset, texts.offset + len(texts))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build one row per Arrow list. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self, start: int, stop: int) -> "Ragged":
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def blocks(self, size: int = BLOCK_BYTES) -> Iterator["Ragged"]:
        """Yield blocks of whole rows with at most `size` values. A longer row is its own block."""
        start = 0
        while start < len(self):
            upper_bound = np.searchsorted(
                self.offsets, self.offsets[start] + size, "right"
            )
            stop = max(start + 1, upper_bound - 1)
            yield self.rows(start, stop)
            start = stop

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(self.values)])[self.offsets])

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with the row of `table` at that index."""
        lengths = table.lengths[self.values]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source_indices = np.repeat(table.offsets[self.values] - ends[:-1], lengths)
        source_indices += np.arange(ends[-1])
        return Ragged(table.values[source_indices], ends[self.offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )


def apply_text_udf(
    text: Column, func: Callable[[Ragged], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one block of UTF-8 encoded texts at a time."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in Ragged.of_bytes(texts).blocks()]
        )

    # Mark the UDF nondeterministic so the optimizer does not repeat it for each use of its result.
    return arrow_udf(apply_in_blocks, result_type).asNondeterministic()(text)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are vectorised, 8 bytes per iteration."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    prefixes = uint64_windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.astype(np.uint64) * ODD_MULTIPLIER)
    active_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONGEST_VECTORISED_SPAN, 8):
        if not active_spans.size:
            break
        remaining = lengths[active_spans] - offset
        next_bytes = (
            uint64_windows[starts[active_spans] + offset]
            & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        hashes[active_spans] = mix64(hashes[active_spans] ^ next_bytes)
        active_spans = active_spans[remaining > 8]
    for span in active_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_tokens(texts: Ragged, byte_classes: bytes) -> Ragged:
    """Hash each text's tokens, where a token is a run of bytes with the same nonzero class."""
    classes = translate(texts.values, byte_classes)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[texts.offsets] = True
    in_token = classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
    return Ragged(
        hash_spans(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )
