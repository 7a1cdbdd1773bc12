"""Batch-encode texts with a `tokenizers` vocabulary, caching the ids of each distinct word."""

import codecs
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.ragged import Ragged, translate

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 1024

_PUNCTUATION_BYTES = b".,;:!?"
_ALPHANUMERIC, _STOP = 1, 2
_BYTE_CLASSES = bytes(
    _STOP if byte in _PUNCTUATION_BYTES else bytes([byte]).isalnum()
    for byte in range(256)
)

# The UTF-8 bytes of a run of Latin-1 letters, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD = r"\A ?(?:[A-Za-z]|\xC3[^\x97\xB7\x00-\x7F\xC0-\xFF])+\z"

# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class WordEncoder:
    """A caching encoder that returns the same ids as the tokenizer, without adding special tokens.

    Byte-level tokens never span a word and the space or punctuation after it, so texts can be
    split there and their words looked up in a cache. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _uses_word_pretokenization(self._tokenizer)
        self._forget()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 encoded text."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self._by_word:
            is_boundary[1:-2] = _is_token_boundary(texts.values)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._numbers_of(words.dictionary)[words.indices.to_numpy()]
        return Ragged(cache_indices, np.searchsorted(boundaries, texts.offsets)).expand(
            self._ids
        )

    def _numbers_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses."""
        # Build the hash table on the batch's words, which are far fewer than the cached words.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        matches = pc.match_substring_regex(distinct_words.take(misses), _PLAIN_WORD)
        is_plain = matches.to_numpy(zero_copy_only=False) & self._by_word
        for indices, encode in (
            (misses[is_plain], self._merge),
            (misses[~is_plain], self._split_and_merge),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._remember(distinct_words.take(indices), encode)
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = Ragged.of_lengths(np.empty(0, TOKEN_DTYPE), [])

    def _remember(self, words: pa.Array, encode: Callable[[pa.Array], Ragged]) -> None:
        starts = range(0, len(words), _WORDS_PER_CALL)
        parts = [
            self._ids,
            *(encode(words[start : start + _WORDS_PER_CALL]) for start in starts),
        ]
        lengths = np.concatenate([part.lengths for part in parts])
        self._ids = Ragged.of_lengths(
            np.concatenate([part.values for part in parts]), lengths
        )
        self._words = pa.concat_arrays([self._words, words])

    def _merge(self, words: pa.Array) -> Ragged:
        """Encode words that need no pre-tokenization directly with the model, halving the time."""
        joined = b"\0".join(words.to_numpy(zero_copy_only=False))
        mapped_words = codecs.charmap_decode(joined, "strict", _BYTE_TO_UNICODE)[
            0
        ].split(_BYTE_TO_UNICODE[0])
        tokens = list(map(self._tokenizer.model.tokenize, mapped_words))
        ids = np.array([token.id for word in tokens for token in word], TOKEN_DTYPE)
        return Ragged.of_lengths(ids, list(map(len, tokens)))

    def _split_and_merge(self, words: pa.Array) -> Ragged:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(texts)
        )
        return Ragged.of_lengths(np.array(encoded.ids, TOKEN_DTYPE), lengths)


def _is_token_boundary(data: np.ndarray) -> np.ndarray:
    """Flag bytes guaranteed to start a byte-level token, omitting the first and last byte."""
    is_visible = (data > 32) & (data < 127)
    inner = data[1:-1]
    after_visible = is_visible[:-2]
    before_visible = is_visible[2:]
    is_single_newline = (inner == ord("\n")) & after_visible & before_visible
    is_boundary = (inner == ord(" ")) & (
        after_visible | before_visible
    ) | is_single_newline
    is_boundary[1:] |= is_single_newline[:-1]
    byte_classes = translate(data, _BYTE_CLASSES)
    return is_boundary | (byte_classes[:-2] == _ALPHANUMERIC) & (
        byte_classes[1:-1] == _STOP
    )


def _uses_word_pretokenization(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(pre_tokenizer, ByteLevel):
        return False
    has_conflicting_tokens = any(
        token.lstrip
        or token.rstrip
        or token.content.isalpha()
        or set(token.content.encode()) & set(b" \n" + _PUNCTUATION_BYTES)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not has_conflicting_tokens
    )
