"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Implemented entirely as row-level Spark expressions, with no Python UDFs and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    concat_ws,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tillwatch.llm.arrays import let, sliding

NGRAM_SIZE = 5
WINDOW_SIZE = 8

# Thai, Lao, kana and ideographs are written without spaces, so each character is a token.
_TOKEN_PATTERN = r"[^\s\u0e00-\u0eff\u3040-\u9fff]+|\S"

# A rank packs an n-gram's position into its low 31 bits, below the upper bits of its hash.
_MAX_POSITION = (1 << 31) - 1
_MAX_RANK = (1 << 63) - 1


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    gram: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Add a fingerprint column: an array of `(hash, position)` entries in text order.

    The text is lowercased and tokenised, and each n-gram of `gram` tokens gets a rolling hash.
    The minimum of every `window` consecutive hashes is selected, the rightmost on ties; hashes
    are compared by their upper 33 bits. `position` is the n-gram's zero-based token offset.
    Two texts that share `gram + window - 1` consecutive tokens are guaranteed to share a selected
    hash within that passage. Matches shorter than `gram` are not detected.

    Null, empty or blank text gives an empty fingerprint, and text too short for a window gives
    exactly one entry. Text is never truncated. Rows are independent, so duplicates and null ids
    are preserved. An existing `output_col` column is replaced; all others are kept.
    """
    if gram < 1 or window < 1:
        raise ValueError("A gram and a window must each have at least one element.")
    tokens = regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(_TOKEN_PATTERN), 0
    )
    token_hashes = transform(tokens, lambda token: xxhash64(token))
    ngram_hashes = sliding(token_hashes, gram, _extend_rolling_hash, filler=0)
    return docs.withColumn(
        output_col, let(ngram_hashes, lambda hashes: _winnow_hashes(hashes, window))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `HASH@position` entries with hexadecimal hashes."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws("@", F.hex(entry["hash"]), entry["position"]),
    )
    return array_join(entries, " ")


def _extend_rolling_hash(left: Column, right: Column, tokens: int) -> Column:
    """Extend a cyclic polynomial hash, rotating it left by one bit per appended token."""
    rotated = shiftleft(left, tokens).bitwiseOR(shiftrightunsigned(left, 64 - tokens))
    return rotated.bitwiseXOR(right)


def _winnow_hashes(hashes: Column, window: int) -> Column:
    # Positions are encoded in descending order, so the rightmost tied hash has the lowest rank.
    ranks = transform(hashes, lambda value, pos: value.bitwiseOR(_MAX_POSITION) - pos)
    minima = sliding(
        ranks, window, lambda left, right, _: least(left, right), _MAX_RANK
    )
    positions = transform(
        array_distinct(minima),
        lambda rank: bitwise_not(rank).bitwiseAND(_MAX_POSITION).cast("int"),
    )
    return transform(
        positions,
        lambda pos: struct(get(hashes, pos).alias("hash"), pos.alias("position")),
    )
