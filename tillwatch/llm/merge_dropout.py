"""SentencePiece encoding with BPE-dropout (Provilkov et al., 2020), and the matching decoder."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, size, xxhash64

from tillwatch.llm.agenda import decode_block, encode_block, read_vocabulary
from tillwatch.llm.corpus import select_texts
from tillwatch.llm.ragged import Ragged

DROPOUT = 0.1


def encode_documents(
    docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Encode each input row, returning `doc_id`, piece `ids`, `n_tokens` and `is_lossless`.

    Each candidate merge popped from the priority queue is skipped with probability `dropout`,
    based on a hash of the seed, document id, merge position and piece. Task retries therefore
    produce the same ids, and a new seed gives a new segmentation for another epoch. With a dropout
    of 0 the ids match SentencePiece, except that a literal U+2581 uses byte fallback so it does
    not decode to a space. `is_lossless` is true if the ids round-trip to the original text.
    `model_path` is the path of a BPE model on the driver.

    Texts are not truncated; null or empty texts produce no ids. Rows are encoded independently:
    a null id is a valid key, and duplicate rows get identical ids. Other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must be a probability.")
    vocab = read_vocabulary(model_path)

    @arrow_udf("struct<ids: array<int>, is_lossless: boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        results, keys = [], keys.to_numpy()
        for block in Ragged.of_bytes(texts).blocks():
            block_keys, keys = np.split(keys, [len(block)])
            ids = encode_block(vocab, block, block_keys, dropout)
            is_lossless = list(map(np.array_equal, decode_block(vocab, ids), block))
            fields = {"ids": ids.to_lists(), "is_lossless": pa.array(is_lossless)}
            results.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(results)

    key = xxhash64(lit(seed), "doc_id")
    encoded = select_texts(docs).withColumn(
        "encoded", encode.asNondeterministic()("text", key)
    )
    n_tokens = size("encoded.ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "encoded.ids", n_tokens, "encoded.is_lossless")


def decode_ids(ids: Column, model_path: str) -> Column:
    """Decode an array of piece ids to text.

    A null array decodes to an empty string. Control pieces, nulls and unknown ids are skipped.
    """
    vocab = read_vocabulary(model_path)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        blocks = Ragged.of_lists(id_lists).blocks()
        texts = [decode_block(vocab, block).to_binary() for block in blocks]
        return pa.concat_arrays(texts).cast(pa.binary())

    valid_ids = F.filter(
        ids, lambda piece_id: piece_id.between(0, len(vocab.spans) - 1)
    )
    return decode(valid_ids).cast("string")
