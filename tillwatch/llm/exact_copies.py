"""Skew-resistant exact deduplication that avoids shuffling the rows of the most frequent texts.

A Misra-Gries summary with `capacity` counters finds every digest that occurs in more than
1 / (capacity + 1) of the rows. These heavy-hitter candidates are counted exactly and their winners
broadcast, so each task deduplicates them locally. The remaining digests are shuffled, and none is
frequent enough to overload a task.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    lower,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from tillwatch.llm.corpus import select_texts, select_texts_with_row_struct
from tillwatch.sources.workspace import materialize

# Caps the broadcast size, at about 60 bytes per counter.
MAX_CAPACITY = 1 << 20

# With this many counters, no shuffled group exceeds an eighth of the mean partition size.
_COUNTERS_PER_PARTITION = 8

_COUNTER_SCHEMA = pa.schema({"digest": pa.binary(), "count": pa.int64()})


def find_exact_duplicate_groups(
    docs: DataFrame, capacity: int | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Full texts are compared without normalisation, treating null as empty. Each duplicate group
    keeps the row with the largest id; null ids rank lowest, and exactly one row is kept on a tie.
    Other columns are ignored, and empty input gives empty output. `capacity` defaults to eight
    counters per shuffle partition and never affects the result.
    """
    digests = _materialise_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitter_groups(digests, capacity)), "digest", "left"
    )
    window = Window.partitionBy("digest")
    heavy_hitters = joined.where(col("group_size").isNotNull())
    long_tail = joined.where(col("group_size").isNull()).withColumns(
        {
            "group_size": count("*").over(window),
            "winner": F.max(_ranking_key()).over(window),
        }
    )
    return heavy_hitters.unionByName(long_tail).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("winner.row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, capacity: int | None = None) -> DataFrame:
    """Return the rows that `find_exact_duplicate_groups` keeps, with all columns unchanged."""
    winners = broadcast(find_heavy_hitter_groups(_materialise_digests(docs), capacity))
    is_candidate = col("winner").isNull() | col("winner.doc_id").eqNullSafe(
        col("doc_id")
    )
    window = Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    return (
        select_texts_with_row_struct(docs)
        .select("doc_id", "row", _text_digest())
        .join(winners, "digest", "left")
        .where(is_candidate)
        .withColumn("place", row_number().over(window))
        .where(col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitter_groups(
    digests: DataFrame, capacity: int | None = None
) -> DataFrame:
    """Return the exact `group_size` and `winner` for up to `capacity` duplicated digests.

    The result includes every heavy hitter that has duplicates.
    """
    if capacity is None:
        n_partitions = int(
            digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        capacity = min(_COUNTERS_PER_PARTITION * n_partitions, MAX_CAPACITY)
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must lie between 1 and {MAX_CAPACITY}.")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from misra_gries(
            (batch["digest"] for batch in batches), capacity
        ).to_batches()

    candidates = (
        digests.select("digest")
        .mapInArrow(summarise, "digest binary, count long")
        .groupBy("digest")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "digest")
        .limit(capacity)
    )
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.max(_ranking_key()).alias("winner"))
    )
    return materialize(exact_counts.where(col("group_size") > 1), "frequent-texts")


def misra_gries(batches: Iterable[pa.Array], capacity: int) -> pa.Table:
    """Return up to `capacity` counters, each undercounting by at most rows / (capacity + 1)."""
    counters = _COUNTER_SCHEMA.empty_table()
    for digests in batches:
        incoming = pa.table(
            [digests, pa.repeat(1, len(digests))], schema=_COUNTER_SCHEMA
        )
        grouped = pa.concat_tables([counters, incoming]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")]).sort_by(
            [("count_sum", "descending")]
        )
        counts = totals["count_sum"]
        if len(counts) > capacity:
            counts = pc.subtract(counts, counts[capacity])
        counters = pa.table([totals["digest"], counts], schema=_COUNTER_SCHEMA)
        counters = counters.filter(pc.greater(counts, 0))
    return counters


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _ranking_key() -> Column:
    return struct("doc_id", "row_no")


def _materialise_digests(docs: DataFrame) -> DataFrame:
    """Materialise each row's id and digest, so `row_no` is a stable tiebreaker for duplicates."""
    row_no = monotonically_increasing_id().alias("row_no")
    return materialize(
        select_texts(docs).select("doc_id", _text_digest(), row_no), "digests"
    )
