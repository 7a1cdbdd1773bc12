"""Quality-based data selection by importance resampling (Xie et al., 2023).

Fits two bag-of-n-grams models: a raw model on all documents and a target model on those labelled
good. A document's importance weight is the ratio of its target to its raw probability. Adding
Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.

The method assumes examples of equal length, so a long document gets the weight of its average
passage. Otherwise a slight bias against its language or topic would accumulate until it scored
as poorly as low-quality text.

Log values are stored as fixed-point integers, so a document's score is the same on every pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    percentile,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillwatch.llm.corpus import select_texts, select_texts_with_row_struct
from tillwatch.llm.ragged import Ragged, hash_tokens, mix64, apply_text_udf
from tillwatch.sources.workspace import materialize

BUCKETS = 1 << 16
MAX_LABELS = 200_000
PASSAGE_FEATURES = 256

_UNITS_PER_NAT = 1 << 24

# Additive smoothing for each bucket's observed and expected counts, to down-weight rare n-grams.
_PRIOR_COUNT = 10.0

# Whitespace is 0, ASCII punctuation 1 and all else 2, so words and punctuation are separate tokens.
_BYTE_CLASSES = bytes(
    0 if byte <= 32 else 1 if byte < 128 and not chr(byte).isalnum() else 2
    for byte in range(256)
)


@dataclass(frozen=True)
class Selection:
    """Result of `importance_resample`: fitted log ratios, scores and the selection threshold."""

    log_ratios: Broadcast
    seed: int
    draws: DataFrame
    least_kept: int | None

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `log_weight`, the Gumbel-perturbed `sampling_key` and `kept` per row."""
        return self.draws.select(
            "doc_id",
            (col("weight") / _UNITS_PER_NAT).alias("log_weight"),
            (col("draw") / _UNITS_PER_NAT).alias("sampling_key"),
            self._is_kept().alias("kept"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows with all columns, recomputing scores to avoid a shuffle."""
        scored = _add_gumbel_scores(
            select_texts_with_row_struct(docs), self.log_ratios, self.seed
        )
        return scored.where(self._is_kept()).select("row.*")

    def _is_kept(self) -> Column:
        return coalesce(col("draw") >= lit(self.least_kept), lit(False))


def importance_resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    *,
    seed: int = 0,
    buckets: int = BUCKETS,
    max_labels: int = MAX_LABELS,
) -> Selection:
    """Select `size` documents that resemble those with `quality` 1 in `labels`.

    `size` defaults to the estimated number of good documents, so the selection acts as a quality
    filter. The target model is fitted on a hash-based sample of at most `max_labels` labelled ids;
    the raw model and the selection use the full text of every document.

    Null, empty or blank texts get a null weight and are never selected. Labels with a null id or
    quality are ignored, and an id with conflicting labels counts as bad. With no labels, all
    non-blank texts are selected. Duplicate rows get the same score, and all ties at the threshold
    are kept. A document with a null id is treated as unlabelled. Other columns are ignored.
    """
    examples = (
        labels.where(col("doc_id").isNotNull() & col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(bool_and(col("quality") == 1).alias("is_good"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    texts = select_texts(docs).join(
        broadcast(materialize(examples, "examples")), "doc_id", "left"
    )
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        _fit_log_ratios(texts, buckets)
    )
    scored = _add_gumbel_scores(texts, log_ratios, seed).select(
        "doc_id", "is_good", "weight", "draw"
    )
    scores = materialize(scored, "draws")
    size = _estimate_good_count(scores) if size is None else size
    return Selection(log_ratios, seed, scores, find_kth_largest(scores, "draw", size))


def find_kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """Return the k-th largest value of a long column, or its minimum if it has fewer than k values.

    Returns None if k < 1 or there are no non-null values. Uses radix selection to avoid a global
    sort: four histograms of at most 65,536 bins resolve 16 bits each.
    """
    if k < 1:
        return None
    df = df.where(col(column).isNotNull())
    for shift in (48, 32, 16, 0):
        upper_bits = shiftright(column, shift)
        bins = sorted(df.groupBy(upper_bits).count().collect())
        if not bins:
            return None
        while len(bins) > 1 and bins[-1]["count"] < k:
            k -= bins.pop()["count"]
        df = df.where(upper_bits == bins[-1][0])
    return bins[-1][0]


def _hash_ngram_features(texts: Ragged, buckets: int) -> Ragged:
    """Hash each token to two feature buckets: its unigram and the bigram ending at it."""
    tokens = hash_tokens(texts, _BYTE_CLASSES)
    prev_tokens = np.roll(tokens.values, 1)
    prev_tokens[tokens.offsets[:-1][tokens.lengths > 0]] = 0
    # Hashing the difference puts all repeated-token bigrams in one bucket, even for rare tokens.
    ngram_hashes = np.column_stack(
        [tokens.values, mix64(tokens.values - prev_tokens)]
    ).ravel()
    bucket_ids = (ngram_hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return Ragged(bucket_ids.view(np.int64), 2 * tokens.offsets)


def _fit_log_ratios(texts: DataFrame, buckets: int) -> np.ndarray:
    """Compute each bucket's smoothed log probability ratio of good texts to all texts."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_target, target = np.zeros((2, buckets), np.int64)
        for batch in batches:
            is_good = batch["is_good"].fill_null(False).to_numpy(zero_copy_only=False)
            for counts, mask in ((non_target, ~is_good), (target, is_good)):
                for block in Ragged.of_bytes(batch["text"].filter(mask)).blocks():
                    np.add.at(counts, _hash_ngram_features(block, buckets).values, 1)
        nonzero = np.flatnonzero(raw := non_target + target)
        yield pa.record_batch(
            {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
        )

    totals = (
        texts.select("text", "is_good")
        .mapInArrow(count_features, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("target"))
    )
    raw, target = np.zeros((2, buckets))
    for bucket, raw_count, target_count in totals.collect():
        raw[bucket], target[bucket] = raw_count, target_count
    expected = raw * target.sum() / max(raw.sum(), 1)
    ratios = (target + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)
    return np.rint(np.log(ratios) * _UNITS_PER_NAT).astype(np.int64)


def _add_gumbel_scores(texts: DataFrame, log_ratios: Broadcast, seed: int) -> DataFrame:
    """Add `weight` (the log weight) and `draw` (`weight` plus Gumbel noise seeded by the row)."""

    def score_block(block: Ragged) -> pa.Array:
        features = _hash_ngram_features(block, len(log_ratios.value))
        totals = Ragged(log_ratios.value[features.values], features.offsets).sums()
        n_passages = np.maximum(features.lengths / PASSAGE_FEATURES, 1)
        return pa.array(
            (totals / n_passages).astype(np.int64), mask=features.lengths == 0
        )

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    noise = (-log(-log(uniform)) * _UNITS_PER_NAT).cast("long")
    weighted = texts.withColumn(
        "weight", apply_text_udf(col("text"), score_block, "long")
    )
    return weighted.withColumn("draw", col("weight") + noise)


def _estimate_good_count(scores: DataFrame) -> int:
    """Estimate the number of good documents from the labels, stratified by high and low weight.

    The threshold between the strata lies midway between the classes. If the classes are well
    separated, the positive rates are near one and zero, so label sampling error is negligible.
    """
    weight = col("weight")
    is_good = col("is_good")
    good_p01 = percentile(when(is_good, weight), 0.01)
    bad_p99 = percentile(when(~is_good, weight), 0.99)
    (threshold,) = scores.agg((good_p01 + bad_p99) / 2).first()
    strata = (
        scores.where(weight.isNotNull())
        .groupBy(weight >= lit(threshold))
        .agg(
            count("*").alias("rows"),
            count("is_good").alias("labelled"),
            count_if("is_good").alias("good"),
        )
        .collect()
    )
    n_labelled = sum(row.labelled for row in strata)
    overall_rate = sum(row.good for row in strata) / n_labelled if n_labelled else 1.0
    good_rates = [
        row.good / row.labelled if row.labelled else overall_rate for row in strata
    ]
    return round(sum(row.rows * rate for row, rate in zip(strata, good_rates)))
