"""Jobs that maintain the feature store and derive tables from it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch import schemas
from tillwatch.defaults import FEATURE_WINDOW
from tillwatch.functions.times import utc_day, utc_midnight
from tillwatch.jobs.figures import record_metrics
from tillwatch.jobs.merging import merge_into
from tillwatch.operators import feature_store, labels
from tillwatch.operators.features import window_features
from tillwatch.sources import storage
from tillwatch.sources.files import replace_table
from tillwatch.sources.tables import VersionedTable, read_since, read_table
from tillwatch.sources.workspace import materialize


def backfill_store(
    spark: SparkSession,
    archive: str,
    store: str,
    output: str,
    since: date | None = None,
    window: timedelta = FEATURE_WINDOW,
) -> DataFrame:
    """Recompute features from the archive and upsert them into the store, replacing stale rows.

    The result becomes the next version of `output`, so a failed run leaves the current version
    intact. Later runs can pass `output` as the store to rewrite only the affected day partitions.
    `since` limits the backfill to windows starting on or after that UTC date.
    """
    features = window_features(
        read_since(spark, archive, schemas.TRANSACTION, since), window
    )
    if since:
        # A window that spans the midnight cutoff would be missing its earlier payments.
        features = features.where(col("window_start") >= utc_midnight(since))
    changes = materialize(features, "fresh-features")
    return merge_into(store, output, changes, schemas.WINDOW_KEY, "window_start")


def divide_store(spark: SparkSession, store: str, output: str) -> None:
    """Copy all feature store rows into a day-partitioned table that backfills can update."""
    storage.require_no_path_overlap(spark, output, store)
    features = read_table(spark, store, schemas.FEATURE_ROW)
    with_day = features.withColumn("window_day", utc_day(col("window_start")))
    VersionedTable(spark, output).publish(with_day, "window_day")


def compact_store(
    spark: SparkSession, store: str, output: str, since: date | None = None
) -> DataFrame:
    """Deduplicate the store by user and window, and rewrite it partitioned by `window_day`.

    The result becomes the next version of `output`, so a failed run leaves the current version
    intact. If `since` is set, only windows on or after that UTC date are read, and earlier
    partitions are unchanged.
    """
    features = read_since(spark, store, schemas.FEATURE_ROW, since)
    deduplicated = feature_store.deduplicate_windows(features).withColumn(
        "window_day", utc_day(col("window_start"))
    )
    table = VersionedTable(spark, output)
    table.publish(deduplicated, "window_day", days=[] if since else None)
    return table.read().drop("table_version")


def publish_latest_features(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Overwrite the lookup table with each user's latest usable features."""
    storage.require_no_path_overlap(spark, output, store)
    features = read_table(spark, store, schemas.FEATURE_ROW)
    return replace_table(feature_store.get_latest_per_user(features), output)


def label_reviewed_windows(
    spark: SparkSession, store: str, reviews: str, output: str
) -> DataFrame:
    """Overwrite the table of analyst-labelled windows and record the unmatched review count."""
    storage.require_no_path_overlap(spark, output, store, reviews)
    final_reviews = labels.get_final_reviews(
        read_table(spark, store, schemas.FEATURE_ROW),
        read_table(spark, reviews, schemas.REVIEW),
    )
    unmatched_count = F.sum(when(col("total_spend").isNull(), col("reviews")))
    observation = Observation()
    observed = final_reviews.observe(
        observation, coalesce(unmatched_count, lit(0)).alias("unmatched_reviews")
    )
    result = replace_table(labels.filter_matched_examples(observed), output)
    record_metrics(spark, output, **observation.get)
    return result
