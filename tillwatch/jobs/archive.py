"""Jobs that load, correct, summarise and republish the transaction archive."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch import schemas
from tillwatch.jobs.figures import record_metrics
from tillwatch.jobs.merging import merge_into
from tillwatch.operators import activity, cleaning
from tillwatch.operators.messages import encode_transactions, repaired_payments
from tillwatch.sources import storage
from tillwatch.sources.files import replace_table, spread
from tillwatch.sources.synthetic import generate_transactions
from tillwatch.sources.tables import read_since, read_table
from tillwatch.sources.topics import open_topic
from tillwatch.sources.workspace import materialize


def load_exports(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Validate and cast raw exports, writing valid rows to `output` and the rest to `quarantine`.

    Quarantined rows keep their original text. Both tables are overwritten. Returns their union,
    with a `reject_reason` that is null for accepted rows.
    """
    storage.require_no_path_overlap(spark, output, source, quarantine)
    storage.require_no_path_overlap(spark, quarantine, source)
    validated = cleaning.validate_exports(read_table(spark, source, schemas.RAW_EXPORT))
    is_accepted = col("reject_reason").isNull()
    columns = schemas.RAW_EXPORT.names
    accepted = replace_table(validated.where(is_accepted).select(*columns), output)
    rejected = replace_table(validated.where(~is_accepted), quarantine)
    combined = accepted.unionByName(rejected, allowMissingColumns=True)
    return combined.select(*columns, "reject_reason")


def deduplicate_archive(
    spark: SparkSession, archive: str, output: str, unidentified: str
) -> DataFrame:
    """Deduplicate by event id into `output`, and write rows with a null id to `unidentified`."""
    storage.require_no_path_overlap(spark, output, archive, unidentified)
    storage.require_no_path_overlap(spark, unidentified, archive)
    transactions = read_table(spark, archive, schemas.TRANSACTION)
    replace_table(transactions.where(col("event_id").isNull()), unidentified)
    return replace_table(cleaning.deduplicate(transactions), output)


def merge_exports(
    spark: SparkSession, archive: str, exports: str, output: str
) -> DataFrame:
    """Upsert new and corrected payments from raw exports into the archive, by event id.

    The result becomes the next version of `output`, so a failed merge leaves the current version
    intact. Later runs can pass `output` as the archive to rewrite only the affected day partitions.
    """
    changes, metrics = read_corrections(spark, exports)
    merged = merge_into(archive, output, changes, ["event_id"], "event_time")
    record_metrics(spark, output, **metrics)
    return merged


def read_corrections(spark: SparkSession, exports: str) -> tuple[DataFrame, dict]:
    """Return the latest correction per event id and rejection counts, scanning the exports once."""
    validated = cleaning.validate_exports(
        read_table(spark, exports, schemas.RAW_EXPORT)
    )
    corrections = materialize(cleaning.get_latest_corrections(validated), "corrections")
    is_accepted = col("reject_reason").isNull()
    reject_counts = dict(
        corrections.where(~is_accepted).select("reject_reason", "loads").collect()
    )
    metrics = {
        "rejected_changes": sum(reject_counts.values()),
        "by_reason": reject_counts,
    }
    return corrections.where(is_accepted).select(*schemas.TRANSACTION.names), metrics


def repair_dead_letters(spark: SparkSession, letters: str, output: str) -> DataFrame:
    """Recover payments from the dead-letter store with lenient parsing, overwriting `output`.

    Rows whose `reason` is `no_event_time` were dropped by the streams, so they can be republished.
    The others were already counted without their amount, so they are updates rather than inserts.
    """
    storage.require_no_path_overlap(spark, output, letters)
    dead_letters = read_table(spark, letters, schemas.DEAD_LETTER).drop("value_bytes")
    repaired = replace_table(repaired_payments(dead_letters), output)
    record_metrics(
        spark, output, dead_letters=dead_letters.count(), repaired=repaired.count()
    )
    return repaired


def summarize_active_users(
    spark: SparkSession, archive: str, summaries: str
) -> DataFrame:
    """Write hourly user sketches and use them to estimate hourly, daily and total active users."""
    storage.require_no_path_overlap(spark, summaries, archive)
    sketches = activity.hourly_user_sketches(
        read_table(spark, archive, schemas.TRANSACTION)
    )
    return activity.active_users(replace_table(sketches, summaries))


def publish_transactions(
    spark: SparkSession, archive: str, topic: str, since: date | None = None
) -> None:
    """Publish archived transactions to a payment topic so that the streams reprocess them.

    If `since` is set, only transactions on or after that UTC date are published.
    """
    transactions = spread(read_since(spark, archive, schemas.TRANSACTION, since))
    open_topic(topic).publish(encode_transactions(transactions))


def publish_synthetic(
    spark: SparkSession,
    topic: str,
    rows: int = 1000,
    users: int = 100,
    start: datetime | None = None,
    seed: int = 42,
) -> None:
    """Publish synthetic payments, one second apart from `start` or now, to test a deployment."""
    payments = generate_transactions(
        spark, start or datetime.now(UTC), rows, users, seed=seed
    )
    open_topic(topic).publish(encode_transactions(payments))
