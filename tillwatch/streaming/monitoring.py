"""Streaming jobs that maintain running totals for dashboards."""

import dataclasses
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.defaults import PREDICTION_TOPIC
from tillwatch.functions import times
from tillwatch.functions.amounts import is_spend, sum_if
from tillwatch.functions.fraud import is_flagged
from tillwatch.operators.activity import HeavyUsers
from tillwatch.operators.keyed import join_lookup
from tillwatch.operators.messages import parse_predictions
from tillwatch.sources.files import create_literal_df
from tillwatch.sources.tables import BatchTable, KeyedTable
from tillwatch.sources.topics import LIVE, Intake
from tillwatch.streaming.runner import StreamJob
from tillwatch.streaming.state import Handover

RUNNING_SPEND = schemas.schema(schemas.USER_SPEND, last_event_time=schemas.TIMESTAMP)

DASHBOARD_HOUR = schemas.schema(
    hour_start=schemas.TIMESTAMP,
    prediction_count=schemas.LONG,
    fraud_count=schemas.LONG,
    fraud_rate=schemas.DOUBLE,
    flagged_spend=schemas.DOUBLE,
    flagged_users=schemas.LONG,
)

HEAVY_HITTER = schemas.schema(
    user_id=schemas.STRING, estimated_count=schemas.LONG, message_total=schemas.LONG
)

_FLAGGED_USER = schemas.schema(
    hour_start=schemas.TIMESTAMP, user_id=schemas.STRING, day=schemas.DATE
)


def open_running_spend_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by `start_running_spend`."""
    return KeyedTable(spark, path, RUNNING_SPEND, ["user_id"])


def open_dashboard_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by `start_fraud_dashboard`."""
    return KeyedTable(spark, path, DASHBOARD_HOUR, ["hour_start"])


def read_latest_heavy_hitters(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written by `start_heavy_user_stream`."""
    table = BatchTable(spark, path, HEAVY_HITTER)
    return table.read_batch(max(table.batch_ids(), default=0))


def start_running_spend(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
) -> StreamingQuery:
    """Maintain each user's total of finite positive amounts, upserting the rows that change."""
    job = StreamJob(spark, "running spend", checkpoint, intake)
    table = open_running_spend_table(spark, output)

    def upsert_totals(updates_df: DataFrame, batch_id: int) -> None:
        if updates_df.count():
            table.upsert(updates_df, batch_id)

    totals_df = (
        job.transactions(source)
        .where(is_spend(col("amount")))
        .groupBy("user_id")
        .agg(
            F.sum("amount").alias("total_spend"),
            F.count("*").alias("transaction_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return job.for_each_batch(totals_df, upsert_totals, [output], mode="update")


def start_fraud_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
) -> StreamingQuery:
    """Maintain hourly prediction counts, fraud rate, flagged spend and exact flagged user counts.

    Each hour's distinct flagged users are stored in a table under the checkpoint, so no message is
    dropped as late, and a micro-batch reads only the day partitions it affects.
    """
    job = StreamJob(spark, "dashboard", checkpoint, intake)
    dashboard = open_dashboard_table(spark, output)
    key_cols = ["hour_start", "user_id"]
    seen_users = KeyedTable(
        spark, f"{checkpoint}/flagged_users", _FLAGGED_USER, key_cols, "day"
    )
    sum_cols = ("prediction_count", "fraud_count", "flagged_spend", "flagged_users")

    def aggregate_by_hour_and_flagged_user(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(
            times.window_start(col("received_at"), times.HOUR).alias("hour_start"),
            when(is_flagged(), col("user_id")).alias("user_id"),
            times.utc_day(col("received_at")).alias("day"),
        ).agg(
            F.count("*").alias("prediction_count"),
            count_if(is_flagged()).alias("fraud_count"),
            sum_if(is_flagged(), col("total_spend")).alias("flagged_spend"),
            lit(0).alias("flagged_users"),
        )

    def update_dashboard(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        flagged_df = batch_df.select(*_FLAGGED_USER.names).dropna()
        newly_flagged_df = join_lookup(
            flagged_df, seen_users.matching(flagged_df), key_cols, "left_anti"
        )
        user_increments_df = newly_flagged_df.withColumn("flagged_users", lit(1))
        increments_df = batch_df.unionByName(
            user_increments_df, allowMissingColumns=True
        ).select("hour_start", *sum_cols)
        hourly_df = dashboard.combined_with(
            increments_df, {name: F.sum(name) for name in sum_cols}
        )
        fraud_rate = col("fraud_count") / col("prediction_count")
        # Upsert the hourly totals first, so a retry never skips users that were not yet counted.
        dashboard.upsert(hourly_df.withColumn("fraud_rate", fraud_rate), batch_id)
        seen_users.upsert(newly_flagged_df, batch_id)

    messages_df = job.messages(source, PREDICTION_TOPIC)
    predictions_df = parse_predictions(messages_df).where(col("prediction").isNotNull())
    return job.for_each_batch(
        predictions_df,
        update_dashboard,
        [output],
        prepare=aggregate_by_hour_and_flagged_user,
    )


def start_heavy_user_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    intake: Intake = LIVE,
    share: float = 0.001,
) -> StreamingQuery:
    """After each micro-batch, write a snapshot of the stream's heavy hitters so far.

    Every user with at least twice `share` of all messages is listed, and none below `share`.
    Counts are underestimated by at most `share` of all messages. The state is `1 / share` counters.
    """
    job = StreamJob(spark, "heavy user", checkpoint, intake, {"share": share})
    table = BatchTable(spark, output, HEAVY_HITTER)
    state_store = Handover(spark, checkpoint)

    def count_by_user(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("user_id").count()

    def update_heavy_hitters(counts_df: DataFrame, batch_id: int) -> None:
        state = state_store.receive(batch_id)
        previous_sketch = (
            HeavyUsers(**state) if state else HeavyUsers(capacity=math.ceil(1 / share))
        )
        sketch = previous_sketch.merged_with(counts_df)
        state_store.leave(batch_id, dataclasses.asdict(sketch))
        rows = [
            (user, count, sketch.total)
            for user, count in sketch.at_least(share).items()
        ]
        table.append(create_literal_df(spark, rows, HEAVY_HITTER), batch_id)

    user_ids_df = job.transactions(source).select("user_id").dropna()
    return job.for_each_batch(
        user_ids_df, update_heavy_hitters, [output], prepare=count_by_user
    )
