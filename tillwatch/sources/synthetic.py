"""Synthetic payments for smoke-testing and load-testing a deployment."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tillwatch.functions.times import micros

# Values that synthetic payments are sampled from.
DEVICES = ("android", "ios", "web")
LOCATIONS = ("IN", "US", "UK")
AMOUNT_RANGE = (50, 5000)


def generate_transactions(
    spark: SparkSession,
    start: datetime,
    rows: int = 1000,
    users: int = 100,
    amount_range: tuple[int, int] = AMOUNT_RANGE,
    step: timedelta = timedelta(seconds=1),
    seed: int = 42,
) -> DataFrame:
    """Generate payments with IDs `e0, e1, ...` and event times `step` apart.

    Users, amounts, devices and locations are sampled uniformly by hashing the seed and the row
    ID, so the output is deterministic regardless of partitioning or task retries.
    """
    row_id = col("id")

    def random_int(field: str, num_values: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(field), row_id), lit(num_values))

    def random_choice(field: str, values: Sequence[str]) -> Column:
        return lit(list(values))[random_int(field, len(values)).cast("int")]

    min_cents, max_cents = (100 * bound for bound in amount_range)
    return spark.range(rows).select(
        concat(lit("e"), row_id).alias("event_id"),
        concat(lit("u"), random_int("user_id", users) + 1).alias("user_id"),
        ((random_int("amount", max_cents - min_cents + 1) + min_cents) / 100).alias(
            "amount"
        ),
        random_choice("device", DEVICES).alias("device"),
        random_choice("location", LOCATIONS).alias("location"),
        timestamp_micros(unix_micros(lit(start)) + row_id * micros(step)).alias(
            "event_time"
        ),
    )
