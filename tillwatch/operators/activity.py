"""Approximate active user counts and heavy hitters, using bounded-size sketches."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

from tillwatch import schemas
from tillwatch.functions.times import DAY, HOUR, window_start
from tillwatch.operators.keyed import with_null_row
from tillwatch.sources.files import create_literal_df

USER_COUNT_SCHEMA = schemas.schema(user_id=schemas.STRING, count=schemas.LONG)

# 2^14 registers per sketch: at most 16 KB, with a standard error of 0.8%.
_SKETCH_BITS = 14


def hourly_user_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and an HLL user sketch per UTC hour, excluding null users."""
    # Hash the ids first because the sketch ignores the empty string, which is a valid id.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    return (
        transactions.where(col("user_id").isNotNull() & col("event_time").isNotNull())
        .groupBy(window_start(col("event_time"), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("transaction_count"), user_sketch.alias("user_sketch"))
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per hour, per day and overall from hourly sketches."""
    hour = col("hour_start")
    period_starts = {
        "hour": hour,
        "day": window_start(hour, DAY),
        "all": lit(None).cast("timestamp"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        with_null_row(sketches)
        .select(inline(array(*periods)), "transaction_count", "user_sketch")
        .where(col("period_start").isNotNull() | (col("grain") == "all"))
        .groupBy("grain", "period_start")
        .agg(
            coalesce(F.sum("transaction_count"), lit(0)).alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("active_users"),
        )
    )


@dataclass(frozen=True)
class HeavyUsers:
    """A Misra-Gries heavy-hitters summary of `total` messages in at most `capacity` counters.

    Counters never overestimate, and underestimate by at most `total / (capacity + 1)`, regardless
    of how the messages were batched (Agarwal et al., "Mergeable Summaries", 2012).
    """

    capacity: int
    total: int = 0
    counters: dict[str, int] = field(default_factory=dict)

    def merged_with(self, counts: DataFrame) -> "HeavyUsers":
        """Return the summary merged with exact `count`s per `user_id`, for any number of users."""
        batch_total = counts.agg(F.sum("count")).first()[0] or 0
        top_users = (
            counts.unionByName(
                create_literal_df(
                    counts.sparkSession, self.counters.items(), USER_COUNT_SCHEMA
                )
            )
            .groupBy("user_id")
            .agg(F.sum("count").alias("count"))
            .orderBy(desc("count"), "user_id")
            .take(self.capacity + 1)
        )
        decrement = top_users[-1]["count"] if len(top_users) > self.capacity else 0
        counters = {
            user: count - decrement for user, count in top_users if count > decrement
        }
        return HeavyUsers(self.capacity, self.total + batch_total, counters)

    def at_least(self, share: float) -> dict[str, int]:
        """Return the counters of users guaranteed to have sent at least `share` of the messages."""
        return {
            user: count
            for user, count in self.counters.items()
            if count >= share * self.total
        }
