"""Matching payments to the hold periods triggered by their user's fraud alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from tillwatch.functions import times
from tillwatch.operators.keyed import join_lookup


def hold_periods(alerts: DataFrame, hold_duration: timedelta) -> DataFrame:
    """Split each user's holds, which begin at `hold_start`, into non-overlapping periods.

    `alert_count` is the number of holds active in `[held_from, held_until)`. `alert_window_start`
    and `fraud_probability` come from the latest alert. Alerts per user are bounded by elapsed time.
    """
    start = col("hold_start")
    alert = struct("window_start", "fraud_probability")
    boundary_events = array(
        struct(start.alias("held_from"), lit(1).alias("change")),
        struct(
            times.add_duration(start, hold_duration).alias("held_from"),
            lit(-1).alias("change"),
        ),
    )
    user_window = Window.partitionBy("user_id").orderBy("held_from")
    latest_alert = F.max(alert).over(user_window)
    periods = alerts.select("*", inline(boundary_events)).select(
        "user_id",
        "held_from",
        lead("held_from").over(user_window).alias("held_until"),
        F.sum("change").over(user_window).alias("alert_count"),
        latest_alert["window_start"].alias("alert_window_start"),
        latest_alert["fraud_probability"].alias("fraud_probability"),
    )
    return periods.where(
        (col("alert_count") > 0) & (col("held_from") < col("held_until"))
    )


def held_payments(payments: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the payments made during one of their user's hold periods, with the period's columns.

    Joining on user and hour limits the candidate periods per payment and spreads high-volume
    users across tasks.
    """
    first_hour, last_hour = (
        times.window_index(col(bound), times.HOUR)
        for bound in ("held_from", "held_until")
    )
    hourly_periods = periods.withColumn(
        "hour", explode(sequence(first_hour, last_hour))
    )
    event_time = col("event_time")
    payments_with_hour = payments.withColumn(
        "hour", times.window_index(event_time, times.HOUR)
    )
    is_in_period = (event_time >= col("held_from")) & (event_time < col("held_until"))
    return (
        join_lookup(payments_with_hour, hourly_periods, ["user_id", "hour"])
        .where(is_in_period)
        .drop("hour")
    )
