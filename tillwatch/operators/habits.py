"""Tracking each user's devices and locations, and flagging payments that use new ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct

from tillwatch import schemas
from tillwatch.functions.text import normalized_name
from tillwatch.operators.keyed import join_lookup, alias_columns

PROFILE_ATTRIBUTES = ("device", "location")

USER_ATTRIBUTE_SCHEMA = schemas.schema(
    user_id=schemas.STRING, aspect=schemas.STRING, name=schemas.STRING
)

_USER_ATTRIBUTE_KEY = ["user_id", "aspect"]


def extract_user_attributes(transactions: DataFrame) -> DataFrame:
    """Return one row per non-null user and normalised device or location `name` they have used."""
    raw_attributes = transactions.select("user_id", *PROFILE_ATTRIBUTES).distinct()
    return _unpivot_attributes(_normalize_attributes(raw_attributes)).distinct()


def find_first_seen_attributes(
    payments: DataFrame, known_attributes: DataFrame
) -> DataFrame:
    """Return user attributes not in `known_attributes`, each with the first `payment` to use it.

    `is_unfamiliar` is true unless the value is the user's first ever device or location. Messages
    are ordered by offset, with ties across partitions broken by partition number.
    """
    payment_struct = struct(
        "msg_offset", "msg_partition", "event_id", "user_id", *PROFILE_ATTRIBUTES
    )
    attributes = _unpivot_attributes(
        _normalize_attributes(payments).withColumn("payment", payment_struct), "payment"
    )
    first_seen = attributes.groupBy(*USER_ATTRIBUTE_SCHEMA.names).agg(
        F.min("payment").alias("payment")
    )
    user_history = (
        first_seen.unionByName(known_attributes, allowMissingColumns=True)
        .groupBy(*_USER_ATTRIBUTE_KEY)
        .agg(
            bool_or(col("payment").isNull()).alias("had_any"),
            F.min("payment").alias("first"),
        )
    )
    new_attributes = join_lookup(
        join_lookup(
            first_seen, known_attributes, USER_ATTRIBUTE_SCHEMA.names, "left_anti"
        ),
        user_history,
        _USER_ATTRIBUTE_KEY,
    )
    is_unfamiliar = col("had_any") | (col("payment") > col("first"))
    return new_attributes.select(
        *USER_ATTRIBUTE_SCHEMA.names, "payment", is_unfamiliar.alias("is_unfamiliar")
    )


def get_unfamiliar_payments(first_seen: DataFrame) -> DataFrame:
    """Return each unfamiliar payment in `find_first_seen_attributes`, flagging its new attributes."""
    flags = {
        f"new_{attribute}": bool_or(col("aspect") == attribute)
        for attribute in PROFILE_ATTRIBUTES
    }
    flagged = (
        first_seen.where("is_unfamiliar").groupBy("payment").agg(*alias_columns(flags))
    )
    return flagged.select("payment.*", *flags)


def _normalize_attributes(payments: DataFrame) -> DataFrame:
    user_payments = payments.where(col("user_id").isNotNull())
    return user_payments.withColumns(
        {attribute: normalized_name(col(attribute)) for attribute in PROFILE_ATTRIBUTES}
    )


def _unpivot_attributes(payments: DataFrame, *extra_id_cols: str) -> DataFrame:
    attributes = payments.unpivot(
        ["user_id", *extra_id_cols], list(PROFILE_ATTRIBUTES), "aspect", "name"
    )
    return attributes.where(col("name").isNotNull())
