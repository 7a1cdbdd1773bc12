"""JSON serialization of payments and predictions, and validation of producer messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    schema_of_variant,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from tillwatch import schemas
from tillwatch.functions.amounts import finite_amount, finite_or_null
from tillwatch.functions.text import (
    decode_payload,
    parse_json_fields,
    to_json_object,
    with_pushdown_barrier,
)
from tillwatch.functions.times import (
    parse_event_time_lenient,
    parse_event_time,
    add_duration,
    utc_day,
)


def parse_transactions(messages: DataFrame) -> DataFrame:
    """Replace `value` with the six typed payment fields. Unparseable values become null."""
    fields = parse_json_fields(decode_payload(col("value")), schemas.WIRE_TRANSACTION)
    parsed = messages.select(*_envelope(messages), fields)
    return parsed.withColumn("event_time", parse_event_time(col("event_time")))


def nullify_future_event_times(payments: DataFrame, tolerance: timedelta) -> DataFrame:
    """Set `event_time` to null where it is more than `tolerance` after `received_at`."""
    event_time = col("event_time")
    is_within_tolerance = event_time <= add_duration(col("received_at"), tolerance)
    return payments.withColumn("event_time", when(is_within_tolerance, event_time))


def encode_json(df: DataFrame) -> DataFrame:
    """Serialize each row to a UTF-8 JSON object in `value`, omitting null fields."""
    return df.select(to_json_object(*df.columns).cast("binary").alias("value"))


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Serialize transactions to JSON messages; the inverse of `parse_transactions`.

    JSON cannot represent NaN or infinity, so those amounts become null.
    """
    projected = transactions.select(*schemas.TRANSACTION.names)
    return encode_json(projected.withColumn("amount", finite_or_null(col("amount"))))


def project_predictions(scored: DataFrame, keep_window: bool = False) -> DataFrame:
    """Select the published fields of scored windows; `probability` is `[genuine, fraud]`."""
    fraud_probability = col("fraud_probability")
    return scored.select(
        *(("window_start", "window_end") if keep_window else ()),
        "user_id",
        *schemas.FEATURES,
        "prediction",
        array(1.0 - fraud_probability, fraud_probability).alias("probability"),
    )


def parse_predictions(messages: DataFrame) -> DataFrame:
    """Replace `value` with the typed prediction fields.

    `probability` may be a plain array or a serialized ML vector, `{"type":1,"values":[...]}`.
    """

    def extract_field(path: str, data_type: DataType = schemas.DOUBLE) -> Column:
        return try_variant_get("body", f"$.{path}", data_type.simpleString()).alias(
            path
        )

    envelope_cols = _envelope(messages)
    payload = try_validate_utf8(decode_payload(col("value")))
    body = with_pushdown_barrier(try_parse_json(payload)).alias("body")
    fraud_probability = coalesce(
        extract_field("probability[1]"), extract_field("probability.values[1]")
    )
    return messages.select(*envelope_cols, body).select(
        *envelope_cols,
        *(extract_field(field.name, field.dataType) for field in schemas.USER_FEATURES),
        extract_field("prediction"),
        fraud_probability.alias("fraud_probability"),
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages the streams would drop or miscount, with `reason` and `value_bytes`."""
    parsed = parse_transactions(messages.withColumn("original", col("value")))
    payload_size = coalesce(octet_length("original"), lit(0)).cast("long")
    first_non_null = coalesce(
        *(col(name).cast("string") for name in schemas.TRANSACTION.names)
    )
    reason = (
        when(payload_size == 0, "empty")
        .when(first_non_null.isNull(), "unreadable")
        .when(col("event_time").isNull(), "no_event_time")
        .when(col("user_id").isNull(), "no_user")
        .when(col("amount").isNull(), "no_amount")
    )
    return (
        parsed.withColumns(
            {"value": col("original"), "reason": reason, "value_bytes": payload_size}
        )
        .where(col("reason").isNotNull())
        .select(*messages.columns, "reason", "value_bytes")
    )


def repaired_payments(rejected: DataFrame) -> DataFrame:
    """Recover dead letters that have a user, amount and event time when parsed leniently.

    `value` is replaced with the six typed fields. Quoted decimals and unambiguous timestamp
    formats are accepted; no values are inferred.
    """
    string_schema = schemas.schema(schemas.WIRE_TRANSACTION, amount=schemas.STRING)
    typed_cols = {
        "amount": finite_amount(col("amount")),
        "event_time": parse_event_time_lenient(col("event_time")),
    }
    return (
        rejected.select(
            *_envelope(rejected),
            parse_json_fields(decode_payload(col("value")), string_schema),
        )
        .withColumns(typed_cols)
        .dropna(subset=["user_id", *typed_cols])
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per day, top-level field and JSON type, marking what the schema expects."""
    payload = decode_payload(col("value"))
    valid_json = when(json_object_keys(payload).isNotNull(), payload)
    field_map = from_json(valid_json, "map<string, variant>")
    fields = messages.select(
        utc_day(col("received_at")).alias("received_day"),
        "msg_offset",
        explode(field_map).alias("field_name", "content"),
    )
    field_name = col("field_name")
    json_type = col("json_type")
    expected_type = when(field_name == "amount", "number").otherwise("string")
    is_expected = field_name.isin(schemas.TRANSACTION.names) & json_type.isin(
        expected_type, lit("null")
    )
    return (
        fields.groupBy(
            "received_day", field_name, _json_type(col("content")).alias("json_type")
        )
        .agg(
            count("*").alias("message_count"), F.min("msg_offset").alias("first_offset")
        )
        .withColumn("expected", is_expected)
    )


def _envelope(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name != "value"]


def _json_type(variant: Column) -> Column:
    sql_type = schema_of_variant(variant)
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
