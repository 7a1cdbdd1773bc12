"""Schemas of the tables and messages shared between jobs. Every field is nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Merge the base schemas and append `fields`; a repeated name overrides the type in place."""
    field_types = {
        field.name: field.dataType for base in base_schemas for field in base
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Input features, in the order the model expects.
FEATURE_VALUES = schema(total_spend=DOUBLE, transaction_count=LONG, avg_amount=DOUBLE)
FEATURES = tuple(FEATURE_VALUES.names)

# Key columns of a feature row.
WINDOW_KEY = ("window_start", "user_id")

# Maps each timestamp column to the date partition column derived from it.
DAY_COLUMNS = {"event_time": "event_day", "window_start": "window_day"}

TRANSACTION = schema(
    event_id=STRING,
    user_id=STRING,
    amount=DOUBLE,
    device=STRING,
    location=STRING,
    event_time=TIMESTAMP,
)

# A transaction inside a JSON message, before its timestamp is parsed.
WIRE_TRANSACTION = schema(TRANSACTION, event_time=STRING)

# A raw batch export: all string columns, plus the load timestamp.
RAW_EXPORT = schema(WIRE_TRANSACTION, amount=STRING, loaded_at=TIMESTAMP)

# A message's position in its topic. Offsets are per partition, and the partition may be null for
# a single-partition topic.
MESSAGE_POSITION = schema(msg_partition=INT, msg_offset=LONG)
ENVELOPE = schema(MESSAGE_POSITION, received_at=TIMESTAMP)
MESSAGE = schema(ENVELOPE, value=BINARY)

# A message that the streams cannot fully process, with the reason.
DEAD_LETTER = schema(MESSAGE, reason=STRING, value_bytes=LONG)

RAW_LINE = schema(line_id=LONG, line=STRING)

USER_SPEND = schema(user_id=STRING, total_spend=DOUBLE, transaction_count=LONG)
USER_FEATURES = schema(USER_SPEND, FEATURE_VALUES)

WINDOW = schema(window_start=TIMESTAMP, window_end=TIMESTAMP)
FEATURE_ROW = schema(WINDOW, USER_FEATURES)

SCORED_WINDOW = schema(
    FEATURE_ROW, prediction=DOUBLE, fraud_probability=DOUBLE, model_version=LONG
)

REVIEW = schema(
    review_id=LONG,
    user_id=STRING,
    window_start=TIMESTAMP,
    label=INT,
    reviewed_at=TIMESTAMP,
)

MODEL_WEIGHTS = schema(
    model_version=LONG,
    intercept=DOUBLE,
    w_total_spend=DOUBLE,
    w_transaction_count=DOUBLE,
    w_avg_amount=DOUBLE,
)
