"""Column expressions for decoding, parsing and normalising text."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    json_object_keys,
    lit,
    lower,
    nullif,
    struct,
    to_json,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillwatch.functions.times import WIRE_TIME_FORMAT

_CORRUPT_RECORD_COLUMN = "_flawed_text"


def decode_payload(value: Column) -> Column:
    """Decode message bytes as UTF-8. Invalid bytes never raise an error."""
    return value.cast("string")


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive expression in a `select` so that downstream filters do not recompute it.

    Predicate pushdown inlines a plain projection into every filter on it, but not a generator.
    """
    return explode(array(column))


def parse_json_fields(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into one column per field, preserving the row count. Use in `select`.

    A missing or mistyped field is null and does not affect the others. All fields are null if the
    JSON is malformed or is not an object.
    """
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = from_json(
        text, parse_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )

    def null_if_malformed(row: Column) -> Column:
        # Spark's parser treats some malformed JSON as a type mismatch, so recheck corrupt records.
        is_valid = (
            row[_CORRUPT_RECORD_COLUMN].isNull() | json_object_keys(text).isNotNull()
        )
        return when(is_valid, row.dropFields(_CORRUPT_RECORD_COLUMN))

    # Use a generator to block predicate pushdown, as in `with_pushdown_barrier`.
    return inline(transform(array(parsed), null_if_malformed))


def to_json_object(*fields: Column | str) -> Column:
    """Serialise the fields as one line of JSON, omitting nulls and using wire-format timestamps."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": WIRE_TIME_FORMAT,
        "ignoreNullFields": "true",
    }
    return to_json(struct(*fields), options)


def typed_literal(values: list, data_type: ArrayType) -> Column:
    """Build a typed literal from nested Python lists and dictionaries, sent to the JVM as JSON."""
    return from_json(
        lit(json.dumps(values, default=str)), data_type, {"mode": "FAILFAST"}
    )


def normalized_name(text: Column) -> Column:
    """Trim and lowercase a device or location name. Return null if the result is empty."""
    return lower(nullif(trim(text), lit("")))
