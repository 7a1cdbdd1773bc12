"""Column expressions for parsing, validating and aggregating amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, try_divide, when

# Numeric formats found in exports. Matching ignores case and surrounding whitespace.
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?"
_HEXADECIMAL_PATTERN = r"[+-]?0x(?:[\da-f]++\.?[\da-f]*+|\.[\da-f]++)p[+-]?\d++"
_INFINITY_PATTERN = r"[+-]?inf(?:inity)?"


def is_finite(number: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and +/-infinity."""
    # Spark orders NaN above infinity, and simple comparisons are pushed down to the Parquet scan.
    return number.isNotNull() & (number > float("-inf")) & (number < float("inf"))


def is_spend(amount: Column) -> Column:
    """Return true if the amount counts as spend, meaning it is finite and positive."""
    return amount.isNotNull() & (amount > 0) & (amount < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and +/-infinity with null."""
    return when(is_finite(number), number)


def lenient_amount(text: Column) -> Column:
    """Parse any floating-point literal, including `12d`, `0x1p4`, `NaN` and `inf`; else null."""
    return _parse_double(
        text,
        f"(?:{_DECIMAL_PATTERN}|{_HEXADECIMAL_PATTERN})[df]?|{_INFINITY_PATTERN}|nan",
    )


def strict_amount(text: Column) -> Column:
    """Parse a decimal or infinity literal, returning null for anything else."""
    return _parse_double(text, f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}")


def finite_amount(text: Column) -> Column:
    """Parse a decimal literal, returning null if it is invalid or overflows a double."""
    return finite_or_null(_parse_double(text, _DECIMAL_PATTERN))


def average_amount(total: Column, count: Column) -> Column:
    """Return the average amount per payment, or null if `count` is zero."""
    return try_divide(total, count)


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum a group's amounts that match the condition, returning 0.0 if there are none."""
    return coalesce(F.sum(when(condition, amount)), lit(0.0))


def mean_or_zero(amount: Column) -> Column:
    """Average a group's non-null amounts, returning 0.0 if there are none."""
    return coalesce(avg(amount), lit(0.0))


def _parse_double(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"(?i)\A\s*+(?:{pattern})\s*+\z"), text.try_cast("double"))
