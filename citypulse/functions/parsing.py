"""Strict parsers for text fields, returning null for anything unparsable.

Spark's own casts are more lenient than the feed's format: ``'2023'`` casts
to a timestamp and ``' 7 '`` to a number.  Each parser first checks the
exact layout with a regular expression and only then casts, so the result is
null unless the whole trimmed text has the expected form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, since $ also matches before a final newline.
# yyyy-MM-dd, then T or one space, then HH:mm:ss (hours 00-23, minutes and seconds 00-59),
# optionally 1 to 6 fraction digits.  Impossible calendar dates are left to the cast.
TIMESTAMP_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
                     r"(\.[0-9]{1,6})?\z")
# Optional sign and decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number with optional exponent, or one of the three special values.
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"


def _gated(text: Column, pattern: str, to_type: str) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(pattern), t.try_cast(to_type))


def parse_timestamp_ntz(text: Column) -> Column:
    """Naive timestamp from strict ISO-like text; impossible dates give null."""
    return _gated(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_long(text: Column) -> Column:
    """Signed 64-bit integer from digits; decimals, exponents and overflow give null."""
    return _gated(text, INTEGER_PATTERN, "bigint")


def parse_double(text: Column) -> Column:
    """Double from a decimal number, exponent form, NaN or +-Infinity."""
    return _gated(text, DOUBLE_PATTERN, "double")


def strict_long(value: Column, what: str) -> Column:
    """``value`` as a 64-bit integer, failing the job when it is not one.

    The check does not depend on ANSI mode: a value that is present but
    does not convert raises an error naming ``what``.
    """
    converted = value.try_cast("bigint")
    return (F.when(value.isNotNull() & converted.isNull(),
                   F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), value.cast("string"))))
            .otherwise(converted))
