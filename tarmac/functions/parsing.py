"""Lenient typing of raw text: an invalid value becomes NULL, the row survives.

Each parser accepts a Column that is either raw text or already of the target
type, so the same staging code reads sources that land typed or untyped.
All work is native Column expressions (regex guard, then ``try_`` casts), which
keeps staging inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 3)

# Calendar date as four-digit year, month and day, all '-' or all '/'.
DATE_TEXT = r"^[0-9]{4}(-[0-9]{2}-[0-9]{2}|/[0-9]{2}/[0-9]{2})\z"
# Optionally negative decimal number with surrounding white space.
DECIMAL_TEXT = r"^\s*-?[0-9]+(\.[0-9]+)?\s*\z"
# Optionally signed whole or decimal number with surrounding white space.
SIGNED_NUMBER_TEXT = r"^\s*[-+]?[0-9]+(\.[0-9]+)?\s*\z"
# Time of day H:MM or HH:MM with optional :SS.
TIME_TEXT = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"


def _is_text(dtype: DataType | None) -> bool:
    return dtype is None or isinstance(dtype, StringType)


def lenient_date(c: Column, dtype: DataType | None = None) -> Column:
    """Text ``YYYY-MM-DD`` or ``YYYY/MM/DD`` naming a real day, else NULL."""
    if isinstance(dtype, DateType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    text = c.cast("string")
    return F.when(text.rlike(DATE_TEXT), F.translate(text, "/", "-").try_cast(DateType()))


def _rounded_decimal(text: Column, keep_digits: int, target: DataType, pattern: str) -> Column:
    # Half-away-from-zero rounding to k places depends only on digit k+1, so the
    # number is cut after k+1 fractional digits before an exact decimal round.
    number = F.regexp_extract(F.trim(text), r"^([-+]?[0-9]+(\.[0-9]{1," + str(keep_digits) + r"})?)", 1)
    as_decimal = number.try_cast(DecimalType(38, keep_digits))
    scale = keep_digits - 1
    return F.when(text.rlike(pattern), F.round(as_decimal, scale).try_cast(target))


def lenient_decimal(c: Column, dtype: DataType | None = None, scale: int = 3) -> Column:
    """Decimal text (optional minus, digits, optional fraction, spaces around)
    rounded half away from zero to ``scale`` places; numbers are rounded alike."""
    target = DecimalType(18, scale)
    if not _is_text(dtype):
        return F.round(c.try_cast(DecimalType(38, 12)), scale).try_cast(target)
    return _rounded_decimal(c.cast("string"), scale + 1, target, DECIMAL_TEXT)


def lenient_int(c: Column, dtype: DataType | None = None) -> Column:
    """Signed whole or decimal number text rounded half away from zero to an int."""
    if isinstance(dtype, IntegerType):
        return c
    if not _is_text(dtype):
        return F.round(c.try_cast(DecimalType(38, 1)), 0).try_cast(IntegerType())
    return _rounded_decimal(c.cast("string"), 1, IntegerType(), SIGNED_NUMBER_TEXT)


def lenient_time_of_day(c: Column, dtype: DataType | None = None) -> Column:
    """Time of day ``H:MM`` / ``HH:MM`` / ``HH:MM:SS`` as zero-padded ``HH:MM:SS`` text."""
    text = c.cast("string")
    two_digit_hour = F.when(F.equal_null(F.substring(text, 2, 1), F.lit(":")), F.concat(F.lit("0"), text)).otherwise(text)
    return F.when(text.rlike(TIME_TEXT), F.rpad(two_digit_hour, 8, ":00"))


def lenient_boolean(c: Column, dtype: DataType | None = None) -> Column:
    """Booleans pass through; text is cast leniently."""
    if isinstance(dtype, BooleanType):
        return c
    return c.try_cast(BooleanType())


def lenient_timestamp(c: Column, dtype: DataType | None = None) -> Column:
    """Wall-clock timestamps pass through; text is cast leniently."""
    if isinstance(dtype, TimestampNTZType):
        return c
    return c.try_cast(TimestampNTZType())


def passthrough_text(c: Column, dtype: DataType | None = None) -> Column:
    """Text columns are kept byte for byte."""
    return c if _is_text(dtype) else c.cast("string")
