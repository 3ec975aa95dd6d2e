"""Typed parsing of raw text and wide integer columns.

All parsers use ``try_cast``: unreadable text becomes NULL and then meets the
data-quality rules, instead of failing the whole job (Spark's ANSI mode would
otherwise raise on the first bad value). ``try_cast`` strips surrounding white
space before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money columns are stored as decimal(10,2): eight integer digits and cents.
MONEY = DecimalType(10, 2)

# An ISO calendar date (one-digit month or day allowed), optionally followed by
# 'T' or a space and a time of day, after trimming surrounding white space.
_TIME = r"\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d*)?)?\s*(?:Z|UTC|[+-]\d{1,2}:?\d{0,2})?"
_ISO_DATE = rf"^\s*(\d{{4}}-\d{{1,2}}-\d{{1,2}})(?:[T ]\s*{_TIME})?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int32(c: Column | str) -> Column:
    """Narrow an integer column to 32 bits; values outside the range become NULL."""
    return _col(c).try_cast("int")


def to_int64(c: Column | str) -> Column:
    """A 64-bit integer, from an integer column or from integer text; other text gives NULL."""
    return _col(c).try_cast("bigint")


def parse_timestamp(c: Column | str) -> Column:
    """A timestamp without a time zone, from a timestamp column or from ISO text; other text gives NULL."""
    return _col(c).try_cast("timestamp_ntz")


def parse_int32(c: Column | str) -> Column:
    """Parse integer text: optional sign and digits within the 32-bit range.

    '2.5', '1e3', words and empty text give NULL.
    """
    return _col(c).try_cast("int")


def parse_money(c: Column | str) -> Column:
    """Parse decimal text to decimal(10,2), rounding half away from zero.

    Text that is not a number ('abc', '12,50', '') or whose rounded value needs
    more than eight integer digits gives NULL.
    """
    return _col(c).try_cast(MONEY)


def parse_date(c: Column | str) -> Column:
    """Parse an ISO date, ignoring any time part; impossible dates give NULL.

    The date part is cut out with a pattern first, so forms Spark's own cast
    would widen (a bare year, a year and month) and non-ISO forms such as
    '31/12/2021' are rejected rather than guessed.
    """
    return F.regexp_extract(_col(c), _ISO_DATE, 1).try_cast("date")
