"""Text cleaners for raw extract columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces.

    Tabs and other white space are kept on purpose: a name ending in a tab is
    a data defect worth seeing downstream, not something to hide.
    """
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces and turn an empty result into NULL (a lone tab survives)."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    return blank_to_null(c).isNull()


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, NULL parts skipped.

    Two NULL parts give the empty string; nothing is trimmed.
    """
    return F.concat_ws(" ", _col(first), _col(last))
