"""Column-level cleaners and parsers.

Every function here takes and returns a ``pyspark.sql.Column`` and is built
from Spark's own SQL functions, so it stays inside whole-stage code
generation and never calls back into Python per row.
"""

from assayer.functions.parse import (
    parse_date,
    parse_int32,
    parse_money,
    parse_timestamp,
    to_int32,
    to_int64,
)
from assayer.functions.text import (
    blank_to_null,
    full_name,
    is_blank,
    trim_spaces,
)
from assayer.functions.money import line_amount, zero_fill

__all__ = [
    "blank_to_null",
    "full_name",
    "is_blank",
    "line_amount",
    "parse_date",
    "parse_int32",
    "parse_money",
    "parse_timestamp",
    "to_int32",
    "to_int64",
    "trim_spaces",
    "zero_fill",
]
