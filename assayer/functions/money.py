"""Sales measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Exact line amount: an int quantity times a decimal(10,2) price is decimal(21,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def zero_fill(c: Column | str, data_type: DataType | str) -> Column:
    """Replace a missing measure with 0 of the given type."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0).cast(data_type)).cast(data_type)
