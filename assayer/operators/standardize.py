"""Declarative column typing: ``standardize(df, specs)``.

A spec maps a column name to a cleaner (a function from Column to Column).
All named columns are rewritten in one projection; any other column passes
through unchanged, in place.
"""

from __future__ import annotations

from typing import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cleaner = Callable[[Column], Column]


def standardize(df: DataFrame, specs: Mapping[str, Cleaner]) -> DataFrame:
    missing = [c for c in specs if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing from input: {missing}")
    return df.withColumns({name: clean(F.col(name)) for name, clean in specs.items()})
