"""Profiling operators: repeated keys, orphaned foreign keys, key cardinality.

Each one aggregates before anything is joined or unioned, so a hot key is
combined map-side and only one row per (partition, key) crosses a shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str, min_count: int = 2) -> DataFrame:
    """Key values occurring in at least ``min_count`` rows, with their row count.

    All NULL keys form one value.
    """
    return (
        df.groupBy(F.col(key).alias("KeyValue"))
        .agg(F.count(F.lit(1)).alias("Occurrences"))
        .where(F.col("Occurrences") >= min_count)
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Foreign-key values of ``child`` with no parent, and how many child rows carry each.

    NULL never has a parent and forms one row. Child rows are counted per
    value first, so the anti join sees one row per distinct value.
    """
    values = child.groupBy(F.col(column).alias("KeyValue")).agg(F.count(F.lit(1)).alias("Rows"))
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return values.join(keys, F.col("KeyValue") == F.col("_pk"), "left_anti")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def approx_distinct(c: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count as a double; 1% standard error by default."""
    col = F.col(c) if isinstance(c, str) else c
    return F.approx_count_distinct(col, rsd).cast("double")
