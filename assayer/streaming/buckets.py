"""Key-range buckets: the unit of incremental upkeep for streamed tables.

Streamed rows are landed, and the maintained tables stored, partitioned by a
bucket of the business key: ``floor(key / width)``, with NULL keys in bucket
-1. Keys of these entities rise with time, so a micro-batch of new rows
touches the newest few buckets; a late correction touches only its own old
bucket. Each batch recomputes just the touched buckets from the landed rows
and replaces those partitions (dynamic partition overwrite), which makes a
replayed batch produce the same tables and keeps the work per batch
proportional to the touched buckets, not to the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"
BATCH = "_batch"

# Default key-range width of a bucket.
DEFAULT_WIDTH = 100_000


def bucket_of(key: str, width: int = DEFAULT_WIDTH) -> Column:
    return F.coalesce(F.floor(F.col(key) / F.lit(width)), F.lit(-1)).cast("long")


def touched_buckets(df: DataFrame) -> list[int]:
    """The distinct buckets of a micro-batch (at most rows / 1, usually a handful)."""
    return [r[BUCKET] for r in df.select(BUCKET).distinct().collect()]


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Rows are gathered by partition first, or every task would write a file
    into every partition. Adaptive execution splits a partition that is large.
    """
    (
        df.hint("rebalance", *partition_cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def in_buckets(df: DataFrame, buckets: list[int]) -> DataFrame:
    """Rows of the given buckets; the filter prunes whole partitions."""
    return df.where(F.col(BUCKET).isin(buckets))
