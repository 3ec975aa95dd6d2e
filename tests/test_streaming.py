"""Streaming upkeep: out-of-order multi-batch arrival and restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from inspect import signature

import pytest
from pyspark.sql import functions as F

from assayer.plans.bronze import COLUMNS
from assayer.streaming.buckets import write_partitions
from assayer.streaming.refine import raw_stream
from tests.oracle import rows_of


def bag(df):
    return Counter(rows_of(df))


def split_source(spark, src: str, table: str, parts: int) -> str:
    """Copy the raw tables to a folder where ``table`` arrives as ``parts`` files, newest rows first."""
    folder = tempfile.mkdtemp(prefix="assayer-stream-src-")
    for name in os.listdir(src):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            spark.read.parquet(os.path.join(src, name)).write.parquet(os.path.join(folder, name))
    raw = spark.read.parquet(os.path.join(src, f"{table}.parquet")).select(
        "*", F.col("_metadata.row_index").alias("_pos")
    ).persist()
    n = raw.count()
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target)
    # Later rows land first, so corrections can arrive before the lines they correct.
    for i in reversed(range(parts)):
        lo, hi = n * i // parts, n * (i + 1) // parts
        chunk = raw.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos")
        tmp = tempfile.mkdtemp(prefix="assayer-chunk-")
        chunk.coalesce(1).write.mode("overwrite").parquet(tmp)
        part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
        os.replace(os.path.join(tmp, part), os.path.join(target, f"part-{parts - i:03d}.parquet"))
    raw.unpersist()
    return folder


def test_each_partition_is_written_by_few_tasks(spark, tmp_path):
    """Rows of 20 partitions spread over 12 tasks give a file for each partition, not one for each task in it."""
    rows = spark.range(0, 6000, 1, 12).withColumn("part", F.col("id") % 20)
    write_partitions(rows, str(tmp_path / "t"), ["part"])
    assert len(list((tmp_path / "t").glob("part=*/*.parquet"))) == 20
    assert spark.read.parquet(str(tmp_path / "t")).count() == 6000


@pytest.mark.parametrize(("batch_bytes", "batches"), [(1, 5), (1 << 30, 1)])
def test_batches_are_cut_by_size(spark, tmp_path, batch_bytes, batches):
    """A backlog of many small files is one batch, not one for each file."""
    columns = [F.lit(None).cast("string").alias(c) for c in COLUMNS["Orders"][1:]]
    spark.range(50).select(F.col("id").alias("OrderID"), *columns).repartition(5).write.parquet(f"{tmp_path}/src/bronze_orders.parquet")
    sizes = []
    stream = raw_stream(spark, f"{tmp_path}/src", "bronze_orders", batch_bytes)
    stream.writeStream.foreachBatch(lambda rows, _: sizes.append(rows.count())).option(
        "checkpointLocation", f"{tmp_path}/state"
    ).trigger(availableNow=True).start().awaitTermination()
    assert len(sizes) == batches and sum(sizes) == 50


def test_default_batch_takes_many_files():
    assert signature(raw_stream).parameters["batch_bytes"].default >= 1 << 30
