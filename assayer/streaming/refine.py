"""Continuous refinement with Structured Streaming.

A raw table is read as a file stream; each micro-batch goes through
``foreachBatch``:

1. land the batch's typed rows, partitioned by (key bucket, batch id);
   replaying a batch after a restart overwrites exactly the same partitions;
2. recompute the outcome of every landed row in the buckets the batch touched
   with the same ``refine`` the batch jobs use, and replace those buckets of
   the outcome table.

The outcome table holds each landed row with its outcome, so the maintained
Silver and quarantine tables are its two projections and can never disagree.
Because a bucket is recomputed from all its landed rows, a line that arrives
late with an earlier timestamp takes over from the former survivor, which
becomes a duplicate, exactly as in the batch refinement. The stream's
checkpoint records which files were consumed; together with the idempotent
landing that gives neither lost nor repeated rows after a stop.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.rules import REASONS, REJECTION_REASON, TO_SILVER, EntitySpec, Refined, refine
from assayer.plans import bronze
from assayer.sources.tables import ROW_ID, is_directory, path_exists
from assayer.streaming.buckets import BATCH, BUCKET, DEFAULT_WIDTH, bucket_of, in_buckets, touched_buckets, write_partitions

# Each batch reads the static tables and lists the stored ones, so a backlog of many files is taken in few batches.
BATCH_BYTES = 2 << 30


@dataclass
class StreamTables:
    """Locations of one stream's landed rows, outcome table and checkpoint."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def read_landed(spark: SparkSession, tables: StreamTables, entity: str) -> DataFrame:
    """All landed rows; none if nothing but empty batches came."""
    schema = f"{bronze.SCHEMAS[entity]}, {ROW_ID[0]} bigint, {ROW_ID[1]} bigint, {BUCKET} bigint, {BATCH} bigint"
    return spark.read.schema(schema).parquet(tables.landing)


def outcomes_of(refined: Refined, width: int) -> DataFrame:
    """The columns kept of each refined row, with its bucket."""
    return refined.tagged.select(
        *refined.spec.columns, REASONS, TO_SILVER, bucket_of(refined.spec.key, width).alias(BUCKET)
    )


def read_outcomes(spark: SparkSession, tables: StreamTables, entity: str) -> DataFrame:
    """The outcome of every landed row."""
    schema = f"{bronze.SCHEMAS[entity]}, {REASONS} array<string>, {TO_SILVER} boolean, {BUCKET} bigint, {BATCH} bigint"
    return spark.read.schema(schema).parquet(tables.outcomes)


def raw_stream(spark: SparkSession, source_dir: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A raw Parquet table of ``source_dir`` read as a stream, with row identity.

    The table is either one ``<table>.parquet`` file or a folder of that name
    into which files keep arriving; files are consumed oldest first. A
    micro-batch takes up to ``batch_bytes`` of them, and one file at least.
    """
    path = bronze.raw_path(source_dir, table)
    schema = spark.read.parquet(path).schema
    reader = (
        spark.readStream.format("parquet")
        .schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
    )
    if is_directory(spark, path):
        stream = reader.load(path)
    else:
        stream = reader.option("pathGlobFilter", f"{table}.parquet").load(source_dir)
    return (
        stream.select(
            "*",
            F.xxhash64(F.col("_metadata.file_path")).alias(ROW_ID[0]),
            F.col("_metadata.row_index").alias(ROW_ID[1]),
        )
    )


def land(rows: DataFrame, tables: StreamTables, entity: str, batch_id: int, width: int) -> DataFrame:
    """Type and land one batch; returns the landed frame (with bucket and batch)."""
    typed = bronze.typed(rows, entity).select(
        *bronze.COLUMNS[entity], *ROW_ID,
        bucket_of(bronze.KEYS[entity], width).alias(BUCKET),
        F.lit(batch_id).cast("long").alias(BATCH),
    )
    write_partitions(typed, tables.landing, [BUCKET, BATCH])
    return typed


def recompute(
    spark: SparkSession, tables: StreamTables, buckets: list[int] | None, entity: str, spec: EntitySpec, width: int
) -> None:
    """Refine every landed row of ``buckets`` (all when None) and replace those buckets' outcomes."""
    rows = read_landed(spark, tables, entity)
    refined = refine(rows if buckets is None else in_buckets(rows, buckets), spec)
    write_partitions(outcomes_of(refined, width), tables.outcomes, [BUCKET])


def silver_of(spark: SparkSession, tables: StreamTables, entity: str) -> DataFrame:
    """The maintained Silver rows."""
    return read_outcomes(spark, tables, entity).where(F.col(TO_SILVER)).select(*bronze.COLUMNS[entity])


def quarantine_of(spark: SparkSession, tables: StreamTables, entity: str) -> DataFrame:
    """The maintained quarantine rows with their reasons."""
    return read_outcomes(spark, tables, entity).where(F.size(REASONS) > 0).select(
        *bronze.COLUMNS[entity], F.explode(REASONS).alias(REJECTION_REASON)
    )


def run_refinement_stream(
    spark: SparkSession,
    stream: DataFrame,
    entity: str,
    spec: Callable[[], EntitySpec],
    tables: StreamTables,
    width: int = DEFAULT_WIDTH,
    after_batch: Callable[[list[int], int], None] | None = None,
) -> None:
    """Consume everything available, keeping the outcome table current, then stop.

    ``spec`` builds the entity's rules (static parents are read when it is
    called). ``after_batch`` receives the touched buckets and batch id once a
    batch's outcomes are written.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        land(batch, tables, entity, batch_id, width)
        buckets = touched_buckets(read_landed(spark, tables, entity).where(F.col(BATCH) == batch_id))
        recompute(spark, tables, buckets, entity, spec(), width)
        if after_batch is not None:
            after_batch(buckets, batch_id)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def seed(spark: SparkSession, tables: StreamTables, rows: DataFrame, entity: str, spec: EntitySpec, width: int) -> None:
    """Land a starting table as batch -1 and compute its outcomes, once.

    A record written at the end marks the seed as complete; a seed that was
    stopped is made again.
    """
    record = f"{tables.root}/seeded"
    if path_exists(spark, f"{record}/_SUCCESS"):
        return
    land(rows, tables, entity, -1, width)
    recompute(spark, tables, None, entity, spec, width)
    spark.range(1).write.mode("overwrite").parquet(record)
