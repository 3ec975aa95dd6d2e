"""The ingest control table: which sources to land, where, and how.

One row per configured source: TableName, SourceType (``Parquet`` or
``CSV``), SourceObject (table or file name), WatermarkColumn (NULL when the
source has none), TargetPath (``bronze/<name>``), LoadType (``Full`` or
``Incremental``) and IsActive.

The control table is configuration, a handful of rows, so it is the one thing
collected to the driver: each active row then drives one distributed read and
one distributed write of its source.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from assayer.functions import parse_timestamp
from assayer.sources.csv import read_csv
from assayer.sources.tables import write_overwrite

CONTROL_SCHEMA = StructType([
    StructField("TableName", StringType(), False),
    StructField("SourceType", StringType(), False),
    StructField("SourceObject", StringType(), False),
    StructField("WatermarkColumn", StringType(), True),
    StructField("TargetPath", StringType(), False),
    StructField("LoadType", StringType(), False),
    StructField("IsActive", BooleanType(), False),
])

SOURCE_COLUMNS = ["TableName", "SourceType", "SourceObject", "WatermarkColumn", "TargetPath", "LoadType"]


@dataclass(frozen=True)
class Source:
    table_name: str
    source_type: str
    source_object: str
    watermark_column: str | None
    target_path: str
    load_type: str


def control_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a control table from literal rows (TableName, ..., IsActive)."""
    return spark.createDataFrame(rows, CONTROL_SCHEMA)


def active_sources(control: DataFrame) -> DataFrame:
    """Rows whose IsActive is true, values unchanged; repeated rows stay repeated."""
    return control.where(F.col("IsActive")).select(*SOURCE_COLUMNS)


def collect_sources(control: DataFrame) -> list[Source]:
    return [Source(*row) for row in active_sources(control).collect()]


def source_location(source_root: str, source: Source) -> str:
    """Where a source object lives under ``source_root``.

    A Parquet source named without an extension is the ``<name>.parquet``
    file or folder; other objects are used as named.
    """
    obj = source.source_object
    if source.source_type.lower() == "parquet" and not obj.endswith(".parquet"):
        obj = f"{obj}.parquet"
    return f"{source_root.rstrip('/')}/{obj}"


def read_source(spark: SparkSession, source_root: str, source: Source) -> DataFrame:
    """Read one source as it is; a missing source fails the read."""
    path = source_location(source_root, source)
    kind = source.source_type.lower()
    if kind == "parquet":
        return spark.read.parquet(path)
    if kind == "csv":
        return read_csv(spark, path)
    raise ValueError(f"unsupported source type {source.source_type!r} for {source.table_name}")


def land(df: DataFrame, target: str) -> int:
    """Write ``df`` to ``target``, replacing it, and return the rows written.

    The row count is observed on the write itself, so the source is read
    once.
    """
    seen = Observation()
    write_overwrite(df.observe(seen, F.count(F.lit(1)).alias("rows")), target)
    return int(seen.get["rows"])


def metadata_ingest(spark: SparkSession, control: DataFrame, source_root: str, lake_root: str) -> DataFrame:
    """Land every active source at its TargetPath under ``lake_root``.

    Inactive rows are skipped and their sources never read. Returns one row
    per active control row: TableName, TargetPath, RowsLanded.
    """
    results = []
    for source in collect_sources(control):
        target = f"{lake_root.rstrip('/')}/{source.target_path}"
        rows = land(read_source(spark, source_root, source), target)
        results.append((source.table_name, source.target_path, rows))
    return spark.createDataFrame(results, "TableName string, TargetPath string, RowsLanded bigint")


def incremental_extract(df: DataFrame, column: str, after: datetime | None) -> DataFrame:
    """Rows whose watermark column is strictly later than ``after``.

    With no ``after`` every row with a non-NULL watermark is extracted. Rows
    with a NULL watermark are never extracted, and rows that land late with an
    older value are missed; a strict bookmark cannot see either.
    """
    changed = parse_timestamp(column)
    return df.where(changed.isNotNull() if after is None else changed > timestamp_literal(after))


def timestamp_literal(value: datetime):
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def new_watermark(extracted: DataFrame, column: str, after: datetime | None) -> datetime | None:
    """The latest extracted watermark value, or ``after`` when nothing was extracted."""
    latest = extracted.agg(F.max(parse_timestamp(column)).alias("m")).first()["m"]
    return latest if latest is not None else after
