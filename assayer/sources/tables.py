"""Table scans and sinks over a layered lake root.

A lake root is any Hadoop-compatible URI (``s3a://...``, ``abfss://...``,
``hdfs://...`` or a local folder in tests). Each layer (bronze, silver,
quarantine, gold) is a folder under the root with one folder per table.

Rows read through :func:`read_table` carry a physical row identity: a hash of
the file path and the row's position in that file, taken from Parquet's
``_metadata`` columns. It is stable across re-reads of the same files, so a
task that is recomputed after an executor loss sees the same identities, and
it gives repeatable tie-breaking to the version ranking.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Jobs write and read back large tables; zstd takes clearly less space than Parquet's default, Snappy.
COMPRESSION = "zstd"

# Row identity columns: file hash and row position within that file.
ROW_ID = ("_file", "_row")

DEFAULT_FORMAT = "parquet"


def table_path(root: str, layer: str, name: str) -> str:
    """Location of one table: ``<root>/<layer>/<name>``."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    with_row_id: bool = False,
) -> DataFrame:
    """Scan a stored table; optionally attach the physical row identity."""
    df = spark.read.format(fmt).load(path)
    if with_row_id:
        df = df.select(
            "*",
            F.xxhash64(F.col("_metadata.file_path")).alias(ROW_ID[0]),
            F.col("_metadata.row_index").alias(ROW_ID[1]),
        )
    return df


def ensure_row_id(df: DataFrame) -> DataFrame:
    """Give every row an identity if the frame does not carry one yet.

    Frames read with :func:`read_table` already have a stable one. Other
    frames get a generated id, which is only repeatable while the frame's
    partitioning is; the frame is therefore checkpointed to the session's
    checkpoint folder, so every later use (and every recomputation after an
    executor loss) sees the same ids.
    """
    if all(c in df.columns for c in ROW_ID):
        return df
    from assayer.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.withColumns(
        {ROW_ID[0]: F.lit(0).cast("long"), ROW_ID[1]: F.monotonically_increasing_id()}
    ).checkpoint(eager=True)


def write_overwrite(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace a table in full; earlier contents are not kept."""
    df.write.format(fmt).mode("overwrite").option("compression", COMPRESSION).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, asked of its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder has stored rows; one that a stopped first write left behind has none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    # Spark's rule for hidden files: a partition folder may start with an underscore.
    return any("=" in name or not name.startswith(("_", ".")) for name in names)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stored_schema(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> StructType | None:
    """Schema of a stored table, or None when nothing is stored there yet.

    Tables with a changing schema have it on record beside the data, so it
    outlasts an overwrite that was stopped.
    """
    record = _schema_record(path)
    if holds_data(spark, record):
        rows = spark.read.schema("version long, schema string").json(record)
        return StructType.fromJson(json.loads(rows.orderBy(F.desc("version")).first()["schema"]))
    return spark.read.format(fmt).load(path).schema if holds_data(spark, path) else None


def _schema_record(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_schemas/{name}"


def with_stored_columns(spark: SparkSession, df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """``df`` with the stored table's columns first, NULL where it lacks them, and its own new ones after."""
    old = stored_schema(spark, path, fmt)
    return df if old is None else spark.createDataFrame([], old).unionByName(df, allowMissingColumns=True)


def write_merge_schema(
    spark: SparkSession, df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT
) -> None:
    """Replace a table's rows while letting its schema gain columns.

    Columns the stored table has but ``df`` lacks are kept as NULL; new
    columns of ``df`` are appended after the stored ones. On Delta the
    writer's own ``mergeSchema`` option does this; Parquet ignores that
    option, so the stored schema is padded in explicitly from an empty frame
    (no stored rows are read, which also keeps the write legal on its own
    source path).
    """
    if fmt == "delta":
        df.write.format(fmt).mode("overwrite").option("mergeSchema", "true").save(path)
        return
    df = with_stored_columns(spark, df, path, fmt)
    # A new record is added before the data is replaced; the latest one counts.
    record = spark.createDataFrame([(time.time_ns(), df.schema.json())], "version long, schema string")
    record.coalesce(1).write.mode("append").json(_schema_record(path))
    write_overwrite(df, path, fmt)
