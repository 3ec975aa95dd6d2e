"""Header CSV files, as raw extracts often arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Quotes inside a value are doubled, so backslashes are plain text, and white
# space around a value belongs to it.
FORMAT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# All six fractional digits, so a round trip keeps microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A value may hold line breaks, so a file can't be split between readers; files are kept small instead.
ROWS_PER_FILE = 1_000_000


def land_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzipped header CSV files, replacing earlier contents.

    :func:`read_csv` gives every value back unchanged, but for empty text,
    which comes back as NULL.
    """
    times = {"timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT}
    df.write.mode("overwrite").options(**FORMAT, **times, quoteAll="true", maxRecordsPerFile=ROWS_PER_FILE, compression="gzip").csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV with every column as text.

    Quoted values may hold commas, doubled quotes and line breaks. Types are
    left to the entity's column cleaners: inferred ones would depend on the
    data, and Spark's own CSV parser reads ``12,50`` as 1250.
    """
    return spark.read.options(**FORMAT, multiLine="true").csv(path)
