"""Count the tokens of each document in flat token files that have no index.

Such a file is one long array of token ids in which a separator ends each
document. Files are cut into blocks of fixed size wherever that falls. The
separators of a block are found in one vectorised comparison; running totals
over the blocks then give the place at which each block starts and the last
separator before it, which joins the documents that blocks cut in two.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def read_blocks(spark: SparkSession, path: str, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The token files in a folder as blocks: ``file``, ``block`` (from 0) and ``tokens`` (bytes).

    A file is read whole by one task, so large collections should be written as many files of moderate size.
    """
    size = np.dtype(dtype).itemsize * block_tokens
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    blocks = F.explode(F.sequence(F.lit(0), F.ceil(F.col("length") / size).cast("int") - 1))
    return files.select(F.col("path").alias("file"), "content", blocks.alias("block")).select(
        "file", "block", F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("tokens")
    )


def document_lengths(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """Tokens of each document, without its separator: ``file``, ``document`` (from 0) and ``n_tokens``.

    Tokens after a file's last separator are a document too, if there are any.
    """

    @F.pandas_udf("n int, ends array<int>")
    def scan(tokens: pd.Series) -> pd.DataFrame:
        ids = [np.frombuffer(t, dtype) for t in tokens]
        return pd.DataFrame({"n": [len(i) for i in ids], "ends": [np.flatnonzero(i == separator).astype("i4") for i in ids]})

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (
        blocks.select("file", "block", scan("tokens").alias("found"))
        .select("file", "block", F.col("found.n").cast("long").alias("n"), F.col("found.ends").alias("ends"))
        .withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("last", F.when(F.size("ends") > 0, F.col("offset") + F.element_at("ends", -1)))
        .withColumn("before", F.coalesce(F.max("last").over(earlier), F.lit(-1)))
        .withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
    )
    # The end of the document before each one: in the same block, or the last of all earlier blocks.
    previous = F.when(F.col("i") > 0, F.col("offset") + F.get("ends", F.col("i") - 1)).otherwise(F.col("before"))
    ended = scanned.select("*", F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("documents") + F.col("i")).alias("document"), (F.col("offset") + F.col("end") - previous - 1).alias("n_tokens")
    )
    rest = F.max(F.col("offset") + F.col("n")) - F.coalesce(F.max("last"), F.lit(-1)) - 1
    open_ = scanned.groupBy("file").agg(F.sum(F.size("ends")).alias("document"), rest.alias("n_tokens"))
    return ended.union(open_.where("n_tokens > 0"))
