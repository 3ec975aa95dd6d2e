"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. All stages but the last return documents with
the columns they came with. :func:`run` writes each stage's result to the
shared work folder and reads it back, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import bpe, line_chunks, mixing, ngram_join, toxicity
from assayer.session import new_work_root


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, in a column whose name is returned.

    Documents are judged and left out by it, so rows that share an id, or have
    none, are told apart. The number follows from the row's place in the files
    that ``docs`` is read from, and so is the same each time they are read.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted to the labels doesn't hold to be toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows, row = numbered(docs)
    scored = toxicity.score_documents(rows, toxicity.fit_to_labels(docs, labels), key=row)
    return rows.join(scored.where("score >= 0.5").select(row), row, "left_anti").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of several lines that stand in an earlier one."""
    cleaned = line_chunks.remove_repeated_chunks(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the first in the files."""
    rows, row = numbered(docs)
    others = ngram_join.near_duplicates(rows, key=row).where(F.col(row) != F.col("component_id"))
    return rows.join(others.select(row), row, "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the amounts that the sources' weights ask for; some are left out, some repeated."""
    mix = mixing.mix_documents(docs)
    return mix.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their number."""
    ids = bpe.encode_documents(docs, bpe.read_vocabulary())
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the prepared corpus, from the table ``documents`` in ``folder``."""
    work = new_work_root(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = f"{work}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
