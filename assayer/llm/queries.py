"""The text operators as jobs over a folder of tables: each takes (spark, folder) and returns a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import (
    block_names,
    bpe,
    language_id,
    line_chunks,
    mixing,
    neighbors,
    ngram_join,
    toxicity,
    warc,
)
from assayer.session import new_work_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted by turns 5, 2 and 1, takes from each document."""
    docs = _table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_shares(sized).select("doc_id", "size", "source_size", "target", "taken", "source")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages in WARC archives, read the archives back and list what each record holds."""
    path = new_work_root(spark, "archives")
    warc.write_archives(warc.plan_revisits(_table(spark, folder, "pages")), path)
    found = warc.read_archives(spark, path, payloads=False).where("problem is null")
    return found.select(
        warc.page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_number("refers_to").alias("refers_to"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted to the labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_to_labels(docs, _table(spark, folder, "labels"))
    scored = toxicity.score_documents(docs, model)
    return scored.select(
        "doc_id",
        toxicity.held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentences",
    )


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines that stand in an earlier one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs, removed="removed_lines")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbors.nearest_neighbors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return block_names.exact_duplicates(_table(spark, folder, "documents"))


def encode_and_decode(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(vocabulary_path)
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.joined_ids("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model fitted to the documents outside the held-out fourth."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(~language_id.held_out("doc_id")))
    found = language_id.predict_languages(docs, model)
    return found.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score")
