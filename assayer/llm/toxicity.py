"""Toxic documents and the sentences that make them so.

Only whole documents are labelled, though a few sentences decide. Each
sentence offends with a probability that its words give, and a document is
toxic if any of its sentences offends (noisy-or). Fitting that to the
documents' labels teaches the model which words offend. All other words weigh
nothing, so harmless sentences add nothing however many there are. Labels that
no sentence explains go into a base rate that counts once for a document.

Words also count by their first letters, so the forms of a word that many
endings can follow are learned together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that the model is fitted on, and words or beginnings that it may use.
TRAINING_DOCS = 20_000
VOCABULARY = 1000

# Letters of a word's beginnings.
BEGINNINGS = (5, 7)

# How far toxic documents must exceed the expected number that have a word (as a deviance), so that few words pass by chance.
LEAST_SURPRISE = 18.0

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")

SCORED = "key long, score double, sentences array<struct<start: int, end: int, score: double>>"


def _features(words: Iterable[str]) -> set[str]:
    """The words and their beginnings."""
    found = set(words)
    return found.union(*[{w[:n] for w in found} for n in BEGINNINGS])


@dataclass
class Model:
    """Weights of offending words and beginnings, and the share of documents that are toxic without any."""

    words: dict[str, float]
    base: float

    def __post_init__(self) -> None:
        self.heads = {w[: BEGINNINGS[0]] for w in self.words}

    def sentences(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and weight of each sentence that holds an offending word."""
        for m in _SENTENCE.finditer(text.lower() if len(text.lower()) == len(text) else text):
            near = [w for w in _WORD.findall(m[0]) if w[: BEGINNINGS[0]] in self.heads]
            known = self.words.keys() & _features(near) if near else None
            if known:
                yield m.start(), m.end(), sum(sorted(self.words[w] for w in known))

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that the text is toxic, and its offending sentences with theirs, worst first."""
        if not text:
            return 0.0, []
        found = list(self.sentences(text))
        score = 1 - (1 - self.base) * np.exp(-sum(w for _, _, w in found))
        return float(score), sorted(((a, b, float(1 - np.exp(-w))) for a, b, w in found), key=lambda s: (-s[2], s[0]))


def fit(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> Model:
    """Fit a model to documents with ``text`` and ``toxic`` (0 or 1).

    Uses at most ``training_docs`` documents, chosen by a hash of the text;
    null labels and null or empty texts are left out. Without examples of both labels no
    text is toxic to the model.
    """
    spark = labelled.sparkSession
    sample = (
        labelled.where("text != '' and toxic is not null")
        .select("text", F.col("toxic").cast("int").alias("toxic"))
        .withColumn("chance", F.xxhash64("text", "toxic"))
        .orderBy("chance")
        .limit(training_docs)
        .repartition(spark.sparkContext.defaultParallelism, "chance")
    )

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[toxic == 1].update({""} | _features(_WORD.findall(text.lower())))
        words = counts[0].keys() | counts[1].keys()
        yield pd.DataFrame([(w, counts[0][w], counts[1][w]) for w in words], columns=["word", "clean", "toxic"])

    counts = sample.mapInPandas(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    # The empty word counts the documents. The words kept are those that toxic documents have most beyond expectation.
    totals = counts.where("word = ''").first()
    if not totals or not totals.clean or not totals.toxic:
        return Model({}, 0.0)
    toxic = F.col("toxic")
    expected = (F.col("clean") + toxic) * totals.toxic / (totals.clean + totals.toxic)
    surprise = F.when(toxic > expected, 2 * (toxic * F.log(toxic / expected) - toxic + expected))
    chosen = counts.where(F.col("word") != "").withColumn("surprise", surprise).where(F.col("surprise") > LEAST_SURPRISE)
    words = [r.word for r in chosen.orderBy(F.desc("surprise"), "word").limit(VOCABULARY).collect()]
    place = {w: i for i, w in enumerate(words)}

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                found = [[place[w] for w in place.keys() & _features(_WORD.findall(s))] for s in _SENTENCE.findall(text.lower())]
                rows.append((toxic, [sorted(f) for f in found if f]))
            yield pd.DataFrame(rows, columns=["toxic", "known"])

    rows = sample.mapInPandas(features, "toxic int, known array<array<int>>").toPandas()
    return _fit(rows, words)


def _fit(rows: pd.DataFrame, words: list[str], steps: int = 400, rate: float = 0.05, decay: float = 5e-4) -> Model:
    """Gradient ascent (Adam) on the likelihood of the documents' labels, with no weight below 0."""
    toxic = rows["toxic"].to_numpy() == 1
    # Weights add up over a document's sentences, so a word counts once for each sentence that holds it.
    doc = np.array([d for d, known in enumerate(rows["known"]) for s in known for _ in s], np.int64)
    word = np.array([w for known in rows["known"] for s in known for w in s], np.int64)
    weights = np.append(np.full(len(words), 0.1), 0.02)  # the last is the document's own
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        clean = np.exp(-np.bincount(doc, weights[word], len(toxic)) - weights[-1])
        pull = np.where(toxic, clean / np.maximum(1 - clean, 1e-9), -1.0)
        up = np.append(np.bincount(word, pull[doc], len(words)), pull.sum()) / len(toxic)
        up[:-1] -= decay
        mean, square = 0.9 * mean + 0.1 * up, 0.999 * square + 0.001 * up**2
        weights += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights = np.maximum(weights, [0.0] * len(words) + [1e-6])
    offending = {w: x for w, x in zip(words, weights.tolist(), strict=False) if x > 0}
    return Model(offending, float(1 - np.exp(-weights[-1])))


def score_documents(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``sentences`` of each row, from its text alone.

    ``sentences`` has the places (in characters) and scores of the offending
    sentences, worst first. Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = [shared.value.score(t) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "score": [s for s, _ in scored], "sentences": [x for _, x in scored]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(score, SCORED).withColumnRenamed("key", key)


def held_out(key: str | Column) -> Column:
    """Whether a document is kept from training, one in five by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % 5 == 0, F.lit(False))


def fit_to_labels(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> Model:
    """Fit to the documents that ``labels`` (``doc_id``, ``toxic``) covers, held-out ones excepted.

    A document that is labelled both ways counts as toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # A bounded choice of labels, small enough to be broadcast to the texts.
    known = known.where(~held_out("doc_id")).orderBy(F.xxhash64("doc_id")).limit(training_docs)
    return fit(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), training_docs)
