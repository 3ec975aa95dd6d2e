"""The language of a text, by naive Bayes over hashed runs of characters.

Each run of one to four characters falls into one of ``BUCKETS`` features. A
model is a matrix of log probabilities, one row a language, small enough to be
broadcast; a text's score for a language is the sum of that row over the
text's runs. Only letters and the gaps between words count, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents of each language that a model is fitted on, about, and languages it can know.
TRAINING_DOCS = 20_000
LANGUAGES = 100

UNKNOWN = "und"

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
RUNS = (1, 2, 3, 4)

# Runs of characters that are hashed and scored at a time.
_BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTER = regex.compile(r"\p{L}")
_GAP = regex.compile(r"[^\p{L}\p{M}]+")


@dataclass(frozen=True)
class Model:
    """``runs[i, b]`` is the log probability of feature ``b`` in ``languages[i]``, ``prior[i]`` that of the language."""

    languages: list[str]
    runs: np.ndarray
    prior: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        texts = list(texts)
        totals = np.zeros((len(self.languages), len(texts)))
        for rows, starts, features in _sparse_rows(texts):
            for total, weight in zip(totals, self.runs, strict=True):
                np.add.at(total, rows, np.add.reduceat(weight[features], starts))
        known = np.array([bool(self.languages and t and _LETTER.search(t)) for t in texts], bool)
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        totals += self.prior[:, None]
        best = totals.argmax(axis=0)
        score = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        return [self.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], np.where(known, score, 0.0)


def _features(text: str | None) -> Iterator[np.ndarray]:
    """The features of all runs of characters in a text, in blocks; none without a letter."""
    if not text or not _LETTER.search(text):
        return
    letters = f" {_GAP.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    for at in range(0, len(codes), _BLOCK):
        for size in RUNS:
            block = codes[at : at + _BLOCK + size - 1]
            count = len(block) - size + 1
            if count > 0:
                mixed = np.full(count, size, np.uint64)
                for i in range(size):
                    mixed = (mixed ^ block[i : i + count]) * _ODD
                yield (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _sparse_rows(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of features, with where each stretch of one text starts and which text that is."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        for features in _features(text):
            rows.append(row)
            held.append(features)
            size += len(features)
            if size >= _BLOCK:
                yield _joined(rows, held)
                rows, held, size = [], [], 0
    if held:
        yield _joined(rows, held)


def _joined(rows: list[int], held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(f) for f in held])
    return np.array(rows), np.cumsum(lengths) - lengths, np.concatenate(held)


def fit(docs: DataFrame, key: str = "doc_id", training_docs: int = TRAINING_DOCS) -> Model:
    """Fit a model to the columns ``text`` and ``lang``.

    About ``training_docs`` documents of each language are used, chosen by a
    hash of ``key``, and the ``LANGUAGES`` most frequent languages. Rows with
    a null text or language teach nothing.
    """
    docs = docs.where("text is not null and lang is not null").select(F.col(key).alias("key"), "text", "lang")
    sizes = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    languages = [r["lang"] for r in sizes]
    if not languages:
        return Model([], np.empty((0, BUCKETS)), np.empty(0))
    shares = [(r["lang"], i, training_docs / r["count"]) for i, r in enumerate(sizes)]
    share = F.broadcast(docs.sparkSession.createDataFrame(shares, "lang string, language int, share double"))
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    sample = docs.join(share, "lang").where(chance < F.col("share")).select("language", "text")

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"], strict=True):
                for features in _features(text):
                    counts[language] += np.bincount(features, minlength=BUCKETS)
        language, feature = counts.nonzero()
        yield pd.DataFrame({"language": language, "feature": feature, "n": counts[language, feature]})

    counted = sample.mapInPandas(count, "language int, feature int, n long")
    # At most LANGUAGES * BUCKETS rows.
    found = counted.groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones((len(languages), BUCKETS))
    counts[found["language"].to_numpy(), found["feature"].to_numpy()] += found["n"].to_numpy()
    prior = np.array([r["count"] for r in sizes], float)
    return Model(languages, np.log(counts / counts.sum(axis=1, keepdims=True)), np.log(prior / prior.sum()))


def predict_languages(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of each row, from its whole text alone.

    ``score`` is the probability of the predicted language among those that
    the model knows. Texts that are null or have no letter are ``und`` with a
    score of 0, and so is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            languages, scores = shared.value.predict(batch["text"])
            yield pd.DataFrame({"key": batch["key"], "lang_pred": languages, "score": scores})

    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    found = rows.mapInPandas(predict, "key string, lang_pred string, score double")
    return found.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "lang_pred", "score")


def held_out(key: str | Column) -> Column:
    """Whether a document is kept from training, one in four by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % 4 == 2, F.lit(False))
