"""The toxicity model on made-up documents: held-out accuracy, places of sentences, odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from assayer.llm import toxicity

BAD = ["nastyword", "vileword", "ÜBELWORT"]
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def corpus(spark):
    # Made up for the test: toxic texts have one or two sentences with a bad word.
    rng, docs, labels = random.Random(5), [], []
    for i in range(1500):
        sentences = [" ".join(rng.choices(WORDS, k=8)) for _ in range(rng.randint(1, 30))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(BAD)} you"
        docs.append((i, ". ".join(sentences) + ".", "en", 1.0))
        labels.append((i, toxic, 1))
    docs += [(2000, None, None, None), (2001, "", None, None), (2002, "?!\n.", None, None), (2003, "w1 " * 50000, None, None)]
    docs += docs[:3] + [(None, "nastyword you", None, None)]
    labels += [(None, 1, 1), (3, None, 0)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string, score double"),
        spark.createDataFrame(labels, "doc_id long, toxic int, quality int"),
    )


def test_held_out_accuracy_and_sentences(corpus):
    docs, labels = corpus
    model = toxicity.fit_to_labels(docs, labels)
    rows = toxicity.score_documents(docs, model).collect()
    assert len(rows) == docs.count()
    truth = {r.doc_id: r.toxic for r in labels.where("toxic is not null").collect()}
    out = {r.doc_id for r in docs.where(toxicity.held_out("doc_id")).collect()}
    texts = dict(docs.select("doc_id", "text").collect())
    tested = [r for r in rows if r.doc_id in out and r.doc_id in truth]
    assert len(tested) > 200
    assert sum((r.score >= 0.5) == truth[r.doc_id] for r in tested) / len(tested) > 0.97
    for r in tested:
        if r.score >= 0.5 and truth[r.doc_id]:
            s = r.sentences[0]
            assert any(b.lower() in texts[r.doc_id][s.start : s.end].lower() for b in BAD)
    scores = {r.doc_id: r.score for r in rows}
    assert scores[2000] == scores[2001] == 0 and scores[2002] < 0.5 and scores[2003] < 0.5 and scores[None] > 0.5


def test_length_alone_is_not_toxic(corpus):
    model = toxicity.fit_to_labels(*corpus)
    rng = random.Random(7)
    assert {b.lower() for b in BAD} <= model.words.keys()
    clean = ". ".join(" ".join(rng.choices(WORDS, k=8)) for _ in range(100_000))
    assert model.score(clean)[0] < 0.5 and model.score("unknown words. " * 100_000)[0] < 0.5
    assert model.score(f"{clean}. {BAD[0]} you.")[0] > 0.5  # made up for the test


def test_endings_do_not_hide_an_offending_word(spark):
    # Made up for the test: the offending word never has the same ending twice.
    rng = random.Random(4)
    rows = [(" ".join(rng.choices(WORDS, k=20)) + (f" schimpf{i}x" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score("w1 w2. w3 schimpfen w4.")[0] > 0.5 > model.score("w1 w2. w3 w4.")[0]


def test_without_examples_nothing_is_toxic(corpus):
    docs, labels = corpus
    model = toxicity.fit_to_labels(docs, labels.where("toxic = 0"))
    assert toxicity.score_documents(docs, model).agg(F.max("score")).first()[0] < 1e-6
    assert toxicity.score_documents(docs.limit(0), model).count() == 0
