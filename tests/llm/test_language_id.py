"""The language model on made-up languages: held-out accuracy, a plain computation, odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from assayer.llm import language_id

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["ka", "st", "ör", "re"], "cc": ["жа", "ло", "ми"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(3), []
    for i in range(900):
        lang = rng.choice(["aa", "aa", "bb", "cc"])
        rows.append((i, text(rng, lang, rng.randint(3, 60)) + rng.choice(["", ".", " 12 % 3"]), lang, "x"))
    rows += [(1000, None, "aa", "x"), (1001, "", "bb", "x"), (1002, "12 ½ _ !?", None, "x"), (1003, "kato", None, None)]
    rows += [(None, text(rng, "bb", 20), "bb", "x"), (1004, text(rng, "cc", 400_000), "cc", "x")] + rows[:2]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string")


def test_held_out_accuracy_and_odd_rows(corpus):
    train = corpus.where(~language_id.held_out("doc_id"))
    model = language_id.fit(train)
    assert model.languages == ["aa", "bb", "cc"]
    rows = language_id.predict_languages(corpus, model).collect()
    assert len(rows) == corpus.count() and all(0 <= r.score <= 1 for r in rows)
    found = {r.doc_id: (r.lang_pred, r.score) for r in rows}
    tested = corpus.where(language_id.held_out("doc_id")).where("doc_id < 1000").collect()
    assert len(tested) > 150
    assert sum(found[r.doc_id][0] == r.lang for r in tested) / len(tested) > 0.98
    assert found[1000] == found[1001] == found[1002] == ("und", 0.0)
    assert found[None][0] == "bb" and found[1004][0] == "cc" and found[1003][0] in model.languages


def test_probabilities_match_a_plain_computation(spark):
    """Each run of characters counted in dictionaries, without hashing, and added up one by one."""
    rng = random.Random(8)
    rows = [(i, text(rng, lang, 3), lang) for i, lang in enumerate(["aa", "aa", "bb"] * 5)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))

    def runs(t):
        t = f" {t} "
        return [t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1)]

    counts = {lang: Counter(r for _, t, x in rows if x == lang for r in runs(t)) for lang in ("aa", "bb")}
    tested = text(rng, "aa", 2)
    logs = {
        lang: math.log({"aa": 2, "bb": 1}[lang] / 3)
        + sum(math.log((c[r] + 1) / (sum(c.values()) + language_id.BUCKETS)) for r in runs(tested))
        for lang, c in counts.items()
    }
    best = max(logs, key=logs.get)
    languages, scores = model.predict([tested])
    assert languages == [best]
    assert np.isclose(scores[0], 1 / sum(math.exp(v - logs[best]) for v in logs.values()), atol=1e-6)


def test_blocks_do_not_change_the_features(monkeypatch):
    whole = np.bincount(np.concatenate(list(language_id._features("Kato mire, ströre!" * 50))))
    monkeypatch.setattr(language_id, "_BLOCK", 7)
    assert (np.bincount(np.concatenate(list(language_id._features("Kato mire, ströre!" * 50)))) == whole).all()


def test_nothing_to_learn_from(corpus):
    model = language_id.fit(corpus.where("lang is null"))
    assert {r.lang_pred for r in language_id.predict_languages(corpus.where("doc_id < 5"), model).collect()} == {"und"}
    assert language_id.predict_languages(corpus.limit(0), language_id.fit(corpus)).count() == 0
