"""Near duplicates against a comparison of all pairs, and the parts that find them."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from assayer.llm import common, ngram_join


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lower = lower.replace(c, " ")
    return [w for w in lower.split(" ") if w]


def brute(docs):
    sets = []
    for _, text in docs:
        w = words_of(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[top(j)] = top(i)
    least = {}
    for i, (d, _) in enumerate(docs):
        least[top(i)] = min(d, least.get(top(i), d))
    return sorted((d, len(sets[i]), least[top(i)]) for i, (d, _) in enumerate(docs))


def corpus():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=60)

    def edited(text, edits):
        text = list(text)
        for _ in range(edits):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        return text

    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(3, 200))
        texts += [edited(base, e) for e in rng.choices(range(7), k=rng.randint(1, 5))]
    texts += [passage + rng.choices(vocabulary, k=rng.randint(5, 60)) for _ in range(60)]
    hot = rng.choices(vocabulary, k=150)
    texts += [edited(hot, rng.randint(0, 4)) for _ in range(80)]
    texts += [hot] * 60
    rng.shuffle(texts)
    docs = [(i * 3, " ".join(t)) for i, t in enumerate(texts)]
    return docs + [(5000, None), (5001, ""), (5002, " \n"), (5003, "One two\tTHREE"), (5004, "one two three"), (5005, "É é x"), (5006, "é é x")]


@pytest.mark.parametrize("group_docs", [1000, 20])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, group_docs):
    monkeypatch.setattr(ngram_join, "GROUP_DOCS", group_docs)
    docs = corpus()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, shingles string, n int")
    assert sorted(map(tuple, ngram_join.near_duplicates(df).collect())) == brute(docs)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (1, "c d"), (2, "c d")], "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.near_duplicates(df).collect()), key=str)
    assert got == sorted([(1, 1, 1)] * 3 + [(2, 1, 1), (None, 1, 1)], key=str)
    assert ngram_join.near_duplicates(df.limit(0)).count() == 0


def test_windows_do_not_cut_words(monkeypatch):
    text = "Alpha  beta\tgamma " * 50
    whole = common.word_hashes(text)
    monkeypatch.setattr(common, "_WINDOW", 7)
    assert (common.word_hashes(text) == whole).all() and len(whole) == 150


def test_components_of_a_chain_and_a_star(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(1, 300)] + [(7, 7), (500, 400), (400, 500)]
    rng.shuffle(links)
    got = dict(map(tuple, common.components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 300)}, 500: 400}
