"""Runs of repeated words against a search of all places and periods, and odd texts."""

from __future__ import annotations

import random

import pytest

from assayer.llm import periodic_runs


def all_runs(word: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, by trying every period at every place."""
    n, found = len(word), []
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and word[j] == word[j + p]:
                j += 1
            run = word[i : j + p]
            if j - i >= p and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.append((i, len(run), p))
            i = j + 1
    return sorted(found)


def made_text(rng: random.Random, most: int) -> list[int]:
    n = rng.randint(0, most)
    word = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(n)]
    if n > 4 and rng.random() < 0.5:
        a, p = rng.randrange(n), rng.randint(1, 16)
        word = [word[i if i < a else min(n - 1, a + (i - a) % p)] for i in range(n)]
    return word


def test_runs_match_a_search_of_all_periods():
    rng = random.Random(1)
    for _ in range(600):
        word = made_text(rng, 40)
        assert [tuple(r) for r in periodic_runs.find_runs(word).tolist()] == all_runs(word)


@pytest.mark.parametrize("least", [2, 7, 12])
def test_texts_searched_together_match_too(least):
    rng = random.Random(least)
    for _ in range(250):
        texts = [made_text(rng, 70) for _ in range(rng.randint(0, 4))]
        found = periodic_runs.runs_of_texts(texts, least)
        assert [sorted(map(tuple, r.tolist())) for r in found] == [[r for r in all_runs(t) if r[1] >= least] for t in texts]


def test_odd_texts(spark):
    rows = [
        (1, None, "a"), (2, "", "b"), (3, " \t\n", "c"), (4, "one  two\tone", "d"),
        (5, "x " + "a b c " * 5 + "a é", "e"), (5, "x " + "a b c " * 5 + "a é", "e"),
        (None, "A a " * 100_000, "f"), (7, "a b " * 11, "g"), (8, "w " * 12, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = periodic_runs.collapse_runs(docs)
    assert found.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=lambda r: r[0])
    repeated = (5, [(1, 16, 3)], "x a b c é")
    assert got == [
        (0, [(0, 200_000, 2)], "A a"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "one two one"),
        repeated, repeated, (7, [], " ".join(["a b"] * 11)), (8, [(0, 12, 1)], "w"),
    ]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    texts = ["a b " * n + "c" for n in range(1, 12)]
    whole = [f for f in periodic_runs._searched(map(str, range(11)), texts, 12)]
    monkeypatch.setattr(periodic_runs, "_BLOCK", 5)
    parts = [f for f in periodic_runs._searched(map(str, range(11)), texts, 12)]
    assert len(whole) == 1 and len(parts) > 5
    assert whole[0].to_dict("records") == [r for f in parts for r in f.to_dict("records")]
