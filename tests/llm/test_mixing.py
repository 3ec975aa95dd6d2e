"""Source mixing: targets against a plain water-filling loop, shares, repeats and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayer.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def plain_targets(sizes: dict, weights=(5.0, 2.0, 1.0), repeats=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = float(repeats * sizes[s])
            left -= target[s]
        open_ -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, ["a", "b", "c", "Z", None, "é"][i % 6 if i % 3 else 0], "w " * (i * 37 % 90), "x") for i in range(900)]
    rows += [(7, "b", "w w", "x")] * 3 + [(1000, "b", None, None), (1001, "tiny", "one two\tthree\n", "x"), (1002, "none", " ", "x")]
    rows += [(1003, "a", "w " * 3000, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_shares_follow_the_targets(docs):
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    got = mixing.mix_shares(sized).collect()
    assert len(got) == docs.count()
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert target == pytest.approx(plain_targets(sizes))
    for s, words in taken.items():
        assert words == pytest.approx(target[s], abs=4)
    assert {r.source: r.source_size for r in got} == sizes
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_shares(sized).collect()))


def test_queue_is_balanced_from_its_start(docs):
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    uses = [r for r in mixing.mix_queue(sized).collect() if r.taken]
    half = [r for r in uses if r.finish <= 0.5]
    for source in ("a", "b"):
        all_words = sum(r.taken for r in uses if r.source == source)
        assert sum(r.taken for r in half if r.source == source) == pytest.approx(all_words / 2, rel=0.25)


def test_mixed_documents_carry_the_words_taken(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    want = {r.source: r.n for r in mixing.mix_shares(sized).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert words == {s: n for s, n in want.items() if n}


def test_first_words(spark):
    df = spark.createDataFrame([("  a b\n c  d ", 2), ("a b", 2), ("a b ", 2), ("é\tf g", 1)], "t string, n long")
    assert [r[0] for r in df.select(mixing.first_words("t", "n")).collect()] == ["a b", "a b", "a b", "é"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_shares(empty).count() == 0
    assert mixing.mix_documents(empty).count() == 0
