"""Exact deduplication against grouping by the text itself."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from assayer.llm import block_names

SCHEMA = "doc_id long, text string, name string"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "A", "a", "É", "é", "abcd" * 9, "ABCD" * 9, "abcd" * 8, "abcd" * 9 + "x", "x" * 5000, "x" * 4999 + "X"]
    rows = [(i, t, "n") for i, t in enumerate(texts * 3)] + [(100 + i, "Hot text", None) for i in range(200)]
    return spark.createDataFrame(rows + [(5, "é", "n"), (5, "other", "n"), (5, "x" * 5000, "n"), (10, "x" * 5000, "n")], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_groups_equal_texts(docs):
    groups = defaultdict(list)
    rows = docs.collect()
    for r in rows:
        groups[lower(r.text)].append(r.doc_id)
    want = sorted(
        (r.doc_id, max(g := groups[lower(r.text)]), len(g), r.doc_id == max(g), hashlib.sha256(lower(r.text).encode()).hexdigest())
        for r in rows
    )
    assert sorted(map(tuple, block_names.exact_duplicates(docs, block_bytes=8).collect())) == want


def test_names_are_free_of_collisions_under_a_weak_hash(spark):
    texts = ["aaaa", "aaab", "aaaabbbb", "bbbbaaaa", "aaaabbbbcc", "aaaabbbbcd", "", "aaaa"]
    rows = spark.createDataFrame([(i, str(i), bytearray(t.encode())) for i, t in enumerate(texts)], "id long, text_sha256 string, data binary")
    names = block_names.text_identities(rows, 4, lambda c: F.octet_length(c).cast("long")).collect()
    of = {r.id: (r.blocks, r.name) for r in names}
    assert len(set(of.values())) == len(set(texts)) and of[0] == of[7]


def test_empty_table(spark):
    assert block_names.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
