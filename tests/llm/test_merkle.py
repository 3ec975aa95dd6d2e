"""Dataset manifests against plain trees in memory, with proofs that hold and proofs that don't."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from assayer.llm import merkle
from assayer.session import new_work_root


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf on its way up."""
    ways, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            way.extend(nodes[i ^ 1 : (i ^ 1) + 1])
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], ways


def made_rows(groups: dict[str | None, int]) -> list[tuple]:
    rng = random.Random(2)
    rows = [(i * 7919 % 100_003, lang, rng.choice([None, "", "é:1", "x" * 9])) for lang, n in groups.items() for i in range(n)]
    rng.shuffle(rows)
    return rows


def proofs_of(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, root string")
    docs = docs.withColumn("digest", merkle.leaf_digest(docs.columns))
    path = new_work_root(spark, "manifest")
    built = merkle.build(docs, path, "digest", "lang", "doc_id")
    assert merkle.read(spark, path).root == built.root
    return merkle.proofs(built)


@pytest.mark.parametrize("groups", [{"b": 1}, {None: 33, "": 1, "ab": 32, "b": 700, "é": 3, "c": 2}, {"a": 1025, "b": 5}])
def test_matches_a_tree_in_memory(spark, groups):
    rows = made_rows(groups)
    roots, want = [], {}
    for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        mine = sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])
        root, ways = tree([leaf(r) for r in mine])
        roots.append(root)
        want |= {(lang, r[0]): (leaf(r), root, way, len(roots) - 1) for r, way in zip(mine, ways, strict=True)}
    root, tops = tree(roots)
    found = proofs_of(spark, rows).select(
        "*", merkle.folded("digest", "siblings").alias("folded"), merkle.siblings_digest("siblings").alias("proof"),
        merkle.folded(F.sha2(F.lit("another row"), 256), "siblings").alias("other"),
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        own, subroot, way, top = want[r.lang, r.doc_id]
        assert (r.digest, r.subroot, r.root, r.folded) == (own, subroot, root, root)
        assert r.proof == digest(*way, *tops[top]) and r.other != root


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", None), (None, None, None)]
    found = proofs_of(spark, rows).withColumn("folded", merkle.folded("digest", "siblings")).collect()
    assert len(found) == 5 and all(r.folded == r.root for r in found)
    again = proofs_of(spark, rows[::-1]).first()
    assert again.root == found[0].root


def test_no_rows(spark):
    assert proofs_of(spark, []).count() == 0
