"""A manifest that commits to every row of a dataset, with proofs for single rows.

The rows of each group (a language, say) are the leaves of a binary hash tree,
and the groups' roots those of one tree above. Only every ``STORED_LEVELS``-th
level is written. A proof needs the levels between too: they are computed
again from the stored nodes below, one small aligned subtree at a time, give
their siblings, and are not kept.

A node is the SHA-256 of its children's digests, joined as lower-case hex text.
The last node of a level may have one child.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from assayer.llm.common import saved

# Levels from one stored level to the next; a subtree between them has up to 2 ** STORED_LEVELS leaves.
STORED_LEVELS = 5

# What stands beside a node on each level on its way up: digests before and after it, empty if there are none.
SIBLINGS = "array<struct<before: string, after: string>>"


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """The digest of a row: each value as its number of bytes, a colon and its text; null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(leaf: str | Column, siblings: str | Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


def siblings_digest(siblings: str | Column) -> Column:
    """One digest of all siblings, level by level from the leaf up and left to right."""
    texts = F.transform(siblings, lambda s: F.concat(s["before"], s["after"]))
    return F.sha2(F.array_join(texts, "").cast("binary"), 256)


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the groups' trees and of the tree above them, leaves first.

    A level has ``tree``, ``place``, ``digest`` and ``height`` (levels from the
    leaves up to the tree's root); the leaves also have the ``row`` that they
    stand for. ``root`` is null if there are no rows.
    """

    levels: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def build(rows: DataFrame, path: str, leaf: str, group: str, order: str) -> Manifest:
    """Store the manifest of ``rows``, whose column ``leaf`` holds their digests, in the new folder ``path``.

    Leaves are in the order of the column ``order`` within each ``group``, nulls
    first; null is a group too. Rows that agree in both come in the order of
    their digests, so the root doesn't depend on how the rows are stored. All
    columns of ``rows`` are kept with the leaves, so they should be narrow.
    """
    spark = rows.sparkSession
    row = F.struct(*rows.columns).alias("row")
    # The prefix keeps the null group apart from an empty name, and before it.
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-"))
    leaves = saved(rows.select(tree.alias("tree"), F.col(order).alias("at"), F.col(leaf).alias("digest"), row))
    levels = _store_levels(_placed(leaves), f"{path}/groups")
    above = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("at"), "digest", F.struct("tree").alias("row"))
    top = _store_levels(_placed(above), f"{path}/top")
    last = top[-1].first()
    summary = [(len(levels), len(top), last["digest"] if last else None)]
    spark.createDataFrame(summary, "levels int, top int, root string").write.parquet(f"{path}/summary")
    return read(spark, path)


def read(spark: SparkSession, path: str) -> Manifest:
    """The manifest stored in ``path``."""
    levels, top, root = spark.read.parquet(f"{path}/summary").first()
    return Manifest(
        [spark.read.parquet(f"{path}/groups/{i}") for i in range(levels)],
        [spark.read.parquet(f"{path}/top/{i}") for i in range(top)],
        root,
    )


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree from 0, by ``at`` and digest, however many one tree has."""
    order = ["tree", "at", "digest"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    rows = saved(rows.drop("at")).withColumn("part", F.shiftright("id", 33))
    # One row a tree and partition, in which the tree's ids are consecutive.
    parts = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    height = F.ceil(F.log2(F.sum("n").over(whole))).cast("int")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), height.alias("height"))
    return rows.join(parts, ["tree", "part"]).select(
        "tree", (F.col("id") + F.col("shift")).alias("place"), "digest", "height", "row"
    )


def _parents(digests: Sequence[str]) -> list[str]:
    return [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


@F.pandas_udf(StringType())
def _subtree_root(digests: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([reduce(lambda d, _: _parents(d), range(n), d)[0] for d, n in zip(digests, levels, strict=True)])


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _subtree_siblings(digests: pd.Series, levels: pd.Series) -> pd.Series:
    """For each leaf of a subtree, its sibling on each level below the subtree's root, empty if it has none."""
    found = []
    for nodes, n in zip(digests, levels, strict=True):
        ways: list[list[str]] = [[] for _ in nodes]
        for level in range(n):
            for leaf, way in enumerate(ways):
                beside = (leaf >> level) ^ 1
                way.append(nodes[beside] if beside < len(nodes) else "")
            nodes = _parents(nodes)
        found.append(ways)
    return pd.Series(found)


def _subtrees(level: DataFrame) -> DataFrame:
    """The nodes of a stored level by the node above them on the next: up to 2 ** STORED_LEVELS to each."""
    members = F.array_sort(F.collect_list(F.struct(*[c for c in ("place", "digest", "row") if c in level.columns])))
    return level.groupBy("tree", F.shiftright("place", STORED_LEVELS).alias("up"), "height").agg(members.alias("members"))


def _steps(depth: int) -> Column:
    """Levels of a tree between the stored level of this number and the next."""
    return F.greatest(F.lit(0), F.least(F.lit(STORED_LEVELS), F.col("height") - depth * STORED_LEVELS))


def _store_levels(leaves: DataFrame, path: str) -> list[DataFrame]:
    """Write the levels from the leaves to the roots; a tree lower than others has its root on all levels above."""
    leaves.write.parquet(f"{path}/0")
    levels = [leaves.sparkSession.read.parquet(f"{path}/0")]
    tallest = levels[0].agg(F.max("height")).first()[0] or 0
    for depth in range(-(-tallest // STORED_LEVELS)):
        root = _subtree_root("members.digest", _steps(depth)).alias("digest")
        _subtrees(levels[-1]).select("tree", F.col("up").alias("place"), root, "height").write.parquet(f"{path}/{depth + 1}")
        levels.append(leaves.sparkSession.read.parquet(f"{path}/{depth + 1}"))
    return levels


def _side(sibling: Column, level: Column) -> Column:
    """The sibling before or after the node: a node with an odd number on its level is the second of two."""
    none, second = F.lit(""), F.getbit("place", level) == 1
    return F.struct(F.when(second, sibling).otherwise(none).alias("before"), F.when(second, none).otherwise(sibling).alias("after"))


def _ways(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``subroot`` and the siblings on their way up, both continued from their tree's row in ``roots``."""
    ways = levels[-1].join(roots, "tree")
    for depth in reversed(range(len(levels) - 1)):
        up = ways.select("tree", F.col("place").alias("up"), "subroot", F.col("siblings").alias("above"))
        own = F.arrays_zip("members", _subtree_siblings("members.digest", _steps(depth)).alias("own"))
        leaves = _subtrees(levels[depth]).join(up, ["tree", "up"]).select("tree", "subroot", "above", F.explode(own).alias("leaf"))
        leaves = leaves.select("tree", "subroot", "above", "leaf.members.*", "leaf.own")
        ways = leaves.withColumn("siblings", F.concat(F.transform("own", _side), "above")).drop("above", "own")
    return ways


def proofs(manifest: Manifest) -> DataFrame:
    """Every row with ``subroot`` (its group's root), ``root`` and ``siblings``, which :func:`folded` takes.

    Columns of the rows that have one of these names are left out.
    """
    top = manifest.top[-1].select("tree", F.col("digest").alias("subroot"), F.array().cast(SIBLINGS).alias("siblings"))
    roots = saved(_ways(manifest.top, top).select("row.tree", F.col("digest").alias("subroot"), "siblings"))
    names = [c for c in manifest.levels[0].schema["row"].dataType.names if c not in ("subroot", "root", "siblings")]
    return _ways(manifest.levels, roots).select(
        *[F.col("row")[c].alias(c) for c in names], "subroot", F.lit(manifest.root).alias("root"), "siblings"
    )
