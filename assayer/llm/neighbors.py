"""Nearest neighbours by inner product through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then filed under its
leaf. A query visits leaves best-bin-first: a priority queue holds the tree's
open branches by the inner product with their centres, and the best is opened
next. How many leaves are visited is calibrated: the number is widened until
the leaves visited for some trial queries hold the wanted share of their true
neighbours, found by comparing the trial queries with all vectors.

Queries that lie close together form blocks, and a leaf's rows are sent only to
the blocks that visit it. A task streams rows past one block and keeps a running
list of the best for each query, so it hands on ``k`` rows a query however many
leaves it went through.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.common import saved

# Bounds of what the driver sees: vectors the tree is fitted on, and trial queries.
SAMPLE_ROWS = 20_000
TRIAL_QUERIES = 200
WANTED_RECALL = 0.97

BRANCHES = 16
LEAF_SAMPLE = 40

# Queries of a block, tasks that share the rows sent to it, and rows compared in one go.
_BLOCK = 4096
_PARTS = 16
_ROWS = 1024


@dataclass
class Tree:
    """Centres of the branches below each inner node; a negative child -1 - i is leaf i."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, points: np.ndarray, seed: int = 42) -> Tree:
        tree, rng = cls(), np.random.default_rng(seed)
        if tree._grow(points, rng) < 0:  # a single leaf still gets a root
            tree.centres, tree.children = [np.zeros((1, points.shape[1]))], [[-1]]
        return tree

    def _grow(self, points: np.ndarray, rng: np.random.Generator) -> int:
        if len(points) > LEAF_SAMPLE:
            centres = points[rng.choice(len(points), BRANCHES, replace=False)]
            for _ in range(8):
                near = _nearest(points, centres)
                centres = np.array([points[near == i].mean(0) for i in np.unique(near)])
            near = _nearest(points, centres)
            if len(np.unique(near)) > 1:
                node = len(self.centres)
                self.centres.append(centres)
                self.children.append([])
                for i in range(len(centres)):
                    self.children[node].append(self._grow(points[near == i], rng))
                return node
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        out = np.zeros(len(points), np.int32)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            near = _nearest(points[rows], self.centres[node])
            for i, child in enumerate(self.children[node]):
                mine = rows[near == i]
                if child < 0:
                    out[mine] = -1 - child
                elif len(mine):
                    todo.append((child, mine))
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which the query visits them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for score, child in zip(self.centres[node] @ query, self.children[node], strict=True):
                heapq.heappush(queue, (-score, child))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def _matrix(vectors: Iterable) -> np.ndarray:
    return np.array([np.asarray(v, np.float64) for v in vectors])


class Nearest:
    """The ``k`` rows with the largest inner product for each query, among all rows shown so far."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.queries, self.ids, self.k = queries, ids, k
        self.least = np.full(len(ids), -np.inf)  # the score that a further row must reach
        # Query, score, id and leaf of the best rows.
        self.best = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int32)]

    def show(self, rows: np.ndarray, ids: np.ndarray, leaves: np.ndarray, visited: np.ndarray | None = None) -> None:
        """Compare rows with all queries but those of their own id; ``visited`` tells which leaves each query visits."""
        for at in range(0, len(rows), _ROWS):
            cut = slice(at, at + _ROWS)
            self._show(rows[cut], ids[cut], leaves[cut], visited)

    def _show(self, rows: np.ndarray, ids: np.ndarray, leaves: np.ndarray, visited: np.ndarray | None) -> None:
        rough = self.queries @ rows.T
        rough[self.ids[:, None] == ids] = -np.inf
        if visited is not None:
            rough[~visited[:, leaves]] = -np.inf
        least = self.least
        if len(rows) > self.k:
            least = np.maximum(least, np.partition(rough, -self.k, axis=1)[:, -self.k])
        # A matrix product rounds as it likes, so rows that may reach the k-th score are added up again.
        error = 4 * rows.shape[1] * np.finfo(float).eps * np.abs(self.queries).sum(1) * np.abs(rows).max()
        query, row = np.nonzero((rough >= (least - error)[:, None]) & (rough > -np.inf))
        # In the order of the components, so equal vectors get equal scores wherever they are compared.
        score = np.zeros(len(query))
        for i in range(rows.shape[1]):
            score += self.queries[query, i] * rows[row, i]
        found = [np.concatenate(pair) for pair in zip(self.best, (query, score, ids[row], leaves[row]), strict=True)]
        order = np.lexsort((found[2], -found[1], found[0]))
        query = found[0][order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.best = [column[order[place < self.k]] for column in found]
        full = place == self.k - 1
        self.least[query[full]] = found[1][order[full]]

    def found(self) -> pd.DataFrame:
        query, score, ids, leaves = self.best
        return pd.DataFrame({"query_id": self.ids[query], "vec_id": ids, "score": score, "leaf": leaves})


_FOUND = "query_id long, vec_id long, score double, leaf int"


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null or zero, and all its components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = WANTED_RECALL,
) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller ``vec_id``.
    Vectors must agree in length. Rows with a null key and vectors that are
    not :func:`usable` take no part. Rows that repeat a key are all
    candidates, but not for queries with the same key; of those that ask, the
    one with the smallest vector does.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")
    )
    shuffled = F.xxhash64("id", F.lit(7))
    sample = rows.select("v").orderBy(shuffled, "v").limit(SAMPLE_ROWS).toPandas()["v"]
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree.fit(_matrix(sample))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=shared.value.leaf_of(_matrix(batch["v"])))

    filed = saved(rows.mapInPandas(file, "id long, v array<double>, asks boolean, leaf int"))
    queries = filed.where("asks").groupBy("id").agg(F.min(F.struct("v", "leaf")).alias("own")).select("id", "own.*")
    # Equal vectors have equal scores, of which no query can want more than the k smallest ids besides its own.
    same = Window.partitionBy("v").orderBy("id")
    filed = saved(filed.withColumn("n", F.dense_rank().over(same)).where(F.col("n") <= k + 1).select("id", "v", "leaf"))

    visits = _calibrated_visits(filed, queries, tree, k, recall)
    # One number for each leaf: how many rows it is sure to hold besides a query's own, and where its queries go.
    others, asking = np.zeros(tree.leaves, np.int64), np.zeros(tree.leaves, np.int64)
    for leaf, n in filed.groupBy("leaf").agg(F.count_distinct("id")).collect():
        others[leaf] = n - 1
    for leaf, n in queries.groupBy("leaf").count().collect():
        asking[leaf] = n
    first, blocks = _blocks(asking)

    def visit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visited = np.zeros((len(batch), len(others)), bool)
            for mine, v in zip(visited, batch["v"], strict=True):
                seen = 0
                for n, leaf in enumerate(shared.value.visit(np.asarray(v))):
                    if n >= visits and seen >= k:
                        break
                    mine[leaf], seen = True, seen + others[leaf]
            leaf = batch["leaf"].to_numpy()
            block = first[leaf] + batch["id"].to_numpy() // 7 % blocks[leaf]
            yield batch.assign(block=block, visited=[np.packbits(mine).tobytes() for mine in visited])

    queries = saved(queries.mapInPandas(visit, "id long, v array<double>, leaf int, block int, visited binary"))

    def visited_by_any(block: pd.DataFrame) -> pd.DataFrame:
        leaves = np.flatnonzero(_bits(block["visited"]).any(0))
        return pd.DataFrame({"block": block["block"].iloc[0], "leaf": leaves})

    wanted = queries.select("block", "visited").groupBy("block").applyInPandas(visited_by_any, "block int, leaf int")
    part = F.pmod(F.xxhash64("id"), F.lit(_PARTS)).cast("int").alias("part")
    sent = filed.join(wanted, "leaf").select("block", part, F.lit(None).cast("binary").alias("visited"), "id", "v", "leaf")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part")
    place = ["block", "part"]
    meeting = queries.select("block", every_part, "visited", "id", "v", "leaf").union(sent).repartition(*place)
    meeting = meeting.sortWithinPartitions(*place, F.col("visited").isNull())
    return _top(meeting.mapInPandas(_compare(k), _FOUND), k).select("query_id", "rank", "vec_id", "score")


def _blocks(asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first block for each leaf's queries, and over how many blocks they are dealt; neighbouring leaves share one."""
    first, blocks, block, held = np.zeros(len(asking), np.int64), np.ones(len(asking), np.int64), 0, 0
    for leaf, n in enumerate(asking):
        if held and held + n > _BLOCK:
            block, held = block + 1, 0
        first[leaf], blocks[leaf] = block, max(1, -(-n // _BLOCK))
        block, held = block + blocks[leaf] - 1, held + n
    return first, blocks


def _bits(packed: Iterable[bytes]) -> np.ndarray:
    return np.array([np.unpackbits(np.frombuffer(p, np.uint8)) for p in packed], bool)


def _compare(k: int):
    """Streams each block's queries, then the rows sent to it; gives the best of these rows."""

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (piece for batch in batches for piece in batch.groupby(["block", "part"]))
        for _, mine in groupby(pieces, key=lambda piece: piece[0]):
            asking, nearest, visited = [], None, None
            for _, piece in mine:
                asks = piece["visited"].notna()
                if asks.any():
                    asking.append(piece[asks])
                rows = piece[~asks]
                if rows.empty:
                    continue
                if nearest is None:
                    queries = pd.concat(asking)
                    nearest, visited = Nearest(_matrix(queries["v"]), queries["id"].to_numpy(), k), _bits(queries["visited"])
                nearest.show(_matrix(rows["v"]), rows["id"].to_numpy(), rows["leaf"].to_numpy(), visited)
            if nearest is not None:
                yield nearest.found()

    return compare


def _calibrated_visits(filed: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that the trial queries find the wanted share of their true neighbours."""
    trial = queries.orderBy(F.xxhash64("id", F.lit(11))).limit(TRIAL_QUERIES).toPandas()
    if trial.empty:
        return 1
    shared = filed.sparkSession.sparkContext.broadcast((_matrix(trial["v"]), trial["id"].to_numpy()))

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nearest = Nearest(*shared.value, k)
        for batch in batches:
            if len(batch):
                nearest.show(_matrix(batch["v"]), batch["id"].to_numpy(), batch["leaf"].to_numpy())
        yield nearest.found()

    leaves = _top(filed.mapInPandas(compare, _FOUND), k).select("query_id", "leaf").toPandas()
    if leaves.empty:
        return 1
    order = {i: {leaf: n for n, leaf in enumerate(tree.visit(np.asarray(v)), 1)} for i, v in zip(trial["id"], trial["v"], strict=True)}
    needed = np.sort([order[q][leaf] for q, leaf in leaves.itertuples(index=False)])
    return int(needed[int(np.ceil(recall * len(needed))) - 1])
