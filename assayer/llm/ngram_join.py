"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

The join is exact. Two similar sets must share several shingles among the first
few of each, in any common order, so only those are compared across documents;
very common shingles come last in the order. Documents with too few shared ones
are similar to none. The others meet, for each shared shingle, in the group of
the smallest document that has it. In a group, a search by
T-occurrence (DivideSkip) finds the sets that share enough shingles with a
given one: short inverted lists are merged through a heap, long ones are
probed by binary search.

A group's first document is searched for first. The documents it is linked to
are in its component already and need no search of their own, so a large group
of near copies costs no more than its size.
"""

from __future__ import annotations

import hashlib
import heapq
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.common import HOT_SHARE, components, saved, shingle_hashes, sorted_set, with_first, with_group, word_hashes

# Two sets are linked when they share this percentage of their union.
SIMILAR = 80

# Two linked sets share this part of their size within their prefixes, at least.
_IN_PREFIX = 0.1

# Documents of a group that are searched side by side in one task.
GROUP_DOCS = 1000

# Frequent shingles that are put last in prefixes, at most; more of them would only cost time.
_MOST_COMMON = 10_000

# Weighs a binary probe against a step of the heap when long lists are set apart.
_PROBE_COST = 0.01


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles of five words."""
    return sorted_set(shingle_hashes(word_hashes(text)))


def least_shared(n: int) -> int:
    """Shingles that a set of ``n`` shares with any set it is linked to, at least."""
    return -(-n * SIMILAR // 100)


def shared_in_prefix(n: int) -> int:
    """Shingles that the prefix of a set of ``n`` shares with that of any set it is linked to, at least."""
    return max(1, int(n * _IN_PREFIX))


def is_among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the values are among the sorted known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def prefix(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The first of the shingles by hash, with the ``common`` ones put last."""
    late = is_among(shingles, common)
    ordered = np.concatenate([shingles[~late], shingles[late]])
    return ordered[: len(shingles) - least_shared(len(shingles)) + shared_in_prefix(len(shingles))]


def sharing(shingles: list[int], size: int, index: dict[int, list[int]], sizes: list[int]) -> Iterator[int]:
    """Places of the indexed sets that are linked to the given one, a set of ``size``.

    ``shingles`` are those of its shingles that other sets may have, and
    ``index`` has the sorted places of the sets with each shingle.
    """
    needed = least_shared(size)
    lists = sorted((index[s] for s in shingles if s in index), key=len)
    if len(lists) < needed or not lists:
        return
    apart = min(needed - 1, int(needed / (_PROBE_COST * log2(len(lists[-1])) + 1)))
    short, long = lists[: len(lists) - apart], lists[len(lists) - apart :]
    for place, run in groupby(heapq.merge(*short)):
        shared = sum(1 for _ in run)
        for left, probed in zip(range(apart, 0, -1), long, strict=True):
            if shared + left < needed:
                break
            at = bisect_left(probed, place)
            shared += at < len(probed) and probed[at] == place
        if shared * (100 + SIMILAR) >= SIMILAR * (size + sizes[place]):
            yield place


def link_group(
    ids: list[int], sets: list[np.ndarray], visits: list[bool], all_search: bool
) -> Iterator[tuple[int, int, bool]]:
    """Links between the sets of a group, enough to connect all that are linked in any way.

    Visiting sets are searched for among the others. With ``all_search``, so
    are the others, unless a visitor is linked to them. Yields ``a``, ``b`` and
    True for a link, and the id twice and False for each set that no visitor
    reached.
    """
    # Only shingles that several sets of the group have can count, and sets with too few of those are linked to none here.
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    values = values[counts > 1]
    common = [s[is_among(s, values)] for s in sets]
    in_play = [len(c) >= least_shared(len(s)) for c, s in zip(common, sets, strict=True)]
    shingles = [c.tolist() if playing else [] for c, playing in zip(common, in_play, strict=True)]
    index: dict[int, list[int]] = {}
    for place, (own, visitor) in enumerate(zip(shingles, visits, strict=True)):
        if not visitor:
            for s in own:
                index.setdefault(s, []).append(place)
    sizes, root = [len(s) for s in sets], list(range(len(ids)))

    def top(place: int) -> int:
        while root[place] != place:
            root[place] = place = root[root[place]]
        return place

    for place in sorted(range(len(ids)), key=lambda p: not visits[p]):
        if in_play[place] and (visits[place] or (all_search and not visits[top(place)])):
            for other in sharing(shingles[place], sizes[place], index, sizes):
                a, b = sorted((top(place), top(other)), key=lambda p: (not visits[p], p))
                if a != b:
                    root[b] = a
                    yield ids[place], ids[other], True
    for place in range(len(ids)):
        if all_search and not visits[top(place)]:
            yield ids[place], ids[place], False


def _frequent(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingles that a task sees in more than one text and in more than half the share of a hot key."""
    n, seen = 0, Counter()
    for batch in batches:
        n += len(batch)
        # Long batches are counted in parts, of which only what repeats is kept.
        for at in range(0, len(batch), 2000):
            sets = [shingle_set(t) for t in batch["text"].iloc[at : at + 2000]]
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 1
            seen.update(dict(zip(values[often].view(np.int64).tolist(), counts[often].tolist(), strict=True)))
    rows = [(s, c) for s, c in seen.items() if 2 * HOT_SHARE * c > n]
    yield pd.DataFrame(rows, columns=["shingle", "n"])


def frequent_shingles(rows: DataFrame) -> np.ndarray:
    """The most frequent shingles of all texts, at most ``_MOST_COMMON``."""
    counts = rows.select("text").mapInPandas(_frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") * 2 * HOT_SHARE > rows.count()).orderBy(F.desc("n"), "shingle").limit(_MOST_COMMON)
    return np.sort(np.array([r.shingle for r in frequent.collect()], np.int64).view(np.uint64))


def _prefixes(common: np.ndarray):
    def build(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"], strict=True):
                s = shingle_set(text)
                digest = hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest()
                rows.append((i, len(s), digest, prefix(s, common).view(np.int64) if len(s) else []))
            yield pd.DataFrame(rows, columns=["id", "n", "digest", "shingles"])

    return build


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by their first column, those that share its value with another row."""
    held, held_repeats = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        key = table.column(0).to_numpy()
        same = key[1:] == key[:-1]
        repeats = np.append(same, False) | np.insert(same, 0, held_repeats)
        yield from table.slice(0, len(key) - 1).filter(pa.array(repeats[:-1])).to_batches()
        held, held_repeats = table.slice(len(key) - 1).to_batches()[0], bool(repeats[-1])
    if held_repeats:
        yield held


def _sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t).view(np.int64) for t in batch["text"]]})


def _link(all_search: bool):
    def link(group: pa.Table) -> pa.Table:
        lists = group.column("shingles").combine_chunks()
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        sets = [values[a:b] for a, b in pairwise(ends)]
        ids, visits = group.column("id").to_pylist(), group.column("visits").to_pylist()
        found = list(link_group(ids, sets, visits, all_search))
        a, b, linked = zip(*found, strict=True) if found else ((), (), ())
        leader = [group.column("leader")[0].as_py()] * len(a)
        columns = [pa.array(x, pa.int64()) for x in (leader, a, b)] + [pa.array(linked, pa.bool_())]
        return pa.table(columns, ["leader", "a", "b", "linked"])

    return link


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Words are split at ASCII white space after lower-casing A-Z. A document's
    set holds its distinct shingles of five words; a shorter text is one
    shingle. Documents are linked when their sets share 80 % of their union.
    Returns one row per row of ``docs``: ``key``, ``n_shingles`` and
    ``component_id``, the smallest key that links lead to. Texts without words
    are linked with nothing. Rows that repeat a key are judged by their own
    text; a row with a null key is in a component but never names it.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    common = frequent_shingles(rows)
    signature = "id long, n long, digest string, shingles array<long>"
    signed = saved(rows.mapInPandas(_prefixes(common), signature))

    # Documents with equal sets are one from here on.
    classes = saved(
        signed.where("n > 0").groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("group_size"))
    )
    distinct = signed.join(classes.select("digest", F.col("first_id").alias("id")), ["id", "digest"])
    postings = distinct.select(F.explode("shingles").alias("shingle"), "id", "n")
    hot = saved(rows.sparkSession.createDataFrame([(x,) for x in common.view(np.int64).tolist()], "shingle long"))
    cold = postings.join(F.broadcast(hot), "shingle", "left_anti").repartition("shingle").sortWithinPartitions("shingle")
    shared = cold.mapInArrow(_repeated, "shingle long, id long, n long").union(postings.join(F.broadcast(hot), "shingle", "left_semi"))
    shared = saved(shared)
    enough = shared.groupBy("id", "n").count().where(F.col("count") >= F.greatest(F.lit(1), F.floor(F.col("n") * _IN_PREFIX)))
    shared = shared.join(enough.select("id").distinct(), "id").select("shingle", "id")
    members = with_first(shared, "shingle", hot, ["id"]).select(F.col("first_id").alias("leader"), "id")
    members = saved(members.where("leader != id").distinct())

    links = _links_in_groups(members, rows)
    ends = components(links).withColumnRenamed("node", "first_id")
    classes = classes.join(ends, "first_id", "left").select(
        "digest", "group_size", F.coalesce("component", "first_id").alias("component_id")
    )
    found = with_group(signed.select("id", "n", "digest"), saved(classes), "digest", "id")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _links_in_groups(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) among each leader and its members."""
    sizes = members.groupBy("leader").agg(F.count("*").alias("group_size"))
    sizes = saved(sizes.withColumn("parts", F.ceil(F.col("group_size") / GROUP_DOCS).cast("int")))
    part = F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part")
    home = saved(with_group(members, sizes, "leader", "id").select("leader", part, "id", F.lit(False).alias("visits"), "parts"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    leaders = sizes.select("leader", every_part, F.col("leader").alias("id"), F.lit(True).alias("visits"), "parts")
    involved = members.select("id").union(sizes.select("leader")).distinct()
    sets = saved(rows.join(involved, "id").mapInPandas(_sets, "id long, shingles array<long>"))

    def searched(grouped: DataFrame, all_search: bool) -> DataFrame:
        with_sets = grouped.join(sets, "id").select("leader", "part", "id", "visits", "shingles")
        schema = "leader long, a long, b long, linked boolean"
        return saved(with_sets.groupBy("leader", "part").applyInArrow(_link(all_search), schema))

    found = searched(home.unionByName(leaders), True)
    links = found.where("linked").select("a", "b")
    # In groups of several parts, documents that are not linked to the leader are searched for in the other parts too.
    apart = home.where("parts > 1").join(
        found.where("not linked").select("leader", F.col("a").alias("id")).distinct(), ["leader", "id"]
    )
    if apart.isEmpty():
        return links
    elsewhere = apart.withColumnRenamed("part", "own").select("leader", "own", "id", F.lit(True).alias("visits"), "parts", every_part)
    elsewhere = elsewhere.where("part != own").drop("own")
    return links.union(searched(home.where("parts > 1").unionByName(elsewhere), False).where("linked").select("a", "b"))
