"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with a smallest period ``p``, at least
two periods long, that can't be extended. Every run starts anew at a Lyndon
word: a block of words smaller than each of its own endings, in one of the two
orders of the words. Each place has one such block an order, and asking how
far the text agrees with itself a block later, to the right and to the left,
gives its run. Suffix trees of the text and of its reversal answer that in
constant time, so all runs are found in about linear time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest run, in words.
LEAST_WORDS = 12

# Words of several texts that are searched together; a longer text is searched alone.
_BLOCK = 1 << 17

FOUND = "key string, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def suffix_tree(word: Sequence[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's suffix tree of a sequence whose last symbol stands nowhere else.

    Returns the start and end (in ``word``) of the edge into each node and the
    node's children by their first symbol, None for leaves. Node 0 is the root.
    """
    n = len(word)
    start, end, link, children = [0], [0], [0], [{}]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(word):
        waiting += 1
        made = 0
        while waiting:
            if not length:
                edge = i
            below = children[node].get(word[edge])
            if below is None:
                children[node][symbol] = len(start)
                split = node
            else:
                span = end[below] - start[below]
                if length >= span:
                    edge, length, node = edge + span, length - span, below
                    continue
                middle = start[below] + length
                if word[middle] == symbol:
                    length += 1
                    link[made] = node if made else 0
                    break
                split = len(start)
                children[node][word[edge]] = split
                start.append(start[below])
                end.append(middle)
                link.append(0)
                children.append({word[middle]: below, symbol: split + 1})
                start[below] = middle
            start.append(i)
            end.append(n)
            link.append(0)
            children.append(None)
            if made:
                link[made] = split
            made = split if below is not None else 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, children


class Agreement:
    """How far a sequence agrees with itself from two places on, in constant time.

    That is the depth of the lowest common ancestor of two leaves of the
    suffix tree: the least depth that an Euler tour passes between them.
    """

    def __init__(self, word: list[int]):
        word = [*word, -1]
        start, end, children = suffix_tree(word)
        suffixes, turns = [], []
        ahead = [(0, 0, 0)]  # nodes to visit, with their depth and the least depth since the leaf before
        while ahead:
            node, depth, turn = ahead.pop()
            below = children[node]
            if below is None:
                suffixes.append(len(word) - depth)
                turns.append(turn)
                continue
            for symbol in sorted(below, reverse=True):
                child = below[symbol]
                ahead.append((child, depth + end[child] - start[child], depth))
            ahead[-1] = (*ahead[-1][:2], turn)
        self.rank = np.empty(len(word), np.int64)
        self.rank[suffixes] = np.arange(len(word))
        # Row k holds the least of each 2**k turns.
        self.least = [np.array(turns, np.int32)]
        while 2 ** len(self.least) <= len(word):
            row, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the agreement from each pair of different places."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - 2**k])
        return found


def _next_smaller(values: list[int]) -> list[int]:
    """The place of the next smaller value after each, the number of values if there is none."""
    found, open_ = [len(values)] * len(values), []
    for i, v in enumerate(values):
        while open_ and values[open_[-1]] > v:
            found[open_.pop()] = i
        open_.append(i)
    return found


def find_runs(word: list[int]) -> np.ndarray:
    """Start, length and period of every run of the sequence (symbols from 0), by start and length."""
    n = len(word)
    if n < 2:
        return np.empty((0, 3), np.int64)
    forward, backward = Agreement(word), Agreement(word[::-1])
    # The longest Lyndon word at a place ends where the next smaller suffix starts, in either order of the symbols.
    ranks = forward.rank.tolist()
    ends = np.array([_next_smaller(ranks)[:n], _next_smaller([-r for r in ranks])[:n]])
    root, begin = ends.ravel(), np.tile(np.arange(n), 2)
    begin, root = begin[root < n], root[root < n]
    period = root - begin
    left = backward(n - begin, n - root)
    length = period + left + forward(begin, root)
    return np.unique(np.stack([begin - left, length, period], axis=1)[length >= 2 * period], axis=0)


def _recurring(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that can belong to a run of ``2 * size`` words or more, and the stretch that each lies in.

    Every word of such a run lies in ``size`` consecutive words that occur in
    the run again. So words outside of all that recur in their own stretch
    are left out, and again as long as that shortens the stretches much. Equal
    hashes of different words only keep more than needed.
    """
    place, stretch = np.arange(len(words)), text
    while len(place) >= size:
        n = len(place) - size + 1
        mixed = stretch[:n].astype(np.uint64)
        for i in range(size):
            mixed = (mixed ^ words[place[i : i + n]].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        inside = np.flatnonzero(stretch[:n] == stretch[size - 1 :])
        inside = inside[np.argsort(mixed[inside], kind="stable")]
        same = mixed[inside[1:]] == mixed[inside[:-1]]
        again = inside[np.append(same, False) | np.insert(same, 0, False)] if len(inside) else inside
        edges = np.bincount(again, minlength=len(place) + 1) - np.bincount(again + size, minlength=len(place) + 1)
        kept = np.cumsum(edges[:-1]) > 0
        before = len(place)
        place, stretch = place[kept], stretch[kept]
        stretch = np.cumsum(np.append(True, (np.diff(place) > 1) | (np.diff(stretch) != 0))[: len(place)])
        if len(place) > 0.9 * before:
            return place, stretch
    return place[:0], stretch[:0]


def runs_of_texts(texts: list[list[int]], least_words: int = LEAST_WORDS) -> list[np.ndarray]:
    """The runs of ``least_words`` (2 or more) or more words in each text, by start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    words = np.concatenate([np.asarray(t, np.int64) for t in texts]) if texts else np.empty(0, np.int64)
    place, stretch = _recurring(words, np.repeat(np.arange(len(texts)), sizes), least_words // 2)
    # One sequence of all stretches, with a symbol of its own behind each.
    place, symbols = np.append(place, 0), np.append(words[place], 0)
    border = np.flatnonzero(np.diff(stretch)) + 1
    place = np.insert(place, border, 0)
    symbols = np.insert(symbols, border, words.max(initial=0) + 1 + np.arange(len(border)))
    runs = find_runs(symbols[:-1].tolist())
    runs = runs[runs[:, 1] >= least_words]
    runs[:, 0] = place[runs[:, 0]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(first + sizes, runs[:, 0], side="right")
    runs[:, 0] -= first[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts)))) if texts else []


def _searched(keys: Iterable[str], texts: Iterable[str | None], least_words: int) -> Iterator[pd.DataFrame]:
    def block() -> pd.DataFrame:
        found = runs_of_texts([t for _, _, t in held], least_words)
        rows = []
        for (key, words, _), runs in zip(held, found, strict=True):
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            rows.append((key, [tuple(r) for r in runs.tolist()], b" ".join(compress(words, kept)).decode()))
        return pd.DataFrame(rows, columns=["key", "runs", "collapsed"])

    held, size, ids = [], 0, defaultdict(count().__next__)
    for key, text in zip(keys, texts, strict=True):
        words = (text or "").encode().split()
        held.append((key, words, [ids[w] for w in words]))
        size += len(words)
        if size >= _BLOCK:
            yield block()
            held, size, ids = [], 0, defaultdict(count().__next__)
    if held:
        yield block()


def collapse_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` of each row.

    Words are parted by ASCII white space and numbered from 0. ``runs`` has
    start, length and period of every run of ``least_words`` words or more, by
    start and period. ``collapsed`` is the text with only the first period of
    each run, its words joined by single spaces. Null and empty texts have no
    runs and an empty ``collapsed``.
    """

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _searched(batch["key"], batch["text"], least_words)

    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(search, FOUND).select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "runs", "collapsed"
    )
