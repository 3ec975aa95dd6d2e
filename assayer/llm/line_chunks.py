"""Remove passages of several lines that occur in more than one place.

A passage is a run of two or more lines, so it is found by its pairs of
adjacent lines. Lines are gathered into chunks whose borders depend on the
lines themselves: a chunk ends where a rolling hash over the last line hashes
hits a fixed pattern. The same passage is therefore cut in the same way
wherever it stands, even if lines were added before it. Whole chunks are looked
up first; the pairs of those that are new, such as the chunks at a passage's
ends, are looked up one by one. The first occurrence stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.common import saved, with_group

# Lines under the rolling hash, and the mean number of lines in a chunk.
WINDOW = 2
MEAN_LINES = 4

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def chunks(text: str | None) -> Iterator[tuple[int, list[str]]]:
    """First line number and lines of each chunk of a text."""
    lines = (text or "").split("\n")
    hashes = [xxhash.xxh3_64_intdigest(line.encode()) for line in lines]
    drop, rolling, start = pow(_BASE, WINDOW, 1 << 64), 0, 0
    for i, h in enumerate(hashes):
        rolling = (rolling * _BASE + h - (hashes[i - WINDOW] * drop if i >= WINDOW else 0)) & _MASK
        if (rolling >> 32) % MEAN_LINES == 0:
            yield start, lines[start : i + 1]
            start = i + 1
    if start < len(lines):
        yield start, lines[start:]


def _name(content: bytes) -> str:
    """128 bits of SHA-256: equal names stand for equal contents."""
    return hashlib.sha256(content).hexdigest()[:32]


def _chunk_rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each chunk's pairs of adjacent lines, the last of them with the line after the chunk."""
    for batch in batches:
        rows = []
        for i, version, text in batch.itertuples(index=False):
            lines = (text or "").split("\n")
            pairs = [_name(f"{a}\n{b}".encode()) if a.strip() or b.strip() else "" for a, b in pairwise(lines)]
            for start, chunk in chunks(text):
                own = pairs[start : start + len(chunk)]
                if any(own):
                    rows.append((i, version, start, len(own), _name("".join(own).encode()), own))
        yield pd.DataFrame(rows, columns=["id", "version", "start", "n", "h", "pairs"]).astype({"id": "Int64"})


def _marked(places: DataFrame) -> DataFrame:
    """``places`` with ``again``: whether its content ``h`` stood in an earlier place that it doesn't overlap."""
    place = F.struct("id", "version", "start")
    firsts = places.groupBy("h").agg(F.min(place).alias("first"), F.count("*").alias("group_size"))
    found = with_group(places, saved(firsts.where("group_size > 1")), "h", "id")
    overlaps = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    overlaps &= F.col("start") - F.col("first.start") < 2
    again = F.col("first").isNotNull() & ~F.coalesce(overlaps, F.lit(False))
    return found.withColumn("again", again).drop("first", "group_size")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The line pairs that stood earlier: ``id``, ``version`` and ``runs`` (first line ``start``, ``n`` pairs).

    ``docs`` has ``id``, ``version`` and ``text``. Earlier is what has the
    smaller id (null before all others), then version, then line. Pairs are
    looked up one by one only where their chunk as a whole is new.
    """
    places = docs.mapInPandas(_chunk_rows, "id long, version long, start int, n int, h string, pairs array<string>")
    marked = saved(_marked(saved(places)))
    pairs = marked.where("not again").select("id", "version", F.col("start").alias("from"), F.posexplode("pairs").alias("i", "h"))
    pairs = pairs.where("h != ''").select("id", "version", (F.col("from") + F.col("i")).alias("start"), F.lit(1).alias("n"), "h")
    again = marked.drop("pairs").union(_marked(pairs).select("id", "version", "start", "n", "h", "again")).where("again")
    return again.groupBy("id", "version").agg(F.collect_set(F.struct("start", "n")).alias("runs"))


def _cut(text: str, runs: Iterable[dict]) -> tuple[str, int]:
    """The text without the lines of the given pairs, and their number. White space between them goes too."""
    lines, gone = text.split("\n"), set()
    for r in runs:
        for i in range(r["start"], r["start"] + r["n"]):
            if lines[i].strip() or lines[i + 1].strip():
                gone |= {i, i + 1}
    for a, b in pairwise(sorted(gone)):
        if b - a > 1 and not any(x.strip() for x in lines[a + 1 : b]):
            gone.update(range(a + 1, b))
    return "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)


def remove_repeated_chunks(
    docs: DataFrame, text: str = "text", key: str = "doc_id", removed: str | None = None
) -> DataFrame:
    """``docs`` without the runs of two or more lines that stand in an earlier place; every row stays.

    The first occurrence of each line always stays. A text that consists of
    repeated lines becomes empty, a null text stays null. Rows that repeat a
    key are told apart by their texts, and rows that agree in both keep equal
    texts. ``removed`` names a column to add with the number of lines that went.
    """
    version = F.xxhash64(text)
    rows = docs.select(F.col(key).cast("long").alias("id"), version.alias("version"), F.col(text).alias("text"))
    gone = repeated_passages(rows)

    @F.pandas_udf("text string, lines int")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = [(t, 0) if r is None or t is None else _cut(t, r) for t, r in zip(texts, runs, strict=True)]
        return pd.DataFrame(out, columns=["text", "lines"])

    # The columns of ``docs`` stay inside one, whatever their names are.
    doc = F.struct(*docs.columns).alias("doc")
    cleaned = docs.select(doc, F.col(key).cast("long").alias("key"), version.alias("text_version")).join(
        gone, F.col("key").eqNullSafe(F.col("id")) & (F.col("text_version") == F.col("version")), "left"
    ).select("doc", cut(F.col("doc")[text], F.col("runs")).alias("cut"))
    columns = [F.col("cut.text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns]
    return cleaned.select(*columns, *([F.col("cut.lines").alias(removed)] if removed else []))
