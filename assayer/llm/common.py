"""Helpers shared by the text operators: work tables, hot keys, word shingles, components."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.session import checkpoint_dir

# A key is hot when it holds more than one in HOT_SHARE rows, so there are fewer than HOT_SHARE hot keys.
HOT_SHARE = 1000

SHINGLE_WORDS = 5

# Texts are split into words a window of this many bytes at a time.
_WINDOW = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, which cuts its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def hot_keys(rows: DataFrame, key: str, above: int = 0) -> DataFrame:
    """The keys that hold more than one in ``HOT_SHARE`` rows, and more than ``above``, by a sketch over all rows.

    Returns one column named ``key`` with about ``HOT_SHARE`` rows at most, so
    the result can be broadcast whatever the size of ``rows``.
    """
    sketch = F.expr(f"approx_top_k({key}, {HOT_SHARE}, {16 * HOT_SHARE})")
    return saved(
        rows.agg(sketch.alias("top"), F.count(key).alias("n"))
        .select(F.explode("top").alias("top"), "n")
        .where((F.col("top.count") * HOT_SHARE > F.col("n")) & (F.col("top.count") > above))
        .select(F.col("top.item").alias(key))
    )


def with_first(rows: DataFrame, key: str, hot: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``first_<column>``: the smallest ``columns`` among all rows with the same key.

    Returns ``key``, the ``columns`` and their firsts; none may be null. The
    few ``hot`` keys are aggregated where their rows lie; only the other keys
    are gathered and sorted.
    """
    rows, hot = rows.select(key, *columns), F.broadcast(hot)
    cold = rows.join(hot, key, "left_anti")
    warm = rows.join(hot, key, "left_semi")
    firsts = warm.groupBy(key).agg(F.min(F.struct(*columns)).alias("first"))
    warm = warm.join(F.broadcast(firsts), key).select(key, *columns, *[F.col("first")[c].alias(f"first_{c}") for c in columns])
    return with_first_by_sort(cold, key, columns).union(warm)


def with_first_by_sort(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """As :func:`with_first`, for rows without hot keys."""
    rows = rows.select(key, *columns)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join([f"{c} {k}" for c, k in kinds.items()] + [f"first_{c} {kinds[c]}" for c in columns])
    return rows.repartition(key).sortWithinPartitions(key, *columns).mapInArrow(_firsts, schema)


def _firsts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by their first column, with the other columns of the first row that has the same value."""
    held = None  # the first row of the last run of equal values
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        key = table.column(0).to_numpy()
        first = np.arange(len(key))
        first[1:][key[1:] == key[:-1]] = 0
        first = np.maximum.accumulate(first)
        firsts = table.take(pa.array(first))
        for i, name in enumerate(table.column_names[1:], 1):
            table = table.append_column(f"first_{name}", firsts.column(i))
        yield from table.slice(held is not None).combine_chunks().to_batches()
        held = firsts.slice(len(key) - 1).to_batches()[0]


def sorted_set(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.insert(values[1:] != values[:-1], 0, True)] if len(values) else values


def with_group(rows: DataFrame, groups: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left-join each row to the one row of ``groups`` that has its key.

    ``groups`` has ``key``, ``group_size`` (the number of rows in the group)
    and further columns. Groups that hold more than one in ``HOT_SHARE`` rows
    are broadcast (there are fewer than ``HOT_SHARE`` of them); their rows are
    then spread by ``spread_by`` through the join that serves all others.
    """
    values = [c for c in groups.columns if c != key]
    n = groups.agg(F.sum("group_size")).first()[0] or 0
    hot = groups.where(F.col("group_size") * HOT_SHARE > n)
    rows = rows.join(
        F.broadcast(hot.select(F.col(key).alias("_hot"), F.struct(*values).alias("_hot_values"))),
        F.col(key) == F.col("_hot"),
        "left",
    )
    kind = groups.schema[key].dataType
    probe = F.when(F.col("_hot").isNull(), F.col(key)).otherwise(F.xxhash64(spread_by).cast(kind))
    cold = groups.where(F.col("group_size") * HOT_SHARE <= n)
    rows = rows.withColumn("_probe", probe).join(
        cold.select(F.col(key).alias("_cold"), F.struct(*values).alias("_cold_values")),
        F.col("_probe") == F.col("_cold"),
        "left",
    )
    found = F.coalesce("_hot_values", "_cold_values")
    return rows.select(
        *[c for c in rows.columns if not c.startswith(("_hot", "_cold", "_probe"))],
        *[found[c].alias(c) for c in values],
    )


def lower_ascii(text: str | Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in lower case (A-Z only), in lists of bounded size."""
    data = (text or "").encode()
    at = 0
    while at < len(data):
        gap = _SPACE.search(data, at + _WINDOW)
        end = gap.start() if gap else len(data)
        yield data[at:end].lower().split()
        at = end


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order."""
    parts = [np.fromiter(map(xxhash.xxh3_64_intdigest, w), np.uint64, len(w)) for w in words(text)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words; a shorter text is one run, an empty one none."""
    size = min(size, len(hashes))
    if size == 0:
        return np.empty(0, np.uint64)
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + n]) * _ODD
        out ^= out >> np.uint64(29)
    return out


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (columns ``a`` and ``b``) between integer nodes.

    Returns ``node`` and ``component``, the smallest node it can reach, for
    every node that reaches a smaller one. Alternates between hanging each
    node's larger neighbours, and then its smaller ones, on the smallest
    neighbour, until every component is a star.
    """
    pairs = saved(_falling(links))
    seen = None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        both = pairs.union(pairs.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        larger = pairs.select(F.col("b").alias("hub"), F.col("a").alias("v")).join(
            least.withColumnRenamed("a", "hub"), "hub"
        )
        # A node's own smallest neighbour is kept too, or nodes without larger neighbours would lose their links.
        pairs = saved(_falling(larger.select("v", "least").union(least.select("a", "least"))))
        least = saved(pairs.groupBy("a").agg(F.min("b").alias("least")))
        smaller = pairs.join(least, "a").select("b", "least")
        pairs = saved(_falling(smaller.union(least.select("a", "least"))))


def _falling(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    a, b = links.columns
    return (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )
