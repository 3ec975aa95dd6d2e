"""Exact deduplication by naming blocks.

Texts are cut into blocks of fixed size. Distinct blocks are sorted and their
places become integer names, so two blocks have one name exactly when their
bytes agree. Then adjacent names are paired and the distinct pairs named in
the same way, which halves the number of names in a text each time, until each
text has one name: its identity.

Blocks are sorted by hash first and by content where hashes agree. The
contents are compared once; everything after that handles integers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.common import lower_ascii, saved, with_group

BLOCK_BYTES = 1 << 14

# Names are sorted in this many ranges side by side; each range has names of its own.
_RANGES = 1 << 14
_RANGE_NAMES = 1 << 44


def name_distinct(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct combinations of the integer ``columns``, each with its ``name`` and ``group_size``."""
    distinct = rows.groupBy(*columns).agg(F.count("*").alias("group_size"))
    span = F.pmod(F.xxhash64(*columns), F.lit(_RANGES))
    place = F.row_number().over(Window.partitionBy("span").orderBy(*columns))
    return distinct.withColumn("span", span).withColumn("name", F.col("span") * _RANGE_NAMES + place).drop("span")


def _with_names(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with a ``name`` in place of the ``columns``."""
    key = F.concat_ws(":", *columns)
    names = saved(name_distinct(rows, columns).select(key.alias("named"), "name", "group_size"))
    return with_group(rows.withColumn("named", key), names, "named", "id").drop("named", "group_size", *columns)


def _blocks(docs: DataFrame, block_bytes: int, block_hash: Callable[[str], Column]) -> DataFrame:
    """The blocks of each text, numbered by ``at``; an empty text is one empty block."""
    size = F.greatest(F.lit(1), F.octet_length("data"))
    return (
        docs.withColumn("blocks", F.ceil(size / block_bytes).cast("int"))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("block", F.substring("data", F.col("at") * block_bytes + 1, F.lit(block_bytes)))
        .select("id", "text_sha256", "blocks", "at", "block", block_hash("block").alias("h"))
    )


def text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, block_hash: Callable[[str], Column] = F.xxhash64
) -> DataFrame:
    """``id``, ``text_sha256``, ``blocks`` and ``name`` of each row of ``docs`` (``id``, ``text_sha256``, ``data``).

    Two rows have equal ``blocks`` and ``name`` exactly when their ``data``
    agree. Equal rows may come back as one.
    """
    blocks = _blocks(docs, block_bytes, block_hash)
    # Byte comparison: different contents that share a hash, if any, are told apart by their order.
    clashes = saved(blocks.select("h", "block").distinct().groupBy("h").count().where("count > 1").select("h"))
    rows = blocks.drop("block").withColumn("content", F.lit(0))
    if not clashes.isEmpty():
        order = F.dense_rank().over(Window.partitionBy("h").orderBy("block"))
        apart = blocks.join(clashes, "h").withColumn("content", order).drop("block")
        rows = rows.join(clashes, "h", "anti").unionByName(apart)
    named = _with_names(saved(rows), ["h", "content"])

    done = []
    while True:
        named = saved(named)
        # At each level a text of n names has n / 2 left, rounded up.
        left = F.ceil(F.col("blocks") / (1 << len(done)))
        done.append(named.where(left == 1).select("id", "text_sha256", "blocks", "name"))
        pairs = (
            named.where(left > 1)
            .groupBy("id", "text_sha256", "blocks", F.floor(F.col("at") / 2).alias("at"))
            .agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(0)).alias("second"),
            )
        )
        pairs = saved(pairs)
        if pairs.isEmpty():
            return reduce(DataFrame.union, done)
        named = _with_names(pairs, ["first", "second"])


def exact_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when they agree after lower-casing A-Z; null counts as
    empty. Of a group, the row with the largest ``key`` stays. Returns ``key``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    lower-cased text). Rows that repeat a key and a text are all counted, and
    all kept if their key is the largest.
    """
    data = F.encode(F.coalesce(lower_ascii(text), F.lit("")), "UTF-8")
    hashed = docs.select(F.col(key).alias("id"), data.alias("data")).withColumn("text_sha256", F.sha2("data", 256))
    names = text_identities(hashed, block_bytes)
    identity = F.concat_ws(":", "blocks", "name").alias("identity")
    # Rows that repeat a key are looked up by their text's hash as well, and each keeps its place in the result.
    repeats = hashed.groupBy("id", "text_sha256").agg(F.count("*").alias("repeats"))
    rows = saved(
        names.select("id", "text_sha256", identity)
        .distinct()
        .withColumnsRenamed({"id": "_id", "text_sha256": "_sha"})
        .join(repeats, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha")))
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
        .select("id", "text_sha256", "identity")
    )
    groups = rows.groupBy("identity").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return with_group(rows, saved(groups), "identity", "id").select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
