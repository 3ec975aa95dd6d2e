"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents. A document's virtual finish
time is the number of words its source has queued up to its end, divided by
the source's target. Serving all queues in order of that time gives every
source its share throughout the mix, so any prefix of the mix is balanced
too. The mix ends at the word budget; the document that its source's target
runs through is cut there.

Everything is built-in DataFrame functions. Running totals are taken in two
steps, over buckets and then inside them, so no task needs a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3

# Rows that share a bucket when running totals are taken.
_BUCKET_ROWS = 2000


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Words that each source is to give to a mix as large as all sources together.

    Sources take the weights in turn, in code point order with null last. A
    target stops at ``max_repeats`` times its source's size and the excess
    goes to the others by weight. Sources are sorted by the level at which
    they are full, which gives the final level in one pass.

    ``sizes`` has ``source`` and ``size``; the result has one row per source
    with ``source_size`` and ``target``. Its windows hold one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    everything = Window.partitionBy(F.lit(0))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    so_far = filling.rowsBetween(Window.unboundedPreceding, 0)
    cap = F.col("source_size") * float(max_repeats)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.col("all_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("cap", cap)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything).cast("double"))
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("level", level)
        # Sources are full, in this order, up to the first one above the level; that level holds from there on.
        .withColumn("final", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), True).over(so_far))
        .select(
            "source",
            "source_size",
            F.coalesce(F.col("final") * F.col("weight"), F.col("cap")).alias("target"),
        )
    )


def running_total(rows: DataFrame, value: str, position: str, order: list[str], keys: list[str]) -> DataFrame:
    """Add ``total``: the sum of ``value`` up to and including each row.

    ``position`` is a column in [0, 1) that orders the rows up to ties, which
    ``order`` settles. Rows are cut into buckets by position; each bucket
    starts from the sum of those before it.
    """
    buckets = 1 + rows.count() // _BUCKET_ROWS
    # Buckets are summed in shelves of about the square root of their number, so neither step has a long window.
    shelf_size = 1 + int(buckets**0.5)
    rows = rows.withColumn("bucket", F.floor(F.col(position) * buckets)).withColumn(
        "shelf", F.floor(F.col("bucket") / shelf_size)
    )
    sums = rows.groupBy(*keys, "shelf", "bucket").agg(F.sum(value).alias("total"))
    earlier = (Window.unboundedPreceding, -1)
    shelves = (
        sums.groupBy(*keys, "shelf")
        .agg(F.sum("total").alias("total"))
        .select(
            *[F.col(k).alias(f"_{k}") for k in keys],
            F.col("shelf").alias("_shelf"),
            F.sum("total").over(Window.partitionBy(*keys, F.lit(0)).orderBy("shelf").rowsBetween(*earlier)).alias("shelf_start"),
        )
    )
    same_keys = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    starts = sums.join(shelves, [*same_keys, F.col("shelf") == F.col("_shelf")]).select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("bucket").alias("_bucket"),
        (
            F.coalesce("shelf_start", F.lit(0))
            + F.coalesce(
                F.sum("total").over(Window.partitionBy(*keys, "shelf").orderBy("bucket").rowsBetween(*earlier)), F.lit(0)
            )
        ).alias("start"),
    )
    inside = Window.partitionBy(*keys, "bucket").orderBy(position, *order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(starts, [*same_keys, F.col("bucket") == F.col("_bucket")])
        .withColumn("total", F.col("start") + F.sum(value).over(inside))
        .drop("shelf", "bucket", "start", "_bucket", *[f"_{k}" for k in keys])
    )


def mix_queue(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 42
) -> DataFrame:
    """The mix as a queue: one row for each time that a document is used.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words); other columns
    are ignored and a null size is 0. ``turn`` counts a document's uses from
    0, ``taken`` is the words used in that turn and ``finish`` (0 to 1) orders
    the mix. A document that the mix leaves out keeps one row with ``taken`` 0
    and a null ``finish``. Rows that repeat a ``doc_id`` queue separately.
    """
    sizes = saved(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes, weights, max_repeats)
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    place = F.xxhash64("doc_id", "size", F.lit(seed)).bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40)
    queued = running_total(sizes.withColumn("place", place), "size", "place", ["doc_id"], ["source"])
    # targets has one row per source, no more than the mix has shares to set.
    queued = queued.join(
        F.broadcast(targets.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))
    )
    before = F.col("turn") * F.col("source_size") + F.col("total") - F.col("size")
    left = F.round("target").cast("long") - before
    uses = (
        queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("taken", F.greatest(F.lit(0), F.least("size", left)))
        .withColumn("finish", F.when(F.col("taken") > 0, (before + F.col("taken")) / F.col("target")))
        .where((F.col("taken") > 0) | (F.col("turn") == 0))
        .withColumn("at", F.coalesce("finish", "place"))
        .drop("total")
    )
    served = running_total(saved(uses), "taken", "at", ["source", "turn", "doc_id"], [])
    over = F.greatest(F.lit(0), F.col("total") - budget)
    return served.withColumn("taken", F.greatest(F.lit(0), F.col("taken") - over)).select(
        "doc_id", "source", "size", "source_size", "target", "turn", "taken", "finish"
    )


def mix_shares(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 42
) -> DataFrame:
    """Words that the mix takes from each document, all its turns together.

    One row per row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``. Rows that agree in the first
    three share their words evenly.
    """
    rows = F.count_if(F.col("turn") == 0)
    per_doc = (
        mix_queue(docs, weights, max_repeats, seed)
        .groupBy("doc_id", "source", "size", "source_size", "target")
        .agg(F.sum("taken").alias("all_taken"), rows.alias("rows"))
    )
    row = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows")))
    share = F.floor(F.col("row") * F.col("all_taken") / F.col("rows")) - F.floor(
        (F.col("row") - 1) * F.col("all_taken") / F.col("rows")
    )
    return per_doc.withColumn("row", row).select(
        "doc_id", "source", "size", "source_size", "target", share.cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document is repeated as often as the mix uses it; a last, partial use
    keeps the text's first words. ``docs`` has ``doc_id``, ``source`` and
    ``text``. Rows without words carry nothing to a mix and are left out.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    uses = (
        mix_shares(sized, weights, max_repeats)
        .where("taken > 0")
        .groupBy("doc_id", "source")
        .agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    )
    whole = F.floor(F.col("taken") / F.col("size"))
    rest = F.col("taken") % F.col("size")
    words = F.array_repeat(F.lit(-1).cast("long"), whole.cast("int"))
    words = F.when(rest > 0, F.array_append(words, rest)).otherwise(words)
    # The columns of ``docs`` stay inside one, whatever their names are.
    same = F.col("doc")["doc_id"].eqNullSafe(F.col("doc_id")) & F.col("doc")["source"].eqNullSafe(F.col("source"))
    copies = docs.select(F.struct(*docs.columns).alias("doc")).join(uses, same).select(
        "doc", F.col("doc")["text"].alias("text"), F.explode(words).alias("words")
    )
    text = F.when(F.col("words") < 0, F.col("text")).otherwise(first_words("text", "words"))
    return copies.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def first_words(text: str, n: str) -> Column:
    """The text up to the end of its ``n``-th word."""
    gap = r"[\x20\x09-\x0D]+"
    trimmed = F.regexp_replace(text, "^" + gap, "")
    # The last part of a split with a limit is all that follows.
    parts = F.split(trimmed, gap, F.col(n).cast("int") + 1)
    follows = F.when(F.size(parts) > F.col(n), F.length(F.element_at(parts, -1))).otherwise(0)
    return F.regexp_replace(F.left(trimmed, F.length(trimmed) - follows), gap + "$", "")
