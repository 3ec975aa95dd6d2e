"""Version ranking: one surviving row per key, the rest superseded.

The survivor of each key group is found with an aggregation, not a window.
``groupBy(key).agg(max(struct(order, values, row id)))`` is combined map-side,
so a key that carries a third of all rows (all NULL keys form one group) still
leaves each map task as a single small row; a window would instead sort the
whole hot group inside one task. The survivors alone are read straight from
that aggregation.

To mark the survivors among all rows, the rows are shuffled by key once, and
both ranked and marked where they arrive. Rows of frequent keys are not
shuffled: their few survivors are sent to where the rows are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.sources.tables import ROW_ID, ensure_row_id

LATEST = "latest"
EARLIEST = "earliest"
ANY = "any"

SURVIVOR = "_survivor"

# The key in a struct, which equals another even if both hold NULL.
_KEY = "_key"

# A key is frequent if it has this many rows among one in SAMPLED_ONE_IN.
FREQUENT_IN_SAMPLE = 100
SAMPLED_ONE_IN = 1000


@dataclass(frozen=True)
class Deduplicate:
    """Keep one row per ``key``.

    ``keep``: ``"latest"`` keeps the greatest ``order_by`` value with NULL
    ranking below every value; ``"earliest"`` keeps the smallest with NULL
    ranking before every value; ``"any"`` keeps an arbitrary but repeatable
    row. All NULL keys form one group. Ties go to the greatest (latest) or
    smallest (earliest, any) of the rows' other values, so the same rows
    survive however they are spread over files. Only rows that are equal in
    every column are told apart by where they are stored.

    ``reason`` is the quarantine reason for superseded rows; ``None`` drops
    them without a quarantine row.
    """

    key: str
    order_by: str | None = None
    keep: str = ANY
    reason: str | None = None

    def __post_init__(self) -> None:
        if self.keep not in (LATEST, EARLIEST, ANY):
            raise ValueError(f"unknown keep policy {self.keep!r}")
        if self.keep != ANY and self.order_by is None:
            raise ValueError(f"keep={self.keep!r} needs an order_by column")


def _best(df: DataFrame, spec: Deduplicate) -> Column:
    """The surviving row of a group as a struct, without its key."""
    order = [spec.order_by] if spec.order_by else []
    values = [c for c in df.columns if c not in (spec.key, spec.order_by, _KEY, *ROW_ID)]
    # A struct compares field by field and ranks a NULL field lowest: a missing
    # timestamp loses when the latest wins, and wins when the earliest does.
    ranked = F.struct(*order, *values, *ROW_ID)
    return (F.max(ranked) if spec.keep == LATEST else F.min(ranked)).alias("_best")


def _frequent_keys(keyed: DataFrame) -> DataFrame:
    """Keys with so many rows that one task should not get them all.

    They are looked for in a repeatable sample. That only decides where rows
    are ranked, never which one survives.
    """
    sample = keyed.where(F.pmod(F.xxhash64(*ROW_ID), F.lit(SAMPLED_ONE_IN)) == 0)
    return sample.groupBy(_KEY).count().where(F.col("count") >= FREQUENT_IN_SAMPLE).select(_KEY)


def mark_survivors(df: DataFrame, spec: Deduplicate) -> DataFrame:
    """Add a boolean ``_survivor`` column; every input row is kept."""
    df = ensure_row_id(df)
    # Ranking and marking need the same columns, so they share one shuffle.
    keyed = df.select(F.struct(spec.key).alias(_KEY), *[c for c in df.columns if c != spec.key])
    frequent = F.broadcast(_frequent_keys(keyed))

    def marked(rows: DataFrame, place) -> DataFrame:
        best = rows.groupBy(_KEY).agg(_best(rows, spec)).select(_KEY, *[F.col(f"_best.{c}").alias(f"_best{c}") for c in ROW_ID])
        same = [F.col(c) == F.col(f"_best{c}") for c in ROW_ID]
        columns = [F.col(f"{_KEY}.{c}" if c == spec.key else c).alias(c) for c in df.columns]
        return rows.join(place(best), _KEY).select(*columns, (same[0] & same[1]).alias(SURVIVOR))

    few = keyed.join(frequent, _KEY, "left_anti").repartition(_KEY)
    many = keyed.join(frequent, _KEY, "left_semi")
    return marked(few, lambda best: best).unionByName(marked(many, F.broadcast))


def keep_one(df: DataFrame, spec: Deduplicate) -> DataFrame:
    """Only the surviving row of each key."""
    df = ensure_row_id(df)
    return df.groupBy(spec.key).agg(_best(df, spec)).select(spec.key, "_best.*").select(*df.columns)


def superseded(df: DataFrame, spec: Deduplicate) -> DataFrame:
    """Every row except the survivor of its key."""
    return mark_survivors(df, spec).where(~F.col(SURVIVOR)).drop(SURVIVOR)
