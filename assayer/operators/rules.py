"""Data-quality rules and the one-pass ``refine`` operator.

A table is refined in a single plan instead of one branch per rule:

1. rank versions once (:mod:`assayer.operators.dedup`);
2. left-join each parent key set, made distinct first, as an existence marker;
3. evaluate every rule into a verdict column and an ordered array of reasons;
4. derive Silver, quarantine, dropped rows and the row ledger from that one
   tagged frame.

Each raw row ends in exactly one outcome, with precedence quarantined, then
dropped, then valid, so the ledger always balances.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.operators.dedup import SURVIVOR, Deduplicate, mark_survivors
from assayer.sources.tables import ROW_ID, ensure_row_id, read_table, write_overwrite

QUARANTINE = "quarantine"
DROP = "drop"

PASS = "pass"

REASONS = "_reasons"
TO_SILVER = "_to_silver"
REJECTION_REASON = "RejectionReason"


@dataclass(frozen=True, eq=False)
class Check:
    """A row predicate.

    ``violated`` builds a Column that is true when the row breaks the rule.
    When it evaluates to NULL (for example ``Quantity <= 0`` on a NULL
    quantity), ``unknown`` decides: ``"pass"`` treats the row as fine,
    ``"drop"`` keeps it out of Silver without a quarantine row.
    ``action`` is what a violation does: ``"quarantine"`` with ``reason``, or
    ``"drop"`` silently.
    """

    reason: str
    violated: Callable[[], Column]
    unknown: str = PASS
    action: str = QUARANTINE


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """The row's ``column`` must equal some ``parent_column`` value of ``parent``.

    A NULL foreign key never has a parent, so it violates the rule.
    """

    reason: str
    column: str
    parent: DataFrame
    parent_column: str
    action: str = QUARANTINE


Rule = Check | ForeignKey


@dataclass(frozen=True, eq=False)
class EntitySpec:
    """How one raw entity table is refined.

    ``columns``: the standardized columns, in output order.
    ``reasons``: ``"all"`` gives one quarantine row per failed rule,
    ``"first"`` one row with the first failed rule's reason.
    ``keep_failed_null_key``: Silver excludes failing rows by their key, so a
    failing row whose key is NULL (which equals nothing) stays in Silver as
    well as in quarantine.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    dedup: Deduplicate | None = None
    rules: tuple[Rule, ...] = field(default_factory=tuple)
    reasons: str = "all"
    keep_failed_null_key: bool = False


def verdict_column(i: int) -> str:
    return f"_v{i}"


@dataclass(eq=False)
class Refined:
    """A tagged frame holding every raw row with its outcome."""

    spec: EntitySpec
    tagged: DataFrame

    @property
    def silver(self) -> DataFrame:
        return self.tagged.where(F.col(TO_SILVER)).select(*self.spec.columns)

    @property
    def quarantine(self) -> DataFrame:
        return self.tagged.where(F.size(REASONS) > 0).select(
            *self.spec.columns, F.explode(REASONS).alias(REJECTION_REASON)
        )

    @property
    def dropped(self) -> DataFrame:
        return self.tagged.where((F.size(REASONS) == 0) & ~F.col(TO_SILVER)).select(
            *self.spec.columns
        )

    def verdict(self, reason: str) -> Column:
        """True for surviving rows that break the rule named ``reason``."""
        for i, rule in enumerate(self.spec.rules):
            if rule.reason == reason:
                return F.coalesce(F.col(verdict_column(i)), F.lit(False)) & F.col(SURVIVOR)
        raise KeyError(reason)

    def ledger(self) -> DataFrame:
        """One row: BronzeRows, QuarantineRows, QuarantinedRows, ValidRows, DroppedRows, SilverRows."""
        quarantined = F.size(REASONS) > 0
        return self.tagged.agg(
            F.count(F.lit(1)).alias("BronzeRows"),
            F.coalesce(F.sum(F.size(REASONS)), F.lit(0)).cast("long").alias("QuarantineRows"),
            F.count_if(quarantined).alias("QuarantinedRows"),
            F.count_if(~quarantined & F.col(TO_SILVER)).alias("ValidRows"),
            F.count_if(~quarantined & ~F.col(TO_SILVER)).alias("DroppedRows"),
            F.count_if(F.col(TO_SILVER)).alias("SilverRows"),
        ).select(F.lit(self.spec.name).alias("TableName"), "*")

    def stored(self, path: str) -> Refined:
        """The same outcomes read from ``path``, where they are written first, for taking several tables from them."""
        write_overwrite(self.tagged.drop(*ROW_ID), path)
        return Refined(self.spec, read_table(self.tagged.sparkSession, path))


# Different values of the join's second key in mark_existing, which moves with each row; so few take about one byte.
PLACES = 256


def mark_existing(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``name``: True where ``parent`` has the row's value, else NULL.

    A value may be shared by a large part of the rows, and so may NULL, which
    an outer join gathers too. Rows without a value are spread by their
    ``spread_by`` values. Rows with a frequent value are split by adaptive
    execution, which then copies only the parent keys of that partition. It
    can do so only if both sides come straight from a shuffle, so the join's
    second key, a short hash of the value, parts them anew after the distinct.
    """

    def place(*columns) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(PLACES)).cast("int")

    # Distinct parent keys: the join can only mark, never multiply rows.
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    keys = keys.select("_pk", place(F.col("_pk").cast("string")).alias("_pk_place"), F.lit(True).alias(name))
    row_place = F.when(F.col(column).isNull(), place(*spread_by)).otherwise(place(F.col(column).cast("string")))
    match = (F.col(column) == F.col("_pk")) & (F.col("_place") == F.col("_pk_place"))
    return df.withColumn("_place", row_place).join(keys, match, "left").drop("_pk", "_pk_place", "_place")


def _existence_markers(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a marker for each foreign key: whether its parent has the row's value."""
    for i, rule in enumerate(rules):
        if not isinstance(rule, ForeignKey):
            continue
        df = mark_existing(df, rule.column, rule.parent, rule.parent_column, f"_m{i}", ROW_ID)
    return df


def refine(df: DataFrame, spec: EntitySpec) -> Refined:
    """Tag every row of a standardized table with its outcome under ``spec``."""
    df = ensure_row_id(df)
    if spec.dedup is not None:
        df = mark_survivors(df, spec.dedup)
    else:
        df = df.withColumn(SURVIVOR, F.lit(True))
    df = _existence_markers(df, spec.rules)

    verdicts: dict[str, Column] = {}
    for i, rule in enumerate(spec.rules):
        if isinstance(rule, ForeignKey):
            verdicts[verdict_column(i)] = F.col(f"_m{i}").isNull()
        else:
            verdicts[verdict_column(i)] = rule.violated()
    df = df.withColumns(verdicts)

    survivor = F.col(SURVIVOR)
    failed = [
        F.when(F.col(verdict_column(i)), F.lit(rule.reason))
        for i, rule in enumerate(spec.rules)
        if rule.action == QUARANTINE
    ]
    survivor_reasons = (
        F.filter(F.array(*failed), lambda r: r.isNotNull()) if failed else F.array().cast("array<string>")
    )
    if spec.reasons == "first":
        survivor_reasons = F.slice(survivor_reasons, 1, 1)
    loser_reasons = (
        F.array(F.lit(spec.dedup.reason))
        if spec.dedup is not None and spec.dedup.reason is not None
        else F.array().cast("array<string>")
    )
    reasons = F.when(survivor, survivor_reasons).otherwise(loser_reasons)

    drop_terms = [F.lit(False)]
    for i, rule in enumerate(spec.rules):
        v = F.col(verdict_column(i))
        if rule.action == DROP:
            drop_terms.append(F.coalesce(v, F.lit(False)))
        if isinstance(rule, Check) and rule.unknown == DROP:
            drop_terms.append(v.isNull())
    dropped = survivor & _any(drop_terms)

    df = df.withColumn(REASONS, reasons)
    passes = F.size(REASONS) == 0
    if spec.keep_failed_null_key:
        passes = passes | F.col(spec.key).isNull()
    df = df.withColumn(TO_SILVER, survivor & ~dropped & passes)
    keep = list(spec.columns) + [c for c in ROW_ID] + [SURVIVOR, REASONS, TO_SILVER]
    keep += [verdict_column(i) for i in range(len(spec.rules))]
    return Refined(spec, df.select(*keep))


def _any(terms: Sequence[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out
