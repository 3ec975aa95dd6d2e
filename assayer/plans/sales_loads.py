"""Sales kept up to date from only the orders and order lines that changed.

Each load takes the source rows changed since the last one, judges them beside
what is stored and adds a folder ``load=<n>`` to each table:

* ``outcomes/<entity>``: every row with its outcome; Silver and quarantine are
  its two projections (:func:`silver`, :func:`quarantine`);
* ``waiting_lines``: all Silver lines so far whose order is not in Silver yet;
* ``order_sales``: what the load adds to each order's sales;
* ``sales_daily``: the daily totals after the load.

A load counts once its watermarks are committed, which is the last thing that
happens. What a stopped load left behind is never read, and the next load
replaces it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.rules import (
    REASONS, REJECTION_REASON, SURVIVOR, TO_SILVER, EntitySpec, mark_existing, refine,
)
from assayer.plans import jobs
from assayer.plans.bronze import COLUMNS, CUSTOMERS, KEYS, ORDER_DETAILS, ORDERS, PRODUCTS, REGIONS
from assayer.plans.gold import fact_sales
from assayer.plans.silver import Lake
from assayer.sources import control as ctl
from assayer.sources.tables import ROW_ID, read_table, write_overwrite

CHANGED = "ModifiedDate"


@dataclass(frozen=True)
class Loads:
    """The stored tables under ``root``, of which ``last`` loads are complete."""

    spark: SparkSession
    root: str
    last: int

    def store(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the next load's part of a table, replacing what a stopped load left there."""
        path = f"{self.root}/{table}/load={self.last + 1}"
        write_overwrite(rows, path)
        return read_table(self.spark, path)

    def load(self, table: str, number: int) -> DataFrame:
        return read_table(self.spark, f"{self.root}/{table}/load={number}")

    def all(self, table: str) -> DataFrame:
        """A table's rows from all complete loads."""
        return read_table(self.spark, f"{self.root}/{table}").where(F.col("load") <= self.last).drop("load")


def open_loads(spark: SparkSession, root: str) -> Loads:
    return Loads(spark, root.rstrip("/"), jobs.stored_watermark(spark, root, ORDERS)[1])


def silver(loads: Loads, entity: str) -> DataFrame:
    """The Silver orders or order lines of all complete loads."""
    return loads.all(f"outcomes/{entity}").where(F.col(TO_SILVER)).select(*COLUMNS[entity])


def quarantine(loads: Loads, entity: str) -> DataFrame:
    """The rejected orders or order lines of all complete loads, one row a reason."""
    rows = loads.all(f"outcomes/{entity}").where(F.size(REASONS) > 0)
    return rows.select(*COLUMNS[entity], F.explode(REASONS).alias(REJECTION_REASON))


def sales_daily(loads: Loads) -> DataFrame:
    """Daily totals after the last complete load, by date with NULL first."""
    return loads.load("sales_daily", loads.last).orderBy(F.col("OrderDate").asc_nulls_first())


def _changed(rows: DataFrame, loads: Loads, after: datetime | None, upto: datetime | None) -> DataFrame:
    """Rows later than ``after``, on the first load all rows; rows without a date come with the first load."""
    if loads.last:
        rows = ctl.incremental_extract(rows, CHANGED, after)
    if upto is not None:
        in_time = F.col(CHANGED) <= ctl.timestamp_literal(upto)
        rows = rows.where(in_time if loads.last else in_time | F.col(CHANGED).isNull())
    return rows


def _judge(rows: DataFrame, spec: EntitySpec, loads: Loads) -> DataFrame:
    """The outcome of each changed row.

    A key that an earlier load judged keeps its row, which is the earlier
    version; further rows with it are superseded. Only new keys are judged.
    """
    kept = [*spec.columns, SURVIVOR, REASONS, TO_SILVER]
    if not loads.last:
        return refine(rows, spec).tagged.select(*kept)
    judged = loads.all(f"outcomes/{spec.name}").where(F.col(SURVIVOR)).select(spec.key)
    # NULL keys form one group, which equality can't find.
    null_judged = not judged.where(F.col(spec.key).isNull()).isEmpty()
    rows = mark_existing(rows, spec.key, judged, spec.key, "_judged", ROW_ID)
    again = F.col("_judged").isNotNull() | (F.col(spec.key).isNull() & F.lit(null_judged))
    reason = F.array(F.lit(spec.dedup.reason)) if spec.dedup.reason else F.array().cast("array<string>")
    superseded = rows.where(again).withColumns({SURVIVOR: F.lit(False), REASONS: reason, TO_SILVER: F.lit(False)})
    return refine(rows.where(~again).drop("_judged"), spec).tagged.select(*kept).unionByName(superseded.select(*kept))


def waiting_lines(lines: DataFrame, orders: DataFrame, work: str) -> DataFrame:
    """The lines whose order is not among ``orders``; those without an OrderID wait for none.

    The missing orders are found by OrderID alone and staged under ``work``.
    They are few as a rule, and then the lines themselves are not shuffled.
    """
    missing = lines.select("OrderID").where("OrderID is not null").join(orders.select("OrderID"), "OrderID", "left_anti")
    return lines.join(read_table(lines.sparkSession, jobs.stage(missing.distinct(), work)), "OrderID", "left_semi")


def _add_sales(lake: Lake, loads: Loads) -> None:
    """Store what the load that is under way adds to the sales, and the new daily totals."""
    spark, following = loads.spark, Loads(loads.spark, loads.root, loads.last + 1)
    outcomes = following.load(f"outcomes/{ORDER_DETAILS}", following.last)
    lines = outcomes.where(F.col(TO_SILVER)).select(*COLUMNS[ORDER_DETAILS])
    if loads.last:
        lines = lines.unionByName(loads.load("waiting_lines", loads.last))
    orders = silver(following, ORDERS)
    loads.store("waiting_lines", waiting_lines(lines, orders, f"{loads.root}/_work"))

    fact = fact_sales(lines, orders, lake.silver(PRODUCTS), lake.silver(CUSTOMERS), lake.silver(REGIONS))
    added = loads.store("order_sales", fact.groupBy("OrderDate", "OrderID").agg(
        F.sum("SalesAmount").cast("decimal(31,2)").alias("Sales"), F.sum("Quantity").cast("long").alias("Quantity")
    ))
    # An order counts on its date with the first load that gives it sales.
    seen = loads.all("order_sales") if loads.last else added.limit(0)
    added = added.join(seen.select("OrderID", F.lit(0).alias("_first")).distinct(), "OrderID", "left")
    daily = added.select(
        "OrderDate", F.col("Sales").alias("TotalSales"), F.coalesce("_first", F.lit(1)).alias("TotalOrders"),
        F.col("Quantity").alias("TotalQuantity"),
    )
    if loads.last:
        daily = daily.unionByName(loads.load("sales_daily", loads.last))
    loads.store("sales_daily", daily.groupBy("OrderDate").agg(
        F.sum("TotalSales").cast("decimal(31,2)").alias("TotalSales"),
        F.sum("TotalOrders").cast("long").alias("TotalOrders"),
        F.sum("TotalQuantity").cast("long").alias("TotalQuantity"),
    ))


def changed_dates(loads: Loads) -> DataFrame:
    """The dates whose totals the last complete load added or changed, with their sales before it."""
    now = loads.load("sales_daily", loads.last)
    before = loads.load("sales_daily", loads.last - 1) if loads.last > 1 else now.limit(0)
    before = before.select(*[F.col(c).alias(f"_{c}") for c in now.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in now.columns if c != "OrderDate"]
    changed = now.join(before, F.col("OrderDate").eqNullSafe(F.col("_OrderDate")), "left").where(
        ~(same[0] & same[1] & same[2])
    )
    return changed.select(
        "OrderDate", F.coalesce("_TotalSales", F.lit(0)).cast("decimal(31,2)").alias("PreviousSales"),
        "TotalSales", "TotalOrders", "TotalQuantity",
    )


def incremental_sales_load(lake: Lake, root: str, upto: datetime | None = None) -> DataFrame:
    """Load the orders and order lines changed since the last load, and bring daily sales up to date.

    The first load takes all rows, those without a ModifiedDate included; later
    ones only rows later than the stored watermarks. With ``upto``, later rows
    are left for the next load. Regions, customers and products are refined
    whole each time. An order keeps the outcome of the load that judged it;
    a line whose order comes later counts from then on. Returns the changed dates.
    """
    spark, loads = lake.spark, open_loads(lake.spark, root)
    for entity in (REGIONS, CUSTOMERS, PRODUCTS):
        jobs.bronze_to_silver(lake, entity, root)
        lake.use_silver(entity, jobs.read_silver(spark, root, entity))
    marks = {}
    for entity in (ORDERS, ORDER_DETAILS):
        after, _ = jobs.stored_watermark(spark, root, entity)
        rows = _changed(lake.standardized(entity), loads, after, upto)
        stored = loads.store(f"outcomes/{entity}", _judge(rows, lake.spec(entity), loads))
        marks[entity] = ctl.new_watermark(stored, CHANGED, after)
    _add_sales(lake, loads)
    jobs.commit_watermarks(spark, root, marks, loads.last + 1)
    return changed_dates(open_loads(spark, root))
