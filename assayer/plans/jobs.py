"""Jobs that write the lake: refinement, Gold build, full refresh, merges.

Every job writes with overwrite semantics from deterministic plans, so
rerunning a job after a stop rewrites the same tables. A job that replaces a
table it also reads first writes the new contents to a staging folder and
then copies them in, recording the pending copy so that a restart finishes
it instead of reading a half-written table.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.profile import union_all
from assayer.operators.rules import REJECTION_REASON, Refined, refine
from assayer.plans import bronze, checks
from assayer.plans import silver as sv
from assayer.plans.bronze import COLUMNS, CUSTOMERS, ENTITIES, ORDER_DETAILS, ORDERS, PRODUCTS, REGIONS
from assayer.plans.gold import (
    CUSTOMER_360, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, FACT_SALES, GOLD_TABLES, SALES_DAILY,
    customer_360, customer_sales, dim_customer, dim_product, dim_region, fact_sales, sales_daily,
)
from assayer.plans.silver import Lake
from assayer.session import new_work_root
from assayer.sources import control as ctl
from assayer.sources.tables import path_exists, read_table, table_path, write_merge_schema, write_overwrite

log = logging.getLogger(__name__)

SILVER = "silver"
QUARANTINE = "quarantine"
GOLD = "gold"
BRONZE = "bronze"

# Folder name of each entity's table inside the silver and quarantine layers.
TABLE_FOLDERS = {
    REGIONS: "regions",
    CUSTOMERS: "customers",
    PRODUCTS: "products",
    ORDERS: "orders",
    ORDER_DETAILS: "order_details",
}

# Gold tables whose stored schema may gain columns on write.
EVOLVING = (DIM_CUSTOMER, CUSTOMER_360)

LEDGER_SCHEMA = "TableName string, BronzeRows bigint, QuarantinedRows bigint, ValidRows bigint, DroppedRows bigint"


def silver_path(root: str, entity: str) -> str:
    return table_path(root, SILVER, TABLE_FOLDERS[entity])


def quarantine_path(root: str, entity: str) -> str:
    return table_path(root, QUARANTINE, TABLE_FOLDERS[entity])


def gold_path(root: str, name: str) -> str:
    return table_path(root, GOLD, name)


def read_silver(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return read_table(spark, silver_path(root, entity)).select(*COLUMNS[entity])


@dataclass
class RefineResult:
    """The ledger row of one refinement and the validation of its stored Silver."""

    ledger: DataFrame
    validation: DataFrame


def bronze_to_silver(lake: Lake, entity: str, root: str) -> RefineResult:
    """Refine one entity: write Silver and quarantine, then re-read and validate.

    The outcomes are written to the shared work folder once, and the three
    outputs are taken from there; the ledger comes back as one small row.
    """
    spark = lake.spark
    refined = lake.refined(entity).stored(new_work_root(spark, "outcomes"))
    write_overwrite(refined.silver, silver_path(root, entity))
    if entity != REGIONS:
        write_overwrite(refined.quarantine, quarantine_path(root, entity))
    row = refined.ledger().select("TableName", "BronzeRows", "QuarantinedRows", "ValidRows", "DroppedRows").first()
    ledger = spark.createDataFrame([tuple(row)], LEDGER_SCHEMA)
    stored = read_silver(spark, root, entity)
    validation = checks.validate(lake, entity, stored)
    log.info("%s validation: %s", entity, validation.first().asDict())
    return RefineResult(ledger, validation)


def refine_all(lake: Lake, root: str) -> dict[str, RefineResult]:
    """The five refinements in dependency order (customers before orders).

    Orders are checked against the stored Silver customers, as a separate job
    would see them.
    """
    results = {}
    for entity in (REGIONS, CUSTOMERS, PRODUCTS):
        results[entity] = bronze_to_silver(lake, entity, root)
    lake.use_silver(CUSTOMERS, read_silver(lake.spark, root, CUSTOMERS))
    for entity in (ORDERS, ORDER_DETAILS):
        results[entity] = bronze_to_silver(lake, entity, root)
    return results


def gold_layer_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the six Gold tables from the stored Silver tables and write them.

    The fact is written first and its summaries are aggregated from the
    written fact, and customer_360 from the written dimension, so no plan
    recomputes the five-table join. dim_customer and customer_360 may gain
    columns on write. Returns the recounted rows of each written table.
    """
    s = {e: read_silver(spark, root, e) for e in ENTITIES}
    write_overwrite(
        fact_sales(s[ORDER_DETAILS], s[ORDERS], s[PRODUCTS], s[CUSTOMERS], s[REGIONS]),
        gold_path(root, FACT_SALES),
    )
    write_merge_schema(spark, dim_customer(s[CUSTOMERS], s[REGIONS]), gold_path(root, DIM_CUSTOMER))
    write_overwrite(dim_product(s[PRODUCTS]), gold_path(root, DIM_PRODUCT))
    write_overwrite(dim_region(s[REGIONS]), gold_path(root, DIM_REGION))
    fact = read_table(spark, gold_path(root, FACT_SALES))
    write_overwrite(sales_daily(fact), gold_path(root, SALES_DAILY))
    dim = read_table(spark, gold_path(root, DIM_CUSTOMER)).select(
        "CustomerID", "CustomerName", "Email", "RegionID", "RegionName", "Country", "SignupDate", "ModifiedDate"
    )
    write_merge_schema(spark, customer_360(dim, customer_sales(fact)), gold_path(root, CUSTOMER_360))
    return record_counts(spark, [(GOLD, name, gold_path(root, name)) for name in GOLD_TABLES]).select(
        "TableName", "RecordCount"
    )


def record_counts(spark: SparkSession, tables: list[tuple[str, str, str]]) -> DataFrame:
    """Row counts of stored tables as (Layer, TableName, RecordCount)."""
    return union_all([
        read_table(spark, path).agg(F.count(F.lit(1)).alias("RecordCount")).select(
            F.lit(layer).alias("Layer"), F.lit(name).alias("TableName"), "RecordCount"
        )
        for layer, name, path in tables
    ])


# ------------------------------------------------------------- full refresh


class StageLog:
    """Completion records of one multi-stage run, kept under the tables' root.

    A stage's report is written once its tables are committed; a restarted
    run reads the report back and skips the stage.
    """

    def __init__(self, spark: SparkSession, root: str, run: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/_stages/{run}"

    def done(self, stage: str) -> DataFrame | None:
        path = f"{self.root}/{stage}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.parquet(path)

    def record(self, stage: str, report: DataFrame) -> DataFrame:
        path = f"{self.root}/{stage}"
        report.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def full_refresh(
    spark: SparkSession, control: DataFrame, source_root: str, root: str, as_of: date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest, refine the five entities and build Gold, with one run date.

    Returns (Layer, TableName, RecordCount) for every written table. Each call
    is a new run over the sources as they are. To resume a run that was
    stopped, give it the same ``run_id`` and ``as_of`` both times; its
    finished stages are then not redone.
    """
    as_of = as_of or date.today()
    stages = StageLog(spark, root, f"{run_id or uuid.uuid4().hex}-{as_of}")
    ingest = stages.done("ingest")
    if ingest is None:
        landed = ctl.metadata_ingest(spark, control, source_root, root)
        ingest = stages.record("ingest", landed.select(
            F.lit(BRONZE).alias("Layer"), "TableName", F.col("RowsLanded").alias("RecordCount"), "TargetPath"
        ))
    targets = {r["TableName"]: r["TargetPath"] for r in ingest.select("TableName", "TargetPath").collect()}
    missing = [e for e in ENTITIES if e not in targets]
    if missing:
        raise ValueError(f"the control table lands no active source for {missing}")
    lake = Lake(spark, root, as_of, raw_paths={e: f"{root.rstrip('/')}/{targets[e]}" for e in ENTITIES})

    refined = stages.done("refine")
    if refined is None:
        refine_all(lake, root)
        tables = [(SILVER, e, silver_path(root, e)) for e in ENTITIES]
        tables += [(QUARANTINE, e, quarantine_path(root, e)) for e in ENTITIES if e != REGIONS]
        refined = stages.record("refine", record_counts(spark, tables))

    gold = stages.done("gold")
    if gold is None:
        built = gold_layer_build(spark, root)
        gold = stages.record("gold", built.select(F.lit(GOLD).alias("Layer"), "TableName", "RecordCount"))

    return union_all([ingest.select("Layer", "TableName", "RecordCount"), refined, gold])


def csv_extracts_to_gold(
    spark: SparkSession, extracts: str, root: str, as_of: date | None = None, run_id: str | None = None
) -> DataFrame:
    """Refine the five entities from header CSV files in ``extracts``, build Gold and return the daily sales.

    Each entity's folder is named as its raw table, ``<table>.csv``. The files
    land as text and each value is typed from its own text, whatever other
    rows hold. Runs resume as in :func:`full_refresh`.
    """
    control = ctl.control_table(spark, [
        (e, "CSV", f"{bronze.RAW_TABLES[e]}.csv", None, f"{BRONZE}/{TABLE_FOLDERS[e]}", "Full", True) for e in ENTITIES
    ])
    full_refresh(spark, control, extracts, root, as_of, run_id)
    return read_table(spark, gold_path(root, SALES_DAILY)).orderBy(F.col("OrderDate").asc_nulls_first())


# -------------------------------------------------------- schema evolution


def evolve_customer_360_schema(spark: SparkSession, lake: Lake, path: str) -> DataFrame:
    """Write customer_360, then replace it with a changed column set.

    The second write lacks SignupDate and adds Segment; the stored schema
    keeps SignupDate (now NULL) and gains Segment at the end.
    """
    from assayer.plans.gold import Gold

    c360 = Gold(lake).store_fact(f"{new_work_root(spark, 'fact')}/fact_sales").customer_360()
    write_overwrite(c360, path)
    second = c360.drop("SignupDate").withColumn(
        "Segment", F.when(F.col("TotalOrders") > 0, F.lit("buyer")).otherwise(F.lit("prospect"))
    )
    write_merge_schema(spark, second, path)
    return read_table(spark, path)


# ------------------------------------------------------- staged replacement


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], work_root: str) -> None:
    """Replace the tables at the given paths together, even when they are computed from each other.

    All new rows are first written to staging folders; one pending record then
    names them, and the copies follow. A stop before the record changes
    nothing. After it, :func:`finish_pending` completes all copies, so no run
    ever starts from half of a replacement.
    """
    replace_with_staged(spark, {path: stage(df, work_root) for path, df in tables.items()}, work_root)


def stage(df: DataFrame, work_root: str) -> str:
    """Write the new rows of a table to a staging folder of their own; returns the folder."""
    path = staging_path(work_root)
    write_overwrite(df, path)
    return path


def staging_path(work_root: str) -> str:
    """A new folder for staged rows, which a restart still finds."""
    return f"{work_root.rstrip('/')}/_staging/{uuid.uuid4().hex}"


def replace_with_staged(spark: SparkSession, staged: dict[str, str], work_root: str) -> None:
    """Replace the tables (by path) with what :func:`stage` wrote for each, as in :func:`replace_tables`."""
    pending = _pending_path(work_root, list(staged))
    rows = [(staging, target) for target, staging in staged.items()]
    spark.createDataFrame(rows, "staging string, target string").write.mode("overwrite").json(pending)
    finish_pending(spark, work_root, list(staged))


def finish_pending(spark: SparkSession, work_root: str, paths: list[str]) -> None:
    """Complete a replacement of these tables that a stop interrupted."""
    pending = _pending_path(work_root, paths)
    if not path_exists(spark, f"{pending}/_SUCCESS"):
        return
    for row in spark.read.schema("staging string, target string").json(pending).collect():
        _copy(spark, row["staging"], row["target"])
    _clear_pending(spark, pending)


def _pending_path(work_root: str, paths: list[str]) -> str:
    return f"{work_root.rstrip('/')}/_pending/{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(sorted(paths))).hex}"


def _copy(spark: SparkSession, source: str, target: str) -> None:
    write_overwrite(read_table(spark, source), target)


def _clear_pending(spark: SparkSession, pending: str) -> None:
    # The pending record is this library's own file; an empty record marks it done.
    spark.createDataFrame([], "staging string, target string").write.mode("overwrite").json(pending)


# ---------------------------------------------------------- customer merge


def merge_customers(
    survivors: DataFrame, changes: DataFrame, raw_regions: DataFrame
) -> Refined:
    """Merge customer versions into the current survivors by CustomerID.

    ``survivors`` holds the newest version of every known customer, valid or
    not. Per CustomerID the latest ModifiedDate wins (NULL lowest), so a late
    change older than the stored version, or as old, changes nothing, and new
    customers are inserted; the region rule then judges the winner.
    """
    cols = list(COLUMNS[CUSTOMERS])
    union = survivors.select(F.lit(True).alias("_stored"), *cols).unionByName(
        changes.select(F.lit(False).alias("_stored"), *cols)
    )
    return refine(union, sv.customers_spec(raw_regions))


def merged_customers(lake: Lake, updates: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored Silver and quarantined customers under ``root`` as they are after the given changes.

    The stored survivors are the Silver rows plus the quarantined
    'Invalid RegionID' rows (newest versions whose region is unknown). Change
    rows identical to a version already stored are skipped, so applying the
    same changes again leaves both tables unchanged.
    """
    spark, cols = lake.spark, list(COLUMNS[CUSTOMERS])
    stored_silver = read_table(spark, silver_path(root, CUSTOMERS)).select(*cols)
    stored_q = read_table(spark, quarantine_path(root, CUSTOMERS))
    survivors = stored_silver.unionByName(
        stored_q.where(F.col(REJECTION_REASON) == sv.INVALID_REGION).select(*cols)
    )
    known = stored_silver.unionByName(stored_q.select(*cols))
    fresh = _new_versions(updates.select(*cols), known, cols)
    merged = merge_customers(survivors, fresh, lake.standardized(REGIONS)).stored(new_work_root(spark, "outcomes"))
    superseded = stored_q.where(F.col(REJECTION_REASON) != sv.INVALID_REGION).select(*cols, REJECTION_REASON)
    return merged.silver, superseded.unionByName(merged.quarantine)


def upsert_customers(
    spark: SparkSession, lake: Lake, updates: DataFrame, root: str, work_root: str
) -> DataFrame:
    """Merge customer changes into the stored Silver customers and quarantine.

    Returns the new Silver customers, read back.
    """
    s_path, q_path = silver_path(root, CUSTOMERS), quarantine_path(root, CUSTOMERS)
    finish_pending(spark, work_root, [s_path, q_path])
    silver, quarantine = merged_customers(lake, updates, root)
    replace_tables(spark, {s_path: silver, q_path: quarantine}, work_root)
    return read_table(spark, s_path).select(*COLUMNS[CUSTOMERS])


def _new_versions(changes: DataFrame, known: DataFrame, cols: list[str]) -> DataFrame:
    """Change rows not identical to any stored version (NULLs compare equal)."""
    k = known.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in cols]
    return changes.join(k, cond, "left_anti")


# ------------------------------------------------------ incremental load


WATERMARK_SCHEMA = "TableName string, Watermark timestamp_ntz, Batch bigint, CommittedAt timestamp_ntz"


def stored_watermark(spark: SparkSession, root: str, table_name: str) -> tuple[datetime | None, int]:
    """The last committed watermark of a source and its batch number (0 when none)."""
    path = f"{root.rstrip('/')}/_watermarks"
    if not path_exists(spark, path):
        return None, 0
    df = spark.read.schema(WATERMARK_SCHEMA).parquet(path)
    last = df.where(F.col("TableName") == table_name).orderBy(F.col("Batch").desc()).first()
    if last is None:
        return None, 0
    return last["Watermark"], int(last["Batch"])


def commit_watermarks(spark: SparkSession, root: str, watermarks: dict[str, datetime | None], batch: int) -> None:
    """Commit one batch of one or more sources together; earlier records stay as the load history."""
    rows = [(name, batch, None if w is None else w.isoformat(sep=" ")) for name, w in watermarks.items()]
    # One file, so that a stop can't leave the record of only some sources.
    spark.createDataFrame(rows, "TableName string, Batch bigint, Watermark string").select(
        "TableName", F.col("Watermark").cast("timestamp_ntz"), "Batch", F.localtimestamp().alias("CommittedAt")
    ).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_watermarks")


def incremental_customer_load(
    spark: SparkSession, control: DataFrame, source_root: str, lake: Lake, root: str, work_root: str,
    table_name: str = "CustomerUpdates",
) -> DataFrame:
    """Extract customer changes newer than the stored watermark and merge them.

    Steps: read the control row; extract rows later than the stored
    watermark; land them as one batch under the source's TargetPath (a batch
    folder named by its number, so a rerun replaces rather than repeats it);
    merge them into Silver customers; only then commit the new watermark.
    """
    rows = [s for s in ctl.collect_sources(control) if s.table_name == table_name]
    if not rows:
        raise ValueError(f"no active control row for {table_name}")
    source = rows[0]
    previous, batch = stored_watermark(spark, root, table_name)
    raw = ctl.read_source(spark, source_root, source)
    extracted = ctl.incremental_extract(raw, source.watermark_column, previous)
    target = f"{root.rstrip('/')}/{source.target_path}/batch={batch + 1}"
    landed_rows = ctl.land(extracted, target)
    landed = read_table(spark, target)
    newest = ctl.new_watermark(landed, source.watermark_column, previous)
    upsert_customers(spark, lake, bronze.typed(landed, CUSTOMERS), root, work_root)
    commit_watermarks(spark, root, {table_name: newest}, batch + 1)
    return spark.createDataFrame(
        [(table_name, landed_rows, previous, newest)],
        "TableName string, RowsExtracted bigint, PreviousWatermark timestamp_ntz, NewWatermark timestamp_ntz",
    )
