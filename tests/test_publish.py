"""Serving contracts: conforming, breach counting and the all-or-nothing load gate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from assayer.plans import queries as q
from assayer.plans.gold import GOLD_TABLES, Gold
from assayer.plans.publish import serving_load
from assayer.plans.silver import DEFAULT_AS_OF, Lake
from assayer.sources import serving


def test_violation_counts_on_built_rows(spark):
    rows = [
        (1, "a" * 101, "X"),     # RegionName too long
        (1, "ok", None),         # repeated key, NULL country
        (None, "ok", "Y"),       # NULL key is not a key breach
    ]
    df = spark.createDataFrame(rows, "RegionID int, RegionName string, Country string")
    got = {(r.ColumnName, r.CheckName): r.Violations for r in serving.violations(df, serving.CONTRACTS["dim_region"]).collect()}
    assert got[("RegionID", "not null")] == 1
    assert got[("RegionID", "primary key")] == 2
    assert got[("RegionName", "max length")] == 1
    assert got[("Country", "not null")] == 1
    assert got[("Country", "max length")] == 0


def test_range_checks_and_conform_narrowing(spark):
    rows = [(1, 2**31 + 5, Decimal("1.00"), 10**16), (2, 7, Decimal("2.50"), 3)]
    df = spark.createDataFrame(rows, "OrderDate int, TotalOrders bigint, TotalSales decimal(31,2), x long")
    df = df.select(F.expr("date_add(date'2024-01-01', OrderDate)").alias("OrderDate"), "TotalSales",
                   "TotalOrders", F.col("x").alias("TotalQuantity"))
    got = {(r.ColumnName, r.CheckName): r.Violations for r in serving.violations(df, serving.CONTRACTS["sales_daily"]).collect()}
    assert got[("TotalOrders", "range")] == 1 and got[("TotalSales", "range")] == 0
    conformed = serving.conform(df, serving.CONTRACTS["sales_daily"])
    assert [f.dataType.simpleString() for f in conformed.schema.fields] == ["date", "decimal(18,2)", "int", "bigint"]


def test_load_is_blocked_by_any_violation(spark, sf001):
    gold = Gold(Lake(spark, sf001, DEFAULT_AS_OF))
    tables = {name: gold.table(name) for name in GOLD_TABLES}
    written = []
    report = serving_load(spark, tables, lambda df, name: written.append(name))
    # The sample's Silver products repeat some ProductIDs, which breaks the serving key.
    assert report.where(F.col("Violations") > 0).count() > 0
    assert not written
    assert report.where(F.col("Loaded") | (F.col("RowsLoaded") > 0)).count() == 0


def test_clean_tables_load_every_row(spark, sf001):
    gold = Gold(Lake(spark, sf001, DEFAULT_AS_OF))
    clean = {}
    for name in GOLD_TABLES:
        contract = serving.CONTRACTS[name]
        df = gold.table(name).dropDuplicates([contract.primary_key])
        for c in contract.columns:
            if not c.nullable:
                df = df.where(F.col(c.name).isNotNull())
            if c.max_length:
                df = df.where(F.char_length(c.name) <= c.max_length)
        clean[name] = df
    written = {}
    report = serving_load(spark, clean, lambda df, name: written.setdefault(name, df.count()))
    rows = {r.TableName: r for r in report.collect()}
    assert all(r.Loaded and r.Violations == 0 for r in rows.values())
    assert {n: rows[n].RowsLoaded for n in GOLD_TABLES} == written


def test_serving_violations_report_covers_six_tables(spark, sf001):
    names = {r.TableName for r in q.serving_violations(spark, sf001).select("TableName").distinct().collect()}
    assert names == set(GOLD_TABLES)
