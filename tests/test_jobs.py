"""Write jobs: rerun stability, restart, recounts, merges and landing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from assayer.plans import jobs, queries as q
from assayer.plans.bronze import CUSTOMERS, ENTITIES, ORDER_DETAILS, ORDERS, typed
from assayer.plans.silver import DEFAULT_AS_OF, Lake
from assayer.sources import control as ctl
from assayer.sources import tables
from assayer.sources.csv import land_csv, read_csv
from assayer.sources.tables import read_table, write_overwrite
from tests.oracle import rows_of


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="assayer-test-")


def bag(df):
    return Counter(rows_of(df))


def test_refine_rerun_gives_same_tables(spark, tiny):
    root = fresh_root()
    lake = Lake(spark, tiny, DEFAULT_AS_OF)
    jobs.refine_all(lake, root)
    first = {e: bag(jobs.read_silver(spark, root, e)) for e in ENTITIES}
    jobs.refine_all(Lake(spark, tiny, DEFAULT_AS_OF), root)
    assert first == {e: bag(jobs.read_silver(spark, root, e)) for e in ENTITIES}


def test_stored_silver_validates_clean(spark, tiny):
    root = fresh_root()
    results = jobs.refine_all(Lake(spark, tiny, DEFAULT_AS_OF), root)
    v = results["OrderDetails"].validation.first()
    assert (v.DuplicateKeys, v.BadQuantities, v.BadPrices, v.InvalidProducts) == (0, 0, 0, 0)
    assert results["Customers"].validation.first().InvalidRegions == 0
    assert results["Orders"].validation.first().DuplicateKeys == 0
    for r in results.values():
        led = r.ledger.first()
        assert led.BronzeRows == led.QuarantinedRows + led.ValidRows + led.DroppedRows


def test_gold_build_counts_match_gold_counts(spark, tiny):
    root = fresh_root()
    jobs.refine_all(Lake(spark, tiny, DEFAULT_AS_OF), root)
    built = bag(jobs.gold_layer_build(spark, root))
    assert built == bag(q.gold_counts(spark, tiny))


def test_full_refresh_resumes_one_run_and_starts_others_anew(spark, tiny, monkeypatch):
    root = fresh_root()
    control = spark.read.parquet(os.path.join(tiny, "ingest_control.parquet"))
    gold_build = jobs.gold_layer_build

    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr(jobs, "gold_layer_build", stopped)
    with pytest.raises(InterruptedError):
        jobs.full_refresh(spark, control, tiny, root, DEFAULT_AS_OF, "a")
    monkeypatch.setattr(jobs, "gold_layer_build", gold_build)
    monkeypatch.setattr(jobs, "refine_all", stopped)  # the resumed run has this stage behind it
    first = bag(jobs.full_refresh(spark, control, tiny, root, DEFAULT_AS_OF, "a"))
    layers = Counter(r[0] for r in first)
    assert layers["silver"] == 5 and layers["quarantine"] == 4 and layers["gold"] == 6
    monkeypatch.undo()
    # A new run takes the new date.
    earlier = bag(jobs.full_refresh(spark, control, tiny, root, date(2024, 1, 1)))
    orders = {key: {r[1]: r[2] for r in rows if r[0] == "silver"}["Orders"] for key, rows in (("first", first), ("earlier", earlier))}
    assert 0 < orders["earlier"] < orders["first"]


def test_writes_recover_from_folders_without_data(spark, tmp_path):
    path = str(tmp_path / "t")
    os.makedirs(f"{path}/_temporary/0")  # what a stopped first write leaves
    tables.write_merge_schema(spark, spark.createDataFrame([(1, 2)], "a int, b int"), path)
    # A stopped overwrite has removed the data; the columns are still known.
    spark.createDataFrame([], "a int").where("false").write.mode("overwrite").parquet(path)
    tables.write_merge_schema(spark, spark.createDataFrame([(3, 4)], "a int, c int"), path)
    assert [tuple(r) for r in spark.read.parquet(path).select("a", "b", "c").collect()] == [(3, None, 4)]


def test_tables_are_replaced_together(spark, tmp_path, monkeypatch):
    a, b, work = (str(tmp_path / n) for n in ("a", "b", "work"))
    for path in (a, b):
        spark.range(2).write.parquet(path)
    copy, done = jobs._copy, []

    def stop_at_second(session, source, target):
        if done:
            raise InterruptedError
        done.append(target)
        copy(session, source, target)

    monkeypatch.setattr(jobs, "_copy", stop_at_second)
    with pytest.raises(InterruptedError):
        jobs.replace_tables(spark, {a: spark.read.parquet(b).where("id = 0"), b: spark.read.parquet(a).where("id = 1")}, work)
    monkeypatch.setattr(jobs, "_copy", copy)
    jobs.finish_pending(spark, work, [a, b])
    assert [spark.read.parquet(p).first().id for p in (a, b)] == [0, 1]


def test_metadata_ingest_skips_inactive_and_fails_on_missing_active(spark, tiny):
    control = spark.read.parquet(os.path.join(tiny, "ingest_control.parquet"))
    landed = q.metadata_ingest(spark, tiny)
    names = {r.TableName for r in landed.collect()}
    inactive = {r.TableName for r in control.where(~F.col("IsActive")).collect()}
    assert names and not names & inactive
    # Made-up control row naming a source that does not exist.
    broken = ctl.control_table(spark, [("Ghost", "Parquet", "no_such_table", None, "bronze/ghost", "Full", True)])
    with pytest.raises(Exception):
        ctl.metadata_ingest(spark, broken, tiny, fresh_root())


def test_incremental_extract_watermark(spark, tiny):
    orders = spark.read.parquet(os.path.join(tiny, "bronze_orders.parquet"))
    after = dt.datetime(2025, 6, 30)
    got = ctl.incremental_extract(orders, "ModifiedDate", after)
    assert got.where(F.col("ModifiedDate") <= F.lit("2025-06-30").cast("timestamp_ntz")).count() == 0
    newest = ctl.new_watermark(got, "ModifiedDate", after)
    assert newest >= after
    empty = ctl.incremental_extract(orders, "ModifiedDate", dt.datetime(2999, 1, 1))
    assert ctl.new_watermark(empty, "ModifiedDate", dt.datetime(2999, 1, 1)) == dt.datetime(2999, 1, 1)


def test_upsert_twice_changes_nothing(spark, tiny):
    root = fresh_root()
    lake = Lake(spark, tiny, DEFAULT_AS_OF)
    jobs.bronze_to_silver(lake, CUSTOMERS, root)
    updates = q.bronze.typed(read_table(spark, os.path.join(tiny, "bronze_customer_updates.parquet")), CUSTOMERS)
    once = bag(jobs.upsert_customers(spark, lake, updates, root, f"{root}/_work"))
    q_once = bag(read_table(spark, jobs.quarantine_path(root, CUSTOMERS)))
    twice = bag(jobs.upsert_customers(spark, lake, updates, root, f"{root}/_work"))
    assert once == twice
    assert q_once == bag(read_table(spark, jobs.quarantine_path(root, CUSTOMERS)))
    assert once == bag(q.upsert_customers(spark, tiny))


def test_incremental_load_advances_watermark_then_extracts_nothing(spark, tiny):
    root = fresh_root()
    lake = Lake(spark, tiny, DEFAULT_AS_OF)
    control = spark.read.parquet(os.path.join(tiny, "ingest_control.parquet"))
    jobs.bronze_to_silver(lake, CUSTOMERS, root)
    first = jobs.incremental_customer_load(spark, control, tiny, lake, root, f"{root}/_work").first()
    assert first.PreviousWatermark is None and first.RowsExtracted > 0
    second = jobs.incremental_customer_load(spark, control, tiny, lake, root, f"{root}/_work").first()
    assert second.RowsExtracted == 0
    assert second.PreviousWatermark == first.NewWatermark == second.NewWatermark


def test_evolve_schema_keeps_old_column_as_null(spark, tiny):
    out = q.evolve_customer_360_schema(spark, tiny)
    assert out.columns[-1] == "Segment" and "SignupDate" in out.columns
    assert out.where(F.col("SignupDate").isNotNull()).count() == 0
    assert out.count() == q.customer_360(spark, tiny).count()


def test_csv_round_trip_keeps_values(spark, tiny):
    got = q.csv_ingest_order_details(spark, tiny)
    want = q.standardize_order_details(spark, tiny)
    assert got.dtypes == want.dtypes
    assert bag(got) == bag(want)


def test_csv_is_landed_gzipped(spark, tmp_path):
    df = spark.createDataFrame([(1, 'a "b",\n c '), (2, None)], "id int, text string")
    land_csv(df, str(tmp_path / "t.csv"))
    assert [p.name for p in (tmp_path / "t.csv").glob("part-*") if not p.name.endswith(".csv.gz")] == []
    assert {tuple(r) for r in read_csv(spark, str(tmp_path / "t.csv")).collect()} == {("1", 'a "b",\n c '), ("2", None)}


def test_csv_source_is_typed_by_the_cleaners(spark, tmp_path):
    # Order lines made up for this test; every Quantity is a number, so inference would take 2.5 for a decimal.
    (tmp_path / "lines.csv").write_text(
        "OrderDetailID,OrderID,ProductID,Quantity,UnitPrice,ModifiedDate\n"
        '1,5000000000,3,2.5,"12,50",2024-01-02T03:04:05.000006\n'
        "2,7,x,4,12.505,soon\n"
    )
    source = ctl.Source("OrderDetails", "CSV", "lines.csv", "ModifiedDate", "bronze/OrderDetails", "Incremental")
    raw = ctl.read_source(spark, str(tmp_path), source)
    changed = dt.datetime(2024, 1, 2, 3, 4, 5, 6)
    assert bag(typed(raw, ORDER_DETAILS)) == Counter({
        (1, 5000000000, 3, None, None, changed): 1,
        (2, 7, None, 4, Decimal("12.51"), None): 1,
    })
    assert ctl.incremental_extract(raw, "ModifiedDate", dt.datetime(2024, 1, 1)).count() == 1
    assert ctl.new_watermark(raw, "ModifiedDate", None) == changed


def test_orders_job_reads_stored_customers(spark, tiny):
    led = q.orders_bronze_to_silver(spark, tiny).first()
    assert led.TableName == ORDERS
    assert led.BronzeRows == led.QuarantinedRows + led.ValidRows + led.DroppedRows


def test_incremental_load_silver_equals_refinement_over_both_tables(spark, sf001):
    from assayer.plans import queries_sql as sql
    from tests.oracle import duck, sql_rows

    root = fresh_root()
    lake = Lake(spark, sf001, DEFAULT_AS_OF)
    control = spark.read.parquet(os.path.join(sf001, "ingest_control.parquet"))
    jobs.bronze_to_silver(lake, CUSTOMERS, root)
    jobs.incremental_customer_load(spark, control, sf001, lake, root, f"{root}/_work")
    got = bag(jobs.read_silver(spark, root, CUSTOMERS))
    assert got == Counter(sql_rows(duck(sf001), sql.INCREMENTAL_CUSTOMER_SILVER_SQL))


def test_silver_does_not_depend_on_the_files_that_rows_land_in(spark, tiny, tmp_path):
    for i in range(2):
        for table in ("bronze_orders", "bronze_order_details", "bronze_customers", "bronze_regions", "bronze_products"):
            rows = spark.read.parquet(os.path.join(tiny, f"{table}.parquet"))
            rows.repartition(4 + i, F.rand(i)).write.parquet(str(tmp_path / str(i) / f"{table}.parquet"))
    for query in (q.silver_orders, q.silver_order_details, q.silver_customers, q.quarantine_orders):
        landings = [bag(query(spark, str(tmp_path / str(i)))) for i in range(2)]
        assert landings[0] == landings[1] == bag(query(spark, tiny))


def test_tables_are_stored_with_zstd(spark, tmp_path):
    write_overwrite(spark.range(10), str(tmp_path / "t"))
    assert all(".zstd." in p.name for p in (tmp_path / "t").glob("*.parquet"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 10
