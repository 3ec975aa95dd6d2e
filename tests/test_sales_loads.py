"""Incremental sales loads against a full build, with stops in between."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from assayer.plans import jobs, queries as q, sales_loads
from assayer.plans.bronze import ORDER_DETAILS, ORDERS
from assayer.plans.queries_sql import SALES_LOADED_LATER_SQL
from assayer.plans.silver import DEFAULT_AS_OF, Lake
from tests.oracle import assert_same_bag, duck, rows_of, sql_rows

CUTS = [dt.datetime(2024, 3, 1), dt.datetime(2025, 6, 30), None]


def tables(spark, root):
    loads = sales_loads.open_loads(spark, root)
    return {
        "orders": Counter(rows_of(sales_loads.silver(loads, ORDERS))),
        "lines": Counter(rows_of(sales_loads.silver(loads, ORDER_DETAILS))),
        "bad_orders": Counter(rows_of(sales_loads.quarantine(loads, ORDERS))),
        "bad_lines": Counter(rows_of(sales_loads.quarantine(loads, ORDER_DETAILS))),
        "daily": rows_of(sales_loads.sales_daily(loads)),
    }


@pytest.mark.parametrize(("sample", "stops"), [("tiny", False), ("odd", True)])
def test_three_loads_equal_a_full_build(spark, sample, stops, request, tmp_path, monkeypatch):
    folder, root = request.getfixturevalue(sample), str(tmp_path / "loads")

    def stopped(*_):
        raise InterruptedError

    for cut in CUTS:
        # Stop once before the sales are added and once before the load is committed.
        for step in ((sales_loads, "_add_sales"), (jobs, "commit_watermarks")) if stops else ():
            with monkeypatch.context() as m:
                m.setattr(*step, stopped)
                with pytest.raises(InterruptedError):
                    sales_loads.incremental_sales_load(Lake(spark, folder, DEFAULT_AS_OF), root, cut)
        sales_loads.incremental_sales_load(Lake(spark, folder, DEFAULT_AS_OF), root, cut)
    assert tables(spark, root) == {
        "orders": Counter(rows_of(q.silver_orders(spark, folder))),
        "lines": Counter(rows_of(q.silver_order_details(spark, folder))),
        "bad_orders": Counter(rows_of(q.quarantine_orders(spark, folder))),
        "bad_lines": Counter(rows_of(q.quarantine_order_details(spark, folder))),
        "daily": rows_of(q.sales_daily(spark, folder)),
    }
    # Nothing changed since, so nothing is loaded.
    assert sales_loads.incremental_sales_load(Lake(spark, folder, DEFAULT_AS_OF), root).count() == 0
    assert rows_of(sales_loads.sales_daily(sales_loads.open_loads(spark, root))) == rows_of(q.sales_daily(spark, folder))


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_changed_dates_match_sql(spark, sample, request):
    folder = request.getfixturevalue(sample)
    got = rows_of(q.incremental_sales_load(spark, folder))
    assert_same_bag(got, sql_rows(duck(folder), SALES_LOADED_LATER_SQL))


def test_later_loads_read_only_changed_rows(spark, tiny):
    rows = Lake(spark, tiny, DEFAULT_AS_OF).standardized(ORDERS)
    later = sales_loads._changed(rows, sales_loads.Loads(spark, "", 1), CUTS[1], None)
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ModifiedDate), GreaterThan(ModifiedDate" in plan


def test_few_waiting_lines_are_found_without_shuffling_all(spark, tmp_path):
    ids = spark.range(50_000)
    ids.selectExpr("id as OrderID", "id as OrderDetailID").unionByName(
        spark.createDataFrame([(None, 1), (7, 2)], "OrderID long, OrderDetailID long")
    ).write.parquet(str(tmp_path / "lines"))
    ids.where("id not in (7, 8)").selectExpr("id as OrderID").write.parquet(str(tmp_path / "orders"))
    lines, orders = (spark.read.parquet(str(tmp_path / name)) for name in ("lines", "orders"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        waiting = sales_loads.waiting_lines(lines, orders, str(tmp_path / "work"))
        assert "Exchange hashpartitioning" not in waiting._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, waiting.collect())) == [(7, 2), (7, 7), (8, 8)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
