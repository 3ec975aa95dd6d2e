"""Physical plan checks: JVM-only evaluation, no cartesian products, pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from assayer.operators.rules import mark_existing
from assayer.plans import queries as q
from assayer.plans import reports
from assayer.plans.silver import DEFAULT_AS_OF, Lake


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "silver_customers", "quarantine_order_details", "fact_sales", "sales_daily", "customer_360",
    "dq_reconciliation", "dq_issue_profile", "orphan_foreign_keys", "serving_violations",
    "fact_join_losses", "sales_consistency_check", "duplicate_key_report",
])
def test_no_python_no_cartesian_no_window(spark, sf001, name):
    plan = plan_text(getattr(q, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan has {node}"
    # Version ranking is an aggregation, so a hot key never sorts in one task.
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["serving_violations", "sales_consistency_check", "gold_counts"])
def test_reports_read_a_stored_fact(spark, sf001, name):
    assert "bronze_order_details" not in plan_text(getattr(q, name)(spark, sf001))


def test_watermark_filter_reaches_the_scan(spark, sf001):
    df = q.incremental_extract(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ModifiedDate), GreaterThan(ModifiedDate" in plan


def test_fact_reads_only_needed_product_columns(spark, sf001):
    plan = plan_text(q.fact_sales(spark, sf001))
    product_scans = [line for line in plan.splitlines() if "bronze_products" in line and "ReadSchema" in line]
    assert product_scans
    for line in product_scans:
        assert "ProductName" not in line.split("ReadSchema")[1]


def test_rows_of_one_foreign_key_are_split(spark):
    child = spark.createDataFrame([(i, 7 if i % 2 else None) for i in range(100)], "id int, fk int")
    parent = spark.createDataFrame([(7,), (7,), (8,), (None,)], "pk int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = mark_existing(child, "fk", parent, "pk", "known", ["id"])
        joins = [line for line in plan_text(marked).splitlines() if "Join" in line]
        assert joins and all("_place" in line for line in joins)
        assert marked.where("known").count() == 50 and marked.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_marking_survivors_shuffles_the_rows_once(spark, sf001):
    tagged = Lake(spark, sf001, DEFAULT_AS_OF).refined("OrderDetails").tagged
    tagged.collect()
    final = plan_text(tagged).split("Initial Plan")[0]
    assert "ReusedExchange" in final and "_row" not in "".join(line for line in final.splitlines() if "Join" in line)


def test_silver_rows_are_not_joined_with_their_ranking(spark, sf001):
    joins = [line for line in plan_text(q.silver_order_details(spark, sf001)).splitlines() if "Join" in line]
    assert len(joins) == 1 and "ProductID" in joins[0]


def test_subtotals_of_more_lines_take_more_tasks(spark, tiny):
    lake = Lake(spark, tiny, DEFAULT_AS_OF)
    lines = lake.standardized("OrderDetails").count()
    subtotals = reports.sales_subtotals(lake, lines_a_task=100)
    plan = plan_text(subtotals)
    # Orders are summed up where they were joined, and not copied for each level.
    assert len(re.findall(rf"hashpartitioning\(OrderID#\d+L?, {-(-lines // 100)}\)", plan)) == 2 and "Expand" not in plan
    assert sorted(map(str, subtotals.collect())) == sorted(map(str, q.sales_subtotals(spark, tiny).collect()))
