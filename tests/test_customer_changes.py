"""Customer changes in the stored tables against tables built anew, with stops and repetitions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from assayer.plans import customer_changes, jobs, queries as q
from assayer.plans.bronze import CUSTOMERS, ORDERS
from assayer.plans.gold import GOLD_TABLES, Gold
from assayer.plans.silver import DEFAULT_AS_OF, Lake
from assayer.sources.tables import read_table
from tests.oracle import rows_of


def bag(df):
    return Counter(rows_of(df))


@pytest.mark.parametrize("sample", ["tiny", "odd"])
def test_stored_tables_equal_a_new_build(spark, sample, request, tmp_path, monkeypatch):
    folder, root = request.getfixturevalue(sample), str(tmp_path / "lake")
    lake, updates = Lake(spark, folder, DEFAULT_AS_OF), q._customer_updates(spark, folder)
    jobs.refine_all(lake, root)
    jobs.gold_layer_build(spark, root)
    copy, copied = jobs._copy, []

    def stop_after_three(*args):
        if len(copied) == 3:
            raise InterruptedError
        copied.append(args)
        copy(*args)

    with monkeypatch.context() as m:
        m.setattr(jobs, "_copy", stop_after_three)
        with pytest.raises(InterruptedError):
            customer_changes.customer_changes_to_gold(lake, updates, root)
    again = customer_changes.customer_changes_to_gold(lake, updates, root).collect()
    assert len(again) == 8 and all((r.RowsRemoved, r.RowsAdded) == (0, 0) and r.RowsBefore == r.RowsAfter for r in again)

    built = Lake(spark, folder, DEFAULT_AS_OF)
    built.use_silver(CUSTOMERS, q.upsert_customers(spark, folder))
    gold = Gold(built).store_fact(str(tmp_path / "fact"))
    assert bag(jobs.read_silver(spark, root, ORDERS)) == bag(built.silver(ORDERS))
    assert bag(read_table(spark, jobs.quarantine_path(root, ORDERS))) == bag(built.quarantine(ORDERS))
    for name in GOLD_TABLES:
        assert bag(read_table(spark, jobs.gold_path(root, name))) == bag(gold.table(name)), name


def test_equal_rows_cancel_one_for_one(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "a int, b string")
    after = spark.createDataFrame([(None, 1), ("x", 2), ("z", 3), ("x", 2)], "b string, a int")
    counts = customer_changes._counts("t", customer_changes.row_changes(before, after)).first()
    assert tuple(counts) == ("t", 4, 2, 2, 4)
    assert tuple(customer_changes._counts("t", customer_changes.row_changes(before.limit(0), after.limit(0))).first()) == ("t", 0, 0, 0, 0)


def test_stored_customer_wins_a_tie(spark, tiny):
    time = dt.datetime(2025, 1, 1)
    row = (1, "Ann", "A", None, 1, None, time)  # made up for the test
    schema = "CustomerID int, FirstName string, LastName string, Email string, RegionID int, SignupDate date, ModifiedDate timestamp_ntz"
    stored, change = (spark.createDataFrame([r], schema) for r in (row, (1, "Zoe", *row[2:])))
    regions = spark.createDataFrame([(1,)], "RegionID int")
    assert [r.FirstName for r in jobs.merge_customers(stored, change, regions).silver.collect()] == ["Ann"]
    assert [r.FirstName for r in jobs.merge_customers(change, stored, regions).silver.collect()] == ["Zoe"]


def test_fact_is_parted_by_touched_orders_in_one_pass(spark, tmp_path):
    fact = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "OrderID long, Status string")
    fresh = spark.createDataFrame([("c", 1), ("d", 4)], "Status string, OrderID long")
    for i, (touched, kept, gone) in enumerate([([1, 4], [(2, "b"), (3, None)], [(1, "a")] * 2), ([], [tuple(r) for r in fact.collect()], []),
                                               ([1, 2, 3], [], [tuple(r) for r in fact.collect()])]):
        orders = spark.createDataFrame([(o,) for o in touched], "OrderID long")
        path, replaced = customer_changes.parted_fact(fact, orders, fresh, str(tmp_path / str(i)))
        now = read_table(spark, path)
        assert now.columns == replaced.columns == fact.columns
        assert Counter(map(tuple, now.collect())) == Counter([*kept, (1, "c"), (4, "d")])
        assert Counter(map(tuple, replaced.collect())) == Counter(gone)
