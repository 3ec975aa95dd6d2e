"""Version ranking and rule semantics on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from assayer.operators import dedup
from assayer.operators.dedup import ANY, EARLIEST, LATEST, Deduplicate, keep_one, mark_survivors, superseded
from assayer.operators.rules import DROP, Check, EntitySpec, ForeignKey, mark_existing, refine

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1)
SCHEMA = "k int, ts timestamp_ntz, v string"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_wins_and_null_timestamp_loses(spark):
    df = spark.createDataFrame([(1, T1, "a"), (1, T3, "b"), (1, None, "c"), (2, None, "d")], SCHEMA)
    spec = Deduplicate("k", "ts", LATEST)
    assert bag(keep_one(df, spec).select("k", "v")) == Counter({(1, "b"): 1, (2, "d"): 1})
    assert bag(superseded(df, spec).select("k", "v")) == Counter({(1, "a"): 1, (1, "c"): 1})


def test_earliest_wins_and_null_timestamp_wins(spark):
    df = spark.createDataFrame([(1, T1, "a"), (1, T3, "b"), (1, None, "c")], SCHEMA)
    spec = Deduplicate("k", "ts", EARLIEST)
    assert bag(keep_one(df, spec).select("v")) == Counter({("c",): 1})


def test_null_keys_form_one_group_and_copies_split(spark):
    rows = [(None, T1, "x"), (None, T2, "y"), (5, T2, "z"), (5, T2, "z"), (5, T2, "z")]
    df = spark.createDataFrame(rows, SCHEMA)
    spec = Deduplicate("k", "ts", LATEST)
    survivors = keep_one(df, spec).select("k", "v")
    assert bag(survivors) == Counter({(None, "y"): 1, (5, "z"): 1})
    assert bag(superseded(df, spec).select("k", "v")) == Counter({(None, "x"): 1, (5, "z"): 2})


def test_every_row_is_survivor_or_superseded_once(spark):
    rows = [(k % 7 if k % 5 else None, T1 if k % 3 else None, f"v{k % 4}") for k in range(300)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for keep in (LATEST, EARLIEST, ANY):
        spec = Deduplicate("k", "ts" if keep != ANY else None, keep)
        marked = mark_survivors(df, spec)
        assert marked.count() == 300
        per_key = marked.groupBy("k").agg(F.count_if("_survivor").alias("n")).collect()
        assert all(r["n"] == 1 for r in per_key)


def _products_like(spark):
    rows = [
        (1, "cat", "5.00"),    # valid
        (2, None, "5.00"),     # missing category
        (3, "cat", "-1"),      # bad price
        (4, None, "0"),        # both: two quarantine rows
        (5, "cat", None),      # NULL price: dropped silently
        (6, None, None),       # missing category only
    ]
    return spark.createDataFrame(rows, "id int, cat string, price string").withColumn(
        "price", F.col("price").try_cast("decimal(10,2)")
    )


def test_refine_all_reasons_and_silent_drop(spark):
    spec = EntitySpec(
        name="P", key="id", columns=("id", "cat", "price"),
        rules=(
            Check("Missing Category", lambda: F.col("cat").isNull()),
            Check("Invalid UnitPrice", lambda: F.col("price") <= 0, unknown=DROP),
        ),
    )
    r = refine(_products_like(spark), spec)
    assert sorted(x["id"] for x in r.silver.collect()) == [1]
    q = Counter((x["id"], x["RejectionReason"]) for x in r.quarantine.collect())
    assert q == Counter({(2, "Missing Category"): 1, (3, "Invalid UnitPrice"): 1, (4, "Missing Category"): 1,
                         (4, "Invalid UnitPrice"): 1, (6, "Missing Category"): 1})
    assert [x["id"] for x in r.dropped.collect()] == [5]
    led = r.ledger().first()
    assert (led.BronzeRows, led.QuarantineRows, led.QuarantinedRows, led.ValidRows, led.DroppedRows) == (6, 5, 4, 1, 1)


def test_refine_first_reason_and_failed_null_key_kept(spark):
    parents = spark.createDataFrame([(10,)], "pid int")
    rows = [(1, 10, 1), (2, 99, 1), (None, 99, 9), (3, None, 9), (3, 10, 1)]
    df = spark.createDataFrame(rows, "id int, fk int, late int")
    spec = EntitySpec(
        name="O", key="id", columns=("id", "fk", "late"),
        dedup=Deduplicate("id"),
        rules=(
            ForeignKey("Invalid FK", "fk", parents, "pid"),
            Check("Late", lambda: F.col("late") > 5),
        ),
        reasons="first", keep_failed_null_key=True,
    )
    r = refine(df, spec)
    q = Counter((x["id"], x["RejectionReason"]) for x in r.quarantine.collect())
    # Row (3, None, 9) comes first for id 3, so it survives and fails both rules: one reason.
    assert q == Counter({(2, "Invalid FK"): 1, (None, "Invalid FK"): 1, (3, "Invalid FK"): 1})
    assert sorted((x["id"] is None, x["id"]) for x in r.silver.collect()) == [(False, 1), (True, None)]
    led = r.ledger().first()
    assert led.BronzeRows == led.QuarantinedRows + led.ValidRows + led.DroppedRows
    assert (led.QuarantinedRows, led.ValidRows, led.DroppedRows, led.SilverRows) == (3, 1, 1, 2)


def test_duplicate_losers_get_only_the_duplicate_reason(spark):
    parents = spark.createDataFrame([(1,)], "rid int")
    rows = [(7, T3, 99), (7, T1, 1), (8, T1, None)]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz, rid int")
    spec = EntitySpec(
        name="C", key="id", columns=("id", "ts", "rid"),
        dedup=Deduplicate("id", "ts", LATEST, "Duplicate"),
        rules=(ForeignKey("Invalid Region", "rid", parents, "rid"),),
    )
    r = refine(df, spec)
    q = Counter((x["id"], x["rid"], x["RejectionReason"]) for x in r.quarantine.collect())
    # The older valid version never replaces the invalid newest one.
    assert q == Counter({(7, 1, "Duplicate"): 1, (7, 99, "Invalid Region"): 1, (8, None, "Invalid Region"): 1})
    assert r.silver.count() == 0


def test_rows_of_a_frequent_value_are_split_in_the_existence_join(spark):
    """Frequent values with and without a parent, rare ones and NULL; repeated parents never multiply rows."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        fk = F.when(F.col("id") % 10 < 6, 7).when(F.col("id") % 10 == 6, None).otherwise(F.col("id") % 5000).cast("int")
        df = spark.range(0, 60000, 1, 6).select("id", fk.alias("fk"))
        parents = spark.range(0, 5000, 2).select(F.col("id").cast("int").alias("pid"))
        parents = parents.union(spark.createDataFrame([(7,), (7,), (None,)], "pid int"))
        got = mark_existing(df, "fk", parents, "pid", "known", ["id"])
        assert got.columns == ["id", "fk", "known"]
        rows = got.collect()
        assert len(rows) == 60000 and len({r.id for r in rows}) == 60000
        assert all(r.known is (True if r.fk is not None and (r.fk == 7 or r.fk % 2 == 0) else None) for r in rows)
        assert "SortMergeJoin(skew=true)" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_frequent_keys_keep_the_same_survivors(spark, monkeypatch):
    rows = [(k, v % 7, v) for k in (None, 1, 2) for v in range(20)] + [(k, 0, k) for k in range(3, 30)]
    df = spark.createDataFrame(rows, "k int, ts int, v int")
    for keep in (ANY, EARLIEST, LATEST):
        spec = Deduplicate("k", None if keep == ANY else "ts", keep)
        shuffled = bag(mark_survivors(df, spec).select("k", "ts", "v", dedup.SURVIVOR))
        with monkeypatch.context() as m:
            m.setattr(dedup, "SAMPLED_ONE_IN", 1)
            m.setattr(dedup, "FREQUENT_IN_SAMPLE", 20)
            assert bag(mark_survivors(df, spec).select("k", "ts", "v", dedup.SURVIVOR)) == shuffled
        assert bag(keep_one(df, spec)["k", "ts", "v"]) == {row[:3]: n for row, n in shuffled.items() if row[3]}
