"""Customer changes carried through Silver orders and every Gold table.

A changed customer can make orders valid or invalid and move sales to another
region. All tables are made anew in staging folders, compared with the stored
ones and then replaced together, so a stop leaves either the old tables or,
after :func:`assayer.plans.jobs.finish_pending`, the new ones. The large join
of the sales fact is done again only for orders that the changes touch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.operators.profile import union_all
from assayer.operators.rules import refine
from assayer.plans import jobs
from assayer.plans import silver as sv
from assayer.plans.bronze import COLUMNS, CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, REGIONS
from assayer.plans.gold import (
    CUSTOMER_360, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, FACT_SALES, SALES_DAILY,
    customer_360, customer_sales, dim_customer, fact_sales, sales_daily,
)
from assayer.plans.silver import Lake
from assayer.session import new_work_root
from assayer.sources.tables import COMPRESSION, read_table, with_stored_columns


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The different rows of both tables with ``rows_before`` and ``rows_after``, how often each holds them.

    NULL equals NULL. ``before`` may have its columns in another order.
    """
    both = before.select(*after.columns, F.lit(1).alias("rows_before"), F.lit(0).alias("rows_after")).unionByName(
        after.select("*", F.lit(0).alias("rows_before"), F.lit(1).alias("rows_after"))
    )
    return both.groupBy(*after.columns).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))


def _counts(name: str, changes: DataFrame) -> DataFrame:
    """One row with a table's number of rows before and after, and of those found only before or only after."""
    more = F.col("rows_after") - F.col("rows_before")

    def total(rows):
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    return changes.agg(
        total(F.col("rows_before")).alias("RowsBefore"), total(F.greatest(-more, F.lit(0))).alias("RowsRemoved"),
        total(F.greatest(more, F.lit(0))).alias("RowsAdded"), total(F.col("rows_after")).alias("RowsAfter"),
    ).select(F.lit(name).alias("TableName"), "*")


def _unchanged(rows: DataFrame) -> DataFrame:
    """Rows that both tables hold, counted like :func:`row_changes` but without comparing them."""
    return rows.agg(F.count("*").alias("rows_before")).withColumn("rows_after", F.col("rows_before"))


def parted_fact(fact: DataFrame, touched: DataFrame, fresh: DataFrame, path: str) -> tuple[str, DataFrame]:
    """Write the fact with ``fresh`` in place of the rows of ``touched`` orders; its folder, and the rows replaced.

    Both parts of the old fact are written to ``path`` in one pass, so the
    fact is joined with the orders only once.
    """
    marked = fact.join(touched.withColumn("replaced", F.lit(True)), "OrderID", "left")
    marked = marked.select(*fact.columns, F.coalesce("replaced", F.lit(False)).alias("replaced"))
    marked.write.partitionBy("replaced").option("compression", COMPRESSION).parquet(path)
    fresh.select(*fact.columns).write.mode("append").option("compression", COMPRESSION).parquet(f"{path}/replaced=false")
    return f"{path}/replaced=false", fact.sparkSession.read.schema(marked.schema).parquet(path).where("replaced").drop("replaced")


def rejudged_orders(lake: Lake, customers: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored orders, judged again by the given Silver customers: Silver and quarantine.

    The stored row of each OrderID stays. An order without an OrderID is in
    Silver even if it fails, so its quarantine row is left out of the input.
    """
    spark, cols = lake.spark, [*COLUMNS[ORDERS], "_file", "_row"]
    valid = read_table(spark, jobs.silver_path(root, ORDERS), with_row_id=True).select(*cols)
    failed = read_table(spark, jobs.quarantine_path(root, ORDERS), with_row_id=True).where("OrderID is not null")
    judged = refine(valid.unionByName(failed.select(*cols)), replace(sv.orders_spec(customers, lake.as_of), dedup=None))
    judged = judged.stored(new_work_root(spark, "outcomes"))
    return judged.silver, judged.quarantine


def customer_changes_to_gold(lake: Lake, updates: DataFrame, root: str) -> DataFrame:
    """Merge typed customer changes into the stored tables under ``root`` and report the rows that changed.

    Silver, quarantine and Gold must be stored there (see
    :func:`assayer.plans.jobs.refine_all` and ``gold_layer_build``). Applying
    the same changes again changes nothing.
    """
    spark, work = lake.spark, f"{root.rstrip('/')}/_work"
    targets = {
        "silver_customers": jobs.silver_path(root, CUSTOMERS), "quarantine_customers": jobs.quarantine_path(root, CUSTOMERS),
        "silver_orders": jobs.silver_path(root, ORDERS), "quarantine_orders": jobs.quarantine_path(root, ORDERS),
        **{name: jobs.gold_path(root, name) for name in (FACT_SALES, DIM_CUSTOMER, SALES_DAILY, CUSTOMER_360)},
    }
    jobs.finish_pending(spark, work, list(targets.values()))
    before = {name: read_table(spark, path) for name, path in targets.items()}
    staged: dict[str, str] = {}

    def staged_table(name: str, rows: DataFrame) -> DataFrame:
        staged[targets[name]] = jobs.stage(rows, work)
        return read_table(spark, staged[targets[name]])

    after = {}
    for name, rows in zip(("silver_customers", "quarantine_customers"), jobs.merged_customers(lake, updates, root), strict=True):
        after[name] = staged_table(name, rows)
    customers = after["silver_customers"]
    for name, rows in zip(("silver_orders", "quarantine_orders"), rejudged_orders(lake, customers, root), strict=True):
        after[name] = staged_table(name, rows)

    def with_region(tables: dict[str, DataFrame]) -> DataFrame:
        regions = tables["silver_customers"].select("CustomerID", "RegionID")
        return tables["silver_orders"].join(regions, "CustomerID").select("OrderID", "RegionID")

    # Orders are judged again but keep their values, so their keys tell which ones changed.
    touched = row_changes(with_region(before), with_region(after)).where("rows_before != rows_after")
    touched = read_table(spark, jobs.stage(touched.where("OrderID is not null").select("OrderID").distinct(), work))
    regions, products = (jobs.read_silver(spark, root, e) for e in (REGIONS, PRODUCTS))
    lines = jobs.read_silver(spark, root, ORDER_DETAILS).join(touched, "OrderID", "left_semi")
    fresh = read_table(spark, jobs.stage(fact_sales(lines, after["silver_orders"], products, customers, regions), work))
    staged[targets[FACT_SALES]], replaced = parted_fact(before[FACT_SALES], touched, fresh, jobs.staging_path(work))
    fact = read_table(spark, staged[targets[FACT_SALES]])
    after[SALES_DAILY] = staged_table(SALES_DAILY, sales_daily(fact))
    for name, rows in ((DIM_CUSTOMER, lambda: dim_customer(customers, regions)),
                       (CUSTOMER_360, lambda: customer_360(after[DIM_CUSTOMER], customer_sales(fact)))):
        after[name] = staged_table(name, with_stored_columns(spark, rows(), targets[name]))

    sold = row_changes(replaced, fresh).select("rows_before", "rows_after")
    kept = fact.count() - fresh.count()
    report = [_counts(FACT_SALES, sold.unionByName(spark.createDataFrame([(kept, kept)], sold.schema)))]
    report += [_counts("silver_orders", row_changes(*[t["silver_orders"].select("OrderID") for t in (before, after)]))]
    report += [_counts(n, row_changes(before[n], after[n])) for n in ("silver_customers", DIM_CUSTOMER, SALES_DAILY, CUSTOMER_360)]
    report += [_counts(n, _unchanged(read_table(spark, jobs.gold_path(root, n)))) for n in (DIM_PRODUCT, DIM_REGION)]
    # One row a table, taken before the stored tables are replaced.
    rows = union_all(report).collect()
    jobs.replace_with_staged(spark, staged, work)
    return spark.createDataFrame(rows, union_all(report[:1]).schema)
