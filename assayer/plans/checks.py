"""Validation, profiling and reconciliation of the retail layers.

Every report is a DataFrame computed with aggregations over the tagged or
stored tables; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions import is_blank
from assayer.operators.dedup import SURVIVOR, Deduplicate, keep_one
from assayer.operators.profile import approx_distinct, duplicate_keys, orphans, union_all
from assayer.operators.rules import REASONS, REJECTION_REASON, mark_existing
from assayer.plans import silver as sv
from assayer.plans.bronze import COLUMNS, CUSTOMERS, ENTITIES, KEYS, ORDER_DETAILS, ORDERS, PRODUCTS, REGIONS
from assayer.plans.gold import Gold
from assayer.plans.silver import Lake

# ----------------------------------------------------------------- validation


def _marker(df: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    return mark_existing(df, column, parent, parent_column, name, df.columns)


def key_checks(df: DataFrame, key: str, checks: dict[str, Column]) -> DataFrame:
    """One row: TotalRows, DuplicateKeys (NULL as one key) and a row count per check.

    Rows are first counted per key, which also combines a hot key map-side.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()],
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("TotalRows"),
        F.count_if(F.col("_n") > 1).alias("DuplicateKeys"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in checks],
    )


def validate_regions(silver: DataFrame) -> DataFrame:
    return key_checks(
        silver, "RegionID",
        {"BlankNames": is_blank("RegionName"), "BlankCountries": is_blank("Country")},
    )


def validate_customers(silver: DataFrame, raw_regions: DataFrame) -> DataFrame:
    marked = _marker(silver, "RegionID", raw_regions, "RegionID", "_known")
    return key_checks(marked, "CustomerID", {"InvalidRegions": F.col("_known").isNull()})


def validate_products(silver: DataFrame) -> DataFrame:
    return key_checks(
        silver, "ProductID",
        {"BlankCategories": is_blank("Category"), "NonPositivePrices": F.col("UnitPrice") <= 0},
    )


def validate_orders(silver: DataFrame, silver_customers: DataFrame, as_of: date) -> DataFrame:
    marked = _marker(silver, "CustomerID", silver_customers, "CustomerID", "_known")
    return key_checks(
        marked, "OrderID",
        {"InvalidCustomers": F.col("_known").isNull(), "FutureDates": F.col("OrderDate") > F.lit(as_of)},
    )


def validate_order_details(silver: DataFrame, raw_products: DataFrame) -> DataFrame:
    marked = _marker(silver, "ProductID", raw_products, "ProductID", "_known")
    return key_checks(
        marked, "OrderDetailID",
        {
            "BadQuantities": F.col("Quantity") <= 0,
            "BadPrices": F.col("UnitPrice") <= 0,
            "InvalidProducts": F.col("_known").isNull(),
        },
    )


def validate(lake: Lake, entity: str, stored: DataFrame) -> DataFrame:
    """The validation report of ``entity`` over a stored Silver table."""
    if entity == REGIONS:
        return validate_regions(stored)
    if entity == CUSTOMERS:
        return validate_customers(stored, lake.standardized(REGIONS))
    if entity == PRODUCTS:
        return validate_products(stored)
    if entity == ORDERS:
        return validate_orders(stored, lake.silver(CUSTOMERS), lake.as_of)
    if entity == ORDER_DETAILS:
        return validate_order_details(stored, lake.standardized(PRODUCTS))
    raise KeyError(entity)


# ------------------------------------------------------------------ profiles


def _issue_rows(entity: str, counts: DataFrame, issues: list[str]) -> DataFrame:
    return counts.unpivot([], issues, "Issue", "AffectedRows").select(
        F.lit(entity).alias("TableName"), "Issue", F.col("AffectedRows").cast("long")
    )


def dq_issue_profile(lake: Lake) -> DataFrame:
    """Rows affected by each rule per entity, tolerated issues included, zeros kept."""
    frames = []
    for entity in ENTITIES:
        r = lake.refined(entity)
        t = r.tagged
        not_survivor = ~F.col(SURVIVOR)
        if entity == CUSTOMERS:
            issues = {
                sv.DUPLICATE_CUSTOMER: not_survivor,
                "Missing Email": F.col("Email").isNull(),
                sv.INVALID_REGION: r.verdict(sv.INVALID_REGION),
            }
        elif entity == ORDERS:
            issues = {
                "Duplicate OrderID": not_survivor,
                sv.INVALID_CUSTOMER: r.verdict(sv.INVALID_CUSTOMER),
                sv.FUTURE_ORDER_DATE: r.verdict(sv.FUTURE_ORDER_DATE),
            }
        elif entity == ORDER_DETAILS:
            issues = {
                sv.DUPLICATE_ORDER_DETAIL: not_survivor,
                sv.INVALID_QUANTITY: r.verdict(sv.INVALID_QUANTITY),
                sv.INVALID_LINE_PRICE: r.verdict(sv.INVALID_LINE_PRICE),
                sv.INVALID_PRODUCT: r.verdict(sv.INVALID_PRODUCT),
            }
        elif entity == PRODUCTS:
            issues = {
                sv.MISSING_CATEGORY: r.verdict(sv.MISSING_CATEGORY),
                sv.INVALID_PRODUCT_PRICE: r.verdict(sv.INVALID_PRODUCT_PRICE),
            }
        else:
            issues = {
                sv.MISSING_REGION_ID: r.verdict(sv.MISSING_REGION_ID),
                sv.MISSING_REGION_NAME: r.verdict(sv.MISSING_REGION_NAME),
                sv.MISSING_COUNTRY: r.verdict(sv.MISSING_COUNTRY),
            }
        if entity not in (PRODUCTS, REGIONS):
            counts = t.agg(*[F.count_if(c).alias(label) for label, c in issues.items()])
            frames.append(_issue_rows(entity, counts, list(issues)))
            continue
        # Repeated keys are tolerated there: count every row of a repeated key.
        names = [f"_i{i}" for i in range(len(issues))]
        key = KEYS[entity]
        per_key = t.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(c).alias(n) for n, c in zip(names, issues.values())],
        )
        repeated = F.sum(F.when(F.col("_n") > 1, F.col("_n")))
        sums = {f"Duplicate {key}": repeated} | {label: F.sum(n) for n, label in zip(names, issues)}
        totals = [F.coalesce(total, F.lit(0)).cast("long").alias(label) for label, total in sums.items()]
        frames.append(_issue_rows(entity, per_key.agg(*totals), list(sums)))
    return union_all(frames)


def dq_reconciliation(lake: Lake) -> DataFrame:
    """Per-entity ledger of raw, quarantined, valid and dropped rows."""
    return union_all([lake.refined(e).ledger() for e in ENTITIES]).select(
        "TableName", "BronzeRows", "QuarantineRows", "QuarantinedRows", "ValidRows", "DroppedRows", "SilverRows"
    )


def dropped_rows(lake: Lake) -> DataFrame:
    """Raw rows that reach neither Silver nor quarantine, by entity and key."""
    return union_all([
        lake.refined(e).dropped.select(
            F.lit(e).alias("TableName"), F.col(KEYS[e]).cast("long").alias("KeyValue")
        )
        for e in ENTITIES
    ])


def quarantine_reason_counts(lake: Lake) -> DataFrame:
    """Quarantine rows per entity and reason."""
    frames = []
    for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS):
        t = lake.refined(e).tagged
        frames.append(
            t.select(F.explode(REASONS).alias(REJECTION_REASON))
            .groupBy(REJECTION_REASON)
            .agg(F.count(F.lit(1)).alias("Rows"))
            .select(F.lit(e).alias("TableName"), REJECTION_REASON, "Rows")
        )
    return union_all(frames)


def duplicate_key_report(lake: Lake) -> DataFrame:
    """Key values occurring more than once in each standardized raw table."""
    return union_all([
        duplicate_keys(lake.standardized(e), KEYS[e]).select(
            F.lit(e).alias("TableName"), F.col("KeyValue").cast("long"), "Occurrences"
        )
        for e in ENTITIES
    ])


def orphan_foreign_keys(lake: Lake) -> DataFrame:
    """Foreign-key values matching no parent, per relation, with child row counts."""
    relations = [
        ("Customers.RegionID", lake.standardized(CUSTOMERS), "RegionID", lake.standardized(REGIONS), "RegionID"),
        ("Orders.CustomerID", lake.standardized(ORDERS), "CustomerID", lake.silver(CUSTOMERS), "CustomerID"),
        ("OrderDetails.ProductID", lake.standardized(ORDER_DETAILS), "ProductID", lake.standardized(PRODUCTS), "ProductID"),
        ("OrderDetails.OrderID", lake.standardized(ORDER_DETAILS), "OrderID", lake.silver(ORDERS), "OrderID"),
    ]
    return union_all([
        orphans(child, col, parent, pcol).select(
            F.lit(name).alias("Relation"), F.col("KeyValue").cast("long"), "Rows"
        )
        for name, child, col, parent, pcol in relations
    ])


def approx_key_profile(lake: Lake) -> DataFrame:
    """Exact rows and estimated distinct non-NULL keys per standardized raw table."""
    return union_all([
        lake.standardized(e).agg(
            F.count(F.lit(1)).alias("Rows"), approx_distinct(KEYS[e]).alias("ApproxDistinctKeys")
        ).select(F.lit(e).alias("TableName"), "Rows", "ApproxDistinctKeys")
        for e in ENTITIES
    ])


# ------------------------------------------------------------ version views


def customer_latest_version(lake: Lake) -> DataFrame:
    return keep_one(lake.standardized(CUSTOMERS), lake.spec(CUSTOMERS).dedup).select(*COLUMNS[CUSTOMERS])


def order_detail_first_version(lake: Lake) -> DataFrame:
    spec: Deduplicate = lake.spec(ORDER_DETAILS).dedup
    return keep_one(lake.standardized(ORDER_DETAILS), spec).select(*COLUMNS[ORDER_DETAILS])


def future_dated_orders(lake: Lake) -> DataFrame:
    """Raw orders dated after the run date, every copy included."""
    return lake.standardized(ORDERS).where(F.col("OrderDate") > F.lit(lake.as_of)).select(
        "OrderID", "CustomerID", "OrderDate", "Status"
    )


# ------------------------------------------------------------------- gold


def fact_join_losses(lake: Lake) -> DataFrame:
    """Silver order lines that never reach the fact, with the first missing link."""
    lines = lake.silver(ORDER_DETAILS).select("OrderDetailID", "OrderID", "ProductID")
    orders = lake.silver(ORDERS).where(F.col("OrderID").isNotNull()).select(
        F.col("OrderID").alias("_oid"), F.col("CustomerID").alias("_cid"), F.lit(True).alias("_has_order")
    )
    customers = lake.silver(CUSTOMERS).where(F.col("CustomerID").isNotNull()).select(
        F.col("CustomerID").alias("_ccid"), F.col("RegionID").alias("_rid"), F.lit(True).alias("_has_customer")
    )
    x = lines.join(orders, F.col("OrderID") == F.col("_oid"), "left")
    x = _marker(x, "ProductID", lake.silver(PRODUCTS), "ProductID", "_has_product")
    x = x.join(customers, F.col("_cid") == F.col("_ccid"), "left")
    x = _marker(x, "_rid", lake.silver(REGIONS), "RegionID", "_has_region")
    link = (
        F.when(F.col("_has_order").isNull(), F.lit("Order"))
        .when(F.col("_has_product").isNull(), F.lit("Product"))
        .when(F.col("_has_customer").isNull(), F.lit("Customer"))
        .when(F.col("_has_region").isNull(), F.lit("Region"))
    )
    return x.select("OrderDetailID", "OrderID", link.alias("MissingLink")).where(
        F.col("MissingLink").isNotNull()
    )


def inactive_customers(gold: Gold) -> DataFrame:
    return gold.customer_360().where(F.col("TotalOrders") == 0).select(
        "CustomerID", "CustomerName", "Email", "RegionName", "SignupDate"
    )


def sales_consistency_check(gold: Gold) -> DataFrame:
    """Total sales of the fact, the daily table and the customer table side by side.

    The three totals are gathered with one union and one aggregation rather
    than a cross join of three single-row frames.
    """
    money = "decimal(38,2)"
    parts = union_all([
        gold.fact_sales().select(F.lit("f").alias("_src"), F.col("SalesAmount").cast(money).alias("_amt")),
        gold.sales_daily(ordered=False).select(F.lit("d").alias("_src"), F.col("TotalSales").cast(money).alias("_amt")),
        gold.customer_360().select(F.lit("c").alias("_src"), F.col("TotalSales").cast(money).alias("_amt")),
    ])

    def total(src: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_src") == src, F.col("_amt"))), F.lit(0).cast(money)).cast(money)

    return parts.agg(
        total("f").alias("FactSales"), total("d").alias("DailySales"), total("c").alias("CustomerSales")
    ).withColumn(
        "Consistent", (F.col("FactSales") == F.col("DailySales")) & (F.col("DailySales") == F.col("CustomerSales"))
    )


def approx_daily_order_counts(gold: Gold) -> DataFrame:
    """Daily sales with a HyperLogLog estimate of distinct orders: one shuffle, not two."""
    return gold.fact_sales().groupBy("OrderDate").agg(
        F.sum("SalesAmount").cast("decimal(31,2)").alias("TotalSales"),
        approx_distinct("OrderID").alias("ApproxOrders"),
        F.sum("Quantity").cast("long").alias("TotalQuantity"),
    )


def gold_counts(gold: Gold) -> DataFrame:
    from assayer.plans.gold import GOLD_TABLES

    return union_all([
        gold.table(name).agg(F.count(F.lit(1)).alias("RecordCount")).select(
            F.lit(name).alias("TableName"), "RecordCount"
        )
        for name in GOLD_TABLES
    ])
