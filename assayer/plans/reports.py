"""Management reports over the sales fact and the raw versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.operators.profile import union_all
from assayer.operators.rules import REASONS
from assayer.plans.bronze import COLUMNS, CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, REGIONS
from assayer.plans.gold import fact_sales
from assayer.plans.silver import Lake

# Products of one order that are paired in one task; larger baskets are split.
BASKET_PART = 500

# Order lines that one task sums up per order, which bounds its memory.
LINES_A_TASK = 500_000


def _with_first(rows: DataFrame, column: str, group: list[str]) -> DataFrame:
    """Add 1 or 0 to each row: ``first_<n>`` is 1 in one row for each ``column`` value and first n ``group`` values.

    The sum of ``first_<n>`` then is the exact number of different ``column``
    values at that level, whatever else the rows are grouped by.
    """
    for n in range(len(group)):
        place = F.row_number().over(Window.partitionBy(column, *group[:n]).orderBy(*group[n:]))
        rows = rows.withColumn(f"first_{n}", (place == 1).cast("int"))
    return rows.withColumn(f"first_{len(group)}", F.lit(1))


def sales_subtotals(lake: Lake, lines_a_task: int = LINES_A_TASK) -> DataFrame:
    """Sales by country, region and category, with subtotals at every level and a grand total.

    NULL stands for all values of a column; Silver has no NULL in them. Sales
    are summed per order and then per customer, and one row of each is marked
    to be counted at each level. So both distinct counts are exact, and the
    levels are formed last, over few rows. The tasks that hold single orders
    grow in number with the order lines, not in size.
    """
    lines = lake.standardized(ORDER_DETAILS).count()
    parts = max(int(lake.spark.conf.get("spark.sql.shuffle.partitions")), -(-lines // lines_a_task))
    fact = fact_sales(
        lake.silver(ORDER_DETAILS), lake.silver(ORDERS), lake.silver(PRODUCTS), lake.silver(CUSTOMERS),
        lake.silver(REGIONS), product_columns=["Category"], region_columns=["RegionName", "Country"], parts=parts,
    )
    group = ["Country", "RegionName", "Category"]
    levels = range(len(group) + 1)
    per_order = fact.groupBy("OrderID", "CustomerID", *group).agg(
        F.sum("SalesAmount").alias("Sales"), F.sum("Quantity").alias("Quantity")
    )
    per_customer = _with_first(per_order, "OrderID", group).groupBy("CustomerID", *group).agg(
        F.sum("Sales").alias("Sales"), F.sum("Quantity").alias("Quantity"),
        *[F.sum(f"first_{n}").alias(f"orders_{n}") for n in levels],
    )
    finest = _with_first(per_customer, "CustomerID", group).groupBy(*group).agg(
        F.sum("Sales").alias("Sales"), F.sum("Quantity").alias("Quantity"),
        *[F.sum(f"orders_{n}").alias(f"orders_{n}") for n in levels],
        *[F.sum(f"first_{n}").alias(f"customers_{n}") for n in levels],
    )
    # Each row counts at every level, with the orders and customers marked for that level.
    level = F.explode(F.array(*[
        F.struct(
            *[(F.col(c) if i < n else F.lit(None).cast("string")).alias(c) for i, c in enumerate(group)],
            F.col(f"orders_{n}").alias("Orders"), F.col(f"customers_{n}").alias("Customers"),
        ) for n in levels
    ])).alias("level")
    rows = finest.select("Sales", "Quantity", level).select(*[f"level.{c}" for c in group], "Sales", "level.Orders", "level.Customers", "Quantity")
    # The grand total is there even without sales.
    nothing = lake.spark.range(1).select(
        *[F.lit(None).cast("string").alias(c) for c in group], *[F.lit(0).alias(c) for c in rows.columns[3:]]
    )
    return rows.unionByName(nothing).groupBy(*group).agg(
        F.sum("Sales").cast("decimal(31,2)").alias("TotalSales"),
        F.sum("Orders").alias("TotalOrders"),
        F.sum("Customers").alias("TotalCustomers"),
        F.sum("Quantity").alias("TotalQuantity"),
    )


def customer_history(versions: DataFrame) -> DataFrame:
    """Every version of every customer with the period in which it was valid.

    ``versions`` are typed customer rows from any number of landings, in any
    order. A version is valid from its ModifiedDate (NULL: since ever) until
    the customer's next later one. Versions of the same time share a period;
    equal rows count once and rows without a CustomerID not at all.
    """
    versions = versions.select(*COLUMNS[CUSTOMERS]).where("CustomerID is not null").distinct()
    versions = versions.withColumnRenamed("ModifiedDate", "ValidFrom")
    times = versions.select(F.col("CustomerID").alias("_customer"), F.col("ValidFrom").alias("_from")).distinct()
    following = F.lead("_from").over(Window.partitionBy("_customer").orderBy(F.col("_from").asc_nulls_first()))
    periods = times.withColumn("ValidTo", following)
    match = (F.col("CustomerID") == F.col("_customer")) & F.col("ValidFrom").eqNullSafe(F.col("_from"))
    return versions.join(periods, match).drop("_customer", "_from").withColumn("IsCurrent", F.col("ValidTo").isNull())


def baskets(fact: DataFrame) -> DataFrame:
    """The different products of each order."""
    return fact.select("OrderID", "ProductID").distinct()


def products_bought_together(items: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Every pair of products that share a basket, with how often and how much more than by chance.

    ``items`` (see :func:`baskets`) is read several times, so it should be a
    stored table. A basket of more than ``part`` products is dealt into parts,
    and each two of them are paired on their own, so no task pairs a whole
    large basket.
    """
    sizes = items.groupBy("OrderID").count()
    parts = sizes.where(F.col("count") > part).select("OrderID", F.ceil(F.col("count") / part).cast("int").alias("parts"))
    dealt = items.join(parts, "OrderID", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("ProductID"), F.col("parts")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    first = dealt.select("OrderID", F.col("ProductID").alias("ProductA"), own.alias("i"), each.alias("j"))
    second = dealt.select("OrderID", F.col("ProductID").alias("ProductB"), each.alias("i"), own.alias("j"))
    pairs = first.join(second, ["OrderID", "i", "j"]).where("ProductA < ProductB").groupBy("ProductA", "ProductB").agg(
        F.count("*").alias("OrdersTogether")
    )
    holding = items.groupBy("ProductID").count()
    for side in ("A", "B"):
        pairs = pairs.join(holding.select(F.col("ProductID").alias(f"Product{side}"), F.col("count").alias(f"Orders{side}")), f"Product{side}")
    together, a, b = (F.col(c).cast("double") for c in ("OrdersTogether", "OrdersA", "OrdersB"))
    all_baskets = sizes.agg(F.count("*")).scalar()
    return pairs.select(
        "ProductA", "ProductB", "OrdersTogether", "OrdersA", "OrdersB", (together * all_baskets / (a * b)).alias("Lift")
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """How many of the customers won in each month order again in later months, with their sales.

    Sales are first summed per customer and month, so a customer has few rows
    left when the first month is looked up.
    """
    monthly = fact.where("OrderDate is not null").groupBy("CustomerID", F.trunc("OrderDate", "month").alias("Month")).agg(
        F.sum("SalesAmount").alias("Sales")
    )
    since = F.months_between("Month", "CohortMonth").cast("int")
    cells = (
        monthly.withColumn("CohortMonth", F.min("Month").over(Window.partitionBy("CustomerID")))
        .groupBy("CohortMonth", since.alias("MonthsSince"))
        .agg(F.count("*").alias("ActiveCustomers"), F.sum("Sales").cast("decimal(31,2)").alias("TotalSales"))
    )
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("MonthsSince") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("CohortMonth"))
    return cells.withColumn("CohortSize", size).select(
        "CohortMonth", "MonthsSince", "CohortSize", "ActiveCustomers",
        (F.col("ActiveCustomers") / F.col("CohortSize")).alias("RetentionRate"), "TotalSales",
    )


def quarantine_rate_trend(lake: Lake) -> DataFrame:
    """Share of the raw rows that were quarantined, by entity and month of ModifiedDate."""
    month = F.trunc(F.col("ModifiedDate").cast("date"), "month").alias("Month")
    return union_all([
        lake.refined(e).tagged.groupBy(F.lit(e).alias("TableName"), month).agg(
            F.count("*").alias("RawRows"), F.count_if(F.size(REASONS) > 0).alias("QuarantinedRows")
        )
        for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)
    ]).withColumn("QuarantineRate", F.col("QuarantinedRows") / F.col("RawRows"))
