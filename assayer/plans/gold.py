"""Silver to Gold: the sales star schema and its two summaries.

Join plan of the fact (all inner equality joins, so a NULL key never
matches and a line missing any link is absent):

    orders ⋈ customers (CustomerID) ⋈ regions (RegionID)   -- order-sized
    lines  ⋈ products (ProductID)                          -- line-sized
    lines' ⋈ orders'  (OrderID)                            -- one big join

Enriching orders before they meet the lines keeps the largest table in a
single large join; the product and region sides carry only their keys, so
they are small and adaptive execution can broadcast them once their real size
is known. A key repeated in Silver products or regions multiplies fact rows,
one per matching combination, exactly as the inner join defines.

Both summaries aggregate in two levels, first per (group, OrderID) and then
per group, which is how an exact distinct order count is combined map-side
without ever gathering a group's orders in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions import full_name, line_amount, zero_fill
from assayer.plans.bronze import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, REGIONS
from assayer.plans.silver import Lake
from assayer.sources.tables import read_table, write_overwrite

FACT_SALES = "fact_sales"
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
DIM_REGION = "dim_region"
SALES_DAILY = "sales_daily"
CUSTOMER_360 = "customer_360"
CUSTOMER_SALES = "customer_sales"

# The six stored Gold tables, in build order.
GOLD_TABLES = (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, SALES_DAILY, CUSTOMER_360)

FACT_COLUMNS = (
    "OrderID", "OrderDetailID", "CustomerID", "ProductID", "RegionID",
    "OrderDate", "Status", "Quantity", "UnitPrice", "SalesAmount",
)


def fact_sales(
    details: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    regions: DataFrame,
    product_columns: Sequence[str] = (),
    region_columns: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """One row per Silver order line reaching its order, product, customer and region.

    ``product_columns`` and ``region_columns`` are taken along from the product
    and region row that a line was joined with. ``parts`` is the number of
    tasks that join lines with orders, by default as Spark chooses; all rows
    of an order come from one task.
    """
    customer_regions = customers.select("CustomerID", "RegionID").join(
        regions.select("RegionID", *region_columns), "RegionID", "inner"
    )
    enriched_orders = orders.select("OrderID", "CustomerID", "OrderDate", "Status").join(
        customer_regions, "CustomerID", "inner"
    )
    lines = details.select("OrderDetailID", "OrderID", "ProductID", "Quantity", "UnitPrice").join(
        products.select(F.col("ProductID").alias("_product"), *product_columns),
        F.col("ProductID") == F.col("_product"),
        "inner",
    )
    if parts is not None:
        lines = lines.repartition(parts, "OrderID")
    return lines.join(enriched_orders, "OrderID", "inner").select(
        "OrderID", "OrderDetailID", "CustomerID", "ProductID", "RegionID",
        "OrderDate", "Status", "Quantity", "UnitPrice",
        line_amount("Quantity", "UnitPrice").alias("SalesAmount"),
        *product_columns, *region_columns,
    )


def dim_customer(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Silver customers with a Silver region, their full name and region attributes."""
    return customers.join(regions, "RegionID", "inner").select(
        "CustomerID",
        full_name("FirstName", "LastName").alias("CustomerName"),
        "Email", "RegionID", "RegionName", "Country", "SignupDate", "ModifiedDate",
    )


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("ProductID", "ProductName", "Category", "UnitPrice", "ModifiedDate")


def dim_region(regions: DataFrame) -> DataFrame:
    return regions.select("RegionID", "RegionName", "Country")


def _per_order(fact: DataFrame, group: str) -> DataFrame:
    return fact.groupBy(group, "OrderID").agg(
        F.sum("SalesAmount").alias("_sales"), F.sum("Quantity").alias("_qty")
    )


def sales_daily(fact: DataFrame, ordered: bool = True) -> DataFrame:
    """Daily totals: exact sales, distinct orders and quantity per order date.

    Dates without sales are absent; all NULL dates form one row. Sorted by
    date, NULL first, when ``ordered``.
    """
    daily = _per_order(fact, "OrderDate").groupBy("OrderDate").agg(
        F.sum("_sales").cast("decimal(31,2)").alias("TotalSales"),
        F.count("OrderID").alias("TotalOrders"),
        F.sum("_qty").cast("long").alias("TotalQuantity"),
    )
    return daily.orderBy(F.col("OrderDate").asc_nulls_first()) if ordered else daily


def customer_sales(fact: DataFrame) -> DataFrame:
    """Per-buyer totals: distinct orders, quantity and exact sales."""
    return _per_order(fact, "CustomerID").groupBy("CustomerID").agg(
        F.count("OrderID").alias("TotalOrders"),
        F.sum("_qty").cast("long").alias("TotalQuantity"),
        F.sum("_sales").cast("decimal(31,2)").alias("TotalSales"),
    )


def region_daily_sales(fact: DataFrame) -> DataFrame:
    """Daily totals per region: exact sales, distinct orders and quantity.

    An order belongs to its customer's region, so its lines fall in one
    (RegionID, OrderDate) group; the distinct count is still taken in two
    levels, which stays exact should that ever not hold.
    """
    per_order = fact.groupBy("RegionID", "OrderDate", "OrderID").agg(
        F.sum("SalesAmount").alias("_sales"), F.sum("Quantity").alias("_qty")
    )
    return per_order.groupBy("RegionID", "OrderDate").agg(
        F.sum("_sales").cast("decimal(31,2)").alias("TotalSales"),
        F.count("OrderID").alias("TotalOrders"),
        F.sum("_qty").cast("long").alias("TotalQuantity"),
    )


def customer_360(dim_cust: DataFrame, sales: DataFrame) -> DataFrame:
    """Every customer dimension row with lifetime measures, zero for non-buyers."""
    return dim_cust.join(sales, "CustomerID", "left").select(
        "CustomerID", "CustomerName", "Email", "RegionID", "RegionName", "Country", "SignupDate",
        zero_fill("TotalOrders", "long").alias("TotalOrders"),
        zero_fill("TotalQuantity", "long").alias("TotalQuantity"),
        zero_fill("TotalSales", "decimal(31,2)").alias("TotalSales"),
    )


class Gold:
    """The Gold plans of one :class:`Lake`, each built once."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def store_fact(self, path: str) -> Gold:
        """Write the fact to ``path``; every table asked for later is built from what was written."""
        write_overwrite(self.fact_sales(), path)
        self._cache = {FACT_SALES: read_table(self.lake.spark, path)}
        return self

    def fact_sales(self) -> DataFrame:
        lk = self.lake
        return self._memo(FACT_SALES, lambda: fact_sales(
            lk.silver(ORDER_DETAILS), lk.silver(ORDERS), lk.silver(PRODUCTS),
            lk.silver(CUSTOMERS), lk.silver(REGIONS),
        ))

    def dim_customer(self) -> DataFrame:
        lk = self.lake
        return self._memo(DIM_CUSTOMER, lambda: dim_customer(lk.silver(CUSTOMERS), lk.silver(REGIONS)))

    def dim_product(self) -> DataFrame:
        return self._memo(DIM_PRODUCT, lambda: dim_product(self.lake.silver(PRODUCTS)))

    def dim_region(self) -> DataFrame:
        return self._memo(DIM_REGION, lambda: dim_region(self.lake.silver(REGIONS)))

    def sales_daily(self, ordered: bool = True) -> DataFrame:
        return self._memo(f"{SALES_DAILY}:{ordered}", lambda: sales_daily(self.fact_sales(), ordered))

    def customer_sales(self) -> DataFrame:
        return self._memo(CUSTOMER_SALES, lambda: customer_sales(self.fact_sales()))

    def customer_360(self) -> DataFrame:
        return self._memo(CUSTOMER_360, lambda: customer_360(self.dim_customer(), self.customer_sales()))

    def table(self, name: str) -> DataFrame:
        return {
            FACT_SALES: self.fact_sales,
            DIM_CUSTOMER: self.dim_customer,
            DIM_PRODUCT: self.dim_product,
            DIM_REGION: self.dim_region,
            SALES_DAILY: self.sales_daily,
            CUSTOMER_360: self.customer_360,
        }[name]()
