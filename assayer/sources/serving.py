"""Serving contracts: the relational schema the Gold tables are published into.

A contract lists each served column with its type, whether it may be NULL,
and for text its maximum length; plus the primary key. ``conform`` shapes a
frame to the contract's column order and types; ``violations`` counts, per
column and check, the rows that the serving database would reject, so a load
can be blocked before anything is written. Casting to ``varchar(n)`` enforces
nothing in Spark, so lengths are checked explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.operators.profile import union_all

NOT_NULL = "not null"
PRIMARY_KEY = "primary key"
MAX_LENGTH = "max length"
RANGE = "range"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class ServedColumn:
    name: str
    type: str                  # Spark SQL type of the served value
    nullable: bool = True
    max_length: int | None = None
    range_check: str | None = None   # "int32" or "decimal18": the served type is narrower


@dataclass(frozen=True)
class Contract:
    table: str
    columns: tuple[ServedColumn, ...]
    primary_key: str

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _c(name, type_, nullable=True, max_length=None, range_check=None):
    return ServedColumn(name, type_, nullable, max_length, range_check)


# The serving schema of the six Gold tables.
CONTRACTS = {
    "fact_sales": Contract("fact_sales", (
        _c("OrderID", "bigint", False),
        _c("OrderDetailID", "bigint", False),
        _c("CustomerID", "int", False),
        _c("ProductID", "int", False, range_check="int32"),
        _c("RegionID", "int", False),
        _c("OrderDate", "date", False),
        _c("Status", "string", True, 50),
        _c("Quantity", "int", False),
        _c("UnitPrice", "decimal(10,2)", False),
        _c("SalesAmount", "decimal(18,2)", False, range_check="decimal18"),
    ), "OrderDetailID"),
    "dim_customer": Contract("dim_customer", (
        _c("CustomerID", "int", False),
        _c("CustomerName", "string", True, 200),
        _c("Email", "string", True, 255),
        _c("RegionID", "int", False),
        _c("RegionName", "string", False, 100),
        _c("Country", "string", False, 100),
        _c("SignupDate", "date", True),
        _c("ModifiedDate", "timestamp_ntz", True),
    ), "CustomerID"),
    "dim_product": Contract("dim_product", (
        _c("ProductID", "int", False),
        _c("ProductName", "string", False, 200),
        _c("Category", "string", False, 100),
        _c("UnitPrice", "decimal(10,2)", False),
        _c("ModifiedDate", "timestamp_ntz", True),
    ), "ProductID"),
    "dim_region": Contract("dim_region", (
        _c("RegionID", "int", False),
        _c("RegionName", "string", False, 100),
        _c("Country", "string", False, 100),
    ), "RegionID"),
    "sales_daily": Contract("sales_daily", (
        _c("OrderDate", "date", False),
        _c("TotalSales", "decimal(18,2)", False, range_check="decimal18"),
        _c("TotalOrders", "int", False, range_check="int32"),
        _c("TotalQuantity", "bigint", False),
    ), "OrderDate"),
    "customer_360": Contract("customer_360", (
        _c("CustomerID", "int", False),
        _c("CustomerName", "string", True, 200),
        _c("Email", "string", True, 255),
        _c("RegionID", "int", False),
        _c("RegionName", "string", True, 100),
        _c("Country", "string", False, 100),
        _c("SignupDate", "date", True),
        _c("TotalOrders", "int", False, range_check="int32"),
        _c("TotalQuantity", "bigint", False),
        _c("TotalSales", "decimal(18,2)", False, range_check="decimal18"),
    ), "CustomerID"),
}


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Select the contract's columns in order, cast to the served types.

    A value that does not fit a narrower served type becomes NULL here (the
    cast is a ``try_cast``) and is reported by :func:`violations`; text is
    never cut or trimmed.
    """
    return df.select(*[F.col(c.name).try_cast(c.type).alias(c.name) for c in contract.columns])


def _out_of_range(c: ServedColumn) -> Column:
    v = F.col(c.name)
    if c.range_check == "int32":
        return (v < F.lit(INT32_MIN)) | (v > F.lit(INT32_MAX))
    if c.range_check == "decimal18":
        return F.abs(v) >= F.lit(10**16)
    raise ValueError(c.range_check)


def violations(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per (column, check) of the contract with the rows breaching it, zeros included.

    All checks are counted in one two-level aggregation: rows are first
    grouped by the primary key (which yields the key check and combines a hot
    key map-side), then summed.
    """
    checks: list[tuple[str, str, Column]] = []
    for c in contract.columns:
        if not c.nullable:
            checks.append((c.name, NOT_NULL, F.col(c.name).isNull()))
    pk = contract.primary_key
    for c in contract.columns:
        if c.max_length is not None:
            checks.append((c.name, MAX_LENGTH, F.char_length(F.col(c.name)) > F.lit(c.max_length)))
    for c in contract.columns:
        if c.range_check is not None:
            checks.append((c.name, RANGE, _out_of_range(c)))

    names = [f"_k{i}" for i in range(len(checks))]
    per_key = df.groupBy(pk).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(expr, F.lit(False))).alias(n) for n, (_, _, expr) in zip(names, checks)],
    )
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(pk).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("long").alias("_pk"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names],
    )
    labels = [(pk, PRIMARY_KEY, "_pk")] + [(col, check, n) for n, (col, check, _) in zip(names, checks)]
    stacked = totals.select(
        F.explode(F.array(*[
            F.struct(F.lit(col).alias("ColumnName"), F.lit(check).alias("CheckName"), F.col(n).alias("Violations"))
            for col, check, n in labels
        ])).alias("_v")
    )
    return stacked.select(F.lit(contract.table).alias("TableName"), "_v.ColumnName", "_v.CheckName", "_v.Violations")


def all_violations(frames: dict[str, DataFrame]) -> DataFrame:
    return union_all([violations(df, CONTRACTS[name]) for name, df in frames.items()])


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Empty a serving table and refill it, keeping its declared keys.

    ``truncate`` makes Spark issue TRUNCATE TABLE instead of dropping and
    recreating the table, so primary keys and column types declared in the
    database survive the load.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()


def jdbc_count(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Row count of a serving table, computed by the database."""
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT COUNT(*) AS RecordCount FROM {table}"
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.lit(table).alias("TableName"), F.col("RecordCount").cast("long"))
