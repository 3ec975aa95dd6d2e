"""The five raw retail entities: where they are read and how they are typed.

Raw extracts land with dirty text columns (prices, quantities, dates as
text) and wide integer keys. Standardizing types every column once, without
removing any row; the data-quality rules then judge the typed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.functions import (
    blank_to_null,
    parse_date,
    parse_int32,
    parse_money,
    parse_timestamp,
    to_int32,
    to_int64,
    trim_spaces,
)
from assayer.operators.standardize import standardize
from assayer.sources.tables import read_table

REGIONS = "Regions"
CUSTOMERS = "Customers"
PRODUCTS = "Products"
ORDERS = "Orders"
ORDER_DETAILS = "OrderDetails"

ENTITIES = (REGIONS, CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)

# Raw table name of each entity inside a source folder.
RAW_TABLES = {
    REGIONS: "bronze_regions",
    CUSTOMERS: "bronze_customers",
    PRODUCTS: "bronze_products",
    ORDERS: "bronze_orders",
    ORDER_DETAILS: "bronze_order_details",
}
CUSTOMER_UPDATES_TABLE = "bronze_customer_updates"
CONTROL_TABLE = "ingest_control"

# Business key of each entity.
KEYS = {
    REGIONS: "RegionID",
    CUSTOMERS: "CustomerID",
    PRODUCTS: "ProductID",
    ORDERS: "OrderID",
    ORDER_DETAILS: "OrderDetailID",
}

# Standardized columns of each entity, in output order.
COLUMNS = {
    REGIONS: ("RegionID", "RegionName", "Country"),
    CUSTOMERS: ("CustomerID", "FirstName", "LastName", "Email", "RegionID", "SignupDate", "ModifiedDate"),
    PRODUCTS: ("ProductID", "ProductName", "Category", "UnitPrice", "ModifiedDate"),
    ORDERS: ("OrderID", "CustomerID", "OrderDate", "Status", "ModifiedDate"),
    ORDER_DETAILS: ("OrderDetailID", "OrderID", "ProductID", "Quantity", "UnitPrice", "ModifiedDate"),
}

# Types of the standardized columns, for reading stored rows that may be none yet.
SCHEMAS = {
    REGIONS: "RegionID int, RegionName string, Country string",
    CUSTOMERS: "CustomerID int, FirstName string, LastName string, Email string, RegionID int, SignupDate date, "
               "ModifiedDate timestamp_ntz",
    PRODUCTS: "ProductID int, ProductName string, Category string, UnitPrice decimal(10,2), ModifiedDate timestamp_ntz",
    ORDERS: "OrderID bigint, CustomerID int, OrderDate date, Status string, ModifiedDate timestamp_ntz",
    ORDER_DETAILS: "OrderDetailID bigint, OrderID bigint, ProductID bigint, Quantity int, UnitPrice decimal(10,2), "
                   "ModifiedDate timestamp_ntz",
}

# Column cleaners per entity; columns not named are text and pass through
# unchanged. Every other type is declared here, so a source may deliver all of
# its columns as text.
CLEANERS = {
    REGIONS: {"RegionID": to_int32, "RegionName": trim_spaces, "Country": trim_spaces},
    CUSTOMERS: {
        "CustomerID": to_int32,
        "RegionID": to_int32,
        "Email": blank_to_null,
        "SignupDate": parse_date,
        "ModifiedDate": parse_timestamp,
    },
    PRODUCTS: {
        "ProductID": to_int32,
        "Category": blank_to_null,
        "UnitPrice": parse_money,
        "ModifiedDate": parse_timestamp,
    },
    ORDERS: {
        "OrderID": to_int64,
        "CustomerID": to_int32,
        "OrderDate": parse_date,
        "ModifiedDate": parse_timestamp,
    },
    ORDER_DETAILS: {
        "OrderDetailID": to_int64,
        "OrderID": to_int64,
        "ProductID": to_int64,
        "Quantity": parse_int32,
        "UnitPrice": parse_money,
        "ModifiedDate": parse_timestamp,
    },
}


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, entity: str, with_row_id: bool = True) -> DataFrame:
    """The raw rows of one entity, as landed."""
    return read_table(spark, raw_path(source_dir, RAW_TABLES[entity]), with_row_id=with_row_id)


def typed(df: DataFrame, entity: str) -> DataFrame:
    """Standardize a raw frame of ``entity``; extra columns (row identity) pass through."""
    return standardize(df, CLEANERS[entity])


def standardized(spark: SparkSession, source_dir: str, entity: str, with_row_id: bool = True) -> DataFrame:
    return typed(read_raw(spark, source_dir, entity, with_row_id), entity)
