"""Bronze to Silver: the five entity specs and their refinement.

Per-entity semantics (each differs on purpose and must not be unified):

* Regions: typed and trimmed; rows without a key, name or country are dropped
  silently; repeated keys are kept. There is no quarantine.
* Customers: the newest version of each CustomerID survives (a NULL timestamp
  loses); older versions are quarantined as duplicates. A survivor whose
  RegionID is not among the *raw* region keys is quarantined.
* Products: no deduplication; a missing category and a non-positive price
  each give a quarantine row; a NULL price is dropped silently.
* Orders: one row per OrderID survives, the first by ModifiedDate (a NULL
  timestamp wins), so later loads don't change it; the rest vanish. A survivor
  fails with an unknown customer (checked against *Silver* customers) or an
  order date after the run date; a failing order gets one reason.
* OrderDetails: the earliest version of each line survives (a NULL timestamp
  wins); later versions are quarantined as duplicates. A survivor gets one
  quarantine row per failed rule among quantity, price and product (checked
  against *raw* products); a NULL quantity or price is dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.dedup import EARLIEST, LATEST, Deduplicate, keep_one
from assayer.operators.rules import DROP, Check, EntitySpec, ForeignKey, Refined, refine
from assayer.plans import bronze
from assayer.plans.bronze import COLUMNS, CUSTOMERS, KEYS, ORDER_DETAILS, ORDERS, PRODUCTS, REGIONS

# The run date of the shipped retail extracts, whose order dates end on
# 2025-12-31; the named queries use it. Other runs take the current date.
DEFAULT_AS_OF = date(2026, 1, 1)

# Rejection reasons, as written into the quarantine tables.
DUPLICATE_CUSTOMER = "Duplicate CustomerID"
INVALID_REGION = "Invalid RegionID"
MISSING_CATEGORY = "Missing Category"
INVALID_PRODUCT_PRICE = "Invalid UnitPrice"
INVALID_CUSTOMER = "Invalid CustomerID"
FUTURE_ORDER_DATE = "Future OrderDate"
DUPLICATE_ORDER_DETAIL = "Duplicate OrderDetailID"
INVALID_QUANTITY = "Invalid Quantity"
INVALID_LINE_PRICE = "Invalid UnitPrice"
INVALID_PRODUCT = "Invalid ProductID"

# Names of the silent region rules, used by the issue profile.
MISSING_REGION_ID = "Missing RegionID"
MISSING_REGION_NAME = "Missing RegionName"
MISSING_COUNTRY = "Missing Country"


def regions_spec() -> EntitySpec:
    return EntitySpec(
        name=REGIONS,
        key=KEYS[REGIONS],
        columns=COLUMNS[REGIONS],
        rules=(
            Check(MISSING_REGION_ID, lambda: F.col("RegionID").isNull(), action=DROP),
            Check(MISSING_REGION_NAME, lambda: _empty_or_null("RegionName"), action=DROP),
            Check(MISSING_COUNTRY, lambda: _empty_or_null("Country"), action=DROP),
        ),
    )


def _empty_or_null(column: str):
    c = F.col(column)
    return c.isNull() | (c == F.lit(""))


def customers_spec(raw_regions: DataFrame) -> EntitySpec:
    return EntitySpec(
        name=CUSTOMERS,
        key=KEYS[CUSTOMERS],
        columns=COLUMNS[CUSTOMERS],
        dedup=Deduplicate("CustomerID", "ModifiedDate", LATEST, DUPLICATE_CUSTOMER),
        rules=(ForeignKey(INVALID_REGION, "RegionID", raw_regions, "RegionID"),),
    )


def products_spec() -> EntitySpec:
    return EntitySpec(
        name=PRODUCTS,
        key=KEYS[PRODUCTS],
        columns=COLUMNS[PRODUCTS],
        rules=(
            Check(MISSING_CATEGORY, lambda: F.col("Category").isNull()),
            Check(INVALID_PRODUCT_PRICE, lambda: F.col("UnitPrice") <= 0, unknown=DROP),
        ),
    )


def orders_spec(silver_customers: DataFrame, as_of: date) -> EntitySpec:
    return EntitySpec(
        name=ORDERS,
        key=KEYS[ORDERS],
        columns=COLUMNS[ORDERS],
        dedup=Deduplicate("OrderID", "ModifiedDate", EARLIEST),
        rules=(
            ForeignKey(INVALID_CUSTOMER, "CustomerID", silver_customers, "CustomerID"),
            Check(FUTURE_ORDER_DATE, lambda: F.col("OrderDate") > F.lit(as_of)),
        ),
        reasons="first",
        keep_failed_null_key=True,
    )


def order_details_spec(raw_products: DataFrame) -> EntitySpec:
    return EntitySpec(
        name=ORDER_DETAILS,
        key=KEYS[ORDER_DETAILS],
        columns=COLUMNS[ORDER_DETAILS],
        dedup=Deduplicate("OrderDetailID", "ModifiedDate", EARLIEST, DUPLICATE_ORDER_DETAIL),
        rules=(
            Check(INVALID_QUANTITY, lambda: F.col("Quantity") <= 0, unknown=DROP),
            Check(INVALID_LINE_PRICE, lambda: F.col("UnitPrice") <= 0, unknown=DROP),
            ForeignKey(INVALID_PRODUCT, "ProductID", raw_products, "ProductID"),
        ),
    )


@dataclass(eq=False)
class Lake:
    """Lazy plans for one run over a folder of raw tables.

    Every frame is built once per ``Lake`` and shared, so a query touching
    Silver orders and Silver customers plans the customer refinement a single
    time. Nothing is computed until an action runs.
    """

    spark: SparkSession
    source_dir: str
    # Orders dated after it are "future" orders; the current date unless given.
    as_of: date | None = None
    # Optional location of each entity's raw table; by default
    # ``<source_dir>/<raw table name>.parquet``.
    raw_paths: dict = field(default_factory=dict)
    _std: dict = field(default_factory=dict)
    _refined: dict = field(default_factory=dict)
    # Silver tables, stored or planned.
    _silver: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.as_of = self.as_of or date.today()

    def use_silver(self, entity: str, df: DataFrame) -> None:
        """Use a stored Silver table for ``entity`` instead of refining it here."""
        self._silver[entity] = df.select(*COLUMNS[entity])

    def standardized(self, entity: str) -> DataFrame:
        """Typed raw rows, with their row identity."""
        if entity not in self._std:
            path = self.raw_paths.get(entity) or bronze.raw_path(self.source_dir, bronze.RAW_TABLES[entity])
            raw = bronze.read_table(self.spark, path, with_row_id=True)
            self._std[entity] = bronze.typed(raw, entity)
        return self._std[entity]

    def standardized_view(self, entity: str) -> DataFrame:
        """Typed raw rows in the entity's column order."""
        return self.standardized(entity).select(*COLUMNS[entity])

    def refined(self, entity: str) -> Refined:
        if entity not in self._refined:
            self._refined[entity] = refine(self.standardized(entity), self.spec(entity))
        return self._refined[entity]

    def spec(self, entity: str) -> EntitySpec:
        if entity == REGIONS:
            return regions_spec()
        if entity == CUSTOMERS:
            return customers_spec(self.standardized(REGIONS))
        if entity == PRODUCTS:
            return products_spec()
        if entity == ORDERS:
            return orders_spec(self.silver(CUSTOMERS), self.as_of)
        if entity == ORDER_DETAILS:
            return order_details_spec(self.standardized(PRODUCTS))
        raise KeyError(entity)

    def silver(self, entity: str) -> DataFrame:
        """The Silver rows; superseded ones are left out before any rule, as only survivors are judged."""
        if entity not in self._silver:
            rows, spec = self.standardized(entity), self.spec(entity)
            if spec.dedup is not None:
                rows, spec = keep_one(rows, spec.dedup), replace(spec, dedup=None)
            self._silver[entity] = refine(rows, spec).silver
        return self._silver[entity]

    def quarantine(self, entity: str) -> DataFrame:
        return self.refined(entity).quarantine
