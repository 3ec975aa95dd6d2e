"""Named reports and jobs over a folder of raw retail tables.

Each function takes a Spark session and the folder holding the raw tables
(``bronze_regions``, ``bronze_customers``, ``bronze_products``,
``bronze_orders``, ``bronze_order_details``, ``bronze_customer_updates`` and
``ingest_control``, one Parquet table each) and returns a DataFrame. The run
date is :data:`assayer.plans.silver.DEFAULT_AS_OF` unless given.

Functions that write (the refinement and Gold jobs, landing, merges) write
under a fresh folder inside the session's shared checkpoint folder and return
what they report or read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from assayer.plans import bronze, checks, customer_changes, jobs, reports, sales_loads
from assayer.plans import gold as gold_plans
from assayer.plans.bronze import CONTROL_TABLE, CUSTOMER_UPDATES_TABLE, CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, REGIONS
from assayer.plans.gold import Gold
from assayer.plans.silver import DEFAULT_AS_OF, Lake
from assayer.session import new_work_root
from assayer.sources import control as ctl
from assayer.sources import serving
from assayer.sources.csv import land_csv, read_csv
from assayer.sources.tables import read_table, write_overwrite

# Watermark used by the incremental-extract report of raw orders.
ORDERS_EXTRACT_AFTER = datetime(2025, 6, 30)

# Orders and lines changed later are left to the second of two incremental loads.
FIRST_LOAD_UPTO = datetime(2025, 6, 30)


def _lake(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> Lake:
    return Lake(spark, sf_dir, as_of)


def _control(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(bronze.raw_path(sf_dir, CONTROL_TABLE))


# ------------------------------------------------------------ standardize


def standardize_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).standardized_view(REGIONS)


def standardize_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).standardized_view(CUSTOMERS)


def standardize_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).standardized_view(PRODUCTS)


def standardize_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).standardized_view(ORDERS)


def standardize_order_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).standardized_view(ORDER_DETAILS)


# ----------------------------------------------------------------- silver


def silver_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).silver(REGIONS)


def silver_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).silver(CUSTOMERS)


def silver_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).silver(PRODUCTS)


def silver_orders(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _lake(spark, sf_dir, as_of).silver(ORDERS)


def silver_order_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).silver(ORDER_DETAILS)


def quarantine_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).quarantine(CUSTOMERS)


def quarantine_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).quarantine(PRODUCTS)


def quarantine_orders(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _lake(spark, sf_dir, as_of).quarantine(ORDERS)


def quarantine_order_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _lake(spark, sf_dir).quarantine(ORDER_DETAILS)


def customer_latest_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.customer_latest_version(_lake(spark, sf_dir))


def order_detail_first_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.order_detail_first_version(_lake(spark, sf_dir))


def future_dated_orders(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.future_dated_orders(_lake(spark, sf_dir, as_of))


# ------------------------------------------------------------------- gold


def _gold(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> Gold:
    return Gold(_lake(spark, sf_dir, as_of))


def _gold_with_stored_fact(spark: SparkSession, sf_dir: str, as_of: date) -> Gold:
    """For reports that use the fact more than once: it is computed and written first, then read."""
    return _gold(spark, sf_dir, as_of).store_fact(f"{new_work_root(spark, 'fact')}/fact_sales")


def fact_sales(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _gold(spark, sf_dir, as_of).fact_sales()


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).dim_customer()


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).dim_product()


def dim_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).dim_region()


def sales_daily(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _gold(spark, sf_dir, as_of).sales_daily()


def bronze_to_daily_sales(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """From the raw extracts to daily sales totals in one plan, storing nothing."""
    return _gold(spark, sf_dir, as_of).sales_daily()


def region_daily_sales(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Daily sales totals per region, for regional dashboards."""
    return gold_plans.region_daily_sales(_gold(spark, sf_dir, as_of).fact_sales())


def customer_sales(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _gold(spark, sf_dir, as_of).customer_sales()


def customer_360(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _gold(spark, sf_dir, as_of).customer_360()


def inactive_customers(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.inactive_customers(_gold(spark, sf_dir, as_of))


def sales_consistency_check(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.sales_consistency_check(_gold_with_stored_fact(spark, sf_dir, as_of))


def approx_daily_order_counts(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.approx_daily_order_counts(_gold(spark, sf_dir, as_of))


def gold_counts(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.gold_counts(_gold_with_stored_fact(spark, sf_dir, as_of))


def fact_join_losses(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.fact_join_losses(_lake(spark, sf_dir, as_of))


# ----------------------------------------------------------------- reports


def sales_subtotals(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales by country, region and category, with subtotals at every level."""
    return reports.sales_subtotals(_lake(spark, sf_dir, as_of))


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of every customer, landed changes included, with the period in which it was valid."""
    landed = [read_table(spark, bronze.raw_path(sf_dir, t)) for t in (bronze.RAW_TABLES[CUSTOMERS], CUSTOMER_UPDATES_TABLE)]
    return reports.customer_history(bronze.typed(landed[0].unionByName(landed[1]), CUSTOMERS))


def products_bought_together(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every pair of products bought in the same order, with how much more often than by chance."""
    path = f"{new_work_root(spark, 'baskets')}/items"
    write_overwrite(reports.baskets(_gold(spark, sf_dir, as_of).fact_sales()), path)
    return reports.products_bought_together(read_table(spark, path))


def customer_cohort_retention(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customers won in each month who buy again in later months, with their sales."""
    return reports.customer_cohort_retention(_gold(spark, sf_dir, as_of).fact_sales())


def quarantine_rate_trend(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Quarantined share of the raw rows by entity and month."""
    return reports.quarantine_rate_trend(_lake(spark, sf_dir, as_of))


# ------------------------------------------------------------------ checks


def validate_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake = _lake(spark, sf_dir)
    return checks.validate_regions(lake.silver(REGIONS))


def validate_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake = _lake(spark, sf_dir)
    return checks.validate_customers(lake.silver(CUSTOMERS), lake.standardized(REGIONS))


def validate_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.validate_products(_lake(spark, sf_dir).silver(PRODUCTS))


def validate_orders(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    lake = _lake(spark, sf_dir, as_of)
    return checks.validate_orders(lake.silver(ORDERS), lake.silver(CUSTOMERS), as_of)


def validate_order_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake = _lake(spark, sf_dir)
    return checks.validate_order_details(lake.silver(ORDER_DETAILS), lake.standardized(PRODUCTS))


def dq_issue_profile(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.dq_issue_profile(_lake(spark, sf_dir, as_of))


def dq_reconciliation(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.dq_reconciliation(_lake(spark, sf_dir, as_of))


def dropped_rows(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.dropped_rows(_lake(spark, sf_dir, as_of))


def quarantine_reason_counts(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.quarantine_reason_counts(_lake(spark, sf_dir, as_of))


def duplicate_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.duplicate_key_report(_lake(spark, sf_dir))


def orphan_foreign_keys(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.orphan_foreign_keys(_lake(spark, sf_dir, as_of))


def approx_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.approx_key_profile(_lake(spark, sf_dir))


# ----------------------------------------------------------------- serving


def _conform(name: str):
    def conform(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
        return serving.conform(_gold(spark, sf_dir, as_of).table(name), serving.CONTRACTS[name])

    conform.__name__ = f"serving_conform_{name}"
    conform.__doc__ = f"{name} shaped to its serving column order and types."
    return conform


def _violations(name: str):
    def violations(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
        return serving.violations(_gold(spark, sf_dir, as_of).table(name), serving.CONTRACTS[name])

    violations.__name__ = f"serving_violations_{name}"
    violations.__doc__ = f"Breaches of {name}'s serving constraints, per column and check."
    return violations


serving_conform_fact_sales = _conform("fact_sales")
serving_conform_dim_customer = _conform("dim_customer")
serving_conform_dim_product = _conform("dim_product")
serving_conform_dim_region = _conform("dim_region")
serving_conform_sales_daily = _conform("sales_daily")
serving_conform_customer_360 = _conform("customer_360")

serving_violations_fact_sales = _violations("fact_sales")
serving_violations_dim_customer = _violations("dim_customer")
serving_violations_dim_product = _violations("dim_product")
serving_violations_dim_region = _violations("dim_region")
serving_violations_sales_daily = _violations("sales_daily")
serving_violations_customer_360 = _violations("customer_360")


def serving_violations(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """All serving-constraint breaches of the six Gold tables; a load needs all zeros."""
    gold = _gold_with_stored_fact(spark, sf_dir, as_of)
    return serving.all_violations({name: gold.table(name) for name in serving.CONTRACTS})


# ----------------------------------------------------------- ingestion


def active_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ctl.active_sources(_control(spark, sf_dir))


def incremental_extract(spark: SparkSession, sf_dir: str, after: datetime | None = ORDERS_EXTRACT_AFTER) -> DataFrame:
    """Raw orders changed after ``after`` (by ModifiedDate), unchanged."""
    orders = spark.read.parquet(bronze.raw_path(sf_dir, bronze.RAW_TABLES[ORDERS]))
    return ctl.incremental_extract(orders, "ModifiedDate", after)


def metadata_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land every active source of the control table; rows landed per source."""
    root = new_work_root(spark, "ingest")
    return ctl.metadata_ingest(spark, _control(spark, sf_dir), sf_dir, root)


def csv_ingest_order_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land raw order lines as header CSV, read them back and type them."""
    root = new_work_root(spark, "csv")
    raw = spark.read.parquet(bronze.raw_path(sf_dir, bronze.RAW_TABLES[ORDER_DETAILS]))
    land_csv(raw, root)
    return bronze.typed(read_csv(spark, root), ORDER_DETAILS)


def csv_extracts_to_gold(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Write the five extracts as header CSV, then build everything up to daily sales from those files alone."""
    root = new_work_root(spark, "csv-gold")
    for table in bronze.RAW_TABLES.values():
        land_csv(read_table(spark, bronze.raw_path(sf_dir, table)), f"{root}/extracts/{table}.csv")
    return jobs.csv_extracts_to_gold(spark, f"{root}/extracts", root, as_of)


# -------------------------------------------------------------- write jobs


def _refine_job(entity: str):
    def job(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
        root = new_work_root(spark, f"refine-{entity.lower()}")
        lake = _lake(spark, sf_dir, as_of)
        if entity == ORDERS:
            # Orders are judged against the stored Silver customers.
            jobs.bronze_to_silver(lake, CUSTOMERS, root)
            lake.use_silver(CUSTOMERS, jobs.read_silver(spark, root, CUSTOMERS))
        return jobs.bronze_to_silver(lake, entity, root).ledger

    job.__name__ = f"{entity.lower()}_bronze_to_silver"
    job.__doc__ = (
        f"Refine raw {entity} into Silver (and quarantine), re-read and validate it; "
        "returns the row ledger."
    )
    return job


regions_bronze_to_silver = _refine_job(REGIONS)
customers_bronze_to_silver = _refine_job(CUSTOMERS)
products_bronze_to_silver = _refine_job(PRODUCTS)
orders_bronze_to_silver = _refine_job(ORDERS)
order_details_bronze_to_silver = _refine_job(ORDER_DETAILS)


def gold_layer_build(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Refine the five entities, then build and write the six Gold tables."""
    root = new_work_root(spark, "gold")
    jobs.refine_all(_lake(spark, sf_dir, as_of), root)
    return jobs.gold_layer_build(spark, root)


def full_refresh(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Ingestion, the five refinements and Gold in one run; rows of every written table."""
    root = new_work_root(spark, "refresh")
    return jobs.full_refresh(spark, _control(spark, sf_dir), sf_dir, root, as_of)


def evolve_customer_360_schema(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    root = new_work_root(spark, "evolve")
    return jobs.evolve_customer_360_schema(spark, _lake(spark, sf_dir, as_of), f"{root}/gold/customer_360")


def _customer_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bronze.typed(read_table(spark, bronze.raw_path(sf_dir, CUSTOMER_UPDATES_TABLE)), CUSTOMERS)


def upsert_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine customers, then merge the landed customer changes into Silver."""
    root = new_work_root(spark, "upsert")
    lake = _lake(spark, sf_dir)
    jobs.bronze_to_silver(lake, CUSTOMERS, root)
    return jobs.upsert_customers(spark, lake, _customer_updates(spark, sf_dir), root, f"{root}/_work")


def customer_changes_to_gold(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Build all tables, then carry the landed customer changes through them; rows changed per table."""
    root = new_work_root(spark, "customer-changes")
    lake = _lake(spark, sf_dir, as_of)
    jobs.refine_all(lake, root)
    jobs.gold_layer_build(spark, root)
    return customer_changes.customer_changes_to_gold(lake, _customer_updates(spark, sf_dir), root)


def incremental_customer_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine customers, then load customer changes newer than the stored watermark."""
    root = new_work_root(spark, "incremental")
    lake = _lake(spark, sf_dir)
    jobs.bronze_to_silver(lake, CUSTOMERS, root)
    return jobs.incremental_customer_load(spark, _control(spark, sf_dir), sf_dir, lake, root, f"{root}/_work")


def incremental_sales_load(
    spark: SparkSession, sf_dir: str, cut: datetime = FIRST_LOAD_UPTO, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load sales up to ``cut``, then only what changed later; the dates that the second load changed."""
    root = new_work_root(spark, "sales-loads")
    sales_loads.incremental_sales_load(_lake(spark, sf_dir, as_of), root, cut)
    return sales_loads.incremental_sales_load(_lake(spark, sf_dir, as_of), root)
