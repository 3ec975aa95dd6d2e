"""Each query against its rule-by-rule DuckDB statement, on two samples."""

from __future__ import annotations

import pytest

from assayer.plans import queries as q
from assayer.plans import queries_sql as sql
from tests.oracle import assert_same_bag, duck, rows_of, sql_rows

CASES = {
    "standardize_regions": sql.STANDARDIZE_REGIONS_SQL,
    "standardize_customers": sql.STANDARDIZE_CUSTOMERS_SQL,
    "standardize_products": sql.STANDARDIZE_PRODUCTS_SQL,
    "standardize_orders": sql.STANDARDIZE_ORDERS_SQL,
    "standardize_order_details": sql.STANDARDIZE_ORDER_DETAILS_SQL,
    "silver_regions": sql.SILVER_REGIONS_SQL,
    "silver_customers": sql.SILVER_CUSTOMERS_SQL,
    "silver_products": sql.SILVER_PRODUCTS_SQL,
    "silver_orders": sql.SILVER_ORDERS_SQL,
    "silver_order_details": sql.SILVER_ORDER_DETAILS_SQL,
    "quarantine_customers": sql.QUARANTINE_CUSTOMERS_SQL,
    "quarantine_products": sql.QUARANTINE_PRODUCTS_SQL,
    "quarantine_orders": sql.QUARANTINE_ORDERS_SQL,
    "quarantine_order_details": sql.QUARANTINE_ORDER_DETAILS_SQL,
    "customer_latest_version": sql.CUSTOMER_LATEST_VERSION_SQL,
    "order_detail_first_version": sql.ORDER_DETAIL_FIRST_VERSION_SQL,
    "future_dated_orders": sql.FUTURE_DATED_ORDERS_SQL,
    "fact_sales": sql.FACT_SALES_SQL,
    "dim_customer": sql.DIM_CUSTOMER_SQL,
    "dim_product": sql.DIM_PRODUCT_SQL,
    "dim_region": sql.DIM_REGION_SQL,
    "customer_sales": sql.CUSTOMER_SALES_SQL,
    "region_daily_sales": sql.REGION_DAILY_SALES_SQL,
    "customer_360": sql.CUSTOMER_360_SQL,
    "inactive_customers": sql.INACTIVE_CUSTOMERS_SQL,
    "gold_counts": sql.GOLD_COUNTS_SQL,
    "sales_consistency_check": sql.SALES_CONSISTENCY_CHECK_SQL,
    "fact_join_losses": sql.FACT_JOIN_LOSSES_SQL,
    "duplicate_key_report": sql.DUPLICATE_KEY_REPORT_SQL,
    "orphan_foreign_keys": sql.ORPHAN_FOREIGN_KEYS_SQL,
    "quarantine_reason_counts": sql.QUARANTINE_REASON_COUNTS_SQL,
    "dropped_rows": sql.DROPPED_ROWS_SQL,
    "dq_reconciliation": sql.DQ_RECONCILIATION_SQL,
    "dq_issue_profile": sql.DQ_ISSUE_PROFILE_SQL,
    "validate_regions": sql.VALIDATE_REGIONS_SQL,
    "validate_customers": sql.VALIDATE_CUSTOMERS_SQL,
    "validate_products": sql.VALIDATE_PRODUCTS_SQL,
    "validate_orders": sql.VALIDATE_ORDERS_SQL,
    "validate_order_details": sql.VALIDATE_ORDER_DETAILS_SQL,
    "active_sources": sql.ACTIVE_SOURCES_SQL,
    "incremental_extract": sql.INCREMENTAL_EXTRACT_SQL,
    "regions_bronze_to_silver": sql.REGIONS_BRONZE_TO_SILVER_SQL,
    "customers_bronze_to_silver": sql.CUSTOMERS_BRONZE_TO_SILVER_SQL,
    "products_bronze_to_silver": sql.PRODUCTS_BRONZE_TO_SILVER_SQL,
    "orders_bronze_to_silver": sql.ORDERS_BRONZE_TO_SILVER_SQL,
    "order_details_bronze_to_silver": sql.ORDER_DETAILS_BRONZE_TO_SILVER_SQL,
    "upsert_customers": sql.UPSERT_CUSTOMERS_SQL,
    "incremental_customer_load": sql.INCREMENTAL_CUSTOMER_LOAD_SQL,
    "metadata_ingest": sql.METADATA_INGEST_SQL,
    "sales_subtotals": sql.SALES_SUBTOTALS_SQL,
    "customer_history": sql.CUSTOMER_HISTORY_SQL,
    "products_bought_together": sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_cohort_retention": sql.CUSTOMER_COHORT_RETENTION_SQL,
    "quarantine_rate_trend": sql.QUARANTINE_RATE_TREND_SQL,
    "customer_changes_to_gold": sql.CUSTOMER_CHANGES_SQL,
    "csv_extracts_to_gold": sql.SALES_DAILY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_sample(spark, sf001, name):
    got = rows_of(getattr(q, name)(spark, sf001))
    assert_same_bag(got, sql_rows(duck(sf001), CASES[name]))


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    got = rows_of(getattr(q, name)(spark, odd))
    assert_same_bag(got, sql_rows(duck(odd), CASES[name]))


@pytest.mark.parametrize("name", ["sales_daily", "bronze_to_daily_sales"])
def test_daily_sales_rows_and_order(spark, sf001, name):
    got = rows_of(getattr(q, name)(spark, sf001))
    assert got == sql_rows(duck(sf001), sql.SALES_DAILY_SQL)
