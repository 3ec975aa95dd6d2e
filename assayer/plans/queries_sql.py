"""DuckDB SQL stating the results of the retail queries, rule by rule.

These are independent, straightforward formulations (one step per rule,
windows for version ranking, NOT EXISTS for foreign keys) used to test the
single-pass Spark plans of :mod:`assayer.plans.queries`. They run over views
named after the raw tables. Versions of a key that tie on ModifiedDate are
ranked by their other values; ``_pos`` numbers the rows of the scan, only to
tell rows apart that are equal in every column.

The run date is 2026-01-01, as in the queries' default.
"""

from __future__ import annotations

_WS_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _int_text(c: str) -> str:
    t = _WS_TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _money_text(c: str) -> str:
    return f"TRY_CAST({_WS_TRIM.format(c=c)} AS DECIMAL(10,2))"


def _date_text(c: str) -> str:
    return rf"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})(?:[T ]\s*[0-9]{{1,2}}:[0-9:.]+\s*[A-Z0-9+:-]*)?\s*$', 1), '') AS DATE)"


AS_OF = "DATE '2026-01-01'"

# Shared steps: standardized raw tables, version ranks, Silver and quarantine
# tables, and the sales fact. A query selects from the steps it needs.
BASE = f"""
WITH
std_regions AS (
    SELECT TRY_CAST(RegionID AS INTEGER) AS RegionID,
           trim(RegionName, ' ') AS RegionName,
           trim(Country, ' ') AS Country
    FROM bronze_regions
),
std_customers AS (
    SELECT TRY_CAST(CustomerID AS INTEGER) AS CustomerID, FirstName, LastName,
           NULLIF(trim(Email, ' '), '') AS Email,
           TRY_CAST(RegionID AS INTEGER) AS RegionID,
           {_date_text('SignupDate')} AS SignupDate,
           ModifiedDate,
           row_number() OVER () AS _pos
    FROM bronze_customers
),
std_products AS (
    SELECT TRY_CAST(ProductID AS INTEGER) AS ProductID, ProductName,
           NULLIF(trim(Category, ' '), '') AS Category,
           {_money_text('UnitPrice')} AS UnitPrice,
           ModifiedDate
    FROM bronze_products
),
std_orders AS (
    SELECT OrderID, TRY_CAST(CustomerID AS INTEGER) AS CustomerID,
           {_date_text('OrderDate')} AS OrderDate, Status, ModifiedDate,
           row_number() OVER () AS _pos
    FROM bronze_orders
),
std_order_details AS (
    SELECT OrderDetailID, OrderID, ProductID,
           {_int_text('Quantity')} AS Quantity,
           {_money_text('UnitPrice')} AS UnitPrice,
           ModifiedDate,
           row_number() OVER () AS _pos
    FROM bronze_order_details
),
silver_regions AS (
    SELECT RegionID, RegionName, Country FROM std_regions
    WHERE RegionID IS NOT NULL
      AND RegionName IS NOT NULL AND RegionName <> ''
      AND Country IS NOT NULL AND Country <> ''
),
ranked_customers AS (
    SELECT *, row_number() OVER (
        PARTITION BY CustomerID ORDER BY ModifiedDate DESC NULLS LAST,
            FirstName DESC NULLS LAST, LastName DESC NULLS LAST, Email DESC NULLS LAST,
            RegionID DESC NULLS LAST, SignupDate DESC NULLS LAST, _pos) AS _rank
    FROM std_customers
),
silver_customers AS (
    SELECT CustomerID, FirstName, LastName, Email, RegionID, SignupDate, ModifiedDate
    FROM ranked_customers c
    WHERE _rank = 1 AND EXISTS (SELECT 1 FROM std_regions r WHERE r.RegionID = c.RegionID)
),
quarantine_customers AS (
    SELECT CustomerID, FirstName, LastName, Email, RegionID, SignupDate, ModifiedDate,
           'Duplicate CustomerID' AS RejectionReason
    FROM ranked_customers WHERE _rank > 1
    UNION ALL
    SELECT CustomerID, FirstName, LastName, Email, RegionID, SignupDate, ModifiedDate,
           'Invalid RegionID'
    FROM ranked_customers c
    WHERE _rank = 1 AND NOT EXISTS (SELECT 1 FROM std_regions r WHERE r.RegionID = c.RegionID)
),
silver_products AS (
    SELECT ProductID, ProductName, Category, UnitPrice, ModifiedDate FROM std_products
    WHERE Category IS NOT NULL AND UnitPrice > 0
),
quarantine_products AS (
    SELECT *, 'Missing Category' AS RejectionReason FROM std_products WHERE Category IS NULL
    UNION ALL
    SELECT *, 'Invalid UnitPrice' FROM std_products WHERE UnitPrice <= 0
),
ranked_orders AS (
    SELECT *, row_number() OVER (
        PARTITION BY OrderID ORDER BY ModifiedDate NULLS FIRST, CustomerID NULLS FIRST,
            OrderDate NULLS FIRST, Status NULLS FIRST, _pos) AS _rank
    FROM std_orders
),
judged_orders AS (
    SELECT OrderID, CustomerID, OrderDate, Status, ModifiedDate,
           NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.CustomerID = o.CustomerID) AS _bad_customer,
           COALESCE(OrderDate > {AS_OF}, false) AS _future
    FROM ranked_orders o WHERE _rank = 1
),
silver_orders AS (
    SELECT OrderID, CustomerID, OrderDate, Status, ModifiedDate FROM judged_orders s
    WHERE NOT EXISTS (
        SELECT 1 FROM judged_orders f
        WHERE (f._bad_customer OR f._future) AND f.OrderID = s.OrderID)
),
quarantine_orders AS (
    SELECT OrderID, CustomerID, OrderDate, Status, ModifiedDate,
           CASE WHEN _bad_customer THEN 'Invalid CustomerID' ELSE 'Future OrderDate' END AS RejectionReason
    FROM judged_orders WHERE _bad_customer OR _future
),
ranked_order_details AS (
    SELECT *, row_number() OVER (
        PARTITION BY OrderDetailID ORDER BY ModifiedDate NULLS FIRST, OrderID NULLS FIRST,
            ProductID NULLS FIRST, Quantity NULLS FIRST, UnitPrice NULLS FIRST, _pos) AS _rank
    FROM std_order_details
),
first_order_details AS (
    SELECT *, EXISTS (SELECT 1 FROM std_products p WHERE p.ProductID = d.ProductID) AS _known_product
    FROM ranked_order_details d WHERE _rank = 1
),
silver_order_details AS (
    SELECT OrderDetailID, OrderID, ProductID, Quantity, UnitPrice, ModifiedDate
    FROM first_order_details WHERE Quantity > 0 AND UnitPrice > 0 AND _known_product
),
quarantine_order_details AS (
    SELECT OrderDetailID, OrderID, ProductID, Quantity, UnitPrice, ModifiedDate,
           'Duplicate OrderDetailID' AS RejectionReason
    FROM ranked_order_details WHERE _rank > 1
    UNION ALL
    SELECT OrderDetailID, OrderID, ProductID, Quantity, UnitPrice, ModifiedDate, 'Invalid Quantity'
    FROM first_order_details WHERE Quantity <= 0
    UNION ALL
    SELECT OrderDetailID, OrderID, ProductID, Quantity, UnitPrice, ModifiedDate, 'Invalid UnitPrice'
    FROM first_order_details WHERE UnitPrice <= 0
    UNION ALL
    SELECT OrderDetailID, OrderID, ProductID, Quantity, UnitPrice, ModifiedDate, 'Invalid ProductID'
    FROM first_order_details WHERE NOT _known_product
),
fact_sales AS (
    SELECT o.OrderID, d.OrderDetailID, o.CustomerID, d.ProductID, c.RegionID,
           o.OrderDate, o.Status, d.Quantity, d.UnitPrice,
           CAST(d.Quantity * d.UnitPrice AS DECIMAL(21,2)) AS SalesAmount
    FROM silver_order_details d
    JOIN silver_orders o ON d.OrderID = o.OrderID
    JOIN silver_products p ON d.ProductID = p.ProductID
    JOIN silver_customers c ON o.CustomerID = c.CustomerID
    JOIN silver_regions r ON c.RegionID = r.RegionID
),
dim_customer AS (
    SELECT c.CustomerID, concat_ws(' ', c.FirstName, c.LastName) AS CustomerName, c.Email,
           c.RegionID, r.RegionName, r.Country, c.SignupDate, c.ModifiedDate
    FROM silver_customers c JOIN silver_regions r ON c.RegionID = r.RegionID
),
sales_daily AS (
    SELECT OrderDate, CAST(SUM(SalesAmount) AS DECIMAL(31,2)) AS TotalSales,
           CAST(COUNT(DISTINCT OrderID) AS BIGINT) AS TotalOrders,
           CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity
    FROM fact_sales GROUP BY OrderDate
),
customer_sales AS (
    SELECT CustomerID, CAST(COUNT(DISTINCT OrderID) AS BIGINT) AS TotalOrders,
           CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity,
           CAST(SUM(SalesAmount) AS DECIMAL(31,2)) AS TotalSales
    FROM fact_sales GROUP BY CustomerID
),
customer_360 AS (
    SELECT d.CustomerID, d.CustomerName, d.Email, d.RegionID, d.RegionName, d.Country, d.SignupDate,
           COALESCE(s.TotalOrders, 0) AS TotalOrders,
           COALESCE(s.TotalQuantity, 0) AS TotalQuantity,
           CAST(COALESCE(s.TotalSales, 0) AS DECIMAL(31,2)) AS TotalSales
    FROM dim_customer d LEFT JOIN customer_sales s ON d.CustomerID = s.CustomerID
)
"""

STANDARDIZE_REGIONS_SQL = BASE + "SELECT RegionID, RegionName, Country FROM std_regions"
STANDARDIZE_CUSTOMERS_SQL = BASE + (
    "SELECT CustomerID, FirstName, LastName, Email, RegionID, SignupDate, ModifiedDate FROM std_customers"
)
STANDARDIZE_PRODUCTS_SQL = BASE + "SELECT * FROM std_products"
STANDARDIZE_ORDERS_SQL = BASE + "SELECT OrderID, CustomerID, OrderDate, Status, ModifiedDate FROM std_orders"
STANDARDIZE_ORDER_DETAILS_SQL = BASE + (
    "SELECT OrderDetailID, OrderID, ProductID, Quantity, UnitPrice, ModifiedDate FROM std_order_details"
)

SILVER_REGIONS_SQL = BASE + "SELECT * FROM silver_regions"
SILVER_CUSTOMERS_SQL = BASE + "SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = BASE + "SELECT * FROM silver_products"
SILVER_ORDERS_SQL = BASE + "SELECT * FROM silver_orders"
SILVER_ORDER_DETAILS_SQL = BASE + "SELECT * FROM silver_order_details"
QUARANTINE_CUSTOMERS_SQL = BASE + "SELECT * FROM quarantine_customers"
QUARANTINE_PRODUCTS_SQL = BASE + "SELECT * FROM quarantine_products"
QUARANTINE_ORDERS_SQL = BASE + "SELECT * FROM quarantine_orders"
QUARANTINE_ORDER_DETAILS_SQL = BASE + "SELECT * FROM quarantine_order_details"

CUSTOMER_LATEST_VERSION_SQL = BASE + (
    "SELECT CustomerID, FirstName, LastName, Email, RegionID, SignupDate, ModifiedDate "
    "FROM ranked_customers WHERE _rank = 1"
)
ORDER_DETAIL_FIRST_VERSION_SQL = BASE + (
    "SELECT OrderDetailID, OrderID, ProductID, Quantity, UnitPrice, ModifiedDate "
    "FROM ranked_order_details WHERE _rank = 1"
)
FUTURE_DATED_ORDERS_SQL = BASE + (
    f"SELECT OrderID, CustomerID, OrderDate, Status FROM std_orders WHERE OrderDate > {AS_OF}"
)

FACT_SALES_SQL = BASE + "SELECT * FROM fact_sales"
DIM_CUSTOMER_SQL = BASE + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = BASE + "SELECT * FROM silver_products"
DIM_REGION_SQL = BASE + "SELECT * FROM silver_regions"
SALES_DAILY_SQL = BASE + "SELECT * FROM sales_daily ORDER BY OrderDate ASC NULLS FIRST"
BRONZE_TO_DAILY_SALES_SQL = SALES_DAILY_SQL
REGION_DAILY_SALES_SQL = BASE + """
SELECT RegionID, OrderDate, CAST(SUM(SalesAmount) AS DECIMAL(31,2)) AS TotalSales,
       CAST(COUNT(DISTINCT OrderID) AS BIGINT) AS TotalOrders, CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity
FROM fact_sales GROUP BY RegionID, OrderDate
"""
CUSTOMER_SALES_SQL = BASE + "SELECT * FROM customer_sales"
CUSTOMER_360_SQL = BASE + "SELECT * FROM customer_360"
INACTIVE_CUSTOMERS_SQL = BASE + (
    "SELECT CustomerID, CustomerName, Email, RegionName, SignupDate FROM customer_360 WHERE TotalOrders = 0"
)

GOLD_COUNTS_SQL = BASE + """
SELECT 'fact_sales' AS TableName, CAST(COUNT(*) AS BIGINT) AS RecordCount FROM fact_sales
UNION ALL SELECT 'dim_customer', COUNT(*) FROM dim_customer
UNION ALL SELECT 'dim_product', COUNT(*) FROM silver_products
UNION ALL SELECT 'dim_region', COUNT(*) FROM silver_regions
UNION ALL SELECT 'sales_daily', COUNT(*) FROM sales_daily
UNION ALL SELECT 'customer_360', COUNT(*) FROM customer_360
"""

SALES_CONSISTENCY_CHECK_SQL = BASE + """
, totals AS (
    SELECT CAST(COALESCE((SELECT SUM(SalesAmount) FROM fact_sales), 0) AS DECIMAL(38,2)) AS FactSales,
           CAST(COALESCE((SELECT SUM(TotalSales) FROM sales_daily), 0) AS DECIMAL(38,2)) AS DailySales,
           CAST(COALESCE((SELECT SUM(TotalSales) FROM customer_360), 0) AS DECIMAL(38,2)) AS CustomerSales
)
SELECT *, FactSales = DailySales AND DailySales = CustomerSales AS Consistent FROM totals
"""

FACT_JOIN_LOSSES_SQL = BASE + """
, links AS (
    SELECT d.OrderDetailID, d.OrderID,
           CASE
             WHEN o.OrderID IS NULL THEN 'Order'
             WHEN NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.ProductID = d.ProductID) THEN 'Product'
             WHEN c.CustomerID IS NULL THEN 'Customer'
             WHEN NOT EXISTS (SELECT 1 FROM silver_regions r WHERE r.RegionID = c.RegionID) THEN 'Region'
           END AS MissingLink
    FROM silver_order_details d
    LEFT JOIN silver_orders o ON o.OrderID = d.OrderID
    LEFT JOIN silver_customers c ON c.CustomerID = o.CustomerID
)
SELECT * FROM links WHERE MissingLink IS NOT NULL
"""

DUPLICATE_KEY_REPORT_SQL = BASE + """
SELECT 'Regions' AS TableName, CAST(RegionID AS BIGINT) AS KeyValue, CAST(COUNT(*) AS BIGINT) AS Occurrences
FROM std_regions GROUP BY RegionID HAVING COUNT(*) > 1
UNION ALL SELECT 'Customers', CustomerID, COUNT(*) FROM std_customers GROUP BY CustomerID HAVING COUNT(*) > 1
UNION ALL SELECT 'Products', ProductID, COUNT(*) FROM std_products GROUP BY ProductID HAVING COUNT(*) > 1
UNION ALL SELECT 'Orders', OrderID, COUNT(*) FROM std_orders GROUP BY OrderID HAVING COUNT(*) > 1
UNION ALL SELECT 'OrderDetails', OrderDetailID, COUNT(*) FROM std_order_details
          GROUP BY OrderDetailID HAVING COUNT(*) > 1
"""

ORPHAN_FOREIGN_KEYS_SQL = BASE + """
SELECT 'Customers.RegionID' AS Relation, CAST(RegionID AS BIGINT) AS KeyValue, CAST(COUNT(*) AS BIGINT) AS Rows
FROM std_customers c WHERE NOT EXISTS (SELECT 1 FROM std_regions r WHERE r.RegionID = c.RegionID)
GROUP BY RegionID
UNION ALL
SELECT 'Orders.CustomerID', CustomerID, COUNT(*)
FROM std_orders o WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.CustomerID = o.CustomerID)
GROUP BY CustomerID
UNION ALL
SELECT 'OrderDetails.ProductID', ProductID, COUNT(*)
FROM std_order_details d WHERE NOT EXISTS (SELECT 1 FROM std_products p WHERE p.ProductID = d.ProductID)
GROUP BY ProductID
UNION ALL
SELECT 'OrderDetails.OrderID', OrderID, COUNT(*)
FROM std_order_details d WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.OrderID = d.OrderID)
GROUP BY OrderID
"""

QUARANTINE_REASON_COUNTS_SQL = BASE + """
SELECT 'Customers' AS TableName, RejectionReason, CAST(COUNT(*) AS BIGINT) AS Rows
FROM quarantine_customers GROUP BY RejectionReason
UNION ALL SELECT 'Products', RejectionReason, COUNT(*) FROM quarantine_products GROUP BY RejectionReason
UNION ALL SELECT 'Orders', RejectionReason, COUNT(*) FROM quarantine_orders GROUP BY RejectionReason
UNION ALL SELECT 'OrderDetails', RejectionReason, COUNT(*) FROM quarantine_order_details GROUP BY RejectionReason
"""

# Raw rows per outcome. Silver and quarantine are matched back to raw rows by
# the row's position; rows with neither outcome are dropped.
_OUTCOMES = """
, region_rows AS (
    SELECT RegionID, RegionName IS NOT NULL AND RegionName <> '' AND Country IS NOT NULL AND Country <> ''
           AND RegionID IS NOT NULL AS _silver, false AS _quarantined FROM std_regions
),
customer_rows AS (
    SELECT CustomerID,
           _rank = 1 AND EXISTS (SELECT 1 FROM std_regions r WHERE r.RegionID = c.RegionID) AS _silver,
           NOT (_rank = 1 AND EXISTS (SELECT 1 FROM std_regions r WHERE r.RegionID = c.RegionID)) AS _quarantined
    FROM ranked_customers c
),
product_rows AS (
    SELECT ProductID, COALESCE(Category IS NOT NULL AND UnitPrice > 0, false) AS _silver,
           Category IS NULL OR COALESCE(UnitPrice <= 0, false) AS _quarantined
    FROM std_products
),
order_rows AS (
    SELECT o.OrderID,
           o._rank = 1 AND (NOT (j._bad_customer OR j._future) OR o.OrderID IS NULL) AS _silver,
           o._rank = 1 AND (j._bad_customer OR j._future) AS _quarantined
    FROM ranked_orders o LEFT JOIN judged_orders j ON o._rank = 1 AND o.OrderID IS NOT DISTINCT FROM j.OrderID
),
order_detail_rows AS (
    SELECT d.OrderDetailID,
           d._rank = 1 AND COALESCE(d.Quantity > 0 AND d.UnitPrice > 0, false) AND f._known_product AS _silver,
           d._rank > 1 OR COALESCE(d.Quantity <= 0, false) OR COALESCE(d.UnitPrice <= 0, false)
             OR NOT f._known_product AS _quarantined
    FROM ranked_order_details d
    LEFT JOIN first_order_details f ON d._rank = 1 AND d._pos = f._pos
),
outcomes AS (
    SELECT 'Regions' AS TableName, CAST(RegionID AS BIGINT) AS KeyValue, _silver, _quarantined FROM region_rows
    UNION ALL SELECT 'Customers', CustomerID, _silver, _quarantined FROM customer_rows
    UNION ALL SELECT 'Products', ProductID, _silver, _quarantined FROM product_rows
    UNION ALL SELECT 'Orders', OrderID, _silver, _quarantined FROM order_rows
    UNION ALL SELECT 'OrderDetails', OrderDetailID, _silver, _quarantined FROM order_detail_rows
)
"""

DROPPED_ROWS_SQL = BASE + _OUTCOMES + """
SELECT TableName, KeyValue FROM outcomes WHERE NOT _silver AND NOT _quarantined
"""

DQ_RECONCILIATION_SQL = BASE + _OUTCOMES + """
, quarantine_rows AS (
    SELECT 'Regions' AS TableName, 0 AS n
    UNION ALL SELECT 'Customers', COUNT(*) FROM quarantine_customers
    UNION ALL SELECT 'Products', COUNT(*) FROM quarantine_products
    UNION ALL SELECT 'Orders', COUNT(*) FROM quarantine_orders
    UNION ALL SELECT 'OrderDetails', COUNT(*) FROM quarantine_order_details
),
silver_rows AS (
    SELECT 'Regions' AS TableName, COUNT(*) AS n FROM silver_regions
    UNION ALL SELECT 'Customers', COUNT(*) FROM silver_customers
    UNION ALL SELECT 'Products', COUNT(*) FROM silver_products
    UNION ALL SELECT 'Orders', COUNT(*) FROM silver_orders
    UNION ALL SELECT 'OrderDetails', COUNT(*) FROM silver_order_details
)
SELECT o.TableName,
       CAST(COUNT(*) AS BIGINT) AS BronzeRows,
       CAST(ANY_VALUE(q.n) AS BIGINT) AS QuarantineRows,
       CAST(COUNT(*) FILTER (WHERE _quarantined) AS BIGINT) AS QuarantinedRows,
       CAST(COUNT(*) FILTER (WHERE _silver AND NOT _quarantined) AS BIGINT) AS ValidRows,
       CAST(COUNT(*) FILTER (WHERE NOT _silver AND NOT _quarantined) AS BIGINT) AS DroppedRows,
       CAST(ANY_VALUE(s.n) AS BIGINT) AS SilverRows
FROM outcomes o JOIN quarantine_rows q USING (TableName) JOIN silver_rows s USING (TableName)
GROUP BY o.TableName
"""


def _ledger_sql(table: str) -> str:
    return BASE + _OUTCOMES + f"""
SELECT TableName,
       CAST(COUNT(*) AS BIGINT) AS BronzeRows,
       CAST(COUNT(*) FILTER (WHERE _quarantined) AS BIGINT) AS QuarantinedRows,
       CAST(COUNT(*) FILTER (WHERE _silver AND NOT _quarantined) AS BIGINT) AS ValidRows,
       CAST(COUNT(*) FILTER (WHERE NOT _silver AND NOT _quarantined) AS BIGINT) AS DroppedRows
FROM outcomes WHERE TableName = '{table}' GROUP BY TableName
"""


REGIONS_BRONZE_TO_SILVER_SQL = _ledger_sql("Regions")
CUSTOMERS_BRONZE_TO_SILVER_SQL = _ledger_sql("Customers")
PRODUCTS_BRONZE_TO_SILVER_SQL = _ledger_sql("Products")
ORDERS_BRONZE_TO_SILVER_SQL = _ledger_sql("Orders")
ORDER_DETAILS_BRONZE_TO_SILVER_SQL = _ledger_sql("OrderDetails")

DQ_ISSUE_PROFILE_SQL = BASE + f"""
SELECT 'Customers' AS TableName, 'Duplicate CustomerID' AS Issue,
       CAST(COUNT(*) FILTER (WHERE _rank > 1) AS BIGINT) AS AffectedRows FROM ranked_customers
UNION ALL SELECT 'Customers', 'Missing Email', COUNT(*) FILTER (WHERE Email IS NULL) FROM std_customers
UNION ALL SELECT 'Customers', 'Invalid RegionID', COUNT(*) FROM quarantine_customers
          WHERE RejectionReason = 'Invalid RegionID'
UNION ALL SELECT 'Products', 'Duplicate ProductID', COALESCE(SUM(n), 0) FROM (
          SELECT COUNT(*) AS n FROM std_products GROUP BY ProductID HAVING COUNT(*) > 1)
UNION ALL SELECT 'Products', 'Missing Category', COUNT(*) FILTER (WHERE Category IS NULL) FROM std_products
UNION ALL SELECT 'Products', 'Invalid UnitPrice', COUNT(*) FILTER (WHERE UnitPrice <= 0) FROM std_products
UNION ALL SELECT 'Orders', 'Duplicate OrderID', COUNT(*) FILTER (WHERE _rank > 1) FROM ranked_orders
UNION ALL SELECT 'Orders', 'Invalid CustomerID', COUNT(*) FILTER (WHERE _bad_customer) FROM judged_orders
UNION ALL SELECT 'Orders', 'Future OrderDate', COUNT(*) FILTER (WHERE _future) FROM judged_orders
UNION ALL SELECT 'OrderDetails', r.Reason, COUNT(q.RejectionReason)
          FROM (VALUES ('Duplicate OrderDetailID'), ('Invalid Quantity'), ('Invalid UnitPrice'),
                       ('Invalid ProductID')) r(Reason)
          LEFT JOIN quarantine_order_details q ON q.RejectionReason = r.Reason
          GROUP BY r.Reason
UNION ALL SELECT 'Regions', 'Duplicate RegionID', COALESCE(SUM(n), 0) FROM (
          SELECT COUNT(*) AS n FROM std_regions GROUP BY RegionID HAVING COUNT(*) > 1)
UNION ALL SELECT 'Regions', 'Missing RegionID', COUNT(*) FILTER (WHERE RegionID IS NULL) FROM std_regions
UNION ALL SELECT 'Regions', 'Missing RegionName', COUNT(*) FILTER (WHERE RegionName IS NULL OR RegionName = '')
          FROM std_regions
UNION ALL SELECT 'Regions', 'Missing Country', COUNT(*) FILTER (WHERE Country IS NULL OR Country = '')
          FROM std_regions
"""


def _validate_sql(source: str, key: str, checks: dict[str, str]) -> str:
    cols = ",\n       ".join(
        f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS {name}" for name, cond in checks.items()
    )
    sep = ",\n       " if checks else ""
    return BASE + f"""
SELECT CAST(COUNT(*) AS BIGINT) AS TotalRows,
       CAST((SELECT COUNT(*) FROM (SELECT {key} FROM {source} GROUP BY {key} HAVING COUNT(*) > 1)) AS BIGINT)
         AS DuplicateKeys{sep}{cols}
FROM {source} t
"""


VALIDATE_REGIONS_SQL = _validate_sql("silver_regions", "RegionID", {
    "BlankNames": "trim(RegionName, ' ') = '' OR RegionName IS NULL",
    "BlankCountries": "trim(Country, ' ') = '' OR Country IS NULL",
})
VALIDATE_CUSTOMERS_SQL = _validate_sql("silver_customers", "CustomerID", {
    "InvalidRegions": "NOT EXISTS (SELECT 1 FROM std_regions r WHERE r.RegionID = t.RegionID)",
})
VALIDATE_PRODUCTS_SQL = _validate_sql("silver_products", "ProductID", {
    "BlankCategories": "trim(Category, ' ') = '' OR Category IS NULL",
    "NonPositivePrices": "UnitPrice <= 0",
})
VALIDATE_ORDERS_SQL = _validate_sql("silver_orders", "OrderID", {
    "InvalidCustomers": "NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.CustomerID = t.CustomerID)",
    "FutureDates": f"OrderDate > {AS_OF}",
})
VALIDATE_ORDER_DETAILS_SQL = _validate_sql("silver_order_details", "OrderDetailID", {
    "BadQuantities": "Quantity <= 0",
    "BadPrices": "UnitPrice <= 0",
    "InvalidProducts": "NOT EXISTS (SELECT 1 FROM std_products p WHERE p.ProductID = t.ProductID)",
})

ACTIVE_SOURCES_SQL = """
SELECT TableName, SourceType, SourceObject, WatermarkColumn, TargetPath, LoadType
FROM ingest_control WHERE IsActive
"""

INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM bronze_orders WHERE ModifiedDate > TIMESTAMP '2025-06-30 00:00:00'
"""

UPSERT_CUSTOMERS_SQL = BASE.replace(
    "FROM bronze_customers\n",
    "FROM (SELECT * FROM bronze_customers UNION ALL SELECT * FROM bronze_customer_updates)\n",
) + "SELECT * FROM silver_customers"

# Only update rows with a watermark are extracted on a first incremental load.
INCREMENTAL_CUSTOMER_SILVER_SQL = BASE.replace(
    "FROM bronze_customers\n",
    "FROM (SELECT * FROM bronze_customers UNION ALL "
    "SELECT * FROM bronze_customer_updates WHERE ModifiedDate IS NOT NULL)\n",
) + "SELECT * FROM silver_customers"

INCREMENTAL_CUSTOMER_LOAD_SQL = """
SELECT 'CustomerUpdates' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowsExtracted,
       CAST(NULL AS TIMESTAMP) AS PreviousWatermark, MAX(ModifiedDate) AS NewWatermark
FROM bronze_customer_updates WHERE ModifiedDate IS NOT NULL
"""

METADATA_INGEST_SQL = """
SELECT c.TableName, c.TargetPath, CAST(CASE c.SourceObject
         WHEN 'bronze_regions' THEN (SELECT COUNT(*) FROM bronze_regions)
         WHEN 'bronze_customers' THEN (SELECT COUNT(*) FROM bronze_customers)
         WHEN 'bronze_customer_updates' THEN (SELECT COUNT(*) FROM bronze_customer_updates)
         WHEN 'bronze_products' THEN (SELECT COUNT(*) FROM bronze_products)
         WHEN 'bronze_orders' THEN (SELECT COUNT(*) FROM bronze_orders)
         WHEN 'bronze_order_details' THEN (SELECT COUNT(*) FROM bronze_order_details)
       END AS BIGINT) AS RowsLanded
FROM ingest_control c WHERE c.IsActive
"""

# The first load has rows without a ModifiedDate and those up to the cut.
_FIRST_LOAD = BASE
for _table in ("bronze_orders", "bronze_order_details"):
    _FIRST_LOAD = _FIRST_LOAD.replace(
        f"FROM {_table}\n",
        f"FROM {_table} WHERE ModifiedDate IS NULL OR ModifiedDate <= TIMESTAMP '2025-06-30 00:00:00'\n",
    )

SALES_LOADED_LATER_SQL = f"""
SELECT a.OrderDate, CAST(COALESCE(b.TotalSales, 0) AS DECIMAL(31,2)) AS PreviousSales,
       a.TotalSales, a.TotalOrders, a.TotalQuantity
FROM ({BASE} SELECT * FROM sales_daily) a
LEFT JOIN ({_FIRST_LOAD} SELECT * FROM sales_daily) b ON a.OrderDate IS NOT DISTINCT FROM b.OrderDate
WHERE b.TotalSales IS NULL OR a.TotalSales <> b.TotalSales OR a.TotalOrders <> b.TotalOrders
   OR a.TotalQuantity <> b.TotalQuantity
"""

SALES_SUBTOTALS_SQL = BASE + """
SELECT r.Country, r.RegionName, p.Category,
       CAST(COALESCE(SUM(CAST(d.Quantity * d.UnitPrice AS DECIMAL(21,2))), 0) AS DECIMAL(31,2)) AS TotalSales,
       COUNT(DISTINCT o.OrderID) AS TotalOrders, COUNT(DISTINCT o.CustomerID) AS TotalCustomers,
       CAST(COALESCE(SUM(d.Quantity), 0) AS BIGINT) AS TotalQuantity
FROM silver_order_details d
JOIN silver_orders o ON d.OrderID = o.OrderID
JOIN silver_products p ON d.ProductID = p.ProductID
JOIN silver_customers c ON o.CustomerID = c.CustomerID
JOIN silver_regions r ON c.RegionID = r.RegionID
GROUP BY GROUPING SETS ((r.Country, r.RegionName, p.Category), (r.Country, r.RegionName), (r.Country), ())
"""

CUSTOMER_HISTORY_SQL = BASE.replace(
    "FROM bronze_customers\n",
    "FROM (SELECT * FROM bronze_customers UNION ALL SELECT * FROM bronze_customer_updates)\n",
) + """,
versions AS (
    SELECT DISTINCT CustomerID, FirstName, LastName, Email, RegionID, SignupDate, ModifiedDate AS ValidFrom
    FROM std_customers WHERE CustomerID IS NOT NULL
),
periods AS (
    SELECT v.*, (SELECT MIN(n.ValidFrom) FROM versions n WHERE n.CustomerID = v.CustomerID
                 AND (v.ValidFrom IS NULL OR n.ValidFrom > v.ValidFrom)) AS ValidTo
    FROM versions v
)
SELECT *, ValidTo IS NULL AS IsCurrent FROM periods
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = BASE + """,
items AS (SELECT DISTINCT OrderID, ProductID FROM fact_sales),
holding AS (SELECT ProductID, COUNT(*) AS n FROM items GROUP BY ProductID),
pairs AS (
    SELECT a.ProductID AS ProductA, b.ProductID AS ProductB, COUNT(*) AS OrdersTogether
    FROM items a JOIN items b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID
    GROUP BY ALL
)
SELECT p.*, a.n AS OrdersA, b.n AS OrdersB,
       CAST(OrdersTogether AS DOUBLE) * (SELECT COUNT(DISTINCT OrderID) FROM items)
         / (CAST(a.n AS DOUBLE) * b.n) AS Lift
FROM pairs p JOIN holding a ON a.ProductID = ProductA JOIN holding b ON b.ProductID = ProductB
"""

CUSTOMER_COHORT_RETENTION_SQL = BASE + """,
dated AS (SELECT * FROM fact_sales WHERE OrderDate IS NOT NULL),
won AS (SELECT CustomerID, CAST(date_trunc('month', MIN(OrderDate)) AS DATE) AS CohortMonth FROM dated GROUP BY CustomerID)
SELECT w.CohortMonth, CAST(datediff('month', w.CohortMonth, d.OrderDate) AS INTEGER) AS MonthsSince,
       (SELECT COUNT(*) FROM won s WHERE s.CohortMonth = w.CohortMonth) AS CohortSize,
       COUNT(DISTINCT d.CustomerID) AS ActiveCustomers,
       COUNT(DISTINCT d.CustomerID) / CAST((SELECT COUNT(*) FROM won s WHERE s.CohortMonth = w.CohortMonth) AS DOUBLE)
         AS RetentionRate,
       CAST(SUM(d.SalesAmount) AS DECIMAL(31,2)) AS TotalSales
FROM dated d JOIN won w ON d.CustomerID = w.CustomerID
GROUP BY w.CohortMonth, MonthsSince
"""


def _trend_sql(entity: str, table: str, quarantined: str) -> str:
    return f"""
SELECT '{entity}' AS TableName, CAST(date_trunc('month', ModifiedDate) AS DATE) AS Month, COUNT(*) AS RawRows,
       COUNT(*) FILTER (WHERE {quarantined}) AS QuarantinedRows,
       COUNT(*) FILTER (WHERE {quarantined}) / CAST(COUNT(*) AS DOUBLE) AS QuarantineRate
FROM {table} t GROUP BY Month"""


QUARANTINE_RATE_TREND_SQL = BASE + " UNION ALL ".join([
    _trend_sql("Customers", "ranked_customers",
               "_rank > 1 OR NOT EXISTS (SELECT 1 FROM std_regions r WHERE r.RegionID = t.RegionID)"),
    _trend_sql("Products", "std_products", "Category IS NULL OR UnitPrice <= 0"),
    _trend_sql("Orders", "ranked_orders",
               f"_rank = 1 AND (COALESCE(OrderDate > {AS_OF}, false) OR "
               "NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.CustomerID = t.CustomerID))"),
    _trend_sql("OrderDetails", "ranked_order_details",
               "_rank > 1 OR Quantity <= 0 OR UnitPrice <= 0 OR "
               "NOT EXISTS (SELECT 1 FROM std_products p WHERE p.ProductID = t.ProductID)"),
])

_WITH_UPDATES = BASE.replace(
    "FROM bronze_customers\n",
    "FROM (SELECT * FROM bronze_customers UNION ALL SELECT * FROM bronze_customer_updates)\n",
)
# Tables that customer changes can reach; dim_product and dim_region are among them but never change.
_CHANGED_TABLES = (
    "silver_customers", "silver_orders", "fact_sales", "dim_customer", "silver_products", "silver_regions",
    "sales_daily", "customer_360",
)
CUSTOMER_CHANGES_SQL = (
    "WITH " + ",\n".join(
        f"before_{t} AS MATERIALIZED ({BASE} SELECT * FROM {t}),\nafter_{t} AS MATERIALIZED ({_WITH_UPDATES} SELECT * FROM {t})"
        for t in _CHANGED_TABLES
    ) + " UNION ALL ".join(f"""
SELECT '{ {"silver_products": "dim_product", "silver_regions": "dim_region"}.get(t, t) }' AS TableName,
       (SELECT COUNT(*) FROM before_{t}) AS RowsBefore,
       (SELECT COUNT(*) FROM (SELECT * FROM before_{t} EXCEPT ALL SELECT * FROM after_{t})) AS RowsRemoved,
       (SELECT COUNT(*) FROM (SELECT * FROM after_{t} EXCEPT ALL SELECT * FROM before_{t})) AS RowsAdded,
       (SELECT COUNT(*) FROM after_{t}) AS RowsAfter""" for t in _CHANGED_TABLES)
)
