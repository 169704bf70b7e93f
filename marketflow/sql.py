"""SQL statements (DuckDB dialect) stating what the order queries return.

Each constant is a complete query over views named like the stored tables
(``order_events``, ``customers``, ...). Tests run them with DuckDB and compare
with the Spark jobs. They restate the rules independently: JSON fields are
type-checked one by one, money is rounded to cents per value, and ratios are
rounded half-up with integer division.
"""

from __future__ import annotations

_INT_FIELD = ("CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
              "AND TRY_CAST(j->>'$.{f}' AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
              "THEN CAST(j->>'$.{f}' AS INTEGER) END AS {f}")
_DOUBLE_FIELD = ("CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                 "THEN CAST(j->>'$.{f}' AS DOUBLE) "
                 "WHEN json_type(j, '$.{f}') = 'VARCHAR' AND j->>'$.{f}' = 'NaN' THEN CAST('NaN' AS DOUBLE) "
                 "WHEN json_type(j, '$.{f}') = 'VARCHAR' AND j->>'$.{f}' IN ('Infinity', '+Infinity', 'INF', '+INF') "
                 "THEN CAST('Infinity' AS DOUBLE) "
                 "WHEN json_type(j, '$.{f}') = 'VARCHAR' AND j->>'$.{f}' IN ('-Infinity', '-INF') "
                 "THEN CAST('-Infinity' AS DOUBLE) END AS {f}")
_STRING_FIELD = "CASE WHEN json_type(j, '$.{f}') <> 'NULL' THEN j->>'$.{f}' END AS {f}"

_FIELDS = ",\n    ".join(
    [_INT_FIELD.format(f=f) for f in
     ["order_id", "customer_id", "seller_product_id", "warehouse_inventory_id", "quantity"]]
    + [_DOUBLE_FIELD.format(f=f) for f in ["selling_price", "amount"]]
    + [_STRING_FIELD.format(f=f) for f in ["status", "payment_status"]])

# Decoded events, carrying the record's partition, offset and append time.
# Bare NaN / Infinity tokens are quoted first, since the JSON reader here
# rejects them.
DECODED_CTE = f"""
rec AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp,
         regexp_replace(value, '(:\\s*)(-?NaN|-?Infinity)(\\s*[,}}])', '\\1"\\2"\\3', 'g') AS v
  FROM order_events
),
obj AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp,
         CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS j
  FROM rec
),
decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp,
    {_FIELDS},
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(j->>'$.timestamp', '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
         THEN TRY_CAST(replace(j->>'$.timestamp', 'T', ' ') AS TIMESTAMP) END AS "timestamp"
  FROM obj
)"""

# The first rule that an event breaks.
_REASON = """CASE
    WHEN order_id IS NULL THEN 'INVALID_ORDER_ID'
    WHEN customer_id IS NULL OR customer_id <= 0 THEN 'INVALID_CUSTOMER_ID'
    WHEN seller_product_id IS NULL OR seller_product_id <= 0 THEN 'INVALID_SELLER_PRODUCT_ID'
    WHEN warehouse_inventory_id IS NULL OR warehouse_inventory_id <= 0 THEN 'INVALID_WAREHOUSE_ID'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'INVALID_QUANTITY'
    WHEN selling_price IS NULL OR (NOT isnan(selling_price) AND selling_price <= 0) THEN 'INVALID_SELLING_PRICE'
    WHEN amount IS NULL OR (NOT isnan(amount) AND amount <= 0) THEN 'INVALID_AMOUNT'
    WHEN "timestamp" IS NULL THEN 'INVALID_TIMESTAMP'
    WHEN status IS NOT NULL AND status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN 'INVALID_STATUS'
    WHEN payment_status IS NOT NULL AND payment_status NOT IN ('PAID', 'PENDING', 'REFUNDED') THEN 'INVALID_PAYMENT_STATUS'
    WHEN (status = 'CANCELLED' AND payment_status = 'PAID') OR (status = 'PLACED' AND payment_status = 'REFUNDED')
      THEN 'INVALID_STATUS_PAYMENT_COMBINATION'
  END"""

CLASSIFIED_CTE = DECODED_CTE + f""",
classified AS (SELECT *, {_REASON} AS reason FROM decoded)"""

_EVENT_COLS = ("order_id, customer_id, seller_product_id, warehouse_inventory_id, quantity, "
               "selling_price, amount, status, payment_status, \"timestamp\"")
_RECORD_COLS = "kafka_partition, kafka_offset, " + _EVENT_COLS

ENRICHED_CTE = CLASSIFIED_CTE + """,
enriched AS (
  SELECT e.order_id, e.customer_id, e.seller_product_id, e.warehouse_inventory_id, e.quantity,
         e.selling_price, e.amount, e.status, e.payment_status, e."timestamp",
         c.first_name, c.last_name, c.city AS customer_city, c.state AS customer_state, c.membership,
         s.seller_name, CAST(s.seller_rating AS DOUBLE) AS seller_rating,
         p.product_name, p.sku, CAST(p.weight_kg AS DOUBLE) AS weight_kg, b.brand_name,
         cat.category_name, cat.department,
         w.warehouse_name, w.city AS warehouse_city, w.state AS warehouse_state
  FROM classified e
  LEFT JOIN customers c ON c.customer_id = e.customer_id
  LEFT JOIN seller_products sp ON sp.seller_product_id = e.seller_product_id
  LEFT JOIN sellers s ON s.seller_id = sp.seller_id
  LEFT JOIN products p ON p.product_id = sp.product_id
  LEFT JOIN brands b ON b.brand_id = p.brand_id
  LEFT JOIN categories cat ON cat.category_id = p.category_id
  LEFT JOIN warehouse_inventory wi ON wi.warehouse_inventory_id = e.warehouse_inventory_id
  LEFT JOIN warehouses w ON w.warehouse_id = wi.warehouse_id
  WHERE e.reason IS NULL
),
prepared AS (
  SELECT *,
    TRY_CAST(CASE WHEN isfinite(amount) THEN amount END AS DECIMAL(18,2)) AS m_amount,
    TRY_CAST(CASE WHEN isfinite(selling_price) THEN selling_price END AS DECIMAL(18,2)) AS m_price,
    CAST("timestamp" AS DATE) AS d
  FROM enriched
)"""

EVENT_DECODE_SQL = "WITH " + DECODED_CTE + f"\nSELECT {_RECORD_COLS} FROM decoded"
EVENT_CLASSIFY_SQL = "WITH " + CLASSIFIED_CTE + f"\nSELECT {_RECORD_COLS}, reason FROM classified"
EVENTS_VALID_SQL = EVENT_CLASSIFY_SQL + " WHERE reason IS NULL"
EVENTS_INVALID_SQL = EVENT_CLASSIFY_SQL + " WHERE reason IS NOT NULL"
ORDERS_ENRICHED_SQL = "WITH " + ENRICHED_CTE + "\nSELECT * EXCLUDE (m_amount, m_price, d) FROM prepared"


def _half_up(num: str, den: str) -> str:
    """round_half_up(num / den) for non-negative integers, null when den = 0."""
    return (f"CASE WHEN ({den}) > 0 THEN (2 * CAST({num} AS HUGEINT) + CAST({den} AS HUGEINT)) "
            f"// (2 * CAST({den} AS HUGEINT)) END")


def _hundredths(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE) / CAST(100 AS DOUBLE)"


def _avg(total: str, count: str) -> str:
    return _hundredths(_half_up(f"({total}) * 100", count))


def _pct(part: str, whole: str) -> str:
    return _hundredths(_half_up(f"({part}) * 1000000", f"({whole}) * 100"))


_MEASURE_SQL = {
    "total_orders": "COUNT(*)",
    "total_units": "CAST(SUM(quantity) AS BIGINT)",
    "total_revenue": "CAST(SUM(m_amount) AS DOUBLE)",
    "avg_order_value": _avg("SUM(m_amount)", "COUNT(m_amount)"),
    "avg_selling_price": _avg("SUM(m_price)", "COUNT(m_price)"),
    "avg_items_per_order": _avg("SUM(quantity)", "COUNT(quantity)"),
    "unique_customers": "COUNT(DISTINCT customer_id)",
    "cancelled_orders": "COUNT(*) FILTER (WHERE status = 'CANCELLED')",
    "successful_payments": "COUNT(*) FILTER (WHERE payment_status = 'PAID')",
    "cancellation_rate": _pct("COUNT(*) FILTER (WHERE status = 'CANCELLED')", "COUNT(*)"),
    "payment_success_rate": _pct("COUNT(*) FILTER (WHERE payment_status = 'PAID')", "COUNT(*)"),
    "first_purchase_date": "MIN(d)",
    "last_purchase_date": "MAX(d)",
    "active_days": "CAST(date_diff('day', MIN(d), MAX(d)) + 1 AS INTEGER)",
    "revenue_contribution_pct": _pct("SUM(m_amount)", "SUM(SUM(m_amount)) OVER ()"),
}


def _mart_sql(keys: list[str], measures: list[str], products_by: str = "seller_product_id",
              key_exprs: dict[str, str] | None = None) -> str:
    key_exprs = key_exprs or {}
    sel_keys = [f"{key_exprs.get(k, k)} AS {k}" for k in keys]
    cols = []
    for m in measures:
        if m == "unique_products":
            cols.append(f"COUNT(DISTINCT {products_by}) AS unique_products")
        else:
            cols.append(f"{_MEASURE_SQL[m]} AS {m}")
    group = ", ".join(key_exprs.get(k, k) for k in keys)
    return ("WITH " + ENRICHED_CTE + "\nSELECT " + ", ".join(sel_keys + cols)
            + f"\nFROM prepared GROUP BY {group}")


MART_SALES_SQL = _mart_sql(
    ["sales_date"],
    ["total_orders", "total_revenue", "total_units", "avg_order_value", "avg_items_per_order",
     "unique_customers", "unique_products", "cancelled_orders", "successful_payments",
     "cancellation_rate", "payment_success_rate"],
    products_by="product_name", key_exprs={"sales_date": "d"})
MART_CATEGORY_SQL = _mart_sql(
    ["category_name", "department"],
    ["total_orders", "total_units", "total_revenue", "avg_order_value", "avg_selling_price",
     "unique_customers", "unique_products", "revenue_contribution_pct"])
MART_PRODUCT_SQL = _mart_sql(
    ["seller_product_id", "product_name", "sku", "brand_name", "category_name", "department"],
    ["total_orders", "total_units", "total_revenue", "avg_selling_price", "unique_customers",
     "revenue_contribution_pct"])
MART_SELLER_SQL = _mart_sql(
    ["seller_name", "seller_rating"],
    ["total_orders", "total_units", "total_revenue", "avg_order_value", "avg_selling_price",
     "unique_customers", "unique_products", "cancellation_rate", "revenue_contribution_pct"])
MART_CUSTOMER_SQL = _mart_sql(
    ["customer_id", "first_name", "last_name", "customer_city", "customer_state", "membership"],
    ["total_orders", "total_units", "total_revenue", "avg_order_value", "avg_items_per_order",
     "first_purchase_date", "last_purchase_date", "active_days", "revenue_contribution_pct"])
MART_WAREHOUSE_SQL = _mart_sql(
    ["warehouse_name", "warehouse_city", "warehouse_state"],
    ["total_orders", "total_units", "total_revenue", "unique_customers", "unique_products",
     "avg_order_value", "avg_items_per_order", "revenue_contribution_pct"])
MART_BRAND_SQL = _mart_sql(
    ["brand_name"],
    ["total_orders", "total_units", "total_revenue", "avg_order_value", "avg_selling_price",
     "unique_customers", "unique_products", "revenue_contribution_pct"])
REVENUE_SHARE_SQL = _mart_sql(["department"], ["total_revenue", "revenue_contribution_pct"])

MART_DATA_QUALITY_SQL = "WITH " + CLASSIFIED_CTE + """,
counts AS (SELECT reason, COUNT(*) AS n FROM classified GROUP BY reason),
totals AS (
  SELECT CAST(COALESCE(SUM(n) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS valid_events,
         CAST(COALESCE(SUM(n) FILTER (WHERE reason IS NOT NULL), 0) AS BIGINT) AS invalid_events,
         string_agg(reason || ': ' || n, ', ' ORDER BY n DESC, reason)
           FILTER (WHERE reason IS NOT NULL) AS summary
  FROM counts
)
SELECT valid_events + invalid_events AS total_events, valid_events, invalid_events,
  COALESCE(""" + _pct("valid_events", "valid_events + invalid_events") + """, 0.0) AS success_rate,
  COALESCE(""" + _pct("invalid_events", "valid_events + invalid_events") + """, 0.0) AS failure_rate,
  CASE WHEN invalid_events = 0 THEN 'No validation errors' ELSE summary END AS error_summary
FROM totals"""

ERROR_SUMMARY_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT reason, COUNT(*) AS rejected_events,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, reason) AS INTEGER) AS "rank"
FROM classified WHERE reason IS NOT NULL GROUP BY reason"""

BATCH_METRICS_SQL = "WITH " + ENRICHED_CTE + """
SELECT CAST(0 AS BIGINT) AS batch_id,
  (SELECT COUNT(*) FROM decoded) AS raw_events,
  (SELECT COUNT(*) FROM enriched) AS enriched_events,
  (SELECT COUNT(*) FROM classified WHERE reason IS NOT NULL) AS invalid_events,
  """ + _pct("(SELECT COUNT(*) FROM enriched)", "(SELECT COUNT(*) FROM decoded)") + """ AS enriched_pct"""


# Stored-table checks --------------------------------------------------------

_KEYS = [("categories", "category_id"), ("brands", "brand_id"), ("sellers", "seller_id"),
         ("warehouses", "warehouse_id"), ("customers", "customer_id"),
         ("return_reasons", "reason_id"), ("products", "product_id"),
         ("seller_products", "seller_product_id"),
         ("warehouse_inventory", "warehouse_inventory_id"), ("order_history", "order_id"),
         ("order_items", "order_item_id")]

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
    f"COUNT(*) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t, c in _KEYS + [("products", "sku")])

_REQUIRED = [
    ("categories", ["category_id", "category_name", "department", "gst_percentage"]),
    ("brands", ["brand_id", "brand_name"]), ("sellers", ["seller_id", "seller_name"]),
    ("warehouses", ["warehouse_id", "warehouse_name"]), ("customers", ["customer_id"]),
    ("return_reasons", ["reason_id", "reason"]),
    ("products", ["product_id", "sku", "product_name", "cost_price", "mrp"]),
    ("seller_products", ["seller_product_id", "selling_price"]),
    ("warehouse_inventory", ["warehouse_inventory_id", "stock_quantity"]),
    ("order_history", ["order_id", "order_date", "status", "payment_status"]),
    ("order_items", ["order_item_id", "quantity", "unit_price"])]

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, cols in _REQUIRED for c in cols)

_REFERENCES = [
    ("products", "product_id", "brand_id", "brands", "brand_id"),
    ("products", "product_id", "category_id", "categories", "category_id"),
    ("seller_products", "seller_product_id", "seller_id", "sellers", "seller_id"),
    ("seller_products", "seller_product_id", "product_id", "products", "product_id"),
    ("warehouse_inventory", "warehouse_inventory_id", "warehouse_id", "warehouses", "warehouse_id"),
    ("warehouse_inventory", "warehouse_inventory_id", "seller_product_id", "seller_products",
     "seller_product_id"),
    ("order_history", "order_id", "customer_id", "customers", "customer_id"),
    ("order_items", "order_item_id", "order_id", "order_history", "order_id"),
    ("order_items", "order_item_id", "seller_product_id", "seller_products", "seller_product_id"),
    ("order_items", "order_item_id", "warehouse_inventory_id", "warehouse_inventory",
     "warehouse_inventory_id")]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(x.{k} AS BIGINT) AS child_id, "
    f"CAST(x.{c} AS BIGINT) AS missing_value FROM {t} x WHERE x.{c} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{c})"
    for t, k, c, p, pk in _REFERENCES)

_LENGTHS = [
    ("categories", "category_id", "category_name", 100), ("categories", "category_id", "department", 100),
    ("brands", "brand_id", "brand_name", 100), ("brands", "brand_id", "country", 100),
    ("sellers", "seller_id", "seller_name", 255), ("sellers", "seller_id", "city", 100),
    ("sellers", "seller_id", "state", 100), ("sellers", "seller_id", "country", 100),
    ("warehouses", "warehouse_id", "warehouse_name", 255), ("warehouses", "warehouse_id", "city", 100),
    ("warehouses", "warehouse_id", "state", 100), ("warehouses", "warehouse_id", "country", 100),
    ("customers", "customer_id", "first_name", 100), ("customers", "customer_id", "last_name", 100),
    ("customers", "customer_id", "gender", 20), ("customers", "customer_id", "city", 100),
    ("customers", "customer_id", "state", 100), ("customers", "customer_id", "country", 100),
    ("customers", "customer_id", "pincode", 10), ("customers", "customer_id", "membership", 20),
    ("return_reasons", "reason_id", "reason", 255), ("return_reasons", "reason_id", "refund_type", 20),
    ("products", "product_id", "sku", 50), ("products", "product_id", "product_name", 255),
    ("order_history", "order_id", "status", 20), ("order_history", "order_id", "payment_status", 20)]

CHECK_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS BIGINT) AS row_id, "
    f"CAST(length({c}) AS INTEGER) AS actual_length, {n} AS max_length FROM {t} "
    f"WHERE length({c}) > {n}"
    for t, k, c, n in _LENGTHS)

APPLY_DEFAULTS_SQL = """
SELECT order_id, customer_id, order_date, status, payment_status,
       CAST(0 AS DECIMAL(12,2)) AS total_before_tax, CAST(0 AS DECIMAL(12,2)) AS tax_amount,
       CAST(0 AS DECIMAL(12,2)) AS total_amount
FROM order_history"""

# Lookups and order history ----------------------------------------------------

LISTING_TAX_RATE_SQL = """
SELECT wi.warehouse_inventory_id, wi.seller_product_id, sp.product_id, p.category_id, c.gst_percentage
FROM warehouse_inventory wi
LEFT JOIN seller_products sp ON sp.seller_product_id = wi.seller_product_id
LEFT JOIN products p ON p.product_id = sp.product_id
LEFT JOIN categories c ON c.category_id = p.category_id"""

OFFERS_BY_PRODUCT_SQL = """
SELECT product_id,
  list({'seller_product_id': seller_product_id, 'seller_id': seller_id, 'selling_price': selling_price}
       ORDER BY seller_product_id NULLS FIRST, seller_id NULLS FIRST, selling_price NULLS FIRST) AS listings,
  COUNT(*) AS listing_count, MIN(selling_price) AS min_price
FROM seller_products WHERE product_id IS NOT NULL GROUP BY product_id"""

STOCK_ROWS_BY_LISTING_SQL = """
SELECT seller_product_id,
  list({'warehouse_inventory_id': warehouse_inventory_id, 'warehouse_id': warehouse_id,
        'stock_quantity': stock_quantity}
       ORDER BY warehouse_inventory_id NULLS FIRST, warehouse_id NULLS FIRST, stock_quantity NULLS FIRST) AS stock,
  COUNT(*) AS stock_rows, CAST(SUM(stock_quantity) AS BIGINT) AS total_stock
FROM warehouse_inventory WHERE seller_product_id IS NOT NULL GROUP BY seller_product_id"""

_TAXED_ITEMS_CTE = """
taxed AS (
  SELECT oi.order_item_id, oi.order_id, oi.seller_product_id, oi.warehouse_inventory_id, oi.quantity,
         oi.unit_price, c.gst_percentage,
         CAST(oi.quantity * oi.unit_price AS DECIMAL(12,2)) AS sub
  FROM order_items oi
  LEFT JOIN seller_products sp ON sp.seller_product_id = oi.seller_product_id
  LEFT JOIN products p ON p.product_id = sp.product_id
  LEFT JOIN categories c ON c.category_id = p.category_id
),
lines AS (
  SELECT *, CAST(round(sub * gst_percentage / 100, 2) AS DECIMAL(12,2)) AS tax FROM taxed
)"""

ORDER_ITEM_TAX_SQL = "WITH " + _TAXED_ITEMS_CTE + """
SELECT order_item_id, order_id, seller_product_id, warehouse_inventory_id, quantity, unit_price,
       gst_percentage, tax AS tax_amount, sub AS subtotal_before_tax,
       CAST(sub + tax AS DECIMAL(12,2)) AS subtotal_after_tax
FROM lines"""

ORDER_TOTALS_SQL = "WITH " + _TAXED_ITEMS_CTE + """,
sums AS (
  SELECT order_id, SUM(sub) AS b, SUM(tax) AS t, SUM(CAST(sub + tax AS DECIMAL(12,2))) AS a
  FROM lines GROUP BY order_id
),
orders AS (SELECT DISTINCT order_id, customer_id, order_date, status, payment_status FROM order_history)
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.payment_status,
       CAST(COALESCE(s.b, 0) AS DECIMAL(12,2)) AS total_before_tax,
       CAST(COALESCE(s.t, 0) AS DECIMAL(12,2)) AS tax_amount,
       CAST(COALESCE(s.a, 0) AS DECIMAL(12,2)) AS total_amount
FROM orders o LEFT JOIN sums s ON s.order_id = o.order_id"""

ORDER_DEDUP_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT kafka_partition, kafka_offset, kafka_timestamp, """ + _EVENT_COLS + """
FROM classified WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1"""

INJECT_FAULTS_SQL = "WITH " + CLASSIFIED_CTE + """,
v AS (
  SELECT *, ('0x' || substr(md5('42|fault|' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 55 AS m
  FROM classified WHERE reason IS NULL
),
f AS (SELECT *, CASE WHEN m <= 10 THEN CAST(m AS INTEGER) END AS fault FROM v)
SELECT kafka_partition, kafka_offset, fault,
  CASE WHEN fault = 0 THEN NULL WHEN fault = 1 THEN order_id - 1 ELSE order_id END AS order_id,
  CASE WHEN fault = 2 THEN -1 ELSE customer_id END AS customer_id,
  CASE WHEN fault = 3 THEN -1 ELSE seller_product_id END AS seller_product_id,
  CASE WHEN fault = 4 THEN -1 ELSE warehouse_inventory_id END AS warehouse_inventory_id,
  CASE WHEN fault = 5 THEN -2 ELSE quantity END AS quantity,
  CASE WHEN fault = 6 THEN -100.0 ELSE selling_price END AS selling_price,
  CASE WHEN fault = 7 THEN -500.0 ELSE amount END AS amount,
  CASE WHEN fault = 9 THEN 'CANCELLED' WHEN fault = 10 THEN 'PLACED' ELSE status END AS status,
  CASE WHEN fault = 9 THEN 'PAID' WHEN fault = 10 THEN 'REFUNDED' ELSE payment_status END AS payment_status,
  CASE WHEN fault = 8 THEN TIMESTAMP '2035-01-01 10:00:00' ELSE "timestamp" END AS "timestamp"
FROM f"""

ENRICHMENT_MISSES_SQL = "WITH " + CLASSIFIED_CTE + """,
v AS (SELECT * FROM classified WHERE reason IS NULL),
cu AS (SELECT DISTINCT customer_id FROM customers),
sp AS (SELECT DISTINCT seller_product_id, seller_id, product_id FROM seller_products),
se AS (SELECT DISTINCT seller_id FROM sellers),
pr AS (SELECT DISTINCT product_id, brand_id, category_id FROM products),
br AS (SELECT DISTINCT brand_id FROM brands),
ca AS (SELECT DISTINCT category_id FROM categories),
wi AS (SELECT DISTINCT warehouse_inventory_id, warehouse_id FROM warehouse_inventory),
wh AS (SELECT DISTINCT warehouse_id FROM warehouses),
walk AS (
  SELECT v.customer_id AS k_cust, cu.customer_id AS h_cust,
         v.seller_product_id AS k_sp, sp.seller_product_id AS h_sp,
         sp.seller_id AS k_se, se.seller_id AS h_se,
         sp.product_id AS k_pr, pr.product_id AS h_pr,
         pr.brand_id AS k_br, br.brand_id AS h_br,
         pr.category_id AS k_ca, ca.category_id AS h_ca,
         v.warehouse_inventory_id AS k_wi, wi.warehouse_inventory_id AS h_wi,
         wi.warehouse_id AS k_wh, wh.warehouse_id AS h_wh
  FROM v
  LEFT JOIN cu ON cu.customer_id = v.customer_id
  LEFT JOIN sp ON sp.seller_product_id = v.seller_product_id
  LEFT JOIN se ON se.seller_id = sp.seller_id
  LEFT JOIN pr ON pr.product_id = sp.product_id
  LEFT JOIN br ON br.brand_id = pr.brand_id
  LEFT JOIN ca ON ca.category_id = pr.category_id
  LEFT JOIN wi ON wi.warehouse_inventory_id = v.warehouse_inventory_id
  LEFT JOIN wh ON wh.warehouse_id = wi.warehouse_id
)
SELECT * FROM (
  SELECT
    COUNT(*) FILTER (WHERE k_cust IS NOT NULL AND h_cust IS NULL) AS customers,
    COUNT(*) FILTER (WHERE k_sp IS NOT NULL AND h_sp IS NULL) AS seller_products,
    COUNT(*) FILTER (WHERE k_se IS NOT NULL AND h_se IS NULL) AS sellers,
    COUNT(*) FILTER (WHERE k_pr IS NOT NULL AND h_pr IS NULL) AS products,
    COUNT(*) FILTER (WHERE k_br IS NOT NULL AND h_br IS NULL) AS brands,
    COUNT(*) FILTER (WHERE k_ca IS NOT NULL AND h_ca IS NULL) AS categories,
    COUNT(*) FILTER (WHERE k_wi IS NOT NULL AND h_wi IS NULL) AS warehouse_inventory,
    COUNT(*) FILTER (WHERE k_wh IS NOT NULL AND h_wh IS NULL) AS warehouses
  FROM walk
) UNPIVOT (missed_events FOR dimension IN (customers, seller_products, sellers, products, brands,
                                           categories, warehouse_inventory, warehouses))"""

STRICT_CLASSIFY_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT """ + _RECORD_COLS + """, COALESCE(reason, CASE
    WHEN status IS NULL THEN 'MISSING_STATUS'
    WHEN payment_status IS NULL THEN 'MISSING_PAYMENT_STATUS'
    WHEN NOT isfinite(selling_price) OR NOT isfinite(amount) THEN 'NON_FINITE_MONEY'
    WHEN "timestamp" > kafka_timestamp + INTERVAL 1 HOUR THEN 'FUTURE_TIMESTAMP'
    WHEN abs(amount - quantity * selling_price) > 0.01 THEN 'AMOUNT_MISMATCH'
    WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = classified.customer_id)
      THEN 'UNKNOWN_CUSTOMER'
    WHEN NOT EXISTS (SELECT 1 FROM seller_products s WHERE s.seller_product_id = classified.seller_product_id)
      THEN 'UNKNOWN_LISTING'
    WHEN NOT EXISTS (SELECT 1 FROM warehouse_inventory w
                     WHERE w.warehouse_inventory_id = classified.warehouse_inventory_id
                       AND w.seller_product_id = classified.seller_product_id)
      THEN 'UNKNOWN_STOCK'
  END) AS reason
FROM classified"""

CSV_ROUND_TRIP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS LAST, seller_id NULLS LAST,
                                        seller_product_id NULLS LAST) AS BIGINT) AS line,
       seller_product_id, seller_id, product_id, selling_price
FROM seller_products"""

# Landing tables and the stream ---------------------------------------------

_STORED_MONEY = "TRY_CAST(CASE WHEN isfinite({c}) THEN {c} END AS DECIMAL(12,2)) AS {c}"
_BRONZE_COLS = ("order_id, customer_id, seller_product_id, warehouse_inventory_id, quantity, "
                + _STORED_MONEY.format(c="selling_price") + ", "
                + _STORED_MONEY.format(c="amount") + ", status, payment_status, \"timestamp\"")

SINK_BRONZE_SQL = "WITH " + DECODED_CTE + "\nSELECT CAST(0 AS BIGINT) AS batch_id, " + _BRONZE_COLS + " FROM decoded"
SINK_SILVER_SQL = "SELECT CAST(0 AS BIGINT) AS batch_id, * FROM (" + ORDERS_ENRICHED_SQL + ")"
ORDER_STREAM_JOB_SQL = ORDERS_ENRICHED_SQL
STREAM_SOURCE_SQL = "SELECT kafka_partition, kafka_offset, kafka_timestamp, value FROM order_events"

SINK_BATCH_REPLAY_SQL = ("WITH " + ENRICHED_CTE + """
SELECT 'bronze' AS table_name, (SELECT COUNT(*) FROM decoded) AS row_count
UNION ALL SELECT 'silver', (SELECT COUNT(*) FROM enriched)
UNION ALL SELECT 'dead_letter', (SELECT COUNT(*) FROM classified WHERE reason IS NOT NULL)""")


def _mart_counts(name_column: str, count_column: str) -> str:
    marts = [("analytics_sales", MART_SALES_SQL), ("analytics_category", MART_CATEGORY_SQL),
             ("analytics_product", MART_PRODUCT_SQL), ("analytics_seller", MART_SELLER_SQL),
             ("analytics_customer", MART_CUSTOMER_SQL), ("analytics_warehouse", MART_WAREHOUSE_SQL),
             ("analytics_brand", MART_BRAND_SQL), ("analytics_data_quality", MART_DATA_QUALITY_SQL)]
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS {name_column}, COUNT(*) AS {count_column} FROM ({q})" for t, q in marts)


BATCH_HISTORY_MARTS_SQL = _mart_counts("mart_name", "rows_written")
MART_ROW_COUNTS_SQL = _mart_counts("table_name", "row_count")

SURROGATE_KEYS_SQL = """
SELECT product_id, seller_id, row_number() OVER (ORDER BY product_id, seller_id) AS new_id
FROM (SELECT DISTINCT product_id, seller_id FROM seller_products
      WHERE product_id IS NOT NULL AND seller_id IS NOT NULL)"""

SINK_DEAD_LETTER_SQL = ("WITH " + CLASSIFIED_CTE + "\nSELECT CAST(0 AS BIGINT) AS batch_id, "
                        + _BRONZE_COLS + ", reason AS rejection_reason, kafka_timestamp AS received_at "
                        "FROM classified WHERE reason IS NOT NULL")

_LOAD_ORDER = ["categories", "brands", "sellers", "warehouses", "customers", "return_reasons",
               "products", "seller_products", "warehouse_inventory", "order_history", "order_items"]

# Tables load parents first, so a table's references are checked against
# tables already loaded; the run stops at the first table with any problem.
MASTER_DATA_LOAD_SQL = ("WITH problems AS (\n"
    "  SELECT table_name FROM (" + CHECK_UNIQUE_SQL + ")\n"
    "  UNION ALL SELECT table_name FROM (" + CHECK_NOT_NULL_SQL + ") WHERE null_count > 0\n"
    "  UNION ALL SELECT table_name FROM (" + CHECK_FOREIGN_KEYS_SQL + ")\n"
    "  UNION ALL SELECT table_name FROM (" + CHECK_TYPES_SQL + ")\n"
    "),\norder_list AS (\n  " + "\n  UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {i + 1} AS load_order, (SELECT COUNT(*) FROM {t}) AS n"
        for i, t in enumerate(_LOAD_ORDER)) + "\n),\n"
    "flagged AS (SELECT o.*, EXISTS (SELECT 1 FROM problems p WHERE p.table_name = o.table_name) AS bad\n"
    "            FROM order_list o),\n"
    "first_bad AS (SELECT COALESCE(MIN(load_order) FILTER (WHERE bad), 99) AS f FROM flagged)\n"
    "SELECT table_name, CAST(load_order AS INTEGER) AS load_order,\n"
    "       CAST(CASE WHEN bad THEN 0 ELSE n END AS BIGINT) AS rows_loaded,\n"
    "       CASE WHEN bad THEN 'FAILED' ELSE 'LOADED' END AS status\n"
    "FROM flagged, first_bad WHERE load_order <= f")

REPEATED_HISTORY_ROWS_SQL = "SELECT *, COUNT(*) AS copies FROM order_history GROUP BY ALL HAVING COUNT(*) > 1"

RETENTION_BY_MONTH_SQL = f"""
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM order_history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM cohorts GROUP BY 1),
active AS (
  SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since_first,
         COUNT(*) AS active_customers
  FROM months JOIN cohorts USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since_first, cohort_customers, active_customers,
       {_hundredths(_half_up("active_customers * 10000", "cohort_customers"))} AS retention_pct
FROM active JOIN sizes USING (cohort_month)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_items JOIN seller_products USING (seller_product_id)
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
counts AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b"""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, product_id
  FROM order_history JOIN order_items USING (order_id) JOIN seller_products USING (seller_product_id)
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (SELECT product_a, product_b, orders_together FROM (""" + PRODUCTS_BOUGHT_TOGETHER_SQL + """)),
both_ways AS (FROM pairs UNION ALL SELECT product_b, product_a, orders_together FROM pairs)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY SUM(orders_together) DESC, product_b)
                         AS INTEGER) AS rank,
       product_b AS product_id, CAST(SUM(orders_together) AS BIGINT) AS score
FROM bought b JOIN both_ways ON product_a = b.product_id
WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = b.customer_id AND o.product_id = product_b)
GROUP BY customer_id, product_b
QUALIFY rank <= 10"""

DEPLETED_STOCK_SQL = "WITH orders AS (" + ORDER_DEDUP_SQL + """),
sales AS (
  SELECT warehouse_inventory_id AS id, "timestamp" AS moment, SUM(quantity) AS units FROM orders
  WHERE status IS NULL OR status <> 'CANCELLED' GROUP BY 1, 2
),
running AS (SELECT *, SUM(units) OVER (PARTITION BY id ORDER BY moment) AS upto FROM sales)
SELECT warehouse_inventory_id, warehouse_id, seller_product_id, stock_quantity,
       CAST(COALESCE((SELECT SUM(units) FROM sales WHERE id = warehouse_inventory_id), 0) AS BIGINT) AS units_ordered,
       (SELECT MIN(moment) FROM running WHERE id = warehouse_inventory_id AND upto >= stock_quantity) AS sold_out_at
FROM warehouse_inventory"""

# Stored order lines take the place of the events decoded from the topic.
BACKFILLED_ORDERS_SQL = ORDERS_ENRICHED_SQL.replace(DECODED_CTE, """
decoded AS (
  SELECT TRY_CAST(i.order_id AS INTEGER) AS order_id, TRY_CAST(h.customer_id AS INTEGER) AS customer_id,
         TRY_CAST(i.seller_product_id AS INTEGER) AS seller_product_id,
         TRY_CAST(i.warehouse_inventory_id AS INTEGER) AS warehouse_inventory_id, i.quantity,
         CAST(i.unit_price AS DOUBLE) AS selling_price, CAST(i.quantity * i.unit_price AS DOUBLE) AS amount,
         h.status, h.payment_status, h.order_date AS "timestamp"
  FROM order_items i JOIN (SELECT DISTINCT * FROM order_history) h USING (order_id)
)""")

RECOVERED_EVENTS_SQL = "WITH " + CLASSIFIED_CTE + """,
rejected AS (
  SELECT *, COALESCE(seller_product_id <= 0, TRUE) AS no_listing, COALESCE(warehouse_inventory_id <= 0, TRUE) AS no_stock,
         COALESCE(quantity <= 0, TRUE) AS no_units, COALESCE(selling_price <= 0, TRUE) AS no_price,
         COALESCE(amount <= 0, TRUE) AS no_amount,
         CAST(no_units AS INTEGER) + CAST(no_price AS INTEGER) + CAST(no_amount AS INTEGER) = 1 AS one_missing,
         upper(trim(status, ' ')) AS plain_status, upper(trim(payment_status, ' ')) AS plain_payment
  FROM classified WHERE reason IS NOT NULL
),
proposed AS (
  SELECT r.*,
    CASE WHEN no_listing THEN (SELECT MIN(seller_product_id) FROM warehouse_inventory w
                               WHERE w.warehouse_inventory_id = r.warehouse_inventory_id) END AS listing,
    CASE WHEN NOT no_listing AND no_stock THEN
      (SELECT CASE WHEN COUNT(*) = 1 THEN MIN(warehouse_inventory_id) END FROM warehouse_inventory w
       WHERE w.seller_product_id = r.seller_product_id) END AS stock,
    CASE WHEN one_missing AND no_units AND abs(amount / selling_price - round(amount / selling_price)) <= 0.000001
         THEN TRY_CAST(round(amount / selling_price) AS INTEGER) END AS units,
    CASE WHEN one_missing AND no_price THEN amount / quantity END AS price,
    CASE WHEN one_missing AND no_amount THEN quantity * selling_price END AS total
  FROM rejected r
),
repaired AS (
  SELECT kafka_partition, kafka_offset, order_id, customer_id,
    CASE WHEN listing BETWEEN 1 AND 2147483647 THEN CAST(listing AS INTEGER) ELSE seller_product_id END
      AS seller_product_id,
    CASE WHEN stock BETWEEN 1 AND 2147483647 THEN CAST(stock AS INTEGER) ELSE warehouse_inventory_id END
      AS warehouse_inventory_id,
    CASE WHEN units > 0 THEN units ELSE quantity END AS quantity,
    CASE WHEN price > 0 AND isfinite(price) THEN price ELSE selling_price END AS selling_price,
    CASE WHEN total > 0 AND isfinite(total) THEN total ELSE amount END AS amount,
    CASE WHEN plain_status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN plain_status ELSE status END AS status,
    CASE WHEN plain_payment IN ('PAID', 'PENDING', 'REFUNDED') THEN plain_payment ELSE payment_status END
      AS payment_status,
    "timestamp", reason
  FROM proposed
)
SELECT *, """ + _REASON + " AS remaining_reason FROM repaired"
