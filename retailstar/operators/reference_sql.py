"""Reference SQL (DuckDB dialect) stating what the operator-level queries return.

Each constant is a complete query over the source tables registered as views
under their table names. The tests run it next to the Spark job and compare
the results; it is a specification, not an execution path.
"""

# Arrival order of feed rows: ingest_ts, transaction_id, then the least row.
ARRIVAL_ORDER = (
    "ingest_ts, transaction_id, product_id NULLS FIRST, customer_id NULLS FIRST, "
    "store_id NULLS FIRST, store_name NULLS FIRST, time_id NULLS FIRST, t_date NULLS FIRST, "
    "quantity_raw NULLS FIRST"
)

DEDUP_PRODUCT_MASTER_SQL = """
SELECT product_id, product_name, supplier_id, supplier_name, price FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_name NULLS FIRST, supplier_id NULLS FIRST, supplier_name NULLS FIRST, price NULLS FIRST) AS rn
  FROM products) WHERE rn = 1
"""

DEDUP_CUSTOMER_MASTER_SQL = """
SELECT customer_id, customer_name FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS FIRST) AS rn
  FROM customers) WHERE rn = 1
"""

PRICE_EXPR = "coalesce(CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2)))"


def enriched_cte(feed: str = "txn_feed", products: str = DEDUP_PRODUCT_MASTER_SQL) -> str:
    """Every row of a feed enriched where its product matches; the base of the loads."""
    return f"""
p AS (SELECT product_id AS pid, product_name, supplier_id, supplier_name, {PRICE_EXPR} AS price
      FROM ({products})),
c AS (SELECT customer_id AS cid, customer_name AS cname FROM ({DEDUP_CUSTOMER_MASTER_SQL})),
e AS (
  SELECT f.transaction_id, f.ingest_ts, f.product_id, f.customer_id, f.store_id, f.store_name,
         f.t_date, coalesce(f.quantity, 0) AS quantity, p.product_name, p.supplier_id,
         p.supplier_name, p.price, coalesce(c.cname, '') AS customer_name,
         TRY_CAST(CAST(coalesce(f.quantity, 0) AS DECIMAL(10,0)) * p.price AS DECIMAL(18,2)) AS total_sale,
         f.time_id, f.quantity AS quantity_raw, p.pid IS NOT NULL AS matched
  FROM {feed} f
  LEFT JOIN p ON f.product_id = p.pid
  LEFT JOIN c ON f.customer_id = c.cid)
"""


ENRICHED_CTE = enriched_cte()

# As ENRICHED_CTE, with the master versions in force at each sale's arrival:
# the latest revision with revised_at <= ingest_ts (least row on ties), else
# the deduplicated master row.
ASOF_ENRICHED_CTE = f"""
fr AS (SELECT *, row_number() OVER () AS rid FROM txn_feed),
pv AS (
  SELECT product_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, product_name, supplier_id, supplier_name, price
  FROM ({DEDUP_PRODUCT_MASTER_SQL})
  UNION ALL
  SELECT product_id, revised_at, product_name, supplier_id, supplier_name, price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id, revised_at
      ORDER BY product_name NULLS FIRST, supplier_id NULLS FIRST, supplier_name NULLS FIRST, price NULLS FIRST) AS rn
    FROM product_revisions) WHERE rn = 1),
cv AS (
  SELECT customer_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, customer_name FROM ({DEDUP_CUSTOMER_MASTER_SQL})
  UNION ALL
  SELECT customer_id, revised_at, coalesce(customer_name, '') FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, revised_at ORDER BY customer_name NULLS FIRST) AS rn
    FROM customer_revisions) WHERE rn = 1),
pm AS (SELECT rid, product_name, supplier_id, supplier_name, {PRICE_EXPR} AS price FROM (
  SELECT fr.rid, pv.*, row_number() OVER (PARTITION BY fr.rid ORDER BY pv.valid_from DESC NULLS LAST) AS rn
  FROM fr JOIN pv ON pv.product_id = fr.product_id AND (pv.valid_from IS NULL OR pv.valid_from <= fr.ingest_ts))
  WHERE rn = 1),
cm AS (SELECT rid, customer_name FROM (
  SELECT fr.rid, cv.customer_name, row_number() OVER (PARTITION BY fr.rid ORDER BY cv.valid_from DESC NULLS LAST) AS rn
  FROM fr JOIN cv ON cv.customer_id = fr.customer_id AND (cv.valid_from IS NULL OR cv.valid_from <= fr.ingest_ts))
  WHERE rn = 1),
e AS (
  SELECT f.transaction_id, f.ingest_ts, f.product_id, f.customer_id, f.store_id, f.store_name,
         f.t_date, coalesce(f.quantity, 0) AS quantity, pm.product_name, pm.supplier_id,
         pm.supplier_name, pm.price, coalesce(cm.customer_name, '') AS customer_name,
         TRY_CAST(CAST(coalesce(f.quantity, 0) AS DECIMAL(10,0)) * pm.price AS DECIMAL(18,2)) AS total_sale,
         f.time_id, f.quantity AS quantity_raw, pm.rid IS NOT NULL AS matched
  FROM fr f LEFT JOIN pm ON pm.rid = f.rid LEFT JOIN cm ON cm.rid = f.rid)
"""

DEFAULT_RULE_CASE = """CASE
  WHEN product_id IS NULL THEN 'product_id'
  WHEN customer_id IS NULL THEN 'customer_id'
  WHEN store_id IS NULL THEN 'store_id'
  WHEN t_date IS NULL THEN 't_date'
  WHEN supplier_id IS NULL THEN 'supplier_id'
  WHEN quantity IS NULL THEN 'quantity'
  WHEN total_sale IS NULL THEN 'total_sale'
  WHEN product_name IS NULL THEN 'product_name'
  WHEN customer_name IS NULL THEN 'customer_name'
  WHEN store_name IS NULL THEN 'store_name'
  WHEN supplier_name IS NULL THEN 'supplier_name'
END"""

ENRICHED_COLUMNS = (
    "transaction_id, ingest_ts, product_id, customer_id, store_id, store_name, t_date, quantity, "
    "product_name, supplier_id, supplier_name, price, customer_name, total_sale"
)

TRANSACTION_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM txn_feed"

# Every feed row exactly once, unchanged: what a landing or ingest run must end with.
FEED_ROWS_SQL = "SELECT * FROM txn_feed"

NORMALIZE_SOURCE_SQL = """
SELECT transaction_id, product_id, customer_id, store_id, store_name, time_id, t_date,
       coalesce(quantity, 0) AS quantity, ingest_ts
FROM txn_feed
"""

NORMALIZE_PRODUCTS_SQL = f"""
SELECT product_id, product_name, supplier_id, supplier_name, {PRICE_EXPR} AS price FROM products
"""

INCREMENTAL_EXTRACT_SQL = """
WITH page AS (
  SELECT * FROM txn_feed WHERE transaction_id > 1000250000
  ORDER BY transaction_id, ingest_ts, product_id NULLS FIRST, customer_id NULLS FIRST,
           store_id NULLS FIRST, store_name NULLS FIRST, time_id NULLS FIRST,
           t_date NULLS FIRST, quantity NULLS FIRST
  LIMIT 50)
SELECT *, max(transaction_id) OVER () AS new_mark FROM page
"""

RANKED_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (
           ORDER BY product_id, product_name NULLS FIRST, supplier_id NULLS FIRST,
                    supplier_name NULLS FIRST, price NULLS FIRST) AS INTEGER) AS row_num,
         product_id, product_name, supplier_id, supplier_name, price
  FROM products)
WHERE row_num > 10 AND row_num <= 20
"""

ENRICH_PRODUCT_SQL = f"""
WITH {ENRICHED_CTE}
SELECT transaction_id, ingest_ts, product_id, product_name, supplier_id, supplier_name, price
FROM e WHERE matched
"""

ENRICH_CUSTOMER_SQL = f"""
WITH {ENRICHED_CTE}
SELECT transaction_id, ingest_ts, customer_id, customer_name FROM e
"""

ENRICH_TRANSACTIONS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT {ENRICHED_COLUMNS} FROM e WHERE matched
"""

TOTAL_SALE_SQL = f"""
WITH {ENRICHED_CTE}
SELECT transaction_id, ingest_ts, quantity, total_sale FROM e WHERE matched
"""

UNMATCHED_SALES_SQL = """
SELECT transaction_id, product_id, ingest_ts FROM txn_feed f
WHERE f.product_id IS NULL OR f.product_id NOT IN (SELECT product_id FROM products)
"""

DATE_ATTRIBUTES_SQL = """
SELECT DISTINCT t_date AS date, dayname(t_date) AS day, CAST(month(t_date) AS INTEGER) AS month,
       CAST(quarter(t_date) AS INTEGER) AS quarter, CAST(year(t_date) AS INTEGER) AS year
FROM txn_feed WHERE t_date IS NOT NULL
"""

ENRICH_TRANSACTIONS_AS_OF_SQL = f"""
WITH {ASOF_ENRICHED_CTE}
SELECT {ENRICHED_COLUMNS} FROM e WHERE matched
"""

CHECK_COLUMN_RULES_SQL = f"""
WITH {ENRICHED_CTE}, r AS (SELECT transaction_id, ingest_ts, {DEFAULT_RULE_CASE} AS rule_column FROM e WHERE matched)
SELECT transaction_id, ingest_ts, rule_column, CASE WHEN rule_column IS NOT NULL THEN 'not_null' END AS rule FROM r
"""

STRICT_RULE_PAIRS = """CASE
  WHEN transaction_id IS NULL THEN ['transaction_id', 'not_null']
  WHEN transaction_id < -2147483648 OR transaction_id > 2147483647 THEN ['transaction_id', 'range']
  WHEN product_id IS NULL THEN ['product_id', 'not_null']
  WHEN length(product_id) > 6 THEN ['product_id', 'max_length']
  WHEN customer_id IS NULL THEN ['customer_id', 'not_null']
  WHEN length(customer_id) > 4 THEN ['customer_id', 'max_length']
  WHEN store_id IS NULL THEN ['store_id', 'not_null']
  WHEN length(store_id) > 4 THEN ['store_id', 'max_length']
  WHEN t_date IS NULL THEN ['t_date', 'not_null']
  WHEN supplier_id IS NULL THEN ['supplier_id', 'not_null']
  WHEN length(supplier_id) > 5 THEN ['supplier_id', 'max_length']
  WHEN quantity IS NULL THEN ['quantity', 'not_null']
  WHEN quantity < -32768 OR quantity > 32767 THEN ['quantity', 'range']
  WHEN total_sale IS NULL THEN ['total_sale', 'not_null']
  WHEN total_sale < -99999.99 OR total_sale > 99999.99 THEN ['total_sale', 'range']
  WHEN product_name IS NULL THEN ['product_name', 'not_null']
  WHEN length(product_name) > 30 THEN ['product_name', 'max_length']
  WHEN customer_name IS NULL THEN ['customer_name', 'not_null']
  WHEN length(customer_name) > 30 THEN ['customer_name', 'max_length']
  WHEN store_name IS NULL THEN ['store_name', 'not_null']
  WHEN length(store_name) > 20 THEN ['store_name', 'max_length']
  WHEN supplier_name IS NULL THEN ['supplier_name', 'not_null']
  WHEN length(supplier_name) > 30 THEN ['supplier_name', 'max_length']
END"""

CHECK_COLUMN_RULES_STRICT_SQL = f"""
WITH {ENRICHED_CTE}, r AS (SELECT transaction_id, ingest_ts, {STRICT_RULE_PAIRS} AS br FROM e WHERE matched)
SELECT transaction_id, ingest_ts, br[1] AS rule_column, br[2] AS rule FROM r
"""

REJECT_REASONS_SUMMARY_SQL = f"""
WITH {ENRICHED_CTE},
r AS (SELECT CASE WHEN NOT matched THEN 'unmatched_product' ELSE {DEFAULT_RULE_CASE} END AS reason FROM e)
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows FROM loaded_facts
GROUP BY transaction_id HAVING count(*) > 1
"""

_FK = [
    ("customer", "customer_id", "dim_customer", "customer_id"),
    ("date", "date_id", "dim_date", "date"),
    ("product", "product_id", "dim_product", "product_id"),
    ("store", "store_id", "dim_store", "store_id"),
    ("supplier", "supplier_id", "dim_supplier", "supplier_id"),
]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS "constraint", CAST(f.{col} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM loaded_facts f WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{col})
GROUP BY f.{col}"""
    for name, col, dim, key in _FK
)

_PK = [
    ("loaded_facts", "transaction_id"),
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
    ("dim_store", "store_id"),
    ("dim_supplier", "supplier_id"),
    ("dim_date", "date"),
]

WAREHOUSE_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT 'primary_key' AS "check", '{t}' AS table_name, '{k}' AS column_name,
       CAST({k} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM {t} GROUP BY {k} HAVING count(*) > 1"""
        for t, k in _PK
    ]
    + [
        f"""SELECT 'foreign_key', 'loaded_facts', '{col}', CAST(f.{col} AS VARCHAR), CAST(count(*) AS BIGINT)
FROM loaded_facts f WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{col})
GROUP BY f.{col}"""
        for _, col, dim, key in _FK
    ]
)
