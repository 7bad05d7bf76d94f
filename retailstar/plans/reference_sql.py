"""Reference SQL (DuckDB dialect) stating what the loads and reports return.

Each constant is a complete query over the source tables registered as views
under their table names. The tests run it next to the Spark job and compare.
"""

from retailstar.operators.reference_sql import (
    ARRIVAL_ORDER,
    ASOF_ENRICHED_CTE,
    DEDUP_PRODUCT_MASTER_SQL,
    DEFAULT_RULE_CASE,
    ENRICHED_CTE,
    STRICT_RULE_PAIRS,
    enriched_cte,
)


def _loadable(enriched: str) -> str:
    """Loadable rows (enriched, no rule broken) and the earliest loadable row per id."""
    return f"""{enriched},
ok AS (SELECT * FROM e WHERE matched AND ({DEFAULT_RULE_CASE}) IS NULL),
firsts AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {ARRIVAL_ORDER}) AS rn_id FROM ok)
  WHERE rn_id = 1)
"""


LOADABLE_CTE = _loadable(ENRICHED_CTE)
ASOF_LOADABLE_CTE = _loadable(ASOF_ENRICHED_CTE)

FACT_PROJECTION = (
    "transaction_id, product_id, customer_id, store_id, t_date AS date_id, supplier_id, quantity, total_sale"
)

WAREHOUSE_BATCH_LOAD_SQL = f"""
WITH {LOADABLE_CTE}
SELECT {FACT_PROJECTION} FROM firsts
"""

LOAD_FACT_SQL = f"""
WITH {LOADABLE_CTE}
SELECT {FACT_PROJECTION} FROM firsts
WHERE transaction_id NOT IN (SELECT transaction_id FROM loaded_facts)
"""

WAREHOUSE_INCREMENTAL_LOAD_SQL = f"""
WITH {LOADABLE_CTE}
SELECT * FROM loaded_facts
UNION ALL
SELECT {FACT_PROJECTION} FROM firsts
WHERE transaction_id NOT IN (SELECT transaction_id FROM loaded_facts)
"""


def _first_name_sql(key: str, name: str) -> str:
    return f"""SELECT {key}, {name} FROM (
  SELECT {key}, {name}, row_number() OVER (PARTITION BY {key} ORDER BY {ARRIVAL_ORDER}) AS rn_k FROM ok)
  WHERE rn_k = 1"""


LOAD_DIM_SUPPLIER_SQL = f"""
WITH {LOADABLE_CTE}
{_first_name_sql('supplier_id', 'supplier_name')}
"""

LOAD_DIM_STORE_SQL = f"""
WITH {LOADABLE_CTE}, n AS ({_first_name_sql('store_id', 'store_name')})
SELECT * FROM dim_store
UNION ALL
SELECT * FROM n WHERE store_id NOT IN (SELECT store_id FROM dim_store)
"""

LOAD_DIM_PRODUCT_SQL = f"""
WITH {LOADABLE_CTE}, n AS ({_first_name_sql('product_id', 'product_name')})
SELECT * FROM dim_product
UNION ALL
SELECT * FROM n WHERE product_id NOT IN (SELECT product_id FROM dim_product)
"""

LOAD_DIM_DATE_SQL = f"""
WITH {LOADABLE_CTE}
SELECT * FROM dim_date
UNION ALL
SELECT DISTINCT t_date, dayname(t_date), CAST(month(t_date) AS INTEGER),
       CAST(quarter(t_date) AS INTEGER), CAST(year(t_date) AS INTEGER)
FROM ok WHERE t_date NOT IN (SELECT date FROM dim_date)
"""

_UPSERT_CUSTOMER_TAIL = """
latest AS (SELECT customer_id, customer_name FROM (
  SELECT customer_id, customer_name, row_number() OVER (
    PARTITION BY customer_id ORDER BY ingest_ts DESC, transaction_id DESC, product_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, store_id DESC NULLS LAST, store_name DESC NULLS LAST,
      time_id DESC NULLS LAST, t_date DESC NULLS LAST, quantity_raw DESC NULLS LAST) AS rn
  FROM ok WHERE customer_name <> '') WHERE rn = 1),
ids AS (SELECT customer_id FROM dim_customer UNION SELECT customer_id FROM ok)
SELECT ids.customer_id, coalesce(l.customer_name, d.customer_name, '') AS customer_name
FROM ids LEFT JOIN latest l ON l.customer_id = ids.customer_id
LEFT JOIN dim_customer d ON d.customer_id = ids.customer_id
"""

UPSERT_DIM_CUSTOMER_SQL = f"WITH {LOADABLE_CTE}, {_UPSERT_CUSTOMER_TAIL}"

STREAM_CUSTOMER_UPSERT_SQL = f"WITH {ASOF_LOADABLE_CTE}, {_UPSERT_CUSTOMER_TAIL}"

STREAM_LOAD_WITH_MASTER_REFRESH_SQL = f"""
WITH {ASOF_LOADABLE_CTE}
SELECT {FACT_PROJECTION} FROM firsts
"""

LOAD_ACCOUNTING_SQL = f"""
WITH {LOADABLE_CTE},
nf AS (SELECT * FROM firsts WHERE transaction_id NOT IN (SELECT transaction_id FROM loaded_facts))
SELECT (SELECT CAST(count(*) AS BIGINT) FROM txn_feed) AS rows_read,
       (SELECT CAST(count(*) AS BIGINT) FROM e WHERE NOT matched) AS unmatched,
       (SELECT CAST(count(*) AS BIGINT) FROM e WHERE matched AND ({DEFAULT_RULE_CASE}) IS NOT NULL) AS rejected,
       (SELECT CAST(count(*) AS BIGINT) FROM ok) - (SELECT CAST(count(*) AS BIGINT) FROM nf) AS repeated,
       (SELECT CAST(count(*) AS BIGINT) FROM nf) AS loaded,
       (SELECT max(transaction_id) FROM nf) AS max_loaded_id
"""

LOAD_WAREHOUSE_SQL = f"""
WITH {LOADABLE_CTE}
SELECT 'dim_customer' AS table_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS rows_added
  FROM ok WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer)
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT t_date) AS BIGINT)
  FROM ok WHERE t_date NOT IN (SELECT date FROM dim_date)
UNION ALL SELECT 'dim_product', CAST(count(DISTINCT product_id) AS BIGINT)
  FROM ok WHERE product_id NOT IN (SELECT product_id FROM dim_product)
UNION ALL SELECT 'dim_store', CAST(count(DISTINCT store_id) AS BIGINT)
  FROM ok WHERE store_id NOT IN (SELECT store_id FROM dim_store)
UNION ALL SELECT 'dim_supplier', CAST(count(DISTINCT supplier_id) AS BIGINT)
  FROM ok WHERE supplier_id NOT IN (SELECT supplier_id FROM dim_supplier)
UNION ALL SELECT 'transaction_fact', CAST(count(*) AS BIGINT)
  FROM firsts WHERE transaction_id NOT IN (SELECT transaction_id FROM loaded_facts)
"""

# -- reports over the given warehouse ---------------------------------------------

TOTAL = "CAST(sum(total_sale) AS DECIMAL(28,2))"

STAR_JOIN_SQL = """
SELECT f.transaction_id, f.product_id, f.customer_id, f.store_id, f.date_id, f.supplier_id,
       f.quantity, f.total_sale, p.product_name, s.store_name, su.supplier_name,
       d.day, d.month, d.quarter, d.year
FROM loaded_facts f
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_store s ON s.store_id = f.store_id
JOIN dim_supplier su ON su.supplier_id = f.supplier_id
JOIN dim_date d ON d.date = f.date_id
"""

YEAR_TOTAL_SALES_SQL = f"""
WITH q AS (SELECT f.transaction_id, f.total_sale, s.store_name, d.year
           FROM loaded_facts f JOIN dim_store s ON s.store_id = f.store_id
           JOIN dim_date d ON d.date = f.date_id WHERE d.year = 2017),
pick AS (SELECT year, store_name FROM q ORDER BY transaction_id, store_name LIMIT 1)
SELECT (SELECT year FROM pick) AS year, (SELECT store_name FROM pick) AS store_name,
       (SELECT {TOTAL} FROM q) AS total
"""

LOWEST_STORES_IN_YEAR_SQL = f"""
SELECT d.year, s.store_name, {TOTAL} AS total
FROM loaded_facts f JOIN dim_store s ON s.store_id = f.store_id
JOIN dim_date d ON d.date = f.date_id WHERE d.year = 2017
GROUP BY d.year, s.store_name ORDER BY total, s.store_name LIMIT 10
"""

TOP_STORES_SQL = f"""
WITH q AS (SELECT f.transaction_id, f.total_sale, s.store_id, s.store_name
           FROM loaded_facts f JOIN dim_store s ON s.store_id = f.store_id)
SELECT arg_min(store_id, (transaction_id, store_id)) AS store_id, store_name, {TOTAL} AS total
FROM q GROUP BY store_name ORDER BY total DESC, store_name LIMIT 3
"""

TOP_SUPPLIERS_SQL = f"""
SELECT s.supplier_id, s.supplier_name, {TOTAL} AS total
FROM loaded_facts f JOIN dim_supplier s ON s.supplier_id = f.supplier_id
GROUP BY s.supplier_id, s.supplier_name ORDER BY total DESC, s.supplier_id LIMIT 10
"""

_PSD = """loaded_facts f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_supplier s ON s.supplier_id = f.supplier_id JOIN dim_date d ON d.date = f.date_id"""

PRODUCT_SALES_SQL = f"""
SELECT p.product_id, p.product_name,
       arg_min(s.supplier_name, (f.transaction_id, s.supplier_name)) AS supplier_name,
       arg_min(d.quarter, (f.transaction_id, d.quarter)) AS quarter, {TOTAL} AS total
FROM {_PSD} GROUP BY p.product_id, p.product_name
"""

PRODUCT_SUPPLIER_QUARTER_SALES_SQL = f"""
SELECT p.product_id, p.product_name, s.supplier_id, s.supplier_name, d.quarter, {TOTAL} AS total
FROM {_PSD} GROUP BY p.product_id, p.product_name, s.supplier_id, s.supplier_name, d.quarter
"""

STORE_SALES_BY_SAMPLE_PRODUCT_SQL = f"""
WITH per_store AS (
  SELECT s.store_id, s.store_name, arg_min(p.product_name, (f.transaction_id, p.product_name)) AS product_name,
         {TOTAL} AS total
  FROM loaded_facts f JOIN dim_product p ON p.product_id = f.product_id
  JOIN dim_store s ON s.store_id = f.store_id GROUP BY s.store_id, s.store_name)
SELECT product_name, arg_min(store_name, store_id) AS store_name, arg_min(total, store_id) AS total
FROM per_store GROUP BY product_name
"""

STORE_PRODUCT_SALES_SQL = f"""
SELECT s.store_id, s.store_name, p.product_id, p.product_name, {TOTAL} AS total
FROM loaded_facts f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_store s ON s.store_id = f.store_id
GROUP BY s.store_id, s.store_name, p.product_id, p.product_name
"""

TOP_WEEKEND_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS units
FROM loaded_facts f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_date d ON d.date = f.date_id WHERE d.day IN ('Saturday', 'Sunday')
GROUP BY p.product_id, p.product_name ORDER BY units DESC, p.product_id LIMIT 5
"""

_PSS = """loaded_facts f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_store s ON s.store_id = f.store_id JOIN dim_supplier su ON su.supplier_id = f.supplier_id"""

PRODUCT_ROLLUP_SQL = f"""
SELECT f.product_id,
       arg_min(p.product_name, (f.transaction_id, p.product_name)) AS product_name,
       arg_min(s.store_name, (f.transaction_id, s.store_name)) AS store_name,
       arg_min(su.supplier_name, (f.transaction_id, su.supplier_name)) AS supplier_name,
       {TOTAL} AS total, CAST(grouping(f.product_id) AS BIGINT) AS level
FROM {_PSS} GROUP BY ROLLUP (f.product_id)
HAVING count(*) > 0
"""

PRODUCT_STORE_SUPPLIER_ROLLUP_SQL = f"""
SELECT f.product_id, f.store_id, f.supplier_id, {TOTAL} AS total,
       CAST(grouping(f.product_id, f.store_id, f.supplier_id) AS BIGINT) AS level
FROM {_PSS} GROUP BY ROLLUP (f.product_id, f.store_id, f.supplier_id)
HAVING count(*) > 0
"""

_PD_YEAR = """loaded_facts f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_date d ON d.date = f.date_id WHERE d.year = 2017"""

FIRST_HALF_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT p.product_id, p.product_name, arg_min(d.month, (f.transaction_id, d.month)) AS year_half,
         {TOTAL} AS total
  FROM {_PD_YEAR} GROUP BY p.product_id, p.product_name)
WHERE year_half < 7
"""

PRODUCT_HALF_YEAR_SALES_SQL = f"""
SELECT p.product_id, p.product_name, CASE WHEN d.month < 7 THEN 1 ELSE 2 END AS year_half, {TOTAL} AS total
FROM {_PD_YEAR} GROUP BY p.product_id, p.product_name, CASE WHEN d.month < 7 THEN 1 ELSE 2 END
"""

STORE_PRODUCT_ANALYSIS_SQL = f"""
SELECT s.store_id, p.product_id AS prod_id, {TOTAL} AS store_total
FROM loaded_facts f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_store s ON s.store_id = f.store_id GROUP BY s.store_id, p.product_id
"""

# -- loads followed by reports -----------------------------------------------------------

FEED_TOP_STORES_SQL = f"""
WITH {LOADABLE_CTE},
ds AS ({_first_name_sql('store_id', 'store_name')}),
q AS (SELECT f.transaction_id, f.total_sale, ds.store_id, ds.store_name FROM firsts f JOIN ds ON ds.store_id = f.store_id)
SELECT arg_min(store_id, (transaction_id, store_id)) AS store_id, store_name, {TOTAL} AS total
FROM q GROUP BY store_name ORDER BY total DESC, store_name LIMIT 3
"""

REFRESH_SUMMARY_AFTER_LOAD_SQL = f"""
WITH {LOADABLE_CTE},
facts AS (SELECT transaction_id, product_id, store_id, total_sale FROM loaded_facts
          UNION ALL
          SELECT transaction_id, product_id, store_id, total_sale FROM firsts
          WHERE transaction_id NOT IN (SELECT transaction_id FROM loaded_facts)),
dp AS (SELECT product_id FROM dim_product UNION SELECT product_id FROM ok),
ds AS (SELECT store_id FROM dim_store UNION SELECT store_id FROM ok)
SELECT f.store_id, f.product_id AS prod_id, {TOTAL} AS store_total
FROM facts f WHERE f.product_id IN (SELECT product_id FROM dp) AND f.store_id IN (SELECT store_id FROM ds)
GROUP BY f.store_id, f.product_id
"""

LOAD_REJECTS_SQL = f"""
WITH {ENRICHED_CTE},
r AS (SELECT *, {DEFAULT_RULE_CASE} AS rule_column FROM e WHERE matched)
SELECT transaction_id, ingest_ts, product_id, customer_id, store_id, store_name, t_date, quantity,
       product_name, supplier_id, supplier_name, price, customer_name, total_sale,
       rule_column, 'not_null' AS rule
FROM r WHERE rule_column IS NOT NULL
"""

WAREHOUSE_BATCH_LOAD_STRICT_SQL = f"""
WITH {ENRICHED_CTE},
ok AS (SELECT * FROM e WHERE matched AND ({STRICT_RULE_PAIRS}) IS NULL),
firsts AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {ARRIVAL_ORDER}) AS rn_id FROM ok)
  WHERE rn_id = 1)
SELECT {FACT_PROJECTION} FROM firsts
"""

RANKED_CUSTOMER_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY customer_id, customer_name NULLS FIRST) AS INTEGER) AS row_num,
         customer_id, customer_name
  FROM customers)
WHERE row_num > 10 AND row_num <= 20
"""

_ARRIVAL_DESC = (
    "ingest_ts DESC, transaction_id DESC, product_id DESC NULLS LAST, customer_id DESC NULLS LAST, "
    "store_id DESC NULLS LAST, store_name DESC NULLS LAST, time_id DESC NULLS LAST, "
    "t_date DESC NULLS LAST, quantity_raw DESC NULLS LAST"
)

CUSTOMER_NAME_HISTORY_SQL = f"""
WITH {LOADABLE_CTE},
latest AS (SELECT customer_id, customer_name, ingest_ts, transaction_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_ARRIVAL_DESC}) AS rn
  FROM ok WHERE customer_name <> '') WHERE rn = 1),
buyers AS (SELECT DISTINCT customer_id FROM ok)
SELECT customer_id, customer_name, CAST(NULL AS TIMESTAMPTZ) AS set_at, CAST(NULL AS BIGINT) AS set_by
FROM dim_customer
UNION ALL
SELECT b.customer_id, coalesce(l.customer_name, ''), l.ingest_ts, l.transaction_id
FROM buyers b LEFT JOIN latest l ON l.customer_id = b.customer_id
WHERE b.customer_id NOT IN (SELECT customer_id FROM dim_customer)
UNION ALL
SELECT l.customer_id, l.customer_name, l.ingest_ts, l.transaction_id
FROM latest l JOIN dim_customer d ON d.customer_id = l.customer_id
WHERE l.customer_name <> d.customer_name
"""

# -- repairs and reports across loads --------------------------------------------

_LOST_CTE = f"""
lost AS (WITH {ENRICHED_CTE}
  SELECT transaction_id, product_id, customer_id, store_id, store_name, time_id, t_date,
         quantity_raw AS quantity, ingest_ts
  FROM e WHERE NOT matched OR ({DEFAULT_RULE_CASE}) IS NOT NULL)
"""

_CORRECTED_PRODUCTS_SQL = f"""
WITH newest AS (SELECT product_id, product_name, supplier_id, supplier_name, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY revised_at DESC,
    product_name NULLS FIRST, supplier_id NULLS FIRST, supplier_name NULLS FIRST, price NULLS FIRST) AS rn
  FROM product_revisions) WHERE rn = 1)
SELECT * FROM newest
UNION ALL
SELECT * FROM ({DEDUP_PRODUCT_MASTER_SQL}) WHERE product_id NOT IN (SELECT product_id FROM newest)
"""

RETRY_LOST_SALES_SQL = f"""
WITH {_LOST_CTE}, {_loadable(enriched_cte("lost", _CORRECTED_PRODUCTS_SQL))}
SELECT {FACT_PROJECTION} FROM firsts
WHERE transaction_id NOT IN (SELECT transaction_id FROM ({WAREHOUSE_BATCH_LOAD_SQL}))
"""

WAREHOUSE_KEY_REPAIR_SQL = """
WITH f AS (SELECT *, CASE
    WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'customer'
    WHEN date_id NOT IN (SELECT date FROM dim_date) THEN 'date'
    WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'product'
    WHEN store_id NOT IN (SELECT store_id FROM dim_store) THEN 'store'
    WHEN supplier_id NOT IN (SELECT supplier_id FROM dim_supplier) THEN 'supplier' END AS broken
  FROM loaded_facts)
SELECT transaction_id, product_id, customer_id, store_id, date_id, supplier_id, quantity, total_sale,
       coalesce(broken, 'primary_key') AS "constraint"
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, broken IS NULL
        ORDER BY product_id, customer_id, store_id, date_id, supplier_id, quantity, total_sale) AS rn FROM f)
WHERE broken IS NOT NULL OR rn > 1
"""

IGNORED_CORRECTIONS_SQL = f"""
WITH {LOADABLE_CTE},
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_ARRIVAL_DESC}) AS rn_last FROM ok)
  WHERE rn_last = 1),
stored AS ({WAREHOUSE_INCREMENTAL_LOAD_SQL})
SELECT l.transaction_id, l.product_id, l.customer_id, l.store_id, l.t_date AS date_id, l.supplier_id,
       l.quantity, l.total_sale, l.ingest_ts, CAST(sum(s.total_sale) AS DECIMAL(28,2)) AS stored_total
FROM latest l JOIN stored s ON s.transaction_id = l.transaction_id
GROUP BY ALL
HAVING bool_or((s.product_id, s.customer_id, s.store_id, s.date_id, s.quantity)
  IS DISTINCT FROM (l.product_id, l.customer_id, l.store_id, l.t_date, l.quantity))
"""

RESTATED_MONTHS_SQL = f"""
WITH changes AS (
  SELECT date_id, total_sale, 0 AS added FROM loaded_facts
  UNION ALL SELECT date_id, total_sale, 1 FROM ({LOAD_FACT_SQL}))
SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
       CAST(sum(added) AS BIGINT) AS sales_added,
       CAST(sum(total_sale) FILTER (added = 0) AS DECIMAL(28,2)) AS total_before,
       CAST(sum(total_sale) AS DECIMAL(28,2)) AS total_after
FROM changes GROUP BY 1, 2 HAVING min(added) = 0 AND max(added) = 1
"""

CUSTOMER_YEAR_SALES_SQL = f"""
SELECT c.customer_id, c.customer_name, d.year, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.total_sale) AS DECIMAL(28,2)) AS total
FROM ({WAREHOUSE_INCREMENTAL_LOAD_SQL}) f
JOIN ({UPSERT_DIM_CUSTOMER_SQL}) c ON c.customer_id = f.customer_id
JOIN ({LOAD_DIM_DATE_SQL}) d ON d.date = f.date_id
GROUP BY c.customer_id, c.customer_name, d.year
"""

_ID_ORDER = ARRIVAL_ORDER.replace("ingest_ts, transaction_id", "transaction_id, ingest_ts")

POLLED_STREAM_LOAD_SQL = f"""
WITH {LOADABLE_CTE},
named AS (
  SELECT 'dim_product' AS dimension, product_id AS member_id, product_name AS member_name, ok.* FROM ok
  UNION ALL SELECT 'dim_store', store_id, store_name, ok.* FROM ok
  UNION ALL SELECT 'dim_supplier', supplier_id, supplier_name, ok.* FROM ok
  UNION ALL SELECT 'dim_customer', customer_id, customer_name, ok.* FROM ok)
SELECT dimension, member_id, member_name FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension, member_id ORDER BY {_ID_ORDER}) AS rn FROM named)
WHERE rn = 1
"""
