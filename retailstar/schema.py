"""Fixed schemas of the source tables and the warehouse tables.

Nothing is inferred: every read goes through one of these ``StructType``s so a
change in an upstream file cannot silently change a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

FEED = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_id", S),
        T.StructField("customer_id", S),
        T.StructField("store_id", S),
        T.StructField("store_name", S),
        T.StructField("time_id", S),
        T.StructField("t_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("supplier_id", S),
        T.StructField("supplier_name", S),
        T.StructField("price", T.DoubleType()),
    ]
)

CUSTOMERS = T.StructType(
    [T.StructField("customer_id", S), T.StructField("customer_name", S)]
)

PRODUCT_REVISIONS = T.StructType(
    PRODUCTS.fields + [T.StructField("revised_at", T.TimestampType())]
)

CUSTOMER_REVISIONS = T.StructType(
    CUSTOMERS.fields + [T.StructField("revised_at", T.TimestampType())]
)

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(12, 2)
TOTAL = T.DecimalType(28, 2)

FACT = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_id", S),
        T.StructField("customer_id", S),
        T.StructField("store_id", S),
        T.StructField("date_id", T.DateType()),
        T.StructField("supplier_id", S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_sale", MONEY),
    ]
)

DIM_PRODUCT = T.StructType(
    [T.StructField("product_id", S), T.StructField("product_name", S)]
)
DIM_CUSTOMER = T.StructType(
    [T.StructField("customer_id", S), T.StructField("customer_name", S)]
)
DIM_STORE = T.StructType([T.StructField("store_id", S), T.StructField("store_name", S)])
DIM_SUPPLIER = T.StructType(
    [T.StructField("supplier_id", S), T.StructField("supplier_name", S)]
)
DIM_DATE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("day", S),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# Source and warehouse tables by the name they are stored under.
TABLES: dict[str, T.StructType] = {
    "txn_feed": FEED,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "product_revisions": PRODUCT_REVISIONS,
    "customer_revisions": CUSTOMER_REVISIONS,
    "loaded_facts": FACT,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_store": DIM_STORE,
    "dim_supplier": DIM_SUPPLIER,
    "dim_date": DIM_DATE,
}

# The five dimensions with their natural key, in load order.
DIMENSIONS: dict[str, str] = {
    "dim_supplier": "supplier_id",
    "dim_store": "store_id",
    "dim_product": "product_id",
    "dim_date": "date",
    "dim_customer": "customer_id",
}

FEED_COLUMNS = FEED.fieldNames()
FACT_COLUMNS = FACT.fieldNames()

# Columns of an enriched sale, in output order.
ENRICHED_COLUMNS = [
    "transaction_id",
    "ingest_ts",
    "product_id",
    "customer_id",
    "store_id",
    "store_name",
    "t_date",
    "quantity",
    "product_name",
    "supplier_id",
    "supplier_name",
    "price",
    "customer_name",
    "total_sale",
]
