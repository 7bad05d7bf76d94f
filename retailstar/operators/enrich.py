"""Enrichment of the sales feed with the product and customer masters.

The product join is inner (an unknown product drops the sale), the customer
join is a lookup (an unknown customer gets the name ''). Both match keys
exactly: case and blanks count. A master of up to ``MOST_BROADCAST`` products
is broadcast, so that no sale is shuffled for it and a hot product costs nothing.
For a larger one, and for customers, Spark decides by size whether to broadcast
(``spark.sql.autoBroadcastJoinThreshold``, checked again at run time by AQE);
otherwise it shuffles both sides and AQE splits the partition of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import price_in_cents, sale_total
from retailstar.functions.keys import SPREAD, no_spread, null_spread
from retailstar.operators.masters import (
    customer_versions,
    dedup_customer_master,
    dedup_product_master,
    histories,
    in_force,
    product_versions,
)
from retailstar.schema import ENRICHED_COLUMNS, FEED_COLUMNS

_PRODUCT_OUT = ["product_name", "supplier_id", "supplier_name", "price"]
# Products and revisions that every executor can hold: about 200 bytes each.
MOST_BROADCAST = 2_000_000


def _at_hand(master: DataFrame, *tables: DataFrame) -> DataFrame:
    """``master``, broadcast if the ``tables`` that it is made of have few enough rows."""
    return F.broadcast(master) if sum(table.count() for table in tables) <= MOST_BROADCAST else master


def _product_side(products: DataFrame) -> DataFrame:
    return dedup_product_master(products).select(
        "product_id",
        "product_name",
        "supplier_id",
        "supplier_name",
        price_in_cents(F.col("price")).alias("price"),
        F.lit(True).alias("_matched"),
    )


def enrich_product(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Feed rows with product name, supplier and price; unknown products drop out."""
    master = _at_hand(_product_side(products).drop("_matched"), products)
    return feed.join(master, "product_id", "inner").select(
        "transaction_id", "ingest_ts", "product_id", *_PRODUCT_OUT
    )


def enrich_customer(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Every feed row with its customer's name, or '' when unknown or NULL."""
    names = dedup_customer_master(customers).withColumn(SPREAD, no_spread())
    spread = feed.withColumn(SPREAD, null_spread("customer_id"))
    return spread.join(names, ["customer_id", SPREAD], "left").select(
        "transaction_id",
        "ingest_ts",
        "customer_id",
        F.coalesce(F.col("customer_name"), F.lit("")).alias("customer_name"),
    )


def unmatched_sales(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Feed rows whose product_id is NULL or matches no master row exactly."""
    keys = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    keys = keys.withColumn(SPREAD, no_spread())
    spread = feed.withColumn(SPREAD, null_spread("product_id"))
    return spread.join(keys, ["product_id", SPREAD], "left_anti").select(
        "transaction_id", "product_id", "ingest_ts"
    )


def _finish(df: DataFrame) -> DataFrame:
    """Default the quantity, default the customer name and price the sale."""
    return (
        df.withColumn("quantity", F.coalesce(F.col("quantity"), F.lit(0)))
        .withColumn("customer_name", F.coalesce(F.col("customer_name"), F.lit("")))
        .withColumn("total_sale", sale_total(F.col("quantity"), F.col("price")))
    )


def _with_master(feed: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Every feed row with the columns of the master row of its ``key``, if there is one."""
    spread = feed.withColumn(SPREAD, null_spread(key))
    return spread.join(master.withColumn(SPREAD, no_spread()), [key, SPREAD], "left").drop(SPREAD)


def _as_loaded(df: DataFrame) -> DataFrame:
    # The raw row is put together last: a reader of single values of it then makes no struct per sale.
    df = df.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False))).withColumn("_fed", F.col("quantity"))
    raw = F.struct(*[F.col("_fed" if c == "quantity" else c).alias(c) for c in FEED_COLUMNS])
    return _finish(df).select(*ENRICHED_COLUMNS, "_matched", raw.alias("_raw"))


def enrich_all(feed: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every feed row, enriched where its product matches, flagged by ``_matched``.

    Carries the raw feed columns (``_raw``) as well, for arrival order; they are
    put together after the joins, which so shuffle every value once. Customers
    are joined first, as they add the least to the rows that the other join
    shuffles. This is the input of the loader, which must account for unmatched
    rows too.
    """
    df = _with_master(feed, dedup_customer_master(customers), "customer_id")
    return _as_loaded(_with_master(df, _at_hand(_product_side(products), products), "product_id"))


def enrich_all_as_of(
    feed: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_revisions: DataFrame,
    customer_revisions: DataFrame,
) -> DataFrame:
    """As :func:`enrich_all`, with the master versions in force at each sale's arrival.

    Each master is joined as one row per key that holds all its versions, so a
    sale meets one row however often its product was revised.
    """
    named = histories(customer_versions(customers, customer_revisions), "customer_id")
    priced = product_versions(products, product_revisions).withColumn("price", price_in_cents(F.col("price")))
    df = _with_master(feed, named, "customer_id").withColumn("_version", in_force())
    df = df.select(*FEED_COLUMNS, "_version.customer_name")
    priced = _at_hand(histories(priced, "product_id"), products, product_revisions)
    df = _with_master(df, priced, "product_id").withColumn("_version", in_force())
    df = df.select(*FEED_COLUMNS, "customer_name", *[f"_version.{c}" for c in _PRODUCT_OUT],
                   F.col("_version").isNotNull().alias("_matched"))
    return _as_loaded(df)


def enrich_transactions(feed: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Matched sales with product, supplier, price, customer name and total."""
    return enrich_all(feed, products, customers).where("_matched").select(*ENRICHED_COLUMNS)


def enrich_transactions_as_of(
    feed: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_revisions: DataFrame,
    customer_revisions: DataFrame,
) -> DataFrame:
    """Matched sales enriched with the master data in force when each arrived."""
    return (
        enrich_all_as_of(feed, products, customers, product_revisions, customer_revisions)
        .where("_matched")
        .select(*ENRICHED_COLUMNS)
    )


def total_sale(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Each matched sale priced: transaction_id, ingest_ts, quantity, total_sale."""
    priced = feed.join(_at_hand(_product_side(products), products), "product_id", "inner")
    q = F.coalesce(F.col("quantity"), F.lit(0))
    return priced.select(
        "transaction_id",
        "ingest_ts",
        q.alias("quantity"),
        sale_total(q, F.col("price")).alias("total_sale"),
    )
