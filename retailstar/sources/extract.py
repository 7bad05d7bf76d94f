"""Extracts from the source tables: counts, typed reads, high-water-mark pages.

These are the batch counterparts of the loader's reads: the count that sizes a
run, the typed and defaulted views of the feed and the product master, the page
of the next rows above a mark, and a numbered page of a master table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions import id_order_key, price_in_cents
from retailstar.schema import FEED_COLUMNS, PRODUCTS


def transaction_count(feed: DataFrame) -> DataFrame:
    """One row, ``n``: the number of feed rows, repeats and NULLs included."""
    return feed.agg(F.count(F.lit(1)).alias("n"))


def normalize_source(feed: DataFrame) -> DataFrame:
    """The feed as the loader reads it: a NULL quantity becomes 0, nothing else changes."""
    return feed.select(
        *[
            F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "quantity" else F.col(c)
            for c in FEED_COLUMNS
        ]
    )


def normalize_products(products: DataFrame) -> DataFrame:
    """The product master with prices in exact cents; a missing price is 0.00."""
    return products.select(
        *[
            price_in_cents(F.col(c)).alias(c) if c == "price" else F.col(c)
            for c in PRODUCTS.fieldNames()
        ]
    )


def incremental_extract(feed: DataFrame, mark: int | None, n: int) -> DataFrame:
    """The next ``n`` feed rows above ``mark`` in id order, with ``new_mark``.

    Order is transaction_id, then ingest_ts, then the least row. The filter is
    pushed to the scan and the sort + limit runs as a distributed top-k
    (TakeOrderedAndProject), so only ``n`` rows per partition travel.
    ``new_mark`` is the highest id returned; a mark of None reads from the start.
    """
    rows = feed if mark is None else feed.where(F.col("transaction_id") > F.lit(mark))
    page = rows.withColumn("_order", id_order_key()).orderBy("_order").limit(n)
    w = Window.partitionBy()
    return page.select(
        *FEED_COLUMNS, F.max("transaction_id").over(w).alias("new_mark")
    )


def ranked_page(master: DataFrame, key: str, offset: int, size: int) -> DataFrame:
    """Rows ``offset + 1 .. offset + size`` of ``master`` numbered by ``key``.

    Rows sharing a key are ordered by the least row of the other columns. The
    upper bound lets Spark take a top-k before numbering, so the whole table
    never meets in one partition.
    """
    others = [c for c in master.columns if c != key]
    order = [F.col(key)] + [F.col(c).asc_nulls_first() for c in others]
    top = master.orderBy(*order).limit(offset + size)
    numbered = top.withColumn(
        "row_num", F.row_number().over(Window.orderBy(*order)).cast("int")
    )
    return numbered.where(F.col("row_num") > offset).select("row_num", *master.columns)
