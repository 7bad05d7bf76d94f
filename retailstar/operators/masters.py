"""Master data: one row per key, and the version of a master row in force at a time.

A repeated master key would emit a sale twice through the join, so every
master is reduced to one row per key first. With revisions, that row holds all
versions of the key in order, so that a sale finds the version in force at its
arrival with an equi-join on the key and a search in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCT_ATTRS = ["product_name", "supplier_id", "supplier_name", "price"]


def dedup_product_master(products: DataFrame) -> DataFrame:
    """One row per exact product_id: the least row of the other columns, NULL lowest."""
    return (
        products.groupBy("product_id")
        .agg(F.min(F.struct(*PRODUCT_ATTRS)).alias("_r"))
        .select("product_id", *[F.col(f"_r.{c}").alias(c) for c in PRODUCT_ATTRS])
    )


def dedup_customer_master(customers: DataFrame) -> DataFrame:
    """One row per exact customer_id with its least name, NULL lowest ('' before 'A')."""
    return (
        customers.groupBy("customer_id")
        .agg(F.min(F.struct("customer_name")).alias("_r"))
        .select("customer_id", F.col("_r.customer_name").alias("customer_name"))
    )


def histories(versions: DataFrame, key: str) -> DataFrame:
    """One row per key with its ``versions``, oldest first, and the ``steps`` to search them by.

    ``steps`` are the powers of two up to the number of versions, largest first.
    """
    version = F.struct("valid_from", *[c for c in versions.columns if c not in (key, "valid_from")])
    powers = F.sequence(F.floor(F.log2(F.size("versions"))).cast("int"), F.lit(0), F.lit(-1))
    return (
        versions.groupBy(key)
        .agg(F.sort_array(F.collect_list(version)).alias("versions"))
        .withColumn("steps", F.transform(powers, lambda power: F.pow(F.lit(2), power).cast("int")))
    )


def in_force(ts: str = "ingest_ts") -> Column:
    """The version in force at a row's ``ts``, from the row's history; NULL if there was none yet.

    That is the last version valid from ``ts`` or before. It is found by
    halving: a product with a thousand versions costs its sales ten steps.
    """

    def further(reached: Column, step: Column) -> Column:
        valid_from = F.get("versions", reached + step - 1)["valid_from"]
        begun = (reached + step <= F.size("versions")) & (valid_from.isNull() | (valid_from <= F.col(ts)))
        return F.when(begun, reached + step).otherwise(reached)

    return F.get("versions", F.aggregate("steps", F.lit(0), further) - 1)


def corrected_products(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """The product master after all revisions: the latest one of each product replaces its row.

    Of revisions at the same instant the least row wins. Revised products that
    the master lacks are added.
    """
    latest = revisions.groupBy("product_id").agg(F.max("revised_at").alias("revised_at"))
    revised = dedup_product_master(revisions.join(latest, ["product_id", "revised_at"]))
    return dedup_product_master(products).join(revised, "product_id", "left_anti").unionByName(revised)


def product_versions(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Versions of each product: the master row from the beginning, then each revision.

    A revision takes effect at ``revised_at``; of revisions at the same instant
    the least row wins. A product first introduced by a revision has no version
    before it.
    """
    base = dedup_product_master(products).withColumn(
        "valid_from", F.lit(None).cast("timestamp")
    )
    revised = (
        revisions.groupBy("product_id", F.col("revised_at").alias("valid_from"))
        .agg(F.min(F.struct(*PRODUCT_ATTRS)).alias("_r"))
        .select(
            "product_id",
            *[F.col(f"_r.{c}").alias(c) for c in PRODUCT_ATTRS],
            "valid_from",
        )
    )
    return base.unionByName(revised)


def customer_versions(customers: DataFrame, revisions: DataFrame) -> DataFrame:
    """Versions of each customer name; a revised NULL name reads as ''."""
    base = dedup_customer_master(customers).withColumn(
        "valid_from", F.lit(None).cast("timestamp")
    )
    revised = (
        revisions.groupBy("customer_id", F.col("revised_at").alias("valid_from"))
        .agg(F.min(F.struct("customer_name")).alias("_r"))
        .select(
            "customer_id",
            F.coalesce(F.col("_r.customer_name"), F.lit("")).alias("customer_name"),
            "valid_from",
        )
    )
    return base.unionByName(revised)
