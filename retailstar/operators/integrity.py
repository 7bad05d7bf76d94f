"""Audits of keys that Parquet tables do not enforce.

The key values of a table are counted in one scan, and the distinct values are
compared with the dimensions. Results are small (one row per offending value),
and nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import least_row
from retailstar.schema import FACT_COLUMNS

# The fact table's foreign keys: constraint name, fact column, dimension, dimension key.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("customer", "customer_id", "dim_customer", "customer_id"),
    ("date", "date_id", "dim_date", "date"),
    ("product", "product_id", "dim_product", "product_id"),
    ("store", "store_id", "dim_store", "store_id"),
    ("supplier", "supplier_id", "dim_supplier", "supplier_id"),
)

# Primary keys of the warehouse tables.
PRIMARY_KEYS: tuple[tuple[str, str], ...] = (
    ("loaded_facts", "transaction_id"),
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
    ("dim_store", "store_id"),
    ("dim_supplier", "supplier_id"),
    ("dim_date", "date"),
)


def repeated_keys(table: DataFrame, key: str) -> DataFrame:
    """(key, rows) for each key value held by more than one row."""
    return (
        table.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def _key_counts(table: DataFrame, keys: dict[str, str]) -> DataFrame:
    """name, value, rows for every value of several key columns, in one scan of the table."""
    pairs = [F.struct(F.lit(name).alias("name"), F.col(c).cast("string").alias("value")) for name, c in keys.items()]
    return (
        table.select(F.explode(F.array(*pairs)).alias("key"))
        .groupBy("key.name", "key.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _dangling(counts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The counted foreign key values with no row in their dimension; exact match.

    Values are counted first, so the join sees each distinct value once.
    """
    members = [
        dims[dim].select(F.lit(name).alias("name"), F.col(key).cast("string").alias("value"))
        for name, _, dim, key in FOREIGN_KEYS
    ]
    return counts.join(reduce(DataFrame.union, members), ["name", "value"], "left_anti")


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """constraint, value, rows for every dangling value of the five foreign keys."""
    counts = _key_counts(fact, {name: column for name, column, _, _ in FOREIGN_KEYS})
    return _dangling(counts, dims).select(F.col("name").alias("constraint"), "value", "rows")


def warehouse_integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """check, table_name, column_name, value, rows for every broken key; empty when sound.

    The fact table is scanned once: its id and its foreign keys are counted
    together, ids under the name ``id``. What is left to report of an id is
    that it repeats, and of a foreign key that no dimension row has it.
    """
    facts = _key_counts(
        tables["loaded_facts"],
        {"id": "transaction_id"} | {name: column for name, column, _, _ in FOREIGN_KEYS},
    )
    columns = F.create_map(*(F.lit(x) for name, column, _, _ in FOREIGN_KEYS for x in (name, column)))
    is_id = F.col("name") == "id"
    broken = _dangling(facts, tables).where(~is_id | (F.col("rows") > 1))
    found = broken.select(
        F.when(is_id, "primary_key").otherwise("foreign_key").alias("check"),
        F.lit("loaded_facts").alias("table_name"),
        F.when(is_id, "transaction_id").otherwise(columns[F.col("name")]).alias("column_name"),
        "value",
        "rows",
    )
    dims = [
        repeated_keys(tables[t], k).select(
            F.lit("primary_key").alias("check"),
            F.lit(t).alias("table_name"),
            F.lit(k).alias("column_name"),
            F.col(k).cast("string").alias("value"),
            "rows",
        )
        for t, k in PRIMARY_KEYS
        if t != "loaded_facts"
    ]
    return reduce(DataFrame.unionByName, dims, found)


def facts_by_key_check(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact with the declared key that it breaks, ``constraint``, or NULL if it can stay.

    A fact without one of its dimension rows breaks the first such foreign key.
    Of the others that share an id, the least row stays and the rest break
    'primary_key', further copies of the row that stays included. Broken values
    and repeated ids are few, so the facts are joined with small tables, and
    only facts of repeated ids are grouped.
    """
    dangling = check_foreign_keys(fact, dims)
    found = fact.select(*FACT_COLUMNS)
    for name, column, _, _ in FOREIGN_KEYS:
        values = dangling.where(F.col("constraint") == name).select(
            F.col("value").alias(f"_{name}_value"), F.lit(name).alias(f"_{name}")
        )
        found = found.join(values, F.col(column).cast("string").eqNullSafe(F.col(f"_{name}_value")), "left")
    found = found.select(*FACT_COLUMNS, F.coalesce(*[f"_{name}" for name, *_ in FOREIGN_KEYS]).alias("constraint"))
    sound = found.where(F.col("constraint").isNull())
    repeated = repeated_keys(sound, "transaction_id").select("transaction_id")
    contested = sound.join(repeated, "transaction_id", "left_semi")
    copies = contested.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    least = contested.groupBy("transaction_id").agg(least_row(FACT_COLUMNS).alias("_least"))
    stays = F.struct(*FACT_COLUMNS).eqNullSafe(F.col("_least"))
    verdicts = copies.join(least, "transaction_id").select(
        *FACT_COLUMNS,
        F.explode(
            F.transform(
                F.sequence(F.lit(1).cast("long"), F.col("_copies")),
                lambda copy: F.when(~(stays & (copy == 1)), F.lit("primary_key")),
            )
        ).alias("constraint"),
    )
    return (
        found.where(F.col("constraint").isNotNull())
        .unionByName(sound.join(repeated, "transaction_id", "left_anti"))
        .unionByName(verdicts)
    )
