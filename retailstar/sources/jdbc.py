"""Relational sources and sinks over JDBC.

Reads split the table into id ranges read in parallel; writes append only the
rows whose key the target lacks, dimensions before the fact, so a repeated
write adds nothing. The JDBC driver of the database must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target tables of the warehouse in write order, with their key (first column).
WAREHOUSE_TABLES: tuple[tuple[str, str], ...] = (
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
    ("dim_store", "store_id"),
    ("dim_supplier", "supplier_id"),
    ("dim_date", "date"),
    ("transaction_fact", "transaction_id"),
)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    id_column: str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel id ranges, typed by ``schema``.

    The bounds are the table's own least and greatest id. Spark's range
    split gives the first range every id below its upper bound plus NULL ids
    and the last range every id from its lower bound on, so no row is lost or
    read twice. Strings come back unchanged.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        raw = spark.read.jdbc(
            url,
            table,
            column=id_column,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=partitions,
            properties=props,
        )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def least_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the least row, columns compared in order, NULL lowest."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("_r")).select(key, "_r.*")


def jdbc_sink(
    spark: SparkSession,
    url: str,
    tables: dict[str, DataFrame],
    order: Sequence[tuple[str, str]] = WAREHOUSE_TABLES,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append to each target table the least input row of every key it lacks.

    Tables are written in ``order`` (dimensions before the fact). Returns
    table_name and rows_written; writing the same input again writes 0 rows.
    """
    props = dict(properties or {})
    written = []
    for table, key in order:
        if table not in tables:
            continue
        rows = least_row_per_key(tables[table], key)
        present = spark.read.jdbc(url, f"(SELECT {key} FROM {table}) k", properties=props)
        new = rows.join(present, key, "left_anti").select(*tables[table].columns)
        obs = Observation(f"jdbc_{table}")
        new.observe(obs, F.count(F.lit(1)).alias("rows")).write.jdbc(url, table, mode="append", properties=props)
        written.append((table, int(obs.get["rows"])))
    return spark.createDataFrame(written, "table_name string, rows_written long")
