"""Typed reads of the source and warehouse tables stored as Parquet.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.schema import TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``source_dir`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(source_dir, name))


def one_row(spark: SparkSession, schema: T.StructType, values: dict) -> DataFrame:
    """One row of constants, NULL where ``values`` has none; made without Python workers."""
    return spark.range(1).select([F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows. Spark sees that it is empty and leaves out the joins with it."""
    return one_row(spark, schema, {}).where(F.lit(False))
