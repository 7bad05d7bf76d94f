"""The warehouse's six tables in the catalog, for users who work in SQL alone.

Each table is created once, in a new folder, and keeps its rows until a reset is
asked for. A reset gives every table a new, empty folder; the old files stay
where they are, so nothing is lost by mistake.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from retailstar.schema import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER, FACT

STAR_SCHEMA = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_supplier": DIM_SUPPLIER,
    "dim_date": DIM_DATE,
    "transaction_fact": FACT,
}


def create_star_schema(spark: SparkSession, database: str, location: str, reset: bool = False) -> None:
    """Create the tables that ``database`` lacks, as folders below ``location``.

    Existing tables and their rows stay, so running this again changes nothing.
    With ``reset``, all six tables are dropped first and end up empty.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, schema in STAR_SCHEMA.items():
        name = f"`{database}`.`{table}`"
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        if not spark.catalog.tableExists(name):
            # Written first: an external table can be read only where its folder exists.
            path = f"{location.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"
            spark.createDataFrame([], schema).write.parquet(path)
            spark.catalog.createTable(name, path, "parquet", schema)


def named_star(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The six tables as the reports and a warehouse's base take them."""
    tables = {table: spark.table(f"`{database}`.`{table}`") for table in STAR_SCHEMA}
    return {"loaded_facts": tables.pop("transaction_fact")} | tables


def describe_star_schema(spark: SparkSession, database: str) -> DataFrame:
    """One row per column: table_name, column_name, data_type and the table's rows."""
    found = []
    for table in STAR_SCHEMA:
        df = spark.table(f"`{database}`.`{table}`")
        rows = df.count()
        found += [(table, field.name, field.dataType.simpleString().upper(), rows) for field in df.schema.fields]
    return spark.createDataFrame(found, "table_name string, column_name string, data_type string, rows long")
