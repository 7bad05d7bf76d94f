"""Intermediate tables of a job, written to the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, Spark reads the
table again instead of repeating the work that made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.session import new_work_dir
from retailstar.sources.storage import remove_own_folder


class Staging:
    """Tables of one run of a job, each in a new folder of its own.

    The result of a job may read its staged tables when it is used, so the job
    drops only those that it no longer needs. The rest go with the shared
    folder's own clean-up.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_work_dir(spark, purpose)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer needs."""
        if name in self._written:
            remove_own_folder(self.spark, f"{self.folder}/{name}")
            self._written.remove(name)
