"""The fact table's files, and the merging of small ones.

Every load appends files to ``transaction_fact``, one folder per sale year and
block of ids, so a stream leaves many small ones. A merge rewrites the
partitions that have too many into a generation of their own. Only then does it
add one small file to ``fact_merges`` that names them. That file is the switch:
readers skip the older files of a named partition, so they see either all old
files or the merged ones, and a merge that stops midway was never there.
Later loads append to the newest generation.

The old files stay, since running reports may still read them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.sources.storage import exists
from retailstar.sources.tables import empty_table

PARTITION = ["sale_year", "id_block"]
#: Files of a partition are merged up to about this size.
FILE_BYTES = 128 * 1024 * 1024

_MERGES = "generation int, sale_year int, id_block long"


def _partition() -> Column:
    return F.concat_ws("/", *PARTITION)


class FactFiles:
    """The stored facts of the warehouse at ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, ids_per_block: int):
        self.spark = spark
        self.schema = schema
        self.ids_per_block = ids_per_block
        self.first = f"{root}/transaction_fact"
        self.merged = f"{root}/transaction_fact_merged"
        self.merges = f"{root}/fact_merges"

    def _last_merges(self) -> dict[int, list[str]]:
        """For each finished merge, the partitions whose newest files it wrote, oldest merge first."""
        if not exists(self.spark, self.merges):
            return {}
        named = self.spark.read.schema(_MERGES).parquet(self.merges)
        last: dict[int, list[str]] = {row.generation: [] for row in named.select("generation").distinct().collect()}
        newest = named.groupBy(*PARTITION).agg(F.max("generation").alias("generation"))
        for row in newest.select("generation", _partition().alias("partition")).collect():
            last[row.generation].append(row.partition)
        return dict(sorted(last.items()))

    def _live(self, read) -> DataFrame:
        """What ``read(path)`` gives for both folders, without replaced and unfinished files."""
        last = self._last_merges()
        parts = []
        if exists(self.spark, self.first):
            replaced = [partition for partitions in last.values() for partition in partitions]
            parts.append(read(self.first).where(~_partition().isin(replaced)).withColumn("generation", F.lit(0)))
        if last:
            # Conditions on partition columns only: replaced files are never opened.
            older = [(F.col("generation") < g) & _partition().isin(names) for g, names in last.items()]
            live = F.col("generation").isin(list(last)) & ~reduce(Column.__or__, older)
            parts.append(read(self.merged).where(live))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def rows(self) -> DataFrame:
        """All facts, with the table's schema."""
        schema = T.StructType([*self.schema.fields, T.StructField("generation", T.IntegerType())])
        found = self._live(lambda path: self.spark.read.schema(self.schema if path == self.first else schema).parquet(path))
        return empty_table(self.spark, self.schema) if found is None else found.drop("generation")

    def files(self) -> DataFrame:
        """Every file that readers use: sale_year, id_block and length in bytes."""

        def listed(path: str) -> DataFrame:
            # Only names and lengths are asked for, so no file is opened.
            files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
            return files.drop("content", "path", "modificationTime")

        found = self._live(listed)
        if found is None:
            return self.spark.createDataFrame([], "sale_year int, id_block long, length long")
        return found.select(*PARTITION, "length")

    def append_path(self) -> str:
        """Where the next load writes its facts."""
        last = self._last_merges()
        return f"{self.merged}/generation={max(last)}" if last else self.first

    def merge(self, file_bytes: int = FILE_BYTES) -> int:
        """Merge the files of every partition that has too many; returns how many partitions that were.

        A partition of less than ``file_bytes`` ends as one file. A larger one is
        rewritten once it has over twice the files that it needs.
        """
        needed = F.ceil(F.col("bytes") / file_bytes)
        crowded = (
            self.files()
            .groupBy(*PARTITION)
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
            .withColumn("needed", needed)
            .where((F.col("files") > 1) & ((F.col("needed") == 1) | (F.col("files") > 2 * F.col("needed"))))
            .select(*PARTITION, "needed", _partition().alias("partition"))
            .collect()  # one row per partition, each of millions of ids
        )
        if not crowded:
            return 0
        generation = max(self._last_merges(), default=0) + 1
        while exists(self.spark, f"{self.merged}/generation={generation}"):
            generation += 1  # left by a merge that stopped midway
        chosen = self.spark.createDataFrame(
            [(row.sale_year, row.id_block, row.needed) for row in crowded], "sale_year int, id_block long, needed long"
        )
        # The files of a large partition hold one range of ids each.
        place = F.floor(F.pmod("transaction_id", F.lit(self.ids_per_block)) * F.col("needed") / self.ids_per_block)
        (
            self.rows()
            .where(_partition().isin([row.partition for row in crowded]))
            .join(chosen, PARTITION)
            .repartition(sum(row.needed for row in crowded), *PARTITION, place)
            .sortWithinPartitions(*PARTITION, "transaction_id")
            .select(self.schema.names)
            .write.partitionBy(*PARTITION)
            .parquet(f"{self.merged}/generation={generation}")
        )
        self.finish_merge(chosen.select(F.lit(generation).alias("generation"), *PARTITION))
        return len(crowded)

    def finish_merge(self, merged: DataFrame) -> None:
        """Switch readers to the merged files: one file names all merged partitions."""
        merged.coalesce(1).write.mode("append").parquet(self.merges)
