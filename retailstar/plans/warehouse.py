"""A star-schema warehouse stored as Parquet folders under one root.

Layout (all under ``root``):

* ``dim_supplier``, ``dim_store``, ``dim_product``, ``dim_date``: append-only;
  a key is written once and never changes.
* ``dim_customer``: the customer dimension changes in place (type 1), but
  Parquet has no UPDATE. It is stored as an append-only log of
  ``(customer_id, customer_name, set_order)`` and read as the latest name per
  id, ``set_order`` being the arrival key of the sale that set it; an update
  never rewrites what readers are reading, and a replayed older batch cannot
  bring an old name back.
* ``transaction_fact``: append-only, partitioned by ``sale_year`` so that a
  report on one year reads one folder, and then by blocks of ids, so that the
  duplicate check of a load reads only the blocks of its own ids. Each row
  also records the load and batch that wrote it, which makes a replayed batch
  recognise its own rows. Small files can be merged
  (:mod:`retailstar.plans.fact_files`).
* ``lost_sales``: the raw feed rows that a load could not take, to be tried
  again once the masters are mended.
* ``rejects``, ``lost_sales`` and ``load_metrics``: one folder per (load, batch), replaced as a
  whole, so a replayed batch rewrites the same rows instead of adding more.
* ``store_product_analysis``: the stored summary, replaced in full.

A warehouse can start from existing tables, its *base*. They are read where
they are and never written: each table reads as its base plus its own rows.

Writes go rejects and dimensions first, then the fact, then the metrics row. Each write
is an anti-join against its target or the replacement of the batch's own
folder, so any prefix of a load can be run again and the end state is the
same as one uninterrupted run. One writer per warehouse is assumed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from retailstar.functions import arrival_key
from retailstar.operators import load as L
from retailstar.operators.rules import DEFAULT_RULES, Rule
from retailstar.plans.fact_files import FactFiles
from retailstar.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    ENRICHED_COLUMNS,
    FACT,
    FACT_COLUMNS,
    FEED,
    FEED_COLUMNS,
)
from retailstar.session import spread
from retailstar.sources.storage import exists, remove_own_folder
from retailstar.sources.tables import empty_table, one_row

LINEAGE = [T.StructField("load_id", T.StringType()), T.StructField("batch_id", T.LongType())]
STORED_FACT = T.StructType(
    FACT.fields + LINEAGE + [T.StructField("sale_year", T.IntegerType()), T.StructField("id_block", T.LongType())]
)
# Transaction ids per block: wide, so that the files of a block stay large.
IDS_PER_BLOCK = 50_000_000
# The order key of the sale that set a customer name (see functions.ordering).
SET_ORDER = T.StructType(
    [T.StructField("_k0", T.TimestampType()), T.StructField("_k1", T.LongType())]
    + [T.StructField(f"_r_{f.name}", f.dataType) for f in FEED.fields]
)
CUSTOMER_LOG = T.StructType(DIM_CUSTOMER.fields + [T.StructField("set_order", SET_ORDER)])
REJECT = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("t_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("customer_name", T.StringType()),
        T.StructField("total_sale", T.DecimalType(18, 2)),
        T.StructField("rule_column", T.StringType()),
        T.StructField("rule", T.StringType()),
    ]
)
METRICS = T.StructType(
    [
        T.StructField("rows_read", T.LongType()),
        T.StructField("unmatched", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("repeated", T.LongType()),
        T.StructField("loaded", T.LongType()),
        T.StructField("max_loaded_id", T.LongType()),
        T.StructField("max_transaction_id", T.LongType()),
    ]
)
PER_BATCH = [T.StructField("load_id", T.StringType()), T.StructField("batch_id", T.LongType())]

STORED: dict[str, T.StructType] = {
    "dim_supplier": DIM_SUPPLIER,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "dim_customer": CUSTOMER_LOG,
    "transaction_fact": STORED_FACT,
    "rejects": T.StructType(REJECT.fields + PER_BATCH),
    "lost_sales": T.StructType(FEED.fields + PER_BATCH),
    "load_metrics": T.StructType(METRICS.fields + PER_BATCH),
}
PARTITIONED = {"transaction_fact": ["sale_year", "id_block"], "rejects": ["load_id", "batch_id"],
               "lost_sales": ["load_id", "batch_id"], "load_metrics": ["load_id", "batch_id"]}

# Classified rows of a load in progress, one folder per (load, batch).
STAGING = "_staging"

# Name-carrying dimensions: table, key, name column.
NAMED_DIMS = (
    ("dim_supplier", "supplier_id", "supplier_name"),
    ("dim_store", "store_id", "store_name"),
    ("dim_product", "product_id", "product_name"),
)

Enricher = Callable[[DataFrame], DataFrame]


def id_block(transaction_id: Column) -> Column:
    """The block of ids that a transaction belongs to."""
    return F.floor(transaction_id / IDS_PER_BLOCK).cast("long")


def clustered_by_id(facts: DataFrame) -> DataFrame:
    """Range-partition facts by (sale_year, transaction_id); the write sorts each task by id.

    Every task writes files of one id range within one year, so the id-range
    filter of the duplicate check skips whole files and row groups, and a
    large load spreads over many tasks instead of one task per year.
    """
    return facts.repartitionByRange("sale_year", "transaction_id")


@dataclass
class LoadReport:
    """What one load (or one micro-batch) did."""

    load_id: str
    batch_id: int
    rows_added: dict[str, int]
    accounting: dict[str, int | None]


class Warehouse:
    """The star schema under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None,
                 order: Callable[[str | None], Column] = arrival_key):
        self.spark = spark
        self.order = order
        self.root = root.rstrip("/")
        self.base = base or {}
        self.fact_files = FactFiles(spark, self.root, STORED_FACT, IDS_PER_BLOCK)
        self._named = False

    # -- storage -----------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @classmethod
    def create(cls, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None,
               order: Callable[[str | None], Column] = arrival_key) -> Warehouse:
        """Open the warehouse at ``root``; a table comes into being with its first rows.

        Existing tables are kept. A table that has no rows yet reads as empty
        with its fixed schema, so nothing has to be written up front. ``base``
        names an existing star schema to build on (``loaded_facts`` and the
        five dimensions); it must be given again whenever the warehouse is opened.
        ``order`` decides which sale counts as the first of an id, product or
        store; give ``id_order_key`` when the feed comes in the order of its ids.
        """
        return cls(spark, root, base, order)

    def describe(self) -> DataFrame:
        """table_name, column_name, data_type of every stored table, in column order."""
        rows = [
            (table, field.name, field.dataType.simpleString())
            for table, schema in STORED.items()
            for field in schema.fields
        ]
        return self.spark.createDataFrame(rows, "table_name string, column_name string, data_type string")

    def written(self, table: str) -> DataFrame:
        """The table's own rows, with the fixed schema; empty if nothing was written yet."""
        if table == "transaction_fact":
            return self.fact_files.rows()
        if not exists(self.spark, self.path(table)):
            return empty_table(self.spark, STORED[table])
        return self.spark.read.schema(STORED[table]).parquet(self.path(table))

    def _base_rows(self, table: str) -> DataFrame | None:
        name = "loaded_facts" if table == "transaction_fact" else table
        if name not in self.base:
            return None
        derived = {
            "sale_year": lambda: F.year("date_id"),
            "id_block": lambda: id_block(F.col("transaction_id")),
        }
        rows, missing = self.base[name], lambda: F.lit(None)
        columns = [
            (F.col(f.name) if f.name in rows.columns else derived.get(f.name, missing)()).cast(f.dataType).alias(f.name)
            for f in STORED[table].fields
        ]
        return rows.select(columns)

    def stored(self, table: str) -> DataFrame:
        """A table with all stored columns: the rows of the base, then its own."""
        base = self._base_rows(table)
        return self.written(table) if base is None else base.unionByName(self.written(table))

    def register_views(self) -> None:
        """Make the fact table and the dimensions readable in SQL, by name, in this session.

        Every load through this object renews the names, so they always show
        what the last finished load left.
        """
        self._named = True
        for name, table in self.star().items():
            table.createOrReplaceTempView("transaction_fact" if name == "loaded_facts" else name)

    def dim(self, table: str) -> DataFrame:
        """A dimension as readers see it: one row per key."""
        if table == "dim_customer":
            return L.current_customers(self.stored("dim_customer")).select("customer_id", "customer_name")
        return self.stored(table)

    def fact(self) -> DataFrame:
        """The fact table with its eight columns (and ``sale_year`` for pruning)."""
        return self.stored("transaction_fact").select(*FACT_COLUMNS, "sale_year")

    def star(self) -> dict[str, DataFrame]:
        """The fact table and the five dimensions, as the reports read them."""
        tables = {name: self.dim(name) for name in
                  ("dim_product", "dim_customer", "dim_store", "dim_supplier", "dim_date")}
        tables["loaded_facts"] = self.fact()
        return tables

    def _append(self, table: str, df: DataFrame, label: str) -> int:
        obs = Observation(f"{label}_{table}")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if table == "transaction_fact":
            # By folder first, as the partitioned write asks, which would sort again otherwise.
            out = out.sortWithinPartitions(*PARTITIONED[table], "transaction_id")
        writer = out.write.mode("append").option("compression", "zstd")
        if table in PARTITIONED:
            writer = writer.partitionBy(*PARTITIONED[table])
        writer.parquet(self.fact_files.append_path() if table == "transaction_fact" else self.path(table))
        return int(obs.get["rows"])

    def _replace_batch(self, table: str, df: DataFrame, load_id: str, batch_id: int) -> None:
        # The (load, batch) folder belongs to this batch alone: replacing it
        # makes a replay idempotent and never touches another batch's rows.
        df.write.mode("overwrite").parquet(
            f"{self.path(table)}/load_id={load_id}/batch_id={batch_id}"
        )

    # -- loads -----------------------------------------------------------------

    def load(
        self,
        feed: DataFrame,
        enrich: Enricher,
        load_id: str,
        batch_id: int = 0,
        rules: tuple[Rule, ...] = DEFAULT_RULES,
    ) -> LoadReport:
        """Load feed rows: classify, write rejects, dimensions, facts, then metrics.

        ``enrich`` turns feed rows into every row enriched and flagged (see
        :func:`retailstar.operators.enrich.enrich_all`). ``(load_id, batch_id)``
        names this load; running the same load again changes nothing.
        """
        return self.begin(feed, enrich, load_id, batch_id, rules).write_all()

    def begin(
        self,
        feed: DataFrame,
        enrich: Enricher,
        load_id: str,
        batch_id: int = 0,
        rules: tuple[Rule, ...] = DEFAULT_RULES,
    ) -> LoadBatch:
        """Classify the rows of one load; the returned batch writes it step by step.

        The classified rows feed seven writes, so they are written once as a
        Parquet table in the warehouse's staging folder (shared storage) and
        read back: each write then scans only its own columns with the status
        filter pushed down, and the loss of an executor never recomputes the
        joins. They are not cached: Spark refreshes a cached plan that reads a
        table when that table is written.
        """
        staging = f"{self.path(STAGING)}/load_id={load_id}/batch_id={batch_id}"
        L.to_staged(enrich(spread(feed)), rules).write.mode("overwrite").option("compression", "zstd").parquet(staging)
        classified = L.from_staged(self.spark.read.parquet(staging), self.order)
        return LoadBatch(self, classified, load_id, batch_id, staging)

    # -- reads of the load's own tables -----------------------------------------

    def metrics(self, load_id: str | None = None, batch_id: int | None = None) -> DataFrame:
        df = self.stored("load_metrics")
        if load_id is not None:
            df = df.where(F.col("load_id") == load_id)
        if batch_id is not None:
            df = df.where(F.col("batch_id") == batch_id)
        return df

    def rejects(self) -> DataFrame:
        return self.stored("rejects")

    def lost_sales(self) -> DataFrame:
        """Feed rows that no load could take so far, of ids that have no fact."""
        lost = self.stored("lost_sales").select(*FEED_COLUMNS)
        return lost.join(self.stored("transaction_fact").select("transaction_id"), "transaction_id", "left_anti").select(
            *FEED_COLUMNS
        )

    def retry_lost_sales(self, enrich: Enricher, load_id: str, rules: tuple[Rule, ...] = DEFAULT_RULES) -> LoadReport:
        """Load the lost sales again, enriched with masters that have changed since.

        Rows that still fail stay where they are for the next retry, and rows
        that load now are no longer lost. ``load_id`` names this retry.
        """
        batch = self.begin(self.lost_sales(), enrich, load_id, 0, rules)
        batch.keeps_lost = False  # they are kept already
        return batch.write_all()

    def facts_of(self, load_id: str) -> DataFrame:
        """The facts one load appended."""
        return self.stored("transaction_fact").where(F.col("load_id") == load_id).select(*FACT_COLUMNS)


class LoadBatch:
    """One classified load, written in the order rejects, dimensions, fact, metrics.

    Each step may be run again after a failure: dimensions and facts are
    anti-joined against their targets (a fact written by an earlier attempt
    of the same batch is recognised by its load and batch id), and rejects and
    metrics replace the batch's own folder.
    """

    def __init__(self, wh: Warehouse, classified: DataFrame, load_id: str, batch_id: int,
                 staging: str | None = None):
        self.wh = wh
        self.staging = staging
        self.loaded: tuple[int, int | None] | None = None
        self._counts: dict | None = None
        self.classified = classified
        self.load_id = load_id
        self.batch_id = batch_id
        self.label = f"{load_id}_{batch_id}"
        self.keeps_lost = True
        self.keeps_rows = False
        self.added: dict[str, int] = {}

    def counts(self) -> dict:
        """Row counts by status and the id range of the batch (one small aggregate, kept)."""
        if self._counts is None:
            self._counts = L.row_counts(self.classified).first().asDict()
        return self._counts

    def stored_ids(self) -> DataFrame:
        """Stored fact ids that the batch may repeat: transaction_id and _own.

        ``_own`` says that only this batch has written the id, in an earlier
        attempt. Only the id blocks of the batch are read, and in them only row
        groups between the batch's own ids; none for a batch without loadable
        rows. There are few blocks, as they are wide.
        """
        ids = L.loadable(self.classified).groupBy(id_block(F.col("transaction_id")).alias("id_block"))
        read = ids.agg(F.min("transaction_id").alias("low"), F.max("transaction_id").alias("high")).collect()
        mine = (F.col("load_id") == F.lit(self.load_id)) & (F.col("batch_id") == F.lit(self.batch_id))
        return (
            self.wh.stored("transaction_fact")
            .where(F.col("id_block").isin([row.id_block for row in read]))
            .where(reduce(Column.__or__, [F.col("transaction_id").between(r.low, r.high) for r in read], F.lit(False)))
            .groupBy("transaction_id")
            .agg(F.min(F.coalesce(mine, F.lit(False))).alias("_own"))
        )

    def write_all(self) -> LoadReport:
        """Every step: rejects, dimensions and the counts at once, then facts, then metrics."""
        self._concurrently([self.write_rejects, self.write_dimensions, self.counts])
        self.write_facts()
        return self.write_metrics()

    def _concurrently(self, tasks) -> list:
        # Independent writes run as concurrent Spark jobs sharing the cluster.
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            futures = [pool.submit(inheritable_thread_target(self.wh.spark)(t)) for t in tasks]
            return [f.result() for f in futures]

    def write_rejects(self) -> None:
        """Write the rejected rows, and every row that can't load as it came, to be tried again."""
        rejects = self.classified.where(F.col("status") == "rejected").select(
            *ENRICHED_COLUMNS, "rule_column", "rule"
        )
        self.wh._replace_batch("rejects", rejects, self.load_id, self.batch_id)
        if self.keeps_lost:
            lost = L.raw_feed(self.classified.where(F.col("status") != "loadable"))
            self.wh._replace_batch("lost_sales", lost, self.load_id, self.batch_id)

    def write_dimensions(self) -> None:
        """Insert new keys into the five dimensions; the five writes run as concurrent jobs.

        The dimensions do not depend on each other, so their jobs share the
        cluster instead of queueing; all of them finish before the fact is written.
        """
        wh, rows = self.wh, L.loadable(self.classified)

        def named(table: str, key: str, name: str) -> tuple[str, int]:
            new = L.new_members(rows, wh.stored(table), key, name, L.first_stored_names)
            return table, wh._append(table, new, self.label)

        def dates() -> tuple[str, int]:
            return "dim_date", wh._append("dim_date", L.new_dates(rows, wh.stored("dim_date")), self.label)

        def customers() -> tuple[str, int]:
            # Names always follow arrival, whatever order the warehouse loads in.
            arrived = rows.withColumn("_order", arrival_key("_order", "_r_"))
            changes = L.customer_changes(arrived, wh.stored("dim_customer"))
            obs = Observation(f"{self.label}_new_customers")
            changes = changes.observe(obs, F.count_if(F.col("is_new")).alias("rows"))
            changes.select("customer_id", "customer_name", "set_order").write.mode("append").parquet(
                wh.path("dim_customer")
            )
            return "dim_customer", int(obs.get["rows"] or 0)

        tasks = [partial(named, *spec) for spec in NAMED_DIMS] + [dates, customers]
        self.added.update(self._concurrently(tasks))

    def write_facts(self) -> None:
        """Append the first loadable row of every new id; facts of an earlier attempt are kept.

        ``loaded`` counts every new id of the batch, including ids an earlier
        attempt of the same batch already wrote, so a replay reports the same
        counts; only the ids not yet written are appended. The counts are
        observed above the range exchange, where each row passes once.
        """
        facts = (
            L.first_loadable(self.classified)
            .join(self.stored_ids(), "transaction_id", "left")
            .where("_own is null or _own")
            .withColumn("sale_year", F.year("date_id").cast("int"))
        )
        new = Observation(f"{self.label}_new_facts")
        facts = clustered_by_id(facts).observe(
            new, F.count(F.lit(1)).alias("rows"), F.max("transaction_id").alias("max_id")
        )
        appended = (
            facts.where(F.col("_own").isNull())
            .withColumn("load_id", F.lit(self.load_id))
            .withColumn("batch_id", F.lit(self.batch_id).cast("long"))
            .withColumn("id_block", id_block(F.col("transaction_id")))
            .drop("_own")
        )
        self.added["transaction_fact"] = self.wh._append("transaction_fact", appended, self.label)
        self.loaded = (int(new.get["rows"]), new.get["max_id"])

    def write_metrics(self) -> LoadReport:
        """Write the batch's metrics row, the mark of a completed batch, and drop the staging rows.

        With ``keeps_rows`` they stay, and ``classified`` can be read after the load.
        """
        if self.loaded is None:
            raise RuntimeError("write_facts must run before write_metrics")
        row = L.accounting(self.counts(), *self.loaded)
        metrics = one_row(self.wh.spark, METRICS, row).coalesce(1)
        self.wh._replace_batch("load_metrics", metrics, self.load_id, self.batch_id)
        if self.staging is not None and not self.keeps_rows:
            remove_own_folder(self.wh.spark, self.staging)
        if self.wh._named:
            self.wh.register_views()
        return LoadReport(self.load_id, self.batch_id, self.added, row)
