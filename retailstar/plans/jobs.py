"""Jobs over a source folder: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the sales feed, the two masters and their revisions, and
an existing warehouse export (``loaded_facts`` and the five ``dim_`` tables),
one Parquet dataset per table. Jobs that load write a new warehouse under the
cluster's shared folder (see :func:`retailstar.session.new_work_dir`) unless
they are given one.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators import enrich as E
from retailstar.operators import integrity as I
from retailstar.operators import load as L
from retailstar.operators import masters as M
from retailstar.operators import rules as R
from retailstar.plans import reports as RP
from retailstar.plans.catalog import STAR_SCHEMA, create_star_schema, describe_star_schema
from retailstar.plans.warehouse import Warehouse
from retailstar.schema import FACT_COLUMNS
from retailstar.session import new_work_dir, shared_dir
from retailstar.sources import extract as X
from retailstar.sources.tables import empty_table, read_table, table_path

STAR_TABLES = ("loaded_facts", "dim_product", "dim_customer", "dim_store", "dim_supplier", "dim_date")
FEED_LOAD_ID = "feed"


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def given_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The existing warehouse of ``source_dir``: loaded_facts and the five dimensions."""
    return {name: _t(spark, source_dir, name) for name in STAR_TABLES}


def masters_enricher(spark: SparkSession, source_dir: str):
    """Enrichment with the static masters; they are read when the load runs."""

    def enrich(feed: DataFrame) -> DataFrame:
        return E.enrich_all(feed, _t(spark, source_dir, "products"), _t(spark, source_dir, "customers"))

    return enrich


def as_of_enricher(spark: SparkSession, source_dir: str):
    """Enrichment with the master versions in force at each sale's arrival."""

    def enrich(feed: DataFrame) -> DataFrame:
        t = partial(_t, spark, source_dir)
        return E.enrich_all_as_of(
            feed, t("products"), t("customers"), t("product_revisions"), t("customer_revisions")
        )

    return enrich


# -- sources and typed reads -------------------------------------------------


def transaction_count(spark, source_dir):
    """Rows in the sales feed, counted before a load sizes its run."""
    return X.transaction_count(_t(spark, source_dir, "txn_feed"))


def normalize_source(spark, source_dir):
    """The feed as the loader reads it: a NULL quantity becomes 0, all else unchanged."""
    return X.normalize_source(_t(spark, source_dir, "txn_feed"))


def normalize_products(spark, source_dir):
    """The product master with prices in exact cents, a missing price as 0.00."""
    return X.normalize_products(_t(spark, source_dir, "products"))


def incremental_extract(spark, source_dir, mark: int | None = 1000250000, n: int = 50):
    """The next ``n`` feed rows above ``mark`` in id order, each carrying the new mark."""
    return X.incremental_extract(_t(spark, source_dir, "txn_feed"), mark, n)


def ranked_page(spark, source_dir, offset: int = 10, size: int = 10):
    """Rows offset + 1 .. offset + size of the product master numbered by product id."""
    return X.ranked_page(_t(spark, source_dir, "products"), "product_id", offset, size)


def dedup_product_master(spark, source_dir):
    """One product master row per exact product id, the least row winning."""
    return M.dedup_product_master(_t(spark, source_dir, "products"))


def dedup_customer_master(spark, source_dir):
    """One customer master row per exact customer id, the least name winning."""
    return M.dedup_customer_master(_t(spark, source_dir, "customers"))


# -- enrichment and checks -----------------------------------------------------


def enrich_product(spark, source_dir):
    """Sales with product name, supplier and price; sales of unknown products drop out."""
    return E.enrich_product(_t(spark, source_dir, "txn_feed"), _t(spark, source_dir, "products"))


def enrich_customer(spark, source_dir):
    """Every sale with its customer's name, or '' when the customer is unknown."""
    return E.enrich_customer(_t(spark, source_dir, "txn_feed"), _t(spark, source_dir, "customers"))


def enrich_transactions(spark, source_dir):
    """Sales enriched with both masters and priced; the input of every load."""
    t = partial(_t, spark, source_dir)
    return E.enrich_transactions(t("txn_feed"), t("products"), t("customers"))


def total_sale(spark, source_dir):
    """Each matched sale priced exactly as quantity times the master price."""
    return E.total_sale(_t(spark, source_dir, "txn_feed"), _t(spark, source_dir, "products"))


def unmatched_sales(spark, source_dir):
    """Sales that no product master row matches, which no load can take."""
    return E.unmatched_sales(_t(spark, source_dir, "txn_feed"), _t(spark, source_dir, "products"))


def date_attributes(spark, source_dir):
    """Each distinct sale date with its weekday name, month, quarter and year."""
    from retailstar.functions import date_attributes as attrs

    d = _t(spark, source_dir, "txn_feed").select(F.col("t_date").alias("date")).where(F.col("date").isNotNull())
    return d.distinct().select("date", *attrs(F.col("date")))


def check_column_rules(spark, source_dir):
    """The first broken default rule (NOT NULL) of every enriched sale."""
    return R.check_column_rules(enrich_transactions(spark, source_dir), R.DEFAULT_RULES)


def check_column_rules_strict(spark, source_dir):
    """The first broken narrow rule (NOT NULL, width, range) of every enriched sale."""
    return R.check_column_rules(enrich_transactions(spark, source_dir), R.STRICT_RULES)


def reject_reasons_summary(spark, source_dir):
    """Feed rows a full load loses or rejects, counted per reason."""
    feed = _t(spark, source_dir, "txn_feed")
    return R.reject_reasons_summary(masters_enricher(spark, source_dir)(feed), R.DEFAULT_RULES)


def check_primary_key(spark, source_dir):
    """Fact ids held by more than one fact row; Parquet does not enforce keys."""
    return I.repeated_keys(_t(spark, source_dir, "loaded_facts"), "transaction_id")


def check_foreign_keys(spark, source_dir):
    """Fact values with no row in their dimension, for each of the five foreign keys."""
    star = given_star(spark, source_dir)
    return I.check_foreign_keys(star["loaded_facts"], star)


def warehouse_integrity_audit(spark, source_dir):
    """Every repeated primary key and dangling foreign key of the warehouse."""
    return I.warehouse_integrity_audit(given_star(spark, source_dir))


# -- dimension loads as pure functions of (existing, incoming) ---------------


def _loadable(spark, source_dir) -> DataFrame:
    feed = _t(spark, source_dir, "txn_feed")
    return L.loadable(L.classify(masters_enricher(spark, source_dir)(feed)))


def _empty(spark, name):
    from retailstar.schema import TABLES

    return empty_table(spark, TABLES[name])


def load_dim_supplier(spark, source_dir):
    """The supplier dimension built from an empty target."""
    existing = _empty(spark, "dim_supplier")
    return existing.unionByName(L.new_members(_loadable(spark, source_dir), existing, "supplier_id", "supplier_name"))


def _named_dim_after_load(spark, source_dir, table, key, name):
    existing = _t(spark, source_dir, table)
    return existing.unionByName(L.new_members(_loadable(spark, source_dir), existing, key, name))


def load_dim_store(spark, source_dir):
    """The store dimension after inserting stores first seen on loadable sales."""
    return _named_dim_after_load(spark, source_dir, "dim_store", "store_id", "store_name")


def load_dim_product(spark, source_dir):
    """The product dimension after inserting products first seen on loadable sales."""
    return _named_dim_after_load(spark, source_dir, "dim_product", "product_id", "product_name")


def load_dim_date(spark, source_dir):
    """The date dimension after inserting each new sale date with its calendar attributes."""
    existing = _t(spark, source_dir, "dim_date")
    return existing.unionByName(L.new_dates(_loadable(spark, source_dir), existing))


def upsert_dim_customer(spark, source_dir):
    """The customer dimension after inserting new customers and applying non-empty names."""
    from retailstar.plans.warehouse import SET_ORDER

    existing = _t(spark, source_dir, "dim_customer").withColumn("set_order", F.lit(None).cast(SET_ORDER))
    changes = L.customer_changes(_loadable(spark, source_dir), existing)
    return L.current_customers(existing.unionByName(changes.drop("is_new"))).select("customer_id", "customer_name")


# -- whole loads -----------------------------------------------------------------


def batch_load(spark, source_dir, load_id: str, warehouse_dir: str | None = None,
               rules=R.DEFAULT_RULES) -> Warehouse:
    """Load the whole feed into the warehouse at ``warehouse_dir`` (created if needed).

    ``load_id`` names this feed: loading it again changes nothing, and every
    other feed needs a name of its own to keep its rejects and metrics.
    """
    wh = Warehouse.create(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    wh.load(_t(spark, source_dir, "txn_feed"), masters_enricher(spark, source_dir), load_id, 0, rules)
    return wh


def seeded_warehouse(spark, source_dir, warehouse_dir: str | None = None) -> Warehouse:
    """A warehouse on top of the existing star schema of ``source_dir``, which is only read."""
    return Warehouse.create(
        spark, warehouse_dir or new_work_dir(spark, "warehouse"), given_star(spark, source_dir)
    )


def incremental_load(spark, source_dir, load_id: str,
                     warehouse_dir: str | None = None) -> tuple[Warehouse, object]:
    """Load the feed on top of the existing star schema; see :func:`batch_load` for ``load_id``."""
    wh = seeded_warehouse(spark, source_dir, warehouse_dir)
    report = wh.load(_t(spark, source_dir, "txn_feed"), masters_enricher(spark, source_dir), load_id, 0)
    return wh, report


def warehouse_batch_load(spark, source_dir):
    """The fact table after loading the whole feed into an empty warehouse."""
    return batch_load(spark, source_dir, FEED_LOAD_ID).fact().select(*FACT_COLUMNS)


def warehouse_incremental_load(spark, source_dir):
    """The fact table after loading the feed into the existing warehouse."""
    wh, _ = incremental_load(spark, source_dir, FEED_LOAD_ID)
    return wh.fact().select(*FACT_COLUMNS)


def load_fact(spark, source_dir):
    """The facts an incremental load appends: one per new transaction id."""
    wh, report = incremental_load(spark, source_dir, FEED_LOAD_ID)
    return wh.facts_of(report.load_id)


def load_accounting(spark, source_dir):
    """Every feed row of an incremental load as unmatched, rejected, repeated or loaded."""
    wh, report = incremental_load(spark, source_dir, FEED_LOAD_ID)
    return wh.metrics(report.load_id, report.batch_id).select(
        "rows_read", "unmatched", "rejected", "repeated", "loaded", "max_loaded_id"
    )


def load_warehouse(spark, source_dir):
    """Rows an incremental load adds to each dimension and to the fact table."""
    _, report = incremental_load(spark, source_dir, FEED_LOAD_ID)
    rows = sorted(report.rows_added.items())
    return spark.createDataFrame(rows, "table_name string, rows_added long")


def feed_top_stores(spark, source_dir):
    """Load the feed into an empty warehouse and report its top three stores."""
    return RP.top_stores(batch_load(spark, source_dir, FEED_LOAD_ID).star())


def refresh_summary_after_load(spark, source_dir):
    """Load the feed into the existing warehouse, then rebuild the stored summary.

    The summary is the one that :func:`store_product_analysis` stores, under the same name.
    """
    wh, _ = incremental_load(spark, source_dir, FEED_LOAD_ID)
    return _stored_summary(spark, wh.star(), summary_path(spark, source_dir))


def retry_lost_sales(spark, source_dir):
    """Load the feed, correct the product master, and load the sales that were lost before.

    Returns the facts that the retry adds.
    """
    wh = batch_load(spark, source_dir, FEED_LOAD_ID)
    t = partial(_t, spark, source_dir)

    def enrich(feed: DataFrame) -> DataFrame:
        return E.enrich_all(feed, M.corrected_products(t("products"), t("product_revisions")), t("customers"))

    return wh.facts_of(wh.retry_lost_sales(enrich, f"{FEED_LOAD_ID}-retry").load_id)


def ignored_corrections(spark, source_dir):
    """Load the feed into the existing warehouse; list the sales whose latest delivery it ignored.

    The deliveries are those that the load has enriched and classified.
    """
    wh = seeded_warehouse(spark, source_dir)
    batch = wh.begin(_t(spark, source_dir, "txn_feed"), masters_enricher(spark, source_dir), FEED_LOAD_ID)
    batch.keeps_rows = True
    batch.write_all()
    return L.ignored_corrections(batch.classified, wh.fact())


def restated_months(spark, source_dir):
    """Load the feed into the existing warehouse; show which past months that changed."""
    wh, report = incremental_load(spark, source_dir, FEED_LOAD_ID)
    return RP.restated_months(wh.stored("transaction_fact"), report.load_id)


def customer_year_sales(spark, source_dir):
    """Name the existing warehouse's tables, load the feed, and ask those names for yearly sales."""
    wh = seeded_warehouse(spark, source_dir)
    wh.register_views()
    wh.load(_t(spark, source_dir, "txn_feed"), masters_enricher(spark, source_dir), FEED_LOAD_ID)
    return spark.sql(RP.CUSTOMER_YEAR_SALES)


def repair_keys(star: dict[str, DataFrame], path: str) -> tuple[DataFrame, DataFrame]:
    """Split the facts into a table whose declared keys hold and a quarantine of the rest.

    Both are written at once, to folders below ``path`` that are tables of their
    own; the given facts are only read. Returns the repaired facts, which can
    replace ``loaded_facts`` in the star, and the quarantine with the constraint
    that each row breaks.
    """
    spark = star["loaded_facts"].sparkSession
    checked = I.facts_by_key_check(star["loaded_facts"], star)
    checked.withColumn("kept", F.col("constraint").isNull()).write.partitionBy("kept").parquet(path)
    stored = spark.read.schema(checked.schema.add("kept", "boolean")).parquet(path)
    return stored.where("kept").select(*FACT_COLUMNS), stored.where("not kept").drop("kept")


def warehouse_key_repair(spark, source_dir):
    """Repair the existing fact table's keys; returns the quarantined facts."""
    _, quarantine = repair_keys(given_star(spark, source_dir), new_work_dir(spark, "key-repair"))
    return quarantine


def star_schema_create(spark, source_dir):
    """Complete a star schema that has only its store and date dimensions, and describe it."""
    database = f"retail_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    for table in ("dim_store", "dim_date"):
        spark.catalog.createTable(f"{database}.{table}", table_path(source_dir, table), "parquet", STAR_SCHEMA[table])
    create_star_schema(spark, database, new_work_dir(spark, "star-schema"))
    return describe_star_schema(spark, database)


# -- reports over the given warehouse ------------------------------------------------


def _report(fn):
    def job(spark, source_dir):
        return fn(given_star(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


star_join = _report(RP.star_join)
year_total_sales = _report(RP.year_total_sales)
lowest_stores_in_year = _report(RP.lowest_stores_in_year)
top_stores = _report(RP.top_stores)
top_suppliers = _report(RP.top_suppliers)
product_sales = _report(RP.product_sales)
product_supplier_quarter_sales = _report(RP.product_supplier_quarter_sales)
store_sales_by_sample_product = _report(RP.store_sales_by_sample_product)
store_product_sales = _report(RP.store_product_sales)
top_weekend_products = _report(RP.top_weekend_products)
approx_top_weekend_products = _report(RP.approx_top_weekend_products)
product_rollup = _report(RP.product_rollup)
product_store_supplier_rollup = _report(RP.product_store_supplier_rollup)
first_half_products = _report(RP.first_half_products)
product_half_year_sales = _report(RP.product_half_year_sales)
approx_customers_with_sale = _report(RP.approx_customers_with_sale)


def summary_path(spark, source_dir) -> str:
    """Where the stored summary of a source lives: one place per source in the shared folder."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/retailstar/store_product_analysis/{source}"


def _stored_summary(spark, star, path: str) -> DataFrame:
    RP.store_product_analysis(star, path)
    spark.sql("DROP TABLE IF EXISTS store_product_analysis")  # an external table: its files stay
    spark.catalog.createTable("store_product_analysis", path, "parquet", RP.SUMMARY_SCHEMA)
    return spark.table("store_product_analysis")


def store_product_analysis(spark, source_dir, path: str | None = None):
    """Rebuild the stored store-by-product summary of the existing warehouse and read it back.

    Every run replaces the table, which SQL in this session can read as
    ``store_product_analysis``.
    """
    return _stored_summary(spark, given_star(spark, source_dir), path or summary_path(spark, source_dir))


def olap_reports(spark, source_dir):
    """All reports of the script on the given warehouse, stacked as (report, row as JSON)."""
    reports = RP.olap_reports(given_star(spark, source_dir), new_work_dir(spark, "store_product_analysis"))
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_extract(spark, source_dir, rows_per_poll: int = 1_000_000, landing_dir: str | None = None):
    """Poll the feed table above the saved mark and land each poll as one file.

    The feed table stands in for the source database here; with a database,
    pass a function returning ``spark.read.jdbc(...)`` to
    :func:`retailstar.sources.landing.landing_extract` instead.
    """
    from retailstar.sources.landing import landing_extract as extract

    landing = landing_dir or new_work_dir(spark, "landing")
    return extract(spark, lambda: _t(spark, source_dir, "txn_feed"), landing, rows_per_poll)


def load_rejects(spark, source_dir):
    """Load the feed into an empty warehouse and return the rows it rejected, with the broken rule."""
    from retailstar.schema import ENRICHED_COLUMNS

    return batch_load(spark, source_dir, FEED_LOAD_ID).rejects().select(*ENRICHED_COLUMNS, "rule_column", "rule")


def warehouse_batch_load_strict(spark, source_dir):
    """Load the whole feed into an empty warehouse under the narrow column limits; returns the facts."""
    return batch_load(spark, source_dir, FEED_LOAD_ID, rules=R.STRICT_RULES).fact().select(*FACT_COLUMNS)


def ranked_customer_page(spark, source_dir, offset: int = 10, size: int = 10):
    """Rows offset + 1 .. offset + size of the customer master numbered by customer id."""
    return X.ranked_page(_t(spark, source_dir, "customers"), "customer_id", offset, size)


def customer_name_history(spark, source_dir):
    """Load the feed into the existing warehouse; return every name a customer has had
    with the sale that set it (NULL for names held before the load)."""
    wh, _ = incremental_load(spark, source_dir, FEED_LOAD_ID)
    return L.name_changes(wh.stored("dim_customer")).select(
        "customer_id",
        "customer_name",
        F.col("set_order._k0").alias("set_at"),
        F.col("set_order._k1").alias("set_by"),
    )
