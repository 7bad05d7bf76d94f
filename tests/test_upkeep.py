"""Keeping a warehouse in shape: merged files, retried sales, repaired keys, named tables, resumed polls."""

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from retailstar.operators import enrich as E
from retailstar.operators import integrity as I
from retailstar.plans import catalog, jobs
from retailstar.plans import reports as RP
from retailstar.plans.warehouse import Warehouse
from retailstar.schema import CUSTOMERS, FACT, FACT_COLUMNS, FEED, PRODUCTS
from retailstar.streaming import jobs as S

DAY = dt.date(2017, 5, 1)
PRODUCT = ("P-1", "Apples", "SP-1", "Acme", 2.0)


def sale(i, minute=0, product="P-1", customer="C-1", store="North", date=DAY, quantity=1):
    """A feed row made up for the test."""
    return (i, product, customer, "S-1", store, None, date, quantity, dt.datetime(2018, 1, 1, 0, minute))


def enricher(spark, products=(PRODUCT,), customers=(("C-1", "Ada"),)):
    return lambda feed: E.enrich_all(
        feed, spark.createDataFrame(list(products), PRODUCTS), spark.createDataFrame(list(customers), CUSTOMERS)
    )


def load(wh, rows, load_id, enrich=None):
    return wh.load(wh.spark.createDataFrame(rows, FEED), enrich or enricher(wh.spark), load_id)


def facts(wh):
    return sorted(map(tuple, wh.fact().select("transaction_id", "total_sale").collect()))


def ids(df):
    return sorted(row.transaction_id for row in df.select("transaction_id").collect())


def test_merging_keeps_every_fact_and_later_loads_know_them(spark, work, monkeypatch):
    wh = Warehouse.create(spark, f"{work}/wh")
    for k in range(3):
        load(wh, [sale(i) for i in range(k * 10, k * 10 + 10)] + [sale(100 + k, date=dt.date(2016, 1, 1))], f"load-{k}")
    before, files = facts(wh), wh.fact_files.files().count()
    assert len(before) == 33 and files > 2

    # A merge that stops once its files are written, before readers switch to them.
    def stop(merged):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(wh.fact_files, "finish_merge", stop)
        wh.fact_files.merge()
    assert facts(wh) == before and wh.fact_files.files().count() == files

    running = wh.fact()  # a report that started before the merge
    assert wh.fact_files.merge() == 2  # one partition for each year
    assert facts(wh) == before and wh.fact_files.files().count() == 2
    assert running.count() == 33
    assert wh.fact_files.merge() == 0

    load(wh, [sale(i, quantity=7) for i in range(25, 35)], "load-3")
    assert len(facts(wh)) == 38 and set(before) < set(facts(wh))
    assert wh.fact_files.merge() == 1 and len(facts(wh)) == 38
    assert facts(Warehouse.create(spark, f"{work}/wh")) == facts(wh)


def test_lost_sales_are_retried_until_they_load(spark, work):
    wh = Warehouse.create(spark, f"{work}/wh")
    load(wh, [sale(1), sale(2, product="P-2"), sale(3, product="P-3"), sale(4, date=None)], "feed")
    assert ids(wh.fact()) == [1] and ids(wh.lost_sales()) == [2, 3, 4]
    corrected = enricher(spark, [("P-1", "Apples", "SP-1", "Acme", 9.0), ("P-2", "Pears", "SP-2", "Bolt", 3.0)])
    wh.retry_lost_sales(corrected, "retry-1")
    assert [(i, str(total)) for i, total in facts(wh)] == [(1, "2.00"), (2, "3.00")]
    assert {row.product_id for row in wh.dim("dim_product").collect()} == {"P-1", "P-2"}
    assert ids(wh.lost_sales()) == [3, 4]
    assert wh.retry_lost_sales(corrected, "retry-2").rows_added["transaction_fact"] == 0
    assert ids(wh.lost_sales()) == [3, 4]


def test_repaired_facts_hold_their_keys(spark, data_root, work):
    star = jobs.given_star(spark, os.path.join(data_root, "odd"))
    first = star["loaded_facts"].limit(1)
    star["loaded_facts"] = star["loaded_facts"].unionByName(first).unionByName(first)
    repaired, quarantine = jobs.repair_keys(star, f"{work}/first")
    assert quarantine.count() >= 2
    both = repaired.unionByName(quarantine.select(*FACT_COLUMNS))
    assert both.exceptAll(star["loaded_facts"]).isEmpty() and star["loaded_facts"].exceptAll(both).isEmpty()
    assert I.repeated_keys(repaired, "transaction_id").isEmpty()
    assert I.check_foreign_keys(repaired, star).isEmpty()
    again, removed = jobs.repair_keys(star | {"loaded_facts": repaired}, f"{work}/second")
    assert removed.isEmpty() and again.count() == repaired.count()


def test_star_schema_is_created_once_and_reset_on_request(spark, work):
    database = f"star_{os.path.basename(work).replace('-', '_')}"

    def rows():
        return {row.table_name: row.rows for row in catalog.describe_star_schema(spark, database).collect()}

    catalog.create_star_schema(spark, database, f"{work}/tables")
    described = catalog.describe_star_schema(spark, database)
    assert set(rows().values()) == {0} and described.count() == 21
    types = {(r.table_name, r.column_name): r.data_type for r in described.collect()}
    assert types["transaction_fact", "total_sale"] == "DECIMAL(18,2)" and types["dim_date", "date"] == "DATE"
    spark.createDataFrame([("S-1", "North")], "store_id string, store_name string").write.insertInto(f"{database}.dim_store")
    catalog.create_star_schema(spark, database, f"{work}/tables")
    assert rows()["dim_store"] == 1
    assert catalog.named_star(spark, database)["dim_store"].count() == 1
    catalog.create_star_schema(spark, database, f"{work}/tables", reset=True)
    assert set(rows().values()) == {0}


def test_names_set_before_a_load_show_its_rows(spark, work):
    wh = Warehouse.create(spark, f"{work}/wh")
    wh.register_views()
    assert spark.table("transaction_fact").count() == 0
    load(wh, [sale(1), sale(2, customer="C-2")], "feed")
    found = spark.sql(RP.CUSTOMER_YEAR_SALES).collect()
    assert sorted((r.customer_name, r.year, r.sales, str(r.total)) for r in found) == [("", 2017, 1, "2.00"), ("Ada", 2017, 1, "2.00")]


def test_an_older_sale_with_a_name_replaces_an_empty_one(spark, work):
    wh = Warehouse.create(spark, f"{work}/wh")
    load(wh, [sale(1, minute=50)], "later", enricher(spark, customers=[("C-9", "Cy")]))
    assert wh.dim("dim_customer").first().customer_name == ""
    load(wh, [sale(2, minute=30)], "earlier", enricher(spark, customers=[("C-1", "Bea")]))
    assert [tuple(row) for row in wh.dim("dim_customer").collect()] == [("C-1", "Bea")]


def test_polling_and_streaming_resume_where_they_stopped(spark, work):
    # Ids do not rise with arrival, and the store is renamed on the way.
    feed = spark.createDataFrame(
        [sale(i, minute=50 - i, store="New" if i < 4 else "Old") for i in range(1, 13)] + [sale(5, minute=1, quantity=3)], FEED
    )
    polls = {"rows_per_poll": 4, "work_dir": f"{work}/load"}

    def stop_before_facts(batch):
        batch.write_rejects()
        batch.write_dimensions()
        raise RuntimeError("stopped")

    S.polled_load(spark, lambda: feed, enricher(spark), max_polls=1, **polls)
    with pytest.raises(StreamingQueryException):
        S.polled_load(spark, lambda: feed, enricher(spark), max_polls=1, steps=stop_before_facts, **polls)
    wh = S.polled_load(spark, lambda: feed, enricher(spark), **polls)
    assert facts(wh) == [(i, 6 if i == 5 else 2) for i in range(1, 13)]
    assert [row.store_name for row in wh.dim("dim_store").collect()] == ["New"]
    again = S.polled_load(spark, lambda: feed, enricher(spark), **polls)
    assert facts(again) == facts(wh) and again.metrics().count() == wh.metrics().count()


def test_a_corrections_last_word_counts(spark):
    from retailstar.operators import load as L

    feed = [sale(1, 1), sale(1, 2, quantity=5), sale(2, 1), sale(2, 2, quantity=5), sale(2, 3), sale(3, 1)]
    stored = [(i, "P-1", "C-1", "S-1", DAY, "SP-1", 1, 2) for i in (1, 1, 2)]
    classified = L.classify(enricher(spark)(spark.createDataFrame(feed, FEED)))
    stored = spark.createDataFrame(stored, "a long, b string, c string, d string, e date, f string, g int, h int")
    found = L.ignored_corrections(classified, stored.toDF(*FACT_COLUMNS).select([F.col(f.name).cast(f.dataType) for f in FACT]))
    assert [(r.transaction_id, r.quantity, str(r.stored_total)) for r in found.collect()] == [(1, 5, "4.00")]


def test_a_load_reads_only_stored_ids_near_its_own(spark, data_root, work):
    wh = jobs.seeded_warehouse(spark, os.path.join(data_root, "sf0.001"), f"{work}/wh")
    batch = wh.begin(spark.createDataFrame([sale(1000000007), sale(1000000900)], FEED), enricher(spark), "near")
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        batch.stored_ids().explain("formatted")
    assert "GreaterThanOrEqual(transaction_id,1000000007)" in text.getvalue()
    assert "LessThanOrEqual(transaction_id,1000000900)" in text.getvalue()
