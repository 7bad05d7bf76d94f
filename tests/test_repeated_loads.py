"""What must hold when a warehouse is loaded more than once, and when its data is odd."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.operators import integrity as I
from retailstar.plans import jobs as J
from retailstar.schema import CUSTOMERS, FEED, PRODUCTS, TABLES
from tests.test_regressions import DAY, T0, load, sale

STAR = ("loaded_facts", "dim_product", "dim_customer", "dim_store", "dim_supplier", "dim_date")


@pytest.fixture()
def source(spark, work):
    """A source folder whose warehouse already holds sale 1, and a feed of sales 1 and 2."""
    star = {
        "loaded_facts": [(1, "P1", "C1", "S1", DAY, "SU1", 4, Decimal("10.00"))],
        "dim_product": [("P1", "Apples")],
        "dim_customer": [("C1", "Ada")],
        "dim_store": [("S1", "North")],
        "dim_supplier": [("SU1", "Acme")],
        "dim_date": [(DAY, "Saturday", 5, 2, 2017)],
    }
    tables = {name: spark.createDataFrame(_by_name(name, rows), TABLES[name]) for name, rows in star.items()}
    tables["txn_feed"] = spark.createDataFrame([sale(1), sale(2, ts=1)], FEED)
    tables["products"] = spark.createDataFrame([("P1", "Apples", "SU1", "Acme", 2.5)], PRODUCTS)
    tables["customers"] = spark.createDataFrame([("C1", "Ada")], CUSTOMERS)
    folder = f"{work}/source"
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _by_name(table, rows):
    """Fact rows in the table's own column order."""
    if table != "loaded_facts":
        return rows
    given = ("transaction_id", "product_id", "customer_id", "store_id", "date_id", "supplier_id", "quantity", "total_sale")
    return [tuple(dict(zip(given, row, strict=True))[f.name] for f in TABLES[table].fields) for row in rows]


def _contents(wh):
    return {name: sorted(map(tuple, table.collect()), key=repr) for name, table in wh.star().items()}


def test_loading_a_feed_twice_changes_nothing_and_copies_no_fact(spark, source, work):
    wh, report = J.incremental_load(spark, source, "feed", f"{work}/wh")
    first = _contents(wh)
    assert [row[0] for row in first["loaded_facts"]] == [1, 2]
    assert (report.accounting["loaded"], report.accounting["repeated"]) == (1, 1)
    again, report = J.incremental_load(spark, source, "feed", f"{work}/wh")
    assert _contents(again) == first
    assert again.written("transaction_fact").count() == 1
    again.register_views()
    assert spark.sql("select sum(quantity) q from transaction_fact join dim_store using (store_id)").first().q == 5


def test_each_feed_keeps_its_rejects_and_metrics(spark, source, work):
    other = f"{work}/other"
    rows = [sale(2, ts=5), sale(3, ts=6), sale(4, day=None, ts=7)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{other}/txn_feed.parquet")
    for name in ("products", "customers"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{other}/{name}.parquet")
    J.batch_load(spark, source, "january", f"{work}/wh")
    for _ in range(2):  # the second time changes nothing
        wh = J.batch_load(spark, other, "february", f"{work}/wh")
        metrics = {m.load_id: (m.loaded, m.repeated, m.rejected) for m in wh.metrics().collect()}
        assert metrics == {"january": (2, 0, 0), "february": (1, 1, 1)}
        assert [r.transaction_id for r in wh.rejects().collect()] == [4]
        assert wh.fact().count() == 3


def test_the_duplicate_check_reads_only_the_blocks_of_the_batch(spark, work):
    far = 10_000_000_000
    wh, _ = load(spark, work, [sale(1), sale(far), sale(2 * far)])
    batch = wh.begin(spark.createDataFrame([sale(1), sale(far)], FEED), lambda f: _enriched(spark, f), "next")
    plan = batch.stored_ids()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [id_block" in plan and str(2 * far // 50_000_000) not in plan
    assert {r.transaction_id for r in batch.stored_ids().collect()} == {1, far}


def _enriched(spark, feed):
    from retailstar.operators import enrich as E
    from tests.test_regressions import customers, products

    return E.enrich_all(feed, products(spark), customers(spark))


def test_the_latest_customer_name_wins_in_any_load_order(spark, work):
    for load_id, minute, name in (("a", 10, "Ada"), ("b", 50, "Ada"), ("c", 30, "Bea")):
        wh = _load_named(spark, work, load_id, minute, name)
    assert wh.dim("dim_customer").first().customer_name == "Ada"


def _load_named(spark, work, load_id, minute, name):
    from retailstar.operators import enrich as E
    from retailstar.plans.warehouse import Warehouse
    from tests.test_regressions import customers, products

    wh = Warehouse.create(spark, work)
    people = customers(spark, [("C1", name)])
    feed = spark.createDataFrame([sale(minute, ts=minute)], FEED)
    wh.load(feed, lambda f: E.enrich_all(f, products(spark), people), load_id)
    return wh


def test_a_price_that_fits_no_column_rejects_its_sales_only(spark, work):
    prods = [("P1", "Apples", "SU1", "Acme", 1e11), ("P2", "Bread", "SU1", "Acme", 1.0)]
    wh, report = load(spark, work, [sale(1), sale(2, pid="P2")], prods)
    assert (report.accounting["rejected"], report.accounting["loaded"]) == (1, 1)


def test_the_stored_summary_is_replaced(spark, source, work):
    place = f"{work}/summary"
    first = J.store_product_analysis(spark, source, place).collect()
    assert [tuple(r) for r in first] == [("S1", "P1", Decimal("10.00"))]
    changed = f"{work}/changed"
    for name in STAR:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "loaded_facts":
            table = table.withColumn("total_sale", (F.col("total_sale") * 3).cast("decimal(18,2)"))
        table.write.parquet(f"{changed}/{name}.parquet")
    J.store_product_analysis(spark, changed, place)
    assert [tuple(r) for r in spark.table("store_product_analysis").collect()] == [("S1", "P1", Decimal("30.00"))]


def test_the_audit_finds_each_planted_fault_in_one_scan(spark, source):
    star = J.given_star(spark, source)
    facts = [
        (1, "P1", "C1", "S1", DAY, "SU1", 1, Decimal(1)),
        (1, "P9", "C1", "S1", DAY, "SU1", 1, Decimal(1)),
        (2, "P9", "C1", "S1", T0.date(), "SU1", 1, Decimal(1)),
    ]
    star["loaded_facts"] = spark.createDataFrame(_by_name("loaded_facts", facts), TABLES["loaded_facts"])
    star["dim_store"] = star["dim_store"].union(star["dim_store"])
    assert {tuple(r) for r in I.warehouse_integrity_audit(star).collect()} == {
        ("primary_key", "loaded_facts", "transaction_id", "1", 2),
        ("primary_key", "dim_store", "store_id", "S1", 2),
        ("foreign_key", "loaded_facts", "product_id", "P9", 2),
        ("foreign_key", "loaded_facts", "date_id", "2018-01-01", 1),
    }
    plan = I.warehouse_integrity_audit(J.given_star(spark, source))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<transaction_id") == 1
