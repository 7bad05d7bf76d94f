"""One case per loader guarantee that is easy to get wrong, on small hand-made rows."""

import datetime as dt
from decimal import Decimal

from retailstar.operators import enrich as E
from retailstar.operators import masters as M
from retailstar.plans.warehouse import Warehouse
from retailstar.schema import CUSTOMERS, FEED, PRODUCTS
from retailstar.sources import extract as X

T0 = dt.datetime(2018, 1, 1)
DAY = dt.date(2017, 5, 6)


def sale(tid, pid="P1", cid="C1", qty=1, ts=0, store="S1", name="North", day=DAY):
    return (tid, pid, cid, store, name, None, day, qty, T0 + dt.timedelta(minutes=ts))


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def products(spark, rows=None):
    return spark.createDataFrame(rows or [("P1", "Apples", "SU1", "Acme", 2.5)], PRODUCTS)


def customers(spark, rows=None):
    return spark.createDataFrame(rows or [("C1", "Ada")], CUSTOMERS)


def load(spark, root, rows, prods=None, custs=None):
    wh = Warehouse.create(spark, root)
    p, c = products(spark, prods), customers(spark, custs)
    report = wh.load(feed(spark, rows), lambda f: E.enrich_all(f, p, c), "test")
    return wh, report


def test_every_master_row_is_reachable(spark, work):
    """The whole master joins, not only its first pages."""
    prods = [(f"P{i}", f"Item {i}", "SU1", "Acme", 1.0) for i in range(120)]
    wh, _ = load(spark, work, [sale(i, pid=f"P{i}") for i in range(120)], prods)
    assert wh.fact().count() == 120


def test_customer_lookup_is_independent_of_the_product(spark, work):
    custs = [(f"C{i}", f"Name {i}") for i in range(60)]
    rows = [sale(i, cid=f"C{59 - i}") for i in range(60)]
    wh, _ = load(spark, work, rows, custs=custs)
    names = {r.customer_id: r.customer_name for r in wh.dim("dim_customer").collect()}
    assert names == {f"C{i}": f"Name {i}" for i in range(60)}


def test_a_repeated_id_is_emitted_once_and_first_wins(spark, work):
    wh, report = load(spark, work, [sale(1, qty=2, ts=0), sale(1, qty=5, ts=1), sale(1, qty=2, ts=0)])
    facts = wh.fact().collect()
    assert [(r.transaction_id, r.quantity) for r in facts] == [(1, 2)]
    assert report.accounting["repeated"] == 2


def test_bad_rows_create_no_dimension_rows(spark, work):
    wh, report = load(spark, work, [sale(1, day=None, store="S9", name="Nowhere")])
    assert report.accounting["rejected"] == 1
    assert wh.stored("dim_store").count() == 0
    assert wh.rejects().first().rule_column == "t_date"


def test_null_ids_are_rejected_not_fatal(spark, work):
    wh, report = load(spark, work, [sale(1, cid=None), sale(2, store=None), sale(3)])
    assert report.accounting["rejected"] == 2 and report.accounting["loaded"] == 1


def test_empty_feed_and_empty_masters_load_nothing(spark, work):
    wh = Warehouse.create(spark, work)
    empty_p = spark.createDataFrame([], PRODUCTS)
    empty_c = spark.createDataFrame([], CUSTOMERS)
    report = wh.load(spark.createDataFrame([], FEED), lambda f: E.enrich_all(f, empty_p, empty_c), "empty")
    assert report.accounting["rows_read"] == 0 and report.accounting["max_loaded_id"] is None
    assert wh.fact().count() == 0


def test_sparse_ids_and_marks(spark):
    f = feed(spark, [sale(i * 1000) for i in (-2, 1, 5, 9)])
    page = X.incremental_extract(f, None, 2).collect()
    assert [r.transaction_id for r in page] == [-2000, 1000] and page[0].new_mark == 1000
    page = X.incremental_extract(f, 1000, 50).collect()
    assert [r.transaction_id for r in page] == [5000, 9000] and page[0].new_mark == 9000
    assert X.incremental_extract(f, 9000, 50).count() == 0


def test_money_is_exact(spark, work):
    prods = [("P1", "Salt", "SU1", "Acme", 2.145), ("P2", "Gold", "SU1", "Acme", 9999999.99)]
    wh, report = load(spark, work, [sale(1, qty=3), sale(2, pid="P2", qty=2147483647)], prods)
    facts = {r.transaction_id: r.total_sale for r in wh.fact().collect()}
    assert facts == {1: Decimal("6.45")}
    assert wh.rejects().first().rule_column == "total_sale"


def test_keys_match_case_and_blanks_exactly(spark):
    f = feed(spark, [sale(1, pid="p1"), sale(2, pid="P1 "), sale(3, pid="P1")])
    got = E.enrich_transactions(f, products(spark), customers(spark)).collect()
    assert [r.transaction_id for r in got] == [3]
    assert sorted(r.transaction_id for r in E.unmatched_sales(f, products(spark)).collect()) == [1, 2]


def test_a_repeated_master_key_emits_the_sale_once(spark):
    prods = [("P1", "Apples", "SU2", "Bolt", 3.0), ("P1", "Apples", "SU1", "Acme", 2.5), ("P1", "Apples", "SU1", "Acme", 2.5)]
    got = E.enrich_transactions(feed(spark, [sale(1)]), products(spark, prods), customers(spark)).collect()
    assert [(r.supplier_id, r.price) for r in got] == [("SU1", Decimal("2.50"))]
    assert M.dedup_product_master(products(spark, prods)).count() == 1


def test_a_sale_of_any_age_loads(spark, work):
    wh, _ = load(spark, work, [sale(1, day=dt.date(1999, 12, 31)), sale(2, day=dt.date(2030, 1, 1))])
    assert sorted(r.year for r in wh.dim("dim_date").collect()) == [1999, 2030]


def test_the_counts_are_real(spark, work):
    _, report = load(spark, work, [sale(1), sale(2, pid="P9"), sale(3, cid=None), sale(1)])
    acc = report.accounting
    assert (acc["rows_read"], acc["unmatched"], acc["rejected"], acc["repeated"], acc["loaded"]) == (4, 1, 1, 1, 1)
    assert report.rows_added["transaction_fact"] == 1 and report.rows_added["dim_store"] == 1


def test_schema_is_declared(spark, work):
    cols = Warehouse.create(spark, work).describe().where("table_name = 'transaction_fact'").collect()
    assert [c.column_name for c in cols][:8] == [
        "transaction_id", "product_id", "customer_id", "store_id", "date_id", "supplier_id", "quantity", "total_sale"]
    assert {c.column_name: c.data_type for c in cols}["total_sale"] == "decimal(18,2)"


def test_sales_without_a_customer_spread_over_partitions(spark):
    """With broadcast off, a sort-merge join must not gather every NULL-key sale in one task."""
    from pyspark.sql import functions as F

    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = E.enrich_all(feed(spark, [sale(i, cid=None) for i in range(400)]), products(spark), customers(spark))
        assert out.count() == 400
        assert out.select(F.spark_partition_id()).distinct().count() > 1
        assert {r.customer_name for r in out.collect()} == {""}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_sink_writes_the_least_row_of_each_key(spark):
    from retailstar.sources.jdbc import least_row_per_key

    rows = [("S1", "North"), ("S1", "Aardvark"), ("S2", None), ("S2", "Zed"), ("S3", "East"), ("S3", "East")]
    got = least_row_per_key(spark.createDataFrame(rows, "store_id string, store_name string"), "store_id")
    assert sorted(map(tuple, got.collect()), key=str) == [("S1", "Aardvark"), ("S2", None), ("S3", "East")]
