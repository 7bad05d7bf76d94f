"""The rows that a load stores and shuffles hold every value once, and order as before."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions import arrival_key, id_order_key
from retailstar.operators import enrich as E
from retailstar.operators import load as L
from retailstar.plans.warehouse import Warehouse
from retailstar.schema import CUSTOMER_REVISIONS, CUSTOMERS, FEED, PRODUCT_REVISIONS, PRODUCTS
from retailstar.session import spread
from retailstar.sources.tables import empty_table, one_row
from tests.fixture_data import CUSTOMERS as CUST_ROWS
from tests.fixture_data import PRODUCTS as PROD_ROWS
from tests.fixture_data import feed_rows


@pytest.fixture(scope="module")
def sales(spark):
    """Feed rows, with two deliveries of one sale at the same instant, and their enrichment."""
    at = dt.datetime(2018, 1, 9)
    same = [(90, "P-2", "C-2", "S-1", name, None, dt.date(2018, 1, 1), n, at) for name, n in (("B", 1), ("A", None), ("A", 7))]
    feed = spark.createDataFrame(feed_rows(0) + feed_rows(1) + same, FEED)
    products = spark.createDataFrame(PROD_ROWS, PRODUCTS)
    customers = spark.createDataFrame(CUST_ROWS[1], CUSTOMERS)
    return feed, lambda rows: E.enrich_all(rows, products, customers)


@pytest.mark.parametrize("order", [arrival_key, id_order_key])
def test_stored_rows_repeat_no_value(spark, sales, work, order):
    feed, enrich = sales
    batch = Warehouse.create(spark, work, order=order).begin(feed, enrich, "a")
    stored = spark.read.parquet(batch.staging)
    assert not [f.name for f in stored.schema if isinstance(f.dataType, T.StructType)]
    expected = L.classify(enrich(feed), order=order).select(batch.classified.columns)
    assert sorted(map(repr, batch.classified.collect())) == sorted(map(repr, expected.collect()))


def test_facts_come_from_the_least_row_of_an_instant(sales):
    feed, enrich = sales
    classified = L.classify(enrich(feed))
    fact = L.first_loadable(classified).where(F.col("transaction_id") == 90).first()
    assert (fact.product_id, fact.store_id, fact.quantity) == ("P-2", "S-1", 0)


def test_joins_with_large_masters_shuffle_each_sale_once(spark, sales):
    feed, enrich = sales
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = enrich(feed)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    below = plan[plan.index("Join LeftOuter"):]
    assert "_raw" not in below


def test_a_product_revised_often_is_joined_as_one_row(spark):
    start, hour = dt.datetime(2018, 1, 1), dt.timedelta(hours=1)
    item = ("P-1", "Apples", "SP-1", "Acme")
    products = spark.createDataFrame([(*item, 0.5)], PRODUCTS)
    revisions = spark.createDataFrame([(*item, float(n), start + n * hour) for n in range(1, 101)], PRODUCT_REVISIONS)
    customers = spark.createDataFrame([("C-1", "Ada")], CUSTOMERS)
    names = spark.createDataFrame([("C-1", f"Ada {n}", start + n * hour) for n in (10, 20)], CUSTOMER_REVISIONS)
    sold = [start + n * hour / 2 for n in range(210)]
    feed = spark.createDataFrame(
        [(n, "P-1", "C-1", "S-1", "North", None, dt.date(2018, 1, 1), 1, at) for n, at in enumerate(sold)], FEED
    )
    enriched = E.enrich_all_as_of(feed, products, customers, revisions, names)
    got = {r.transaction_id: (float(r.price), r.customer_name) for r in enriched.collect()}
    name = {0: "Ada", 1: "Ada 10"}
    assert got == {n: (min(n // 2, 100) or 0.5, name.get(n // 20, "Ada 20")) for n in range(210)}
    joins = [line for line in enriched._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("valid_from" in line for line in joins)


def test_large_masters_widen_sales_only_after_the_customer_join(spark, sales):
    feed, enrich = sales
    plan = enrich(feed)._jdf.queryExecution().optimizedPlan().toString()
    last, first = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "customer_id" in first and "product_id" in last


def test_a_loads_rows_can_be_kept(spark, sales, work):
    feed, enrich = sales
    batch = Warehouse.create(spark, work).begin(feed, enrich, "a")
    batch.keeps_rows = True
    batch.write_all()
    assert batch.classified.count() == feed.count()


def test_a_sale_is_shuffled_without_repeating_its_id_or_quantity(sales):
    feed, enrich = sales
    plan = L.first_loadable(L.classify(enrich(feed)))._jdf.queryExecution().optimizedPlan().toString()
    least = plan[plan.index("min(struct("):].splitlines()[0]
    assert "_k1" not in least and least.count("quantity, ") == 1


@pytest.mark.parametrize("order", [arrival_key, id_order_key])
def test_first_names_of_stored_rows(spark, sales, order):
    """Also for stores with several names at their first instant, in either order of loading."""
    feed, enrich = sales
    rows = L.loadable(L.classify(enrich(feed), order=order))
    at = dt.datetime(2017, 1, 1)
    tied = [(n, "P-2", "C-2", "S-9", name, None, dt.date(2018, 1, 1), 1, at) for n, name in ((7, "A"), (6, "B"), (6, "C"), (8, "D"))]
    more = L.loadable(L.classify(enrich(spark.createDataFrame(tied, FEED)), order=order))
    for key, name in (("store_id", "store_name"), ("supplier_id", "supplier_name"), ("product_id", "product_name")):
        both = rows.unionByName(more)
        got, expected = L.first_stored_names(both, key, name), L.first_names(both, key, name)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert ("S-9", "B") in set(map(tuple, L.first_stored_names(more, "store_id", "store_name").collect()))


def test_joins_with_an_empty_table_are_left_out(spark, sales):
    feed, _ = sales
    nothing = empty_table(spark, PRODUCTS)
    assert nothing.schema == PRODUCTS and nothing.count() == 0
    plan = feed.join(nothing, "product_id", "left_anti")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert one_row(spark, CUSTOMERS, {"customer_id": "C-1"}).collect() == [("C-1", None)]


def test_only_an_input_on_few_cores_is_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    most, few = (spark.range(0, 100, numPartitions=n) for n in (cores - 1, 1))
    assert spread(most) is most
    assert spread(few).rdd.getNumPartitions() == cores


@pytest.mark.parametrize("as_of", [False, True])
def test_no_sale_is_shuffled_for_a_product_master_that_fits_in_memory(spark, monkeypatch, as_of):
    day, at = dt.date(2018, 1, 1), dt.datetime(2018, 1, 1)
    feed = spark.createDataFrame([(n, f"P-{n % 3}", "C-1", "S-1", "North", None, day, n, at) for n in range(9)], FEED)
    products = spark.createDataFrame([(f"P-{n}", "Apples", "SP-1", "Acme", 0.5) for n in range(2)], PRODUCTS)
    customers = spark.createDataFrame([("C-1", "Ada")], CUSTOMERS)
    monkeypatch.setattr(E, "MOST_BROADCAST", 2)

    def enriched(products):
        if not as_of:
            return E.enrich_all(feed, products, customers)
        revisions = [spark.createDataFrame([], schema) for schema in (PRODUCT_REVISIONS, CUSTOMER_REVISIONS)]
        return E.enrich_all_as_of(feed, products, customers, *revisions)

    few, many = enriched(products), enriched(products.union(products))
    hints = [df._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") for df in (few, many)]
    assert hints == [1, 0]
    assert sorted(few.collect()) == sorted(many.collect())


def test_no_order_key_is_made_for_rows_that_a_load_stores(sales):
    feed, enrich = sales
    assert "_raw" not in L.to_staged(enrich(feed))._jdf.queryExecution().optimizedPlan().toString()
