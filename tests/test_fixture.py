"""Golden test: the two-batch hand fixture loaded with the narrow rules."""

from decimal import Decimal

import pytest

from retailstar.operators.enrich import enrich_all
from retailstar.operators.rules import STRICT_RULES
from retailstar.plans import reports as RP
from retailstar.plans.warehouse import Warehouse
from retailstar.schema import CUSTOMERS, FEED, PRODUCTS
from tests.fixture_data import CUSTOMERS as CUST_ROWS
from tests.fixture_data import PRODUCTS as PROD_ROWS
from tests.fixture_data import feed_rows


def _load(spark, root, times=1):
    wh = Warehouse.create(spark, root)
    products = spark.createDataFrame(PROD_ROWS, PRODUCTS)
    reports = []
    for _ in range(times):
        for b in (0, 1):
            customers = spark.createDataFrame(CUST_ROWS[b], CUSTOMERS)
            feed = spark.createDataFrame(feed_rows(b), FEED)
            reports.append(
                wh.load(feed, lambda f, c=customers: enrich_all(f, products, c), "fixture", b, STRICT_RULES)
            )
    return wh, reports


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    return _load(spark, str(tmp_path_factory.mktemp("wh")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_facts(loaded):
    wh, _ = loaded
    facts = {r.transaction_id: r for r in wh.fact().collect()}
    assert sorted(facts) == [1, 2, 3, 6, 7, 8, 10]
    assert sum(r.total_sale for r in facts.values()) == Decimal("4026.00")
    assert facts[1].product_id == "P-1" and facts[1].total_sale == Decimal("10.00")
    assert facts[8].quantity == 0


def test_accounting(loaded):
    _, reports = loaded
    totals = {k: sum(r.accounting[k] for r in reports) for k in
              ("rows_read", "unmatched", "rejected", "repeated", "loaded")}
    assert totals == {"rows_read": 11, "unmatched": 1, "rejected": 2, "repeated": 1, "loaded": 7}


def test_rejects_name_the_rule(loaded):
    wh, _ = loaded
    assert rows(wh.rejects(), "transaction_id", "rule_column", "rule") == [
        (5, "total_sale", "range"),
        (9, "t_date", "not_null"),
    ]


def test_dimensions(loaded):
    wh, _ = loaded
    assert rows(wh.dim("dim_customer"), "customer_id", "customer_name") == [
        ("C-1", "Ada L"), ("C-2", "Ben"), ("C-3", "Cy")]
    assert rows(wh.dim("dim_store"), "store_id", "store_name") == [("S-1", "North"), ("S-2", "South")]
    assert wh.dim("dim_product").count() == 4
    assert wh.dim("dim_supplier").count() == 2
    assert wh.dim("dim_date").count() == 7
    leap = wh.dim("dim_date").where("date = date'2016-02-29'").first()
    assert (leap.day, leap.month, leap.quarter, leap.year) == ("Monday", 2, 1, 2016)


def test_reports(loaded):
    wh, _ = loaded
    star = wh.star()
    assert rows(RP.top_stores(star), "store_name", "total") == [
        ("North", Decimal("21.00")), ("South", Decimal("4005.00"))]
    assert rows(RP.top_suppliers(star), "supplier_id", "total") == [
        ("SP-1", Decimal("26.00")), ("SP-2", Decimal("4000.00"))]
    assert [(r.product_id, r.units) for r in RP.top_weekend_products(star).collect()] == [
        ("P-1", 6), ("P-4", 3), ("P-3", 1)]
    rollup = rows(RP.product_rollup(star), "level", "product_id", "total")
    assert rollup == [
        (0, "P-1", Decimal("20.00")), (0, "P-2", Decimal("6.00")),
        (0, "P-3", Decimal("4000.00")), (0, "P-4", Decimal("0.00")),
        (1, None, Decimal("4026.00"))]
    assert rows(RP.first_half_products(star, 2017), "product_id", "year_half", "total") == [
        ("P-1", 1, Decimal("20.00")), ("P-2", 3, Decimal("6.00"))]
    assert rows(RP.product_half_year_sales(star, 2017), "product_id", "year_half", "total") == [
        ("P-1", 1, Decimal("15.00")), ("P-1", 2, Decimal("5.00")), ("P-2", 1, Decimal("6.00")),
        ("P-3", 2, Decimal("4000.00")), ("P-4", 2, Decimal("0.00"))]
    year = RP.year_total_sales(star, 2017).first()
    assert (year.year, year.store_name, year.total) == (2017, "North", Decimal("4026.00"))
    assert RP.year_total_sales(star, 1990).first().asDict() == {"year": None, "store_name": None, "total": None}


def test_summary_table_is_replaced(loaded):
    wh, _ = loaded
    path = wh.path("store_product_analysis")
    first = rows(RP.store_product_analysis(wh.star(), path), "store_id", "prod_id", "store_total")
    again = rows(RP.store_product_analysis(wh.star(), path), "store_id", "prod_id", "store_total")
    assert first == again
    assert sum(r[2] for r in first) == Decimal("4026.00")


def test_reload_changes_nothing(spark, tmp_path):
    wh, _ = _load(spark, str(tmp_path), times=2)
    assert wh.fact().count() == 7
    assert wh.stored("dim_store").count() == 2
    assert wh.stored("dim_customer").count() == 5  # three inserted, two renamed
    assert wh.rejects().count() == 2
    assert wh.metrics().count() == 2
