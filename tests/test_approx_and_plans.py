"""Approximate reports within their stated error, and the shape of the physical plans."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from retailstar.plans import jobs as J
from retailstar.plans import reports as RP


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_customers_estimate_within_five_percent(spark, data_root):
    src = os.path.join(data_root, "odd")
    est = {r.store_id: r.customers_estimate for r in J.approx_customers_with_sale(spark, src).collect()}
    exact = {
        r.store_id: r.n
        for r in J.given_star(spark, src)["loaded_facts"]
        .groupBy("store_id").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_weekend_estimate_within_bounds(spark, data_root):
    src = os.path.join(data_root, "odd")
    star = J.given_star(spark, src)
    exact = {r.product_id: r.units for r in RP._weekend_units(star).collect()}
    fifth = sorted(exact.values(), reverse=True)[:5][-1]
    got = J.approx_top_weekend_products(spark, src).collect()
    assert len(got) == min(5, len(exact))
    assert len({r.product_id for r in got}) == len(got)
    for r in got:
        assert abs(r.units_estimate - exact[r.product_id]) <= 0.01 * abs(exact[r.product_id])
        assert exact[r.product_id] >= 0.98 * fifth


def test_plans_stay_in_the_jvm(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    for job in (J.enrich_transactions, J.check_column_rules_strict, J.product_rollup, J.store_sales_by_sample_product):
        text = plan(job(spark, src))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (job.__name__, bad)


def test_scans_read_only_needed_columns(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    text = plan(J.top_suppliers(spark, src))
    assert "ReadSchema: struct<supplier_id:string,total_sale:decimal(18,2)>" in text


def test_year_reports_read_only_their_year(spark, data_root, work):
    src = os.path.join(data_root, "sf0.001")
    wh = J.seeded_warehouse(spark, src, f"{work}/wh")
    text = plan(RP.year_total_sales(wh.star(), 2017))
    assert "GreaterThanOrEqual(date_id,2017-01-01), LessThanOrEqual(date_id,2017-12-31)" in text
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2017)" in text
    wh.load(J._t(spark, src, "txn_feed"), J.masters_enricher(spark, src), "feed")
    text = plan(RP.year_total_sales(wh.star(), 2017))
    assert "PartitionFilters: [isnotnull(sale_year" in text and "(sale_year#" in text


def test_weekend_filter_reaches_the_date_scan(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    text = plan(J.top_weekend_products(spark, src))
    assert "In(day, [Saturday,Sunday])" in text
    assert "TakeOrderedAndProject" in text


def test_load_ranks_no_rows_with_a_window(spark, data_root):
    from retailstar.operators import load as L

    src = os.path.join(data_root, "sf0.001")
    classified = L.classify(J.masters_enricher(spark, src)(J._t(spark, src, "txn_feed")))
    for df in (classified, L.first_loadable(classified)):
        text = plan(df)
        assert "Window" not in text
    assert "partial_min" in plan(L.first_loadable(classified))


def test_reports_aggregate_before_joining_dimensions(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        J.store_product_sales(spark, src).explain(mode="simple")
    lines = buf.getvalue().splitlines()
    joins = [i for i, line in enumerate(lines) if "Join" in line]
    facts_agg = [i for i, line in enumerate(lines) if "partial_sum(total_sale" in line]
    scan = [i for i, line in enumerate(lines) if "FileScan" in line and "loaded_facts" in line]
    # The tree is printed root first: the partial sum over the fact scan sits
    # below every dimension join, i.e. facts are aggregated before they are joined.
    assert joins and facts_agg and scan
    assert min(facts_agg) > max(joins)
    assert scan[0] > min(facts_agg)
