"""Load invariants on the test tables: any split in arrival order equals one load,
and a warehouse we loaded passes its own key audit."""

import os

import pytest
from pyspark.sql import functions as F

from retailstar.operators import integrity as I
from retailstar.plans import jobs as J
from retailstar.plans.warehouse import Warehouse
from retailstar.sources.tables import read_table


def _facts(wh):
    return sorted(map(tuple, wh.fact().drop("sale_year").collect()))


def _dims(wh):
    return {
        t: sorted(map(tuple, wh.dim(t).collect()))
        for t in ("dim_product", "dim_customer", "dim_store", "dim_supplier", "dim_date")
    }


@pytest.fixture(scope="module")
def one_load(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "odd")
    return src, J.batch_load(spark, src, "feed", str(tmp_path_factory.mktemp("one")))


def test_three_loads_in_arrival_order_equal_one(spark, one_load, work):
    src, one = one_load
    feed = read_table(spark, src, "txn_feed")
    ts = F.unix_micros("ingest_ts")
    q = feed.select(F.percentile(ts, [1 / 3, 2 / 3]).alias("q")).first()["q"]
    parts = [ts < q[0], (ts >= q[0]) & (ts < q[1]), ts >= q[1]]
    wh = Warehouse.create(spark, work)
    enrich = J.masters_enricher(spark, src)
    reports = [wh.load(feed.where(p), enrich, "split", i) for i, p in enumerate(parts)]
    assert _facts(wh) == _facts(one)
    assert _dims(wh) == _dims(one)
    assert sum(r.accounting["rows_read"] for r in reports) == feed.count()


def test_loaded_warehouse_passes_its_audit(one_load):
    _, wh = one_load
    assert I.warehouse_integrity_audit(wh.star()).count() == 0


def test_rollup_grand_total_equals_fact_total(spark, one_load):
    from retailstar.plans import reports as RP

    _, wh = one_load
    star = wh.star()
    grand = RP.product_store_supplier_rollup(star).where("level = 7").first().total
    assert grand == star["loaded_facts"].agg(F.sum("total_sale")).first()[0]
