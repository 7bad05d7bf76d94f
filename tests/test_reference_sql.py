"""Every batch job against its reference SQL, run by DuckDB on the same tables."""

import os

import pytest

from retailstar.operators import reference_sql as OS
from retailstar.plans import jobs as J
from retailstar.plans import reference_sql as PS
from retailstar.streaming import jobs as S
from tests.compare import assert_same

CASES = {
    "transaction_count": (J.transaction_count, OS.TRANSACTION_COUNT_SQL),
    "normalize_source": (J.normalize_source, OS.NORMALIZE_SOURCE_SQL),
    "normalize_products": (J.normalize_products, OS.NORMALIZE_PRODUCTS_SQL),
    "incremental_extract": (J.incremental_extract, OS.INCREMENTAL_EXTRACT_SQL),
    "ranked_page": (J.ranked_page, OS.RANKED_PAGE_SQL),
    "dedup_product_master": (J.dedup_product_master, OS.DEDUP_PRODUCT_MASTER_SQL),
    "dedup_customer_master": (J.dedup_customer_master, OS.DEDUP_CUSTOMER_MASTER_SQL),
    "enrich_product": (J.enrich_product, OS.ENRICH_PRODUCT_SQL),
    "enrich_customer": (J.enrich_customer, OS.ENRICH_CUSTOMER_SQL),
    "enrich_transactions": (J.enrich_transactions, OS.ENRICH_TRANSACTIONS_SQL),
    "total_sale": (J.total_sale, OS.TOTAL_SALE_SQL),
    "unmatched_sales": (J.unmatched_sales, OS.UNMATCHED_SALES_SQL),
    "date_attributes": (J.date_attributes, OS.DATE_ATTRIBUTES_SQL),
    "check_column_rules": (J.check_column_rules, OS.CHECK_COLUMN_RULES_SQL),
    "check_column_rules_strict": (J.check_column_rules_strict, OS.CHECK_COLUMN_RULES_STRICT_SQL),
    "reject_reasons_summary": (J.reject_reasons_summary, OS.REJECT_REASONS_SUMMARY_SQL),
    "check_primary_key": (J.check_primary_key, OS.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_keys": (J.check_foreign_keys, OS.CHECK_FOREIGN_KEYS_SQL),
    "warehouse_integrity_audit": (J.warehouse_integrity_audit, OS.WAREHOUSE_INTEGRITY_AUDIT_SQL),
    "load_dim_supplier": (J.load_dim_supplier, PS.LOAD_DIM_SUPPLIER_SQL),
    "load_dim_store": (J.load_dim_store, PS.LOAD_DIM_STORE_SQL),
    "load_dim_product": (J.load_dim_product, PS.LOAD_DIM_PRODUCT_SQL),
    "load_dim_date": (J.load_dim_date, PS.LOAD_DIM_DATE_SQL),
    "upsert_dim_customer": (J.upsert_dim_customer, PS.UPSERT_DIM_CUSTOMER_SQL),
    "load_fact": (J.load_fact, PS.LOAD_FACT_SQL),
    "load_accounting": (J.load_accounting, PS.LOAD_ACCOUNTING_SQL),
    "load_warehouse": (J.load_warehouse, PS.LOAD_WAREHOUSE_SQL),
    "warehouse_batch_load": (J.warehouse_batch_load, PS.WAREHOUSE_BATCH_LOAD_SQL),
    "warehouse_incremental_load": (J.warehouse_incremental_load, PS.WAREHOUSE_INCREMENTAL_LOAD_SQL),
    "feed_top_stores": (J.feed_top_stores, PS.FEED_TOP_STORES_SQL),
    "refresh_summary_after_load": (J.refresh_summary_after_load, PS.REFRESH_SUMMARY_AFTER_LOAD_SQL),
    "landing_extract": (J.landing_extract, OS.FEED_ROWS_SQL),
    "load_rejects": (J.load_rejects, PS.LOAD_REJECTS_SQL),
    "warehouse_batch_load_strict": (J.warehouse_batch_load_strict, PS.WAREHOUSE_BATCH_LOAD_STRICT_SQL),
    "ranked_customer_page": (J.ranked_customer_page, PS.RANKED_CUSTOMER_PAGE_SQL),
    "customer_name_history": (J.customer_name_history, PS.CUSTOMER_NAME_HISTORY_SQL),
    "retry_lost_sales": (J.retry_lost_sales, PS.RETRY_LOST_SALES_SQL),
    "warehouse_key_repair": (J.warehouse_key_repair, PS.WAREHOUSE_KEY_REPAIR_SQL),
    "ignored_corrections": (J.ignored_corrections, PS.IGNORED_CORRECTIONS_SQL),
    "restated_months": (J.restated_months, PS.RESTATED_MONTHS_SQL),
    "customer_year_sales": (J.customer_year_sales, PS.CUSTOMER_YEAR_SALES_SQL),
    "polled_stream_load": (S.polled_stream_load, PS.POLLED_STREAM_LOAD_SQL),
    "star_join": (J.star_join, PS.STAR_JOIN_SQL),
    "year_total_sales": (J.year_total_sales, PS.YEAR_TOTAL_SALES_SQL),
    "lowest_stores_in_year": (J.lowest_stores_in_year, PS.LOWEST_STORES_IN_YEAR_SQL),
    "top_stores": (J.top_stores, PS.TOP_STORES_SQL),
    "top_suppliers": (J.top_suppliers, PS.TOP_SUPPLIERS_SQL),
    "product_sales": (J.product_sales, PS.PRODUCT_SALES_SQL),
    "product_supplier_quarter_sales": (J.product_supplier_quarter_sales, PS.PRODUCT_SUPPLIER_QUARTER_SALES_SQL),
    "store_sales_by_sample_product": (J.store_sales_by_sample_product, PS.STORE_SALES_BY_SAMPLE_PRODUCT_SQL),
    "store_product_sales": (J.store_product_sales, PS.STORE_PRODUCT_SALES_SQL),
    "top_weekend_products": (J.top_weekend_products, PS.TOP_WEEKEND_PRODUCTS_SQL),
    "product_rollup": (J.product_rollup, PS.PRODUCT_ROLLUP_SQL),
    "product_store_supplier_rollup": (J.product_store_supplier_rollup, PS.PRODUCT_STORE_SUPPLIER_ROLLUP_SQL),
    "first_half_products": (J.first_half_products, PS.FIRST_HALF_PRODUCTS_SQL),
    "product_half_year_sales": (J.product_half_year_sales, PS.PRODUCT_HALF_YEAR_SALES_SQL),
    "store_product_analysis": (J.store_product_analysis, PS.STORE_PRODUCT_ANALYSIS_SQL),
}

# The odd tables carry NULLs, repeated rows and repeated keys; sf0.001 is clean-ish.
DATASETS = ["odd", "sf0.001"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    source = os.path.join(data_root, dataset)
    assert_same(job(spark, source), source, sql)
