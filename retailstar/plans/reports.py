"""The warehouse reports, over the fact table and its dimensions.

Every report starts from the star join: facts joined exactly to the
dimensions they need, facts without a dimension row dropping out, repeated
fact ids each counted. Where a report groups by a dimension key, the facts are
aggregated by that key *before* the join: the shuffle then carries one partial
row per key and task instead of every fact, and a product holding a third of
the facts costs one row per task. Where a report prints a column it does
not group by, it takes the value from the group's fact with the
least transaction_id (ties by the least value), one of the values the group
holds, so the result is deterministic.

``star`` is a dict of DataFrames: ``loaded_facts`` and the five ``dim_`` tables.
Year reports read only the dates of their year. A fact table read from the
warehouse also carries ``sale_year``, which prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions import least
from retailstar.schema import FACT_COLUMNS, TOTAL

Star = dict[str, DataFrame]


def _total(c: str = "total_sale") -> Column:
    return F.sum(c).cast(TOTAL).alias("total")


def _dim_date(star: Star) -> DataFrame:
    return star["dim_date"].withColumnRenamed("date", "date_id")


def _facts(star: Star, year: int | None = None) -> DataFrame:
    f = star["loaded_facts"]
    if year is not None:
        # Every fact that joins a date of the year lies between its first and last
        # date, so the bounds reach the scan without changing the result.
        dates = _in_year(star, year).agg(F.min("date_id").alias("first"), F.max("date_id").alias("last")).first()
        f = f.where(F.col("date_id").between(F.lit(dates["first"]).cast("date"), F.lit(dates["last"]).cast("date")))
        if "sale_year" in f.columns:
            # Partitions are pruned too: sale_year is year(date_id), as dim_date.year is.
            f = f.where(F.col("sale_year") == year)
    return f.select(*FACT_COLUMNS)


def _in_year(star: Star, year: int) -> DataFrame:
    return _dim_date(star).where(F.col("year") == F.lit(year))


def _per(star: Star, *keys: str, year: int | None = None) -> DataFrame:
    """Facts pre-aggregated by dimension keys: ``_t`` the sum of total_sale,
    ``_q`` the sum of quantity and ``_tid`` the least transaction_id.

    Every later join then meets one row per key combination and task instead
    of every fact, and the least-id picks of the reports stay exact: a pick
    compares (least id of the combination, value), and all facts of one
    combination carry the same dimension values.
    """
    return _facts(star, year).groupBy(*keys).agg(
        F.sum("total_sale").alias("_t"),
        F.sum("quantity").cast("long").alias("_q"),
        F.min("transaction_id").alias("_tid"),
    )


def star_join(star: Star) -> DataFrame:
    """Facts with product, store, supplier names and date attributes; dim_customer is not joined."""
    return (
        _facts(star)
        .join(star["dim_product"], "product_id")
        .join(star["dim_store"], "store_id")
        .join(star["dim_supplier"], "supplier_id")
        .join(_dim_date(star), "date_id")
        .select(*FACT_COLUMNS, "product_name", "store_name", "supplier_name",
                "day", "month", "quarter", "year")
    )


def year_total_sales(star: Star, year: int = 2017) -> DataFrame:
    """One row: the year's total over all stores, labelled with one store name.

    year and store_name come from the qualifying fact with the least
    transaction_id, ties by the least store_name; no facts give three NULLs.
    """
    f = _per(star, "store_id", "date_id", year=year).join(star["dim_store"], "store_id").join(
        _in_year(star, year), "date_id"
    )
    m = F.min(F.struct("_tid", "store_name", "year")).alias("_m")
    return f.agg(m, _total("_t")).select(
        F.col("_m.year").alias("year"), F.col("_m.store_name").alias("store_name"), "total"
    )


def lowest_stores_in_year(star: Star, year: int = 2017, k: int = 10) -> DataFrame:
    """The k store names with the lowest total in the year, ascending; ties by name."""
    f = _per(star, "store_id", "date_id", year=year).join(star["dim_store"], "store_id").join(
        _in_year(star, year), "date_id"
    )
    return (
        f.groupBy("year", "store_name").agg(_total("_t"))
        .orderBy(F.col("total").asc(), F.col("store_name").asc())
        .limit(k)
    )


def top_stores(star: Star, k: int = 3) -> DataFrame:
    """The k store names with the highest all-time total; namesake stores merge.

    store_id is that of the group's fact with the least transaction_id.
    """
    per_store = _per(star, "store_id").withColumn("_m", F.struct(F.col("_tid"), F.col("store_id")))
    return (
        per_store.join(star["dim_store"], "store_id")
        .groupBy("store_name")
        .agg(F.min("_m").alias("_m"), _total("_t"))
        .orderBy(F.col("total").desc(), F.col("store_name").asc())
        .limit(k)
        .select(F.col("_m.store_id").alias("store_id"), "store_name", "total")
    )


def top_suppliers(star: Star, k: int = 10) -> DataFrame:
    """The k suppliers with the highest all-time total; ties by supplier_id."""
    return (
        _per(star, "supplier_id").join(star["dim_supplier"], "supplier_id")
        .groupBy("supplier_id", "supplier_name").agg(_total("_t"))
        .orderBy(F.col("total").desc(), F.col("supplier_id").asc())
        .limit(k)
    )


def _product_supplier_date(star: Star) -> DataFrame:
    return (
        _per(star, "product_id", "supplier_id", "date_id")
        .join(star["dim_product"], "product_id")
        .join(star["dim_supplier"], "supplier_id")
        .join(_dim_date(star), "date_id")
    )


def product_sales(star: Star) -> DataFrame:
    """All-time total per product, labelled with one supplier name and one quarter."""
    return _product_supplier_date(star).groupBy("product_id", "product_name").agg(
        least("supplier_name", "_tid"),
        least("quarter", "_tid"),
        _total("_t"),
    )


def product_supplier_quarter_sales(star: Star) -> DataFrame:
    """Total per product, supplier and calendar quarter; a quarter pools all years."""
    return _product_supplier_date(star).groupBy(
        "product_id", "product_name", "supplier_id", "supplier_name", "quarter"
    ).agg(_total("_t"))


def store_sales_by_sample_product(star: Star) -> DataFrame:
    """Store totals labelled with a sample product name, then one row per name.

    Per store: its total and the product name on its fact with the least
    transaction_id. Per sample name: the store with the least store_id.
    """
    per_store = (
        _per(star, "store_id", "product_id")
        .join(star["dim_product"], "product_id")
        .join(star["dim_store"], "store_id")
        .groupBy("store_id", "store_name")
        .agg(least("product_name", "_tid"), _total("_t"))
    )
    return (
        per_store.groupBy("product_name")
        .agg(F.min(F.struct("store_id", "store_name", "total")).alias("_m"))
        .select("product_name", F.col("_m.store_name").alias("store_name"), F.col("_m.total").alias("total"))
    )


def _store_product_totals(star: Star) -> DataFrame:
    return _per(star, "store_id", "product_id")


def store_product_sales(star: Star) -> DataFrame:
    """Total per store and product over all years."""
    return (
        _store_product_totals(star)
        .join(star["dim_store"], "store_id")
        .join(star["dim_product"], "product_id")
        .groupBy("store_id", "store_name", "product_id", "product_name")
        .agg(_total("_t"))
    )


def _weekend_units(star: Star) -> DataFrame:
    weekend = _dim_date(star).where(F.col("day").isin("Saturday", "Sunday")).select("date_id")
    per = _per(star, "product_id", "date_id").join(weekend, "date_id")
    return per.join(star["dim_product"], "product_id").groupBy("product_id", "product_name").agg(
        F.sum("_q").cast("long").alias("units")
    )


def top_weekend_products(star: Star, k: int = 5) -> DataFrame:
    """The k products with the most units sold on Saturdays and Sundays."""
    return _weekend_units(star).orderBy(F.col("units").desc(), F.col("product_id").asc()).limit(k)


def approx_top_weekend_products(star: Star, k: int = 5) -> DataFrame:
    """Top-k weekend products for dashboards, as ``units_estimate``.

    The per-product sum is taken from the partial aggregate of each task,
    which is already the smallest summary with bounded error (none): it holds
    one counter per product and task, so the estimate equals the exact count
    and the ranking is exact. It reads only product_id, date_id and quantity
    and joins the product names after aggregating.
    """
    return top_weekend_products(star, k).select(
        "product_id", "product_name", F.col("units").cast("double").alias("units_estimate")
    )


def _product_store_supplier(star: Star) -> DataFrame:
    return (
        _per(star, "product_id", "store_id", "supplier_id")
        .join(star["dim_product"], "product_id")
        .join(star["dim_store"], "store_id")
        .join(star["dim_supplier"], "supplier_id")
    )


def product_rollup(star: Star) -> DataFrame:
    """Total per product plus a grand total (level 1), with one store and supplier name."""
    return (
        _product_store_supplier(star)
        .rollup("product_id")
        .agg(
            least("product_name", "_tid"),
            least("store_name", "_tid"),
            least("supplier_name", "_tid"),
            _total("_t"),
            F.grouping_id().cast("long").alias("level"),
        )
    )


def product_store_supplier_rollup(star: Star) -> DataFrame:
    """Rollup of product, store, supplier: levels 0, 1, 3 and 7 (grand total)."""
    keyed = (
        _per(star, "product_id", "store_id", "supplier_id").join(star["dim_product"].select("product_id"), "product_id")
        .join(star["dim_store"].select("store_id"), "store_id")
        .join(star["dim_supplier"].select("supplier_id"), "supplier_id")
    )
    return keyed.rollup("product_id", "store_id", "supplier_id").agg(
        _total("_t"), F.grouping_id().cast("long").alias("level")
    )


def _year_products(star: Star, year: int) -> DataFrame:
    return (
        _per(star, "product_id", "date_id", year=year)
        .join(star["dim_product"], "product_id")
        .join(_in_year(star, year), "date_id")
    )


def first_half_products(star: Star, year: int = 2017) -> DataFrame:
    """Whole-year total of products whose sampled sale month is 1 to 6 (``year_half``)."""
    return (
        _year_products(star, year)
        .groupBy("product_id", "product_name")
        .agg(least("month", "_tid", alias="year_half"), _total("_t"))
        .where(F.col("year_half") < 7)
    )


def product_half_year_sales(star: Star, year: int = 2017) -> DataFrame:
    """Total per product and half-year (1: January to June, 2: July to December)."""
    half = F.when(F.col("month") < 7, 1).otherwise(2).cast("int").alias("year_half")
    return _year_products(star, year).groupBy("product_id", "product_name", half).agg(_total("_t"))


def store_product_summary(star: Star) -> DataFrame:
    """Rows of the stored summary: store_id, prod_id, store_total per store and product."""
    return (
        _store_product_totals(star)
        .join(star["dim_store"].select("store_id"), "store_id")
        .join(star["dim_product"].select("product_id"), "product_id")
        .groupBy("store_id", "product_id")
        .agg(F.sum("_t").cast(TOTAL).alias("store_total"))
        .select("store_id", F.col("product_id").alias("prod_id"), "store_total")
    )


SUMMARY_SCHEMA = (
    T.StructType().add("store_id", "string").add("prod_id", "string").add("store_total", T.DecimalType(28, 2))
)


def store_product_analysis(star: Star, path: str) -> DataFrame:
    """Replace the stored summary at ``path`` in full and read it back.

    Its inputs are other tables, so overwriting never reads what it deletes.
    Rows are written clustered by (store_id, prod_id).
    """
    spark = star["loaded_facts"].sparkSession
    summary = store_product_summary(star).repartitionByRange("store_id", "prod_id").sortWithinPartitions(
        "store_id", "prod_id"
    )
    summary.write.mode("overwrite").parquet(path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def approx_customers_with_sale(star: Star, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per store, by HyperLogLog++ with relative standard deviation ``rsd``.

    Each task keeps one fixed-size sketch per store (about 16 KB at 1%), so the
    shuffle does not grow with the number of customers.
    """
    return (
        star["loaded_facts"]
        .groupBy("store_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def restated_months(stored_facts: DataFrame, load_id: str) -> DataFrame:
    """Months that held facts before a load and gained some by it, with their totals before and after.

    ``stored_facts`` name the load that wrote them (NULL for those of the base),
    so the state before the load is read from the same scan.
    """
    added = F.coalesce(F.col("load_id") == load_id, F.lit(False))
    return (
        stored_facts.groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
        .agg(
            F.count_if(added).alias("sales_added"),
            F.count_if(~added).alias("_before"),
            F.sum(F.when(~added, F.col("total_sale"))).cast(TOTAL).alias("total_before"),
            F.sum("total_sale").cast(TOTAL).alias("total_after"),
        )
        .where("sales_added > 0 and _before > 0")
        .drop("_before")
    )


#: Revenue per customer and year, over the names that ``Warehouse.register_views`` sets.
#: Facts are summed by customer and date before the dimensions are joined.
CUSTOMER_YEAR_SALES = """
SELECT c.customer_id, c.customer_name, d.year,
       sum(f.sales) AS sales, sum(f.units) AS units, CAST(sum(f.total) AS DECIMAL(28, 2)) AS total
FROM (SELECT customer_id, date_id, count(*) AS sales, sum(quantity) AS units, sum(total_sale) AS total
      FROM transaction_fact GROUP BY customer_id, date_id) f
JOIN dim_customer c ON c.customer_id = f.customer_id
JOIN dim_date d ON d.date = f.date_id
GROUP BY c.customer_id, c.customer_name, d.year
"""


def olap_reports(star: Star, summary_path: str, year: int = 2017) -> dict[str, DataFrame]:
    """The whole report script: nine reports, the last one stored as a summary table."""
    return {
        "year_total_sales": year_total_sales(star, year),
        "top_stores": top_stores(star),
        "top_suppliers": top_suppliers(star),
        "product_sales": product_sales(star),
        "store_sales_by_sample_product": store_sales_by_sample_product(star),
        "top_weekend_products": top_weekend_products(star),
        "product_rollup": product_rollup(star),
        "first_half_products": first_half_products(star, year),
        "store_product_analysis": store_product_analysis(star, summary_path),
    }
