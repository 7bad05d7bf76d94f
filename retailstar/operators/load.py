"""The star-schema load as pure functions of (existing tables, incoming rows).

Every feed row of a load is classified once, row by row (no shuffle):

* ``unmatched``: no product master row matches its product_id;
* ``rejected``: enriched, but breaks a column rule;
* ``loadable``: enriched and valid.

A loadable row is then either *loaded*, the earliest loadable row of a
transaction id the fact table lacks, or *repeated*. The fact of an id is found
by a per-id ``min`` over (arrival order, fact columns) rather than by ranking
rows: the aggregate combines partially in every task before the shuffle, so
even one id redelivered a million times costs one row per task, and ``repeated``
is simply loadable minus loaded.

The dimension and fact deltas are anti-joins against their targets, so
applying a load twice adds nothing the second time. "First" and "latest"
always mean arrival order (ingest_ts, then transaction_id, then the least row)
and are computed with struct ``min``/``max`` aggregates, so a store or product
holding a third of the feed is likewise pre-aggregated per task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions import arrival_key, date_attributes
from retailstar.operators.rules import DEFAULT_RULES, Rule, broken_rule
from retailstar.schema import ENRICHED_COLUMNS, FACT_COLUMNS, FEED_COLUMNS, TOTAL

STATUSES = ("unmatched", "rejected", "repeated", "loaded")


def _checked(enriched_all: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    column, name = broken_rule(rules)
    status = (
        F.when(~F.col("_matched"), "unmatched").when(F.col("rule_column").isNotNull(), "rejected").otherwise("loadable")
    )
    return (
        enriched_all.withColumn("rule_column", F.when(F.col("_matched"), column))
        .withColumn("rule", F.when(F.col("_matched"), name))
        .withColumn("status", status)
    )


def classify(
    enriched_all: DataFrame,
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    order: Callable[[str | None], Column] = arrival_key,
) -> DataFrame:
    """Add ``rule_column``, ``rule``, ``status`` and the order key ``_order`` to every row.

    ``enriched_all`` is every feed row with ``_matched`` and ``_raw`` (the raw
    feed values, from which the arrival order is taken). ``status`` is
    'unmatched', 'rejected' or 'loadable'; ``_raw`` is dropped.
    """
    return _checked(enriched_all.withColumn("_order", order("_raw")).drop("_raw"), rules)


def to_staged(enriched_all: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Classified rows with every value once, to be stored; the order key would repeat most of them."""
    fed = [F.col("_raw.time_id").alias("time_id"), F.col("_raw.quantity").alias("_fed_quantity")]
    return _checked(enriched_all.select(*ENRICHED_COLUMNS, "_matched", *fed), rules).drop("_matched")


def from_staged(staged: DataFrame, order: Callable[[str | None], Column] = arrival_key) -> DataFrame:
    """Stored rows as they were classified, with their order key."""
    fed = [F.col("_fed_quantity" if c == "quantity" else c).alias(c) for c in FEED_COLUMNS]
    rows = staged.withColumn("_raw", F.struct(*fed)).withColumn("_order", order("_raw"))
    return rows.drop("_raw", "time_id", "_fed_quantity")


def _brief_order(*same: str) -> Column:
    """The order key for rows that agree in the columns ``same``, each value once.

    It orders such rows as ``_order`` does, in half the bytes: aggregates sort
    and shuffle it with every row.
    """
    left_out = {"transaction_id", "ingest_ts", *same}  # the first two lead the key already
    rest = [F.col(f"_order._r_{c}") for c in FEED_COLUMNS if c not in left_out]
    # Deliveries of one sale differ in their time alone, whichever of the two leads.
    lead = ["_r_ingest_ts"] if "transaction_id" in same else ["_k0", "_k1"]
    return F.struct(*[F.col(f"_order.{c}") for c in lead], *rest)


def loadable(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "loadable")


def raw_feed(classified: DataFrame) -> DataFrame:
    """Classified rows as they were fed, from their order key."""
    return classified.select([F.col(f"_order._r_{c}").alias(c) for c in FEED_COLUMNS])


def first_names(rows: DataFrame, key: str, name: str) -> DataFrame:
    """One row per key with the name of its earliest row in arrival order."""
    return (
        rows.groupBy(key)
        .agg(F.min(F.struct(_brief_order(key).alias("_o"), F.col(name).alias("_v"))).alias("_m"))
        .select(key, F.col("_m._v").alias(name))
    )


def first_stored_names(rows: DataFrame, key: str, name: str) -> DataFrame:
    """As :func:`first_names`, for rows that are cheap to read twice.

    The earliest instant of each name is found by hashing, without sorting the
    rows. Only where a key has several names at its first instant do the rows of
    that instant decide, and they are read again only if there are such keys:
    stores or suppliers, few by nature, so they are broadcast.
    """
    seen = rows.groupBy(key, name).agg(F.min("_order._k0").alias("_at"))
    first = seen.withColumn("_first", F.min("_at").over(Window.partitionBy(key))).where("_at <=> _first")
    first = first.groupBy(key).agg(F.min("_at").alias("_at"), F.count(F.lit(1)).alias("_names"), F.min(name).alias(name))
    tied = F.broadcast(first.where("_names > 1").select(F.col(key).alias("_key"), "_at"))
    at_first = rows.join(tied, (F.col(key) == F.col("_key")) & (F.col("_order._k0") == F.col("_at")), "left_semi")
    return first.where("_names = 1").select(key, name).unionByName(first_names(at_first, key, name))


def new_members(
    rows: DataFrame,
    existing: DataFrame,
    key: str,
    name: str,
    names: Callable[[DataFrame, str, str], DataFrame] = first_names,
) -> DataFrame:
    """Dimension rows to insert: keys of ``rows`` absent from ``existing``, first name wins."""
    return names(rows, key, name).join(existing.select(key), key, "left_anti")


def new_dates(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Date dimension rows to insert: each new sale date with its calendar attributes."""
    d = rows.select(F.col("t_date").alias("date")).distinct()
    return d.join(existing.select("date"), "date", "left_anti").select(
        "date", *date_attributes(F.col("date"))
    )


def customer_changes(rows: DataFrame, existing_log: DataFrame) -> DataFrame:
    """Type-1 changes to the customer dimension: (customer_id, customer_name, set_order, is_new).

    An absent customer is inserted even with the name ''; a non-empty name then
    overwrites, and the latest non-empty name in arrival order wins; '' never
    overwrites. Every stored name keeps ``set_order``, the arrival key of the
    latest sale that had it (NULL for '' and for names loaded before any sale, so
    that a name on any sale replaces them), and a row is
    written only if it is newer than the stored one: replaying an older batch
    after a newer one changes nothing. A newer sale that confirms the stored
    name is written too, or a sale between the two, loaded late, would win.
    """
    nonempty = F.col("customer_name") != F.lit("")
    incoming = rows.groupBy("customer_id").agg(
        F.max(
            F.when(nonempty, F.struct(_brief_order("customer_id").alias("o"), F.col("customer_name").alias("v")))
        ).alias("_m")
    )
    # Only the log rows of customers in this load are aggregated.
    touched = existing_log.join(incoming.select("customer_id"), "customer_id", "left_semi")
    stored = current_customers(touched).select(
        "customer_id", F.col("customer_name").alias("_old"), F.col("set_order").alias("_old_order"),
        F.lit(True).alias("_known"),
    )
    latest = F.col("_m.v")
    # The whole arrival key again, as the log stores it.
    known = {"ingest_ts": F.col("_m.o._k0"), "transaction_id": F.col("_m.o._k1"), "customer_id": F.col("customer_id")}
    row = [known.get(c, F.col(f"_m.o._r_{c}")).alias(f"_r_{c}") for c in FEED_COLUMNS]
    latest_order = F.when(latest.isNotNull(), F.struct("_m.o._k0", "_m.o._k1", *row))
    is_new = F.col("_known").isNull()
    newer = latest.isNotNull() & (F.col("_old_order").isNull() | (latest_order > F.col("_old_order")))
    return (
        incoming.join(stored, "customer_id", "left")
        .where(is_new | newer)
        .select(
            "customer_id",
            F.coalesce(latest, F.lit("")).alias("customer_name"),
            latest_order.alias("set_order"),
            is_new.alias("is_new"),
        )
    )


def current_customers(log: DataFrame) -> DataFrame:
    """The customer dimension from its change log: the latest set name per id."""
    return (
        log.groupBy("customer_id")
        .agg(F.max(F.struct(F.col("set_order").alias("o"), F.col("customer_name").alias("v"))).alias("_m"))
        .select("customer_id", F.col("_m.v").alias("customer_name"), F.col("_m.o").alias("set_order"))
    )


def name_changes(log: DataFrame) -> DataFrame:
    """The rows of the customer log that gave a customer another name than before."""
    history = Window.partitionBy("customer_id").orderBy("set_order")
    before = F.lag(F.struct("customer_name")).over(history)
    changed = before.isNull() | ~before["customer_name"].eqNullSafe(F.col("customer_name"))
    return log.withColumn("_changed", changed).where("_changed").drop("_changed")


# The values of a fact that the order key of its sale lacks.
_PRICED = ["supplier_id", "total_sale"]


def _picked(aggregate: Callable[[Column], Column], classified: DataFrame) -> DataFrame:
    """One fact per transaction id of loadable rows, from its first (``F.min``) or latest (``F.max``) row.

    With the ingest_ts of that row. A value that its order key holds is not shuffled twice.
    """
    row = aggregate(F.struct(_brief_order("transaction_id").alias("o"), *_PRICED)).alias("_m")
    return loadable(classified).groupBy("transaction_id").agg(row).select(
        "transaction_id",
        F.col("_m.o._r_product_id").alias("product_id"),
        F.col("_m.o._r_customer_id").alias("customer_id"),
        F.col("_m.o._r_store_id").alias("store_id"),
        F.col("_m.o._r_t_date").alias("date_id"),
        "_m.supplier_id",
        F.coalesce("_m.o._r_quantity", F.lit(0)).alias("quantity"),
        "_m.total_sale",
        F.col("_m.o._r_ingest_ts").alias("ingest_ts"),
    )


def first_loadable(classified: DataFrame) -> DataFrame:
    """One fact per transaction id of loadable rows: its earliest loadable row."""
    return _picked(F.min, classified).drop("ingest_ts")


_COMPARED = ("product_id", "customer_id", "store_id", "date_id", "quantity")


def ignored_corrections(classified: DataFrame, facts: DataFrame) -> DataFrame:
    """Latest deliveries that a stored fact of the same id contradicts.

    Returns the delivery as a fact, its ingest_ts and stored_total, the sum over
    the id's stored facts. Supplier and total come from the master and are not
    compared. Each id is one row before the facts are joined.
    """
    latest = _picked(F.max, classified)
    latest = latest.select("transaction_id", F.struct(*latest.columns[1:]).alias("_m"))
    differs = reduce(Column.__or__, [~F.col(f"_m.{c}").eqNullSafe(F.col(c)) for c in _COMPARED])
    return (
        facts.join(latest, "transaction_id")
        .withColumn("_differs", differs)
        .groupBy("transaction_id")
        .agg(
            F.max("_differs").alias("_differs"),
            F.max("_m").alias("_m"),  # the same on all rows of an id
            F.sum("total_sale").cast(TOTAL).alias("stored_total"),
        )
        .where("_differs")
        .select("transaction_id", "_m.*", "stored_total")
    )


def row_counts(classified: DataFrame) -> DataFrame:
    """One row: rows_read, unmatched, rejected, loadable and the id range read."""
    st = F.col("status")
    return classified.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(st == "unmatched").alias("unmatched"),
        F.count_if(st == "rejected").alias("rejected"),
        F.count_if(st == "loadable").alias("loadable"),
        F.min("transaction_id").alias("min_transaction_id"),
        F.max("transaction_id").alias("max_transaction_id"),
    )


def accounting(counts: dict, loaded: int, max_loaded_id: int | None) -> dict:
    """The load's accounting; rows_read = unmatched + rejected + repeated + loaded."""
    return {
        "rows_read": counts["rows_read"],
        "unmatched": counts["unmatched"],
        "rejected": counts["rejected"],
        "repeated": counts["loadable"] - loaded,
        "loaded": loaded,
        "max_loaded_id": max_loaded_id,
        "max_transaction_id": counts["max_transaction_id"],
    }


def fact_rows_of(existing_fact: DataFrame, appended: DataFrame) -> DataFrame:
    """The fact table after a load: the existing rows plus the appended ones."""
    return existing_fact.select(*FACT_COLUMNS).unionByName(appended.select(*FACT_COLUMNS))
