"""Streaming jobs over a landing folder of feed files and a source folder of masters.

Each job runs its stream until the backlog present at start is consumed, then
returns its result as a DataFrame read back from what the stream wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions import id_order_key
from retailstar.operators import enrich as E
from retailstar.plans import jobs as J
from retailstar.plans import reports as RP
from retailstar.plans.warehouse import NAMED_DIMS, Enricher, LoadBatch, Warehouse
from retailstar.schema import ENRICHED_COLUMNS, FACT_COLUMNS, FEED, TOTAL
from retailstar.session import new_work_dir
from retailstar.sources.landing import landing_extract
from retailstar.sources.tables import read_table
from retailstar.streaming.load import feed_stream, query_id, run_batch, start_warehouse_load

BACKFILL_CUTOFF = datetime(2018, 4, 1, tzinfo=timezone.utc)


def _await(query) -> str:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return str(query.id)


def stream_ingest(spark: SparkSession, landing_dir: str, work_dir: str | None = None,
                  files_per_batch: int = 1) -> DataFrame:
    """Consume the landed feed in bounded micro-batches into an exactly-once file sink."""
    work = work_dir or new_work_dir(spark, "stream-ingest")
    q = (
        feed_stream(spark, landing_dir, files_per_batch)
        .writeStream.format("parquet")
        .option("path", f"{work}/feed")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(q)
    return spark.read.schema(FEED).parquet(f"{work}/feed")


def stream_enrich(spark: SparkSession, source_dir: str, landing_dir: str, work_dir: str | None = None,
                  files_per_batch: int = 1) -> DataFrame:
    """Stream-static join of the feed with both masters; unmatched sales are dropped, no state kept."""
    work = work_dir or new_work_dir(spark, "stream-enrich")
    stream = feed_stream(spark, landing_dir, files_per_batch)
    enriched = E.enrich_transactions(
        stream, read_table(spark, source_dir, "products"), read_table(spark, source_dir, "customers")
    )
    q = (
        enriched.writeStream.format("parquet")
        .option("path", f"{work}/enriched")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(q)
    return spark.read.parquet(f"{work}/enriched").select(*ENRICHED_COLUMNS)


def stream_master_refresh(spark: SparkSession, source_dir: str, landing_dir: str,
                          work_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Enrich each micro-batch with the master versions in force at each sale's arrival.

    The masters and their revisions are read again for every micro-batch.
    Each batch replaces its own output folder, so a replayed batch is written once.
    """
    work = work_dir or new_work_dir(spark, "stream-master-refresh")
    enrich = J.as_of_enricher(spark, source_dir)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        out = enrich(batch_df).where("_matched").select(*ENRICHED_COLUMNS)
        out.write.mode("overwrite").parquet(f"{work}/enriched/batch_id={batch_id}")

    q = (
        feed_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(q)
    return spark.read.parquet(f"{work}/enriched").select(*ENRICHED_COLUMNS)


def _stream_load(spark, source_dir, landing_dir, wh: Warehouse, enrich=None, files_per_batch=1,
                 checkpoint: str | None = None, after_batch=None, cutoff=None) -> str:
    stream = feed_stream(spark, landing_dir, files_per_batch)
    if cutoff is not None:
        stream = stream.where(F.col("ingest_ts") >= F.lit(cutoff))
    q = start_warehouse_load(
        stream,
        wh,
        enrich or J.masters_enricher(spark, source_dir),
        checkpoint or new_work_dir(spark, "stream-checkpoint"),
        after_batch=after_batch,
    )
    return _await(q)


def stream_load_warehouse(spark, source_dir, landing_dir, warehouse_dir=None, files_per_batch=1) -> DataFrame:
    """Stream the landed feed into an empty warehouse; returns the fact table at the end."""
    wh = Warehouse.create(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    _stream_load(spark, source_dir, landing_dir, wh, files_per_batch=files_per_batch)
    return wh.fact().select(*FACT_COLUMNS)


def stream_load_with_master_refresh(spark, source_dir, landing_dir, warehouse_dir=None,
                                    files_per_batch=1) -> DataFrame:
    """Stream into an empty warehouse, pricing each sale with the master in force at its arrival."""
    wh = Warehouse.create(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    _stream_load(spark, source_dir, landing_dir, wh, J.as_of_enricher(spark, source_dir), files_per_batch)
    return wh.fact().select(*FACT_COLUMNS)


def stream_customer_upsert(spark, source_dir, landing_dir, warehouse_dir=None, files_per_batch=1) -> DataFrame:
    """Stream into the existing warehouse with changing customer names; returns dim_customer."""
    wh = J.seeded_warehouse(spark, source_dir, warehouse_dir)
    _stream_load(spark, source_dir, landing_dir, wh, J.as_of_enricher(spark, source_dir), files_per_batch)
    return wh.dim("dim_customer")


def history_backfill(spark, source_dir, landing_dir, warehouse_dir=None, cutoff=BACKFILL_CUTOFF,
                     files_per_batch=1) -> DataFrame:
    """Batch-load the feed before ``cutoff``, then stream the rest into the same warehouse.

    ``landing_dir`` holds the feed from the cutoff on. The batch reads only rows
    before it, so no row is read by both; rows landed from before the cutoff by
    mistake are left out.
    """
    wh = Warehouse.create(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    feed = read_table(spark, source_dir, "txn_feed").where(F.col("ingest_ts") < F.lit(cutoff))
    wh.load(feed, J.masters_enricher(spark, source_dir), "backfill", 0)
    _stream_load(spark, source_dir, landing_dir, wh, files_per_batch=files_per_batch, cutoff=cutoff)
    return wh.fact().select(*FACT_COLUMNS)


def stream_replay_dedup(spark, source_dir, landing_dir, warehouse_dir=None, files_per_batch=1) -> DataFrame:
    """Stream into the existing warehouse twice, from two fresh checkpoints; returns both runs' facts."""
    wh = J.seeded_warehouse(spark, source_dir, warehouse_dir)
    first = _stream_load(spark, source_dir, landing_dir, wh, files_per_batch=files_per_batch)
    second = _stream_load(spark, source_dir, landing_dir, wh, files_per_batch=files_per_batch)
    return wh.stored("transaction_fact").where(F.col("load_id").isin(first, second)).select(*FACT_COLUMNS)


def stream_load_metrics(spark, source_dir, landing_dir, warehouse_dir=None, files_per_batch=1) -> DataFrame:
    """One metrics row per micro-batch of a streaming load into the existing warehouse."""
    wh = J.seeded_warehouse(spark, source_dir, warehouse_dir)
    qid = _stream_load(spark, source_dir, landing_dir, wh, files_per_batch=files_per_batch)
    return wh.metrics(qid).select(
        "batch_id", "rows_read", "unmatched", "rejected", "repeated", "loaded", "max_transaction_id"
    )


def stream_rejects(spark, source_dir, landing_dir, warehouse_dir=None, files_per_batch=1) -> DataFrame:
    """Stream into an empty warehouse; return the rows it rejected with the query and micro-batch of each.

    A rejected sale can be re-sent once its master data is fixed; the query
    id and batch id say which run and batch turned it away.
    """
    wh = Warehouse.create(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    _stream_load(spark, source_dir, landing_dir, wh, files_per_batch=files_per_batch)
    return wh.rejects().select("load_id", "batch_id", *ENRICHED_COLUMNS, "rule_column", "rule")


def live_top_stores(spark, source_dir, landing_dir, warehouse_dir=None, files_per_batch=1) -> DataFrame:
    """Refresh the top three stores after every micro-batch of a streaming load."""
    wh = Warehouse.create(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    path = wh.path("live_top_stores")

    def refresh(warehouse: Warehouse, batch_id: int) -> None:
        RP.top_stores(warehouse.star()).write.mode("overwrite").parquet(path)

    _stream_load(spark, source_dir, landing_dir, wh, files_per_batch=files_per_batch, after_batch=refresh)
    return spark.read.schema("store_id string, store_name string, total decimal(28,2)").parquet(path)


def compact_fact_table(spark, source_dir, landing_dir, warehouse_dir=None, files_per_batch=1) -> DataFrame:
    """Stream into an empty warehouse, then merge the fact table's small files.

    Returns each sale year's facts and total after the merge, and its number of
    files before and after.
    """
    wh = Warehouse.create(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    _stream_load(spark, source_dir, landing_dir, wh, files_per_batch=files_per_batch)

    def files_per_year(name: str) -> DataFrame:
        counts = wh.fact_files.files().groupBy("sale_year").agg(F.count(F.lit(1)).alias(name)).collect()
        return spark.createDataFrame(counts, f"sale_year int, {name} long")  # a row per year

    before = files_per_year("files_before")
    wh.fact_files.merge()
    totals = wh.fact().groupBy("sale_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_sale").cast(TOTAL).alias("total")
    )
    return totals.join(before, "sale_year").join(files_per_year("files_after"), "sale_year")


def polled_load(
    spark: SparkSession,
    read_source: Callable[[], DataFrame],
    enrich: Enricher,
    work_dir: str,
    rows_per_poll: int = 250_000,
    max_polls: int | None = None,
    steps: Callable[[LoadBatch], None] = run_batch,
    files_per_batch: int = 1,
) -> Warehouse:
    """Poll a source in id order into landing files, and stream those into a warehouse.

    Landing files, checkpoint and warehouse live in ``work_dir``. Calling this
    again goes on where polling and streaming stopped, whichever stopped first:
    the poll from its saved mark, the stream from its checkpoint. A file landed
    twice, or a batch run twice, adds nothing.
    """
    wh = Warehouse.create(spark, f"{work_dir}/warehouse", order=id_order_key)
    landing = f"{work_dir}/landing"
    landing_extract(spark, read_source, landing, rows_per_poll, max_polls)
    stream = feed_stream(spark, landing, files_per_batch)
    _await(start_warehouse_load(stream, wh, enrich, f"{work_dir}/checkpoint", steps=steps))
    return wh


def polled_stream_load(spark, source_dir, work_dir=None, rows_per_poll: int = 1_000_000,
                       files_per_batch: int = 10) -> DataFrame:
    """Poll the feed table and stream it into an empty warehouse; returns its named members.

    Every poll scans the source, and every micro-batch reads the masters, so both are large.
    """
    wh = polled_load(
        spark,
        lambda: read_table(spark, source_dir, "txn_feed"),
        J.masters_enricher(spark, source_dir),
        work_dir or new_work_dir(spark, "polled-load"),
        rows_per_poll,
        files_per_batch=files_per_batch,
    )
    members = [
        wh.dim(table).select(F.lit(table).alias("dimension"), F.col(key).alias("member_id"), F.col(name).alias("member_name"))
        for table, key, name in (*NAMED_DIMS, ("dim_customer", "customer_id", "customer_name"))
    ]
    return reduce(DataFrame.unionByName, members)


__all__ = [
    "compact_fact_table",
    "history_backfill",
    "live_top_stores",
    "polled_load",
    "polled_stream_load",
    "query_id",
    "stream_customer_upsert",
    "stream_enrich",
    "stream_ingest",
    "stream_load_metrics",
    "stream_load_warehouse",
    "stream_load_with_master_refresh",
    "stream_master_refresh",
    "stream_rejects",
    "stream_replay_dedup",
]
