"""Labelled documents for training classifiers: a fixed held-out part and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_REMAINDER = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all training: its id's CRC-32 is 2 modulo 4."""
    remainder = F.crc32(doc_id.cast("string").cast("binary")) % 4
    return F.coalesce(remainder == HELD_OUT_REMAINDER, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled documents: sample_key, text, label (0 or 1).

    Which documents are taken depends on a hash of their ids alone. Held-out
    documents, null labels and ids with labels that disagree are left out.
    """
    chosen = (
        labels.filter(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .filter("label = most")
        .select("doc_id", F.xxhash64("doc_id").alias("sample_key"), "label")
        .orderBy("sample_key", "doc_id")
        .limit(max_rows)
    )
    # At most max_rows rows of three numbers are sent to the documents.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
