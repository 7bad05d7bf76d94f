"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.llm import decontaminate as DC
from retailstar.llm import exact_dedup as ED
from retailstar.llm import licence_scan as LS
from retailstar.llm import near_dedup as ND
from retailstar.llm import packing as PK
from retailstar.llm import page_text as PT
from retailstar.llm import passage_dedup as PD
from retailstar.llm import quality as QU
from retailstar.llm import secret_scan as SS
from retailstar.llm import subwords as SW
from retailstar.llm import toxicity as TX
from retailstar.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents of equal text and say which row of each group stays."""
    return ED.exact_groups(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document repeats the evaluation benchmark."""
    return DC.benchmark_overlap(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model fitted on the labelled ones."""
    return QU.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document, starting from an empty ledger."""
    ledger = SS.BlobLedger(spark, new_work_dir(spark, "secret-ledger"))
    return SS.secret_report(_table(spark, folder, "documents"), ledger)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """List the known licences that each document carries."""
    return LS.licences_of(_table(spark, folder, "documents"), LS.known_licences(spark))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into subword pieces and check that they decode to it."""
    return SW.encode_documents(_table(spark, folder, "documents"), SW.load_vocabulary())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return PT.main_text(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model fitted on the labelled ones."""
    return TX.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that an earlier document already has."""
    return PD.remove_repeated_passages(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share most of their wording and keep one of each group."""
    return ND.near_duplicates(_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document's tokens into training sequences and say where each piece went."""
    docs = _table(spark, folder, "documents")
    return PK.packing_report(PK.pack(docs, PK.load_byte_vocabulary()))
