"""Prepare a document table for language-model training, stage by stage.

Each stage reads what the one before it kept. The order saves work: junk goes
first, exact copies before near ones, and only what is left is compared with
the benchmark and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.llm.decontaminate import drop_contaminated
from retailstar.llm.exact_dedup import drop_exact_copies
from retailstar.llm.near_dedup import drop_near_duplicates
from retailstar.llm.quality import keep_good
from retailstar.llm.staging import Staging
from retailstar.llm.subwords import encode_documents, load_vocabulary


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents that are left into subword pieces."""
    return encode_documents(docs, load_vocabulary())


STAGES = [
    ("quality", good_quality),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the encoded documents."""
    staging = Staging(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = staging.write(stage(spark, docs, folder), f"stage-{number}")
        staging.drop(f"stage-{number - 1}")
    return docs
