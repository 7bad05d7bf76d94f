"""Exact duplicates of whole texts, with frequent texts split from the rest.

Two texts are equal when they are identical once every space, tab, line feed,
vertical tab, form feed and carriage return is deleted. A few texts can make up
a large part of a corpus, and one shuffle key for each would send them to one
task. So a Misra-Gries summary first finds the digests that may be frequent.
Their groups are counted exactly and their winners broadcast, so that each task
settles its own rows. All other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.staging import Staging

#: A text held by more than this share of the rows counts as frequent. There
#: are at most 1 / FREQUENT_SHARE of them, which bounds what is broadcast.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text without its white space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _text_length(text: Column) -> Column:
    return F.coalesce(F.char_length(text), F.lit(0)).cast("long")


def exact_groups(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text, ...).

    Returns one row per row of ``docs``: doc_id, keep_id (doc_id of the row
    that stays), group_size, kept and text_sha256. Of equal texts, the row with
    the most characters stays, then the smallest doc_id (a null comes last);
    of rows that tie in both, exactly one stays. Null and empty texts are equal.
    """
    staging = Staging(docs.sparkSession, "exact-dedup")
    rows = staging.write(
        docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("text_sha256"),
            _text_length(F.col("text")).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    order = F.struct((-F.col("n_chars")).alias("longest"), F.isnull("doc_id"), "doc_id", "row")
    candidates = rows.stat.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    winners = staging.write(
        rows.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.min(order).alias("winner"), F.count("*").alias("group_size")),
        "winners",
    )
    frequent = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = (
        rows.join(F.broadcast(winners), "text_sha256", "left_anti")
        .withColumn("winner", F.min(order).over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return frequent.unionByName(rest.select(frequent.columns)).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows are told apart by doc_id and text. Where the row that stays occurs
    several times in full, one of them stays.
    """
    staging = Staging(docs.sparkSession, "exact-dedup-kept")
    groups = staging.write(
        exact_groups(docs, frequent_share).filter("group_size > 1"), "groups"
    )
    by_key = groups.groupBy("doc_id", "text_sha256").agg(
        F.count("*").alias("copies"), F.max("kept").alias("has_winner")
    )
    # Most documents have no copy at all and keep no row here.
    contested = by_key.filter("copies > 1 or not has_winner")
    repeated = by_key.filter("copies > 1 and has_winner")  # the row that stays, several times
    digest = text_digest(F.col("d.text"))
    same = F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (digest == F.col("g.text_sha256"))
    given = docs.alias("d")
    single = given.join(contested.alias("g").hint("shuffle_hash"), same, "left_anti")
    longest = F.max_by(F.struct(*docs.columns), _text_length(F.col("text"))).alias("longest")
    several = (
        given.join(repeated.alias("g"), same, "left_semi")
        .groupBy(F.col("doc_id").alias("key"), text_digest(F.col("text")).alias("digest"))
        .agg(longest)
        .select("longest.*")
    )
    return single.unionByName(several)
