"""Secrets in versioned texts, scanned once per distinct content.

Every version of every file is addressed by the SHA-256 of its text. A ledger
keeps the findings of each content under each version of the rules, so a scan
reads only contents that the ledger has not seen under the current rules. The
findings are then joined back to every path that holds the content.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.staging import Staging
from retailstar.sources.storage import exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of a pattern whose measured group is long enough."""

    kind: str
    pattern: str
    group: int
    shortest: int


#: What counts as a secret, in the order in which findings at one place are listed.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", "[0-9a-f]{16,}", 0, 16),
)

#: Matches of one text whose places are added up together.
BLOCK = 200

_SPAN = "struct<start:int, rank:int, end:int, kind:string>"
_LEDGER = f"blob string, rules string, spans array<{_SPAN}>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for a set of rules that changes whenever one of them does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches in characters, from the lengths of matches and gaps."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, 0), F.char_length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, rule.group), F.char_length).alias("size"),
    )
    empty = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["match"], F.lit(0))  # nothing follows the last gap
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )
        found = F.when(part["size"] >= rule.shortest, F.array(span)).otherwise(empty)
        return F.struct(end.alias("at"), F.concat(state["spans"], found).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), empty.alias("spans"))
        added = F.array(F.aggregate(block, begin, add))  # an array, so that it is computed once
        return F.transform(
            added,
            lambda x: F.struct(x["at"], F.concat(state["spans"], F.array(x["spans"])).alias("spans")),
        )[0]

    # Adding to an array copies it, so findings are gathered in blocks first.
    firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
    blocks = F.transform(firsts, lambda i: F.slice(parts, i, BLOCK))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("spans"))
    spans = F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["spans"]))
    return F.when(text.rlike(rule.pattern), spans).otherwise(empty)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings in a text, sorted by start and then by the order of the rules."""
    return F.array_sort(F.concat(*(_rule_spans(text, rule, i) for i, rule in enumerate(rules))))


class BlobLedger:
    """Findings of every content scanned so far, kept as a Parquet table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def entries(self, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Scanned contents under these rules: blob and spans (often none)."""
        if not exists(self.spark, self.folder):
            return self.spark.createDataFrame([], _LEDGER).select("blob", "spans")
        table = self.spark.read.schema(_LEDGER).parquet(self.folder)
        return table.filter(F.col("rules") == rules_version(rules)).select("blob", "spans")

    def scan(self, versions: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Scan new contents among ``versions`` (path, text) and report on every row.

        Returns path, blob and spans for each row of ``versions``. A null text
        counts as empty. Scanning the same versions again reads no text for
        rules, and a change of the rules scans every content once more.
        """
        texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn(
            "blob", F.sha2("text", 256)
        )
        staging = Staging(self.spark, "secret-scan")
        paths = staging.write(texts.select("path", "blob"), "paths")
        unseen = (
            paths.groupBy("blob")
            .agg(F.min("path").alias("path"))  # one path lends its text to all copies
            .join(self.entries(rules), "blob", "left_anti")
        )
        same_row = F.col("t.path").eqNullSafe(F.col("u.path")) & (F.col("t.blob") == F.col("u.blob"))
        found = (
            texts.alias("t")
            .join(unseen.alias("u").hint("shuffle_hash"), same_row, "left_semi")
            .select(
                "blob",
                F.lit(rules_version(rules)).alias("rules"),
                secret_spans(F.col("text"), rules).alias("spans"),
            )
            .dropDuplicates(["blob"])
        )
        found.write.mode("append").parquet(self.folder)
        hits = self.entries(rules).filter(F.size("spans") > 0)
        return paths.join(hits, "blob", "left").select(
            "path", "blob", F.coalesce("spans", F.array().cast(f"array<{_SPAN}>")).alias("spans")
        )


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secret_report(docs: DataFrame, ledger: BlobLedger) -> DataFrame:
    """Findings in every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the listed
    findings) and spans: kind:start:end in characters, joined by commas.
    """
    found = ledger.scan(docs.select(F.col("doc_id").alias("path"), "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = _listed(F.col("spans"))
    return found.select(
        F.col("path").alias("doc_id"),
        *(count(rule.kind) for rule in RULES),
        F.sha2(listed, 256).alias("base_sha256"),
        listed.alias("spans"),
    )
