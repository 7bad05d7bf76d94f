"""Benchmark passages inside training documents, found by winnowing.

A *window* is a run of ten consecutive words of a benchmark item; an item of
fewer words is one window. Every run of ten words contains six runs of five,
and of those both sides keep the one with the least hash. So a document that
contains a window always shares a fingerprint with the item, though only about
two in seven positions are kept. Documents and items that share a fingerprint
are then compared word by word, which extends each hit to the whole windows
and drops chance matches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.staging import Staging
from retailstar.llm.word_hash import ALPHANUMERIC, count_words, run_hashes, word_hashes

WINDOW_WORDS = 10
GRAM_WORDS = 5

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_HITS = T.StructType().add("n_hit", T.LongType()).add("item_ids", T.ArrayType(T.LongType()))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of letters, digits and non-ASCII characters."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def fingerprints(text: str | None, short_lengths: Iterable[int] = ()) -> np.ndarray:
    """Least five-word hash of each ten-word window, and all runs of the short lengths."""
    hashes = word_hashes(text, ALPHANUMERIC)
    grams = run_hashes(hashes, GRAM_WORDS)
    span = WINDOW_WORDS - GRAM_WORDS + 1
    found = []
    if len(grams) >= span:
        found.append(np.lib.stride_tricks.sliding_window_view(grams, span).min(axis=1))
    # An odd multiplier for each length keeps short runs apart from the grams.
    found += [run_hashes(hashes, n) * np.uint64(2 * n + 1) for n in short_lengths]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _fingerprint(short_lengths: list[int]) -> Callable[[str], Column]:
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def marked(texts: pa.Array) -> pa.Array:
        rows = [fingerprints(text, short_lengths) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *rows])
        return pa.ListArray.from_arrays(offsets, values.view(np.int64))

    return marked


@F.arrow_udf(T.LongType())
def _word_count(texts: pa.Array) -> pa.Array:
    return pa.array([count_words(text, ALPHANUMERIC) for text in texts.to_pylist()], pa.int64())


def window_hits(words: list[bytes], items: list[tuple[int, list[bytes]]]) -> tuple[int, list[int]]:
    """How many words lie inside windows of the items, and which items have one there."""
    owners: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
    for item_id, item in items:
        length = min(WINDOW_WORDS, len(item))
        for start in range(len(item) - length + 1 if length else 0):
            owners[tuple(item[start : start + length])].add(item_id)
    hit, found = np.zeros(len(words), np.bool_), set()
    for length in {len(window) for window in owners}:
        for start in range(len(words) - length + 1):
            if ids := owners.get(tuple(words[start : start + length])):
                hit[start : start + length] = True
                found |= ids
    return int(hit.sum()), sorted(found)


@F.arrow_udf(_HITS)
def _hits(texts: pa.Array, items: pa.Array) -> pa.Array:
    hits = [
        window_hits(words_of(text), [(x["item_id"], words_of(x["text"])) for x in found])
        for text, found in zip(texts.to_pylist(), items.to_pylist(), strict=True)
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array([n for n, _ in hits], pa.int64()),
            pa.array([ids for _, ids in hits], pa.list_(pa.int64())),
        ],
        ["n_hit", "item_ids"],
    )


def _same_document(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & F.col(
        f"{left}.text_hash"
    ).eqNullSafe(F.col(f"{right}.text_hash"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark window: doc_id, text_hash, n_hit, item_ids.

    A document is known by its doc_id and the hash of its text; one that
    occurs several times has one row. Benchmark rows without an item_id or
    without words are ignored, and rows that share an item_id are one item.
    """
    staging = Staging(docs.sparkSession, "decontaminate")
    items = benchmark.select("item_id", "text").dropna().distinct()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lengths = items.select(_word_count("text").alias("n")).distinct()
    short = lengths.filter(F.col("n").between(1, WINDOW_WORDS - 1)).collect()  # nine rows at most
    marks = F.explode(_fingerprint(sorted(row.n for row in short))("text")).alias("fingerprint")
    # Written first, so that Spark knows its size when it plans the join.
    item_marks = staging.write(items.select("item_id", marks), "item-fingerprints")
    pairs = (
        texts.select("doc_id", "text_hash", marks)
        .join(item_marks, "fingerprint")
        .select("doc_id", "text_hash", "item_id")
        .distinct()
    )
    suspects = staging.write(pairs, "pairs")
    with_items = (
        suspects.join(items, "item_id")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )
    # Two long columns only, so that Spark can often send them to the texts.
    suspect_texts = texts.alias("d").join(
        suspects.select("doc_id", "text_hash").distinct().alias("s"),
        _same_document("d", "s"),
        "left_semi",
    )
    compared = (
        suspect_texts.alias("d")
        .join(with_items.alias("s"), _same_document("d", "s"))
        .select("d.doc_id", "d.text_hash", _hits("d.text", "s.items").alias("hits"))
        .select("doc_id", "text_hash", "hits.*")
        .dropDuplicates(["doc_id", "text_hash"])
    )
    return staging.write(compared, "compared").filter("n_hit > 0")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document lies inside benchmark windows.

    Returns one row per row of ``docs`` (doc_id, text, ...): doc_id, n_words,
    n_hit, n_items, items_sha256 (of the comma-joined item_ids, sorted as
    strings), contaminated and item_ids. A null text has no words.
    """
    counts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _word_count("text").alias("n_words")
    )
    hits = contaminated_documents(docs, benchmark)
    ids = F.coalesce("item_ids", F.array().cast("array<long>"))
    return (
        counts.alias("d")
        .join(hits.alias("h"), _same_document("d", "h"), "left")
        .select(
            "d.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.array_sort(ids.cast("array<string>")), ","), 256).alias(
                "items_sha256"
            ),
            F.col("n_hit").isNotNull().alias("contaminated"),
            ids.alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    hits = contaminated_documents(docs, benchmark)
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (
        F.xxhash64("d.text") == F.col("h.text_hash")
    )
    return docs.alias("d").join(hits.alias("h").hint("shuffle_hash"), same, "left_anti")
