"""Repeated passages inside documents, found by runs of consecutive sentences.

From every sentence a run goes on until it has two sentences and fifteen words,
and to every sentence one reaches back as far, so that both ends of a passage
are covered.
Runs are hashed and compared across all documents. The first document that
holds a run keeps it; elsewhere, and when it comes again in the same document,
the sentences that it covers are removed. Sentences of more than 150 characters
count as several, cut after commas. What is still longer is cut after words
chosen by their hashes, so that a passage is cut alike wherever it stands.

A passage that begins or ends inside a sentence keeps the parts at its edges,
because these differ from copy to copy.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.staging import Staging

RUN_SENTENCES = 2
RUN_WORDS = 15
LONG_SENTENCE = 150
#: Of so many words in a row in a long part, the one with the least hash ends a part.
CUT_WORDS = 12

_SENTENCE = re.compile(r"[^.!?\n]*+[.!?\n]+\s*|[^.!?\n]+")
_CLAUSE = re.compile(r"[^,]*+,+\s*|[^,]+")
_WORD = re.compile(r"\s*+\S++\s*+|\s++")
_CUT = (
    T.StructType()
    .add("text", T.StringType())
    .add("n_sentences", T.LongType())
    .add("n_removed", T.LongType())
)


def word_groups(part: str) -> list[str]:
    """A long part in groups of up to ``CUT_WORDS`` words, whose ends depend on nearby words only."""
    words = _WORD.findall(part)
    if len(words) <= CUT_WORDS:
        return [part]
    hashes = np.array([xxhash.xxh32_intdigest(word.strip()) for word in words], np.uint32)
    # The last of equal words counts.
    least = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WORDS)[:, ::-1].argmin(axis=1)
    ends = sorted({len(words), *(np.arange(CUT_WORDS, len(words) + 1) - least).tolist()})
    return ["".join(words[start:end]) for start, end in zip([0, *ends], ends, strict=False)]


def sentences(text: str) -> list[str]:
    """The sentences of a text with the white space after them; joined, they are the text."""
    found = []
    for sentence in _SENTENCE.findall(text):
        if len(sentence) <= LONG_SENTENCE:
            found.append(sentence)
            continue
        for clause in _CLAUSE.findall(sentence):
            found += [clause] if len(clause) <= LONG_SENTENCE else word_groups(clause)
    return found


def sentence_runs(parts: list[str]) -> list[tuple[int, int, int]]:
    """The shortest runs from each sentence and up to each sentence, in order.

    A run has the number of its first sentence, the number after its last and
    a hash, which doesn't depend on the white space around sentences.
    """
    words = np.cumsum([0, *(len(part.split()) for part in parts)])
    hashes = [xxhash.xxh64_intdigest(part.strip()) for part in parts]
    places = np.arange(len(parts) + 1)
    ends = np.maximum(np.searchsorted(words, words + RUN_WORDS), places + RUN_SENTENCES)
    starts = np.minimum(
        np.searchsorted(words, words - RUN_WORDS, side="right") - 1, places - RUN_SENTENCES
    )
    spans = {(start, end) for start, end in enumerate(ends.tolist()) if end <= len(parts)}
    spans |= {(start, end) for end, start in enumerate(starts.tolist()) if start >= 0}
    runs = []
    for start, end in sorted(spans):
        joined = b"".join(x.to_bytes(8, "little") for x in hashes[start:end])
        runs.append((start, end, xxhash.xxh64_intdigest(joined) - 2**63))
    return runs


def without_repeats(text: str, repeated: set[int]) -> tuple[str, int, int]:
    """The text without repeated runs, its number of sentences, and how many were removed.

    A run goes if its hash is in ``repeated`` or has come before in the text.
    """
    parts = sentences(text)
    gone, seen = [False] * len(parts), set(repeated)
    last = 0  # no sentence after this one is marked twice
    for start, end, found in sentence_runs(parts):
        if found in seen:
            first = max(start, last)
            gone[first:end] = [True] * (end - first)
            last = end
        seen.add(found)
    kept = "".join(part for part, out in zip(parts, gone, strict=True) if not out)
    return kept, len(parts), sum(gone)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _run_hashes(texts: pa.Array) -> pa.Array:
    rows = [list({run[2] for run in sentence_runs(sentences(x or ""))}) for x in texts.to_pylist()]
    return pa.array(rows, pa.list_(pa.int64()))


@F.arrow_udf(_CUT)
def _cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    rows = [
        without_repeats(text, set(hashes or ())) if text is not None else (None, 0, 0)
        for text, hashes in zip(texts.to_pylist(), repeated.to_pylist(), strict=True)
    ]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    kinds = (pa.string(), pa.int64(), pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)], _CUT.names
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with repeated passages removed.

    Returns doc_id, text (what is left, null for a null), n_sentences and
    n_removed. The document with the smallest doc_id keeps a passage. Rows that
    share a doc_id count as one document, and a null doc_id comes last.
    """
    staging = Staging(docs.sparkSession, "passage-dedup")
    runs = staging.write(
        docs.select("doc_id", F.explode(_run_hashes("text")).alias("run")), "runs"
    )
    shared = (
        runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    )
    # A run in very many documents is a skewed key here, which Spark splits.
    repeated = (
        runs.join(shared, "run")
        .filter(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy("doc_id")
        .agg(F.collect_set("run").alias("runs"))
    )
    marked = staging.write(repeated, "repeated")
    staging.drop("runs")
    return (
        docs.select("doc_id", "text")
        .alias("d")
        .join(marked.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")), "left")
        .select("d.doc_id", _cut("text", "runs").alias("cut"))
        .select("doc_id", "cut.*")
    )
