"""Training sequences of power-of-two lengths, each from a single document.

A document's tokens are cut like its length in binary: as many pieces of the
longest length as fit, then at most one piece of each smaller power of two. A
piece is a whole sequence. So no sequence needs padding and none crosses from
one document into another. Sequences of equal length share a bucket, from which
a training batch is drawn.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary's texts are split before bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The token after each document.
END = 0
#: The longest sequence, a power of two.
SEQUENCE_TOKENS = 1024
_ID_BYTES = 4


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level merge vocabulary, as the lines of its rank file."""

    ranks: bytes


def load_byte_vocabulary(path: str | None = None) -> ByteVocabulary:
    """Read the rank file at ``path``, or else the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return ByteVocabulary(file.read())


@cache
def _encoding(vocabulary: ByteVocabulary) -> tiktoken.Encoding:
    lines = (line.split() for line in vocabulary.ranks.splitlines() if line)
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def document_tokens(text: str | None, vocabulary: ByteVocabulary) -> np.ndarray:
    """The token ids of a text and the end token; names of special tokens are plain text."""
    ids = _encoding(vocabulary).encode_to_numpy(text or "", disallowed_special=())
    return np.append(ids, np.uint32(END)).astype("<u4")


def token_bytes(texts: Column, vocabulary: Broadcast) -> Column:
    """The tokens of each text, four little-endian bytes each."""

    @F.arrow_udf(T.BinaryType())
    def encoded(batch: pa.Array) -> pa.Array:
        known = vocabulary.value
        return pa.array((document_tokens(text.as_py(), known).tobytes() for text in batch), pa.binary())

    return encoded(texts)


def binary_pieces(n_tokens: Column, longest: int = SEQUENCE_TOKENS) -> Column:
    """Where a document is cut: (start, length) of each piece, longest first."""
    whole = F.floor(n_tokens / longest)
    starts = F.when(whole > 0, F.sequence(F.lit(0).cast("long"), whole - 1)).otherwise(F.array().cast("array<long>"))
    full = F.transform(
        starts, lambda k: F.struct((k * longest).alias("start"), F.lit(longest).cast("long").alias("length"))
    )
    # A bit of the length is a piece; the larger ones come before it.
    smaller = [longest >> k for k in range(1, longest.bit_length())]
    rest = F.array(*[
        F.struct(
            (n_tokens - n_tokens % (2 * length)).alias("start"), F.lit(length).cast("long").alias("length")
        )
        for length in smaller
    ])
    return F.concat(full, F.filter(rest, lambda piece: n_tokens.bitwiseAND(piece["length"]) > 0))


def pack(docs: DataFrame, vocabulary: ByteVocabulary, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences of every row of ``docs`` (doc_id, text, ...).

    Returns one row per sequence: doc_id, doc_tokens, start (the document's
    tokens before it), length, ids (four little-endian bytes per token) and
    sequence_id. Each task's rows are in order of length, so a file written from
    them holds a bucket in consecutive row groups. A null text counts as empty
    and is one sequence, the end token. Repeated rows are packed repeatedly.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"The longest sequence must be a power of two, not {longest}")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    tokens = docs.select("doc_id", token_bytes(F.col("text"), shared).alias("tokens")).withColumn(
        "doc_tokens", (F.octet_length("tokens") / _ID_BYTES).cast("long")
    )
    start, length = (F.col(name).cast("int") * _ID_BYTES for name in ("start", "length"))
    return (
        tokens.select("*", F.inline(binary_pieces(F.col("doc_tokens"), longest)))
        .select("doc_id", "doc_tokens", "start", "length", F.substring("tokens", start + 1, length).alias("ids"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .withColumn("sequence_id", F.monotonically_increasing_id())
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet, one folder for each length."""
    sequences.write.partitionBy("length").parquet(path)


def packing_report(sequences: DataFrame) -> DataFrame:
    """Where each piece of each document went, with a checksum of its tokens."""
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),  # a piece is a whole sequence
    )
