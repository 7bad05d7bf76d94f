"""Text quality by logistic regression on hashed word n-grams.

Features are the words, punctuation runs and pairs of neighbours of a text,
hashed into a table of weights. The weights are learned with
follow-the-regularised-leader updates on a bounded sample of labelled
documents; scoring a text is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.labelled import held_out, training_sample
from retailstar.llm.word_hash import ALPHANUMERIC, NOT_SPACE, hash_spans, mix, text_bytes

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 8192
BUCKETS = 1 << 18
EPOCHS = 4
#: A document is predicted good from this score on.
THRESHOLD = 0.7

# Step size, its smoothing, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

_KINDS = NOT_SPACE.astype(np.int8) + ALPHANUMERIC


def features(text: str | None) -> np.ndarray:
    """Buckets of all words, punctuation runs and pairs of neighbours, repeats included.

    Bucket 0 stands for any token that follows itself, so that stuttering text
    looks alike whatever its words are.
    """
    data = text_bytes(text)
    kinds = _KINDS[data]
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    starts, ends = edges[:-1], edges[1:]
    tokens = kinds[starts] > 0 if len(starts) else np.zeros(0, np.bool_)
    single = hash_spans(data, starts[tokens], ends[tokens])
    left, right = single[:-1], single[1:]
    pairs = np.where(left == right, np.uint64(0), mix(left + np.uint64(3) * right))
    return (np.concatenate([single, pairs]) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _scale(n: int) -> float:
    return 1 / max(n, 1) ** 0.5


def score(text: str | None, weights: np.ndarray, bias: float) -> float:
    """How likely a text is good, from 0 to 1; an empty text gets the score of the bias."""
    buckets = features(text)
    total = bias + float(weights[buckets].sum()) * _scale(len(buckets))
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(texts: list[str | None], labels: list[int]) -> np.ndarray:
    """Weights of all buckets, then the bias."""
    rows = []
    for text in texts:
        buckets = features(text)
        used, counts = np.unique(buckets, return_counts=True)
        values = np.append(counts * _scale(len(buckets)), 1.0)
        rows.append((np.append(used, BUCKETS), values))
    gradients, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = gradients[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for (at, values), label in zip(rows, labels, strict=True):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label
            step = error * values
            before = squares[at]
            squares[at] = before + step * step
            gradients[at] += step - (np.sqrt(squares[at]) - np.sqrt(before)) / ALPHA * w
    return weights(slice(None))


def _fit_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(parts)).sort_by("sample_key")
    weights = fit(table["text"].to_pylist(), table["label"].to_pylist())
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["bucket", "weight"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the model in one task, on at most ``max_rows`` labelled documents.

    Returns the weights of all buckets, then the bias. Without any labelled
    document all weights are 0 and every text scores 0.5.
    """
    sample = training_sample(docs, labels, "quality", max_rows).repartition(1)
    fitted = sample.mapInArrow(_fit_batches, "bucket long, weight double").toPandas()
    weights = np.zeros(BUCKETS + 1)
    weights[fitted["bucket"].to_numpy()] = fitted["weight"].to_numpy()
    return weights


def quality_score(spark: SparkSession, weights: np.ndarray) -> Callable[[str], Column]:
    """A column function that scores whole texts; null counts as empty."""
    model = spark.sparkContext.broadcast(weights)

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        known = model.value
        return pa.array([score(x, known, known[BUCKETS]) for x in texts.to_pylist()], pa.float64())

    return scored


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every row of ``docs``: doc_id, held_out, score and predicted (0 or 1)."""
    scored = quality_score(docs.sparkSession, train(docs, labels))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), scored("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are predicted good, with all their columns."""
    scored = quality_score(docs.sparkSession, train(docs, labels))
    return docs.filter(scored("text") >= THRESHOLD)
