"""Toxicity of texts, by gradient-boosted trees over a few dense features.

Which words insult is learned from labelled documents: words, and beginnings of
words, that occur mostly in toxic ones. A text's features are the densities of
those, how near they stand to a "you", and its rates of capitals, punctuation
and disguised spelling. Isotonic regression on labelled documents that the
trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.labelled import held_out, training_sample
from retailstar.llm.staging import Staging
from retailstar.llm.word_hash import ALPHANUMERIC, hash_spans, mix, text_bytes, word_hashes, word_spans

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 8192
#: Terms of the learned lexicon, at most.
LEXICON_TERMS = 4096
#: A document is predicted toxic from this score on.
THRESHOLD = 0.3

#: Lengths in bytes of the word beginnings that can enter the lexicon.
STEM_BYTES = (4, 5, 6)
#: An insult counts as aimed at someone this many words from a second person.
NEAR_WORDS = 6
#: Pronouns of the second person in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine deiner deinen ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti tuyo tuya usted ustedes vosotros vuestro"
)
#: Characters written in place of letters, and the letters.
DISGUISES = (b"013457@$", b"oieastas")

_FEATURES = (
    "words lexicon_density lexicon_count stem_density stem_count disguised_density aimed_share "
    "capital_rate punctuation_rate exclamation_rate digit_rate short_word_rate"
).split()

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[list(DISGUISES[0])] = list(DISGUISES[1])
_DISGUISED_WORD = ALPHANUMERIC.copy()
_DISGUISED_WORD[list(DISGUISES[0])] = True
_YOU = np.sort(word_hashes(SECOND_PERSON, ALPHANUMERIC))


@dataclass(frozen=True)
class Terms:
    """Hashes of the words of a text and of their beginnings, one per word."""

    words: np.ndarray
    stems: list[np.ndarray]


def _terms(data: np.ndarray, word_bytes: np.ndarray) -> Terms:
    starts, ends = word_spans(data, word_bytes)
    stems = [
        mix(hash_spans(data, starts, np.minimum(starts + n, ends)) + np.uint64(n)) for n in STEM_BYTES
    ]
    return Terms(hash_spans(data, starts, ends), stems)


def _known(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Which hashes are in a sorted lexicon."""
    if not len(lexicon):
        return np.zeros(len(hashes), np.bool_)
    return lexicon[np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)] == hashes


def features(text: str | None, lexicon: np.ndarray) -> list[float]:
    """The dense features of a whole text; all zero for an empty one."""
    data = text_bytes(text)
    plain = _terms(data, ALPHANUMERIC)
    n = len(plain.words)
    if not n:
        return [0.0] * len(_FEATURES)
    in_words = _known(plain.words, lexicon)
    in_stems = np.logical_or.reduce([_known(stem, lexicon) for stem in plain.stems])
    revealed = _terms(_LETTERS[data], _DISGUISED_WORD).words
    disguised = max(int(_known(revealed, lexicon).sum()) - int(in_words.sum()), 0)
    hits = np.flatnonzero(in_words | in_stems)
    you = np.flatnonzero(_known(plain.words, _YOU))
    aimed = 0.0
    if len(hits) and len(you):
        after = np.searchsorted(you, hits)
        left, right = you[np.maximum(after - 1, 0)], you[np.minimum(after, len(you) - 1)]
        aimed = float(np.mean(np.minimum(abs(hits - left), abs(right - hits)) <= NEAR_WORDS))
    letters = np.count_nonzero(ALPHANUMERIC[data])
    punctuation = np.count_nonzero(~ALPHANUMERIC[data] & (data > 32))
    lengths = np.subtract(*word_spans(data, ALPHANUMERIC)[::-1])
    return [
        float(np.log1p(n)),
        float(in_words.mean()),
        float(np.log1p(in_words.sum())),
        float(in_stems.mean()),
        float(np.log1p(in_stems.sum())),
        disguised / n,
        aimed,
        np.count_nonzero((data >= 65) & (data <= 90)) / letters,
        punctuation / len(data),
        np.count_nonzero(data == ord("!")) / len(data),
        np.count_nonzero((data >= 48) & (data <= 57)) / letters,
        float(np.mean(lengths == 1)),
    ]


@F.arrow_udf(T.ArrayType(T.LongType()))
def _distinct_terms(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        terms = _terms(text_bytes(text), ALPHANUMERIC)
        rows.append(np.unique(np.concatenate([terms.words, *terms.stems])).view(np.int64))
    return pa.array(rows, pa.list_(pa.int64()))


def learn_lexicon(sample: DataFrame, max_terms: int = LEXICON_TERMS) -> np.ndarray:
    """Sorted hashes of the terms that mark toxic documents among ``sample`` (text, label).

    A term must occur in one toxic document of fifty and in three at least, and
    be ten times as common there as in the others. Equal texts count once.
    """
    texts = sample.dropDuplicates(["text", "label"])
    sizes = texts.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    share = (F.col("toxic") + 0.5) / (toxic + 1)
    other = (F.col("n") - F.col("toxic") + 0.5) / (clean + 1)
    found = (
        texts.select("label", F.explode(_distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        .filter((F.col("toxic") >= max(3, toxic / 50)) & (share >= 10 * other))
        .orderBy((share / other).desc(), "term")
        .limit(max_terms)
        .select("term")
        .toPandas()
    )
    return np.sort(found["term"].to_numpy(np.int64).view(np.uint64))


def feature_vector(spark: SparkSession, lexicon: np.ndarray) -> Callable[[str], Column]:
    """A column function from texts to feature vectors."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def measured(texts: pa.Array) -> pa.Array:
        rows = [features(text, shared.value) for text in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.float64()))

    return lambda text: array_to_vector(measured(text))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every row of ``docs``: doc_id, held_out, score and predicted (0 or 1).

    A null text counts as empty. If the labels name no toxic or no clean
    document to learn from, all scores are their mean, or 0 without any.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "toxicity")
    sample = staging.write(
        training_sample(docs, labels, "toxic", TRAINING_ROWS).withColumn(
            "part", F.pmod(F.xxhash64("sample_key"), F.lit(3))
        ),
        "sample",
    )
    reported = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    # Two thirds of the sample teach the lexicon and the trees, one third calibrates.
    parts = {
        (row.part == 2, row.label) for row in sample.select("part", "label").distinct().collect()
    }
    if len(parts) < 4:
        mean = sample.agg(F.avg("label")).first()[0] or 0.0
        scored = reported.withColumn("score", F.lit(float(mean)))
    else:
        vector = feature_vector(spark, learn_lexicon(sample.filter("part != 2")))
        measured = staging.write(
            sample.select("part", F.col("label").cast("double"), vector("text").alias("features")),
            "features",
        )
        trees = GBTClassifier(maxDepth=3, maxIter=20, seed=7).fit(measured.filter("part != 2"))
        curve = IsotonicRegression(featuresCol="probability", featureIndex=1).fit(
            trees.transform(measured.filter("part = 2")).drop("prediction")
        )
        predicted = trees.transform(reported.withColumn("features", vector("text")))
        scored = curve.setPredictionCol("score").transform(predicted.drop("prediction"))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
