"""Spelling variants: frequent words one edit apart, and the form each belongs to.

Two words are near if one inserted, deleted or replaced character turns one
into the other. That holds exactly if the start and the end that they have in
common add up to the longer length, less one.

Only words with most of their characters in common can be near. With the longer
length cut into thirds, the first difference lies in one of them, and the
characters outside that third are equal. So words meet in groups of equal
characters there. A group is compared densely: the words are rows of padded
matrices of code points, and blocks of rows are compared pair by pair. Large
groups spread their pairs of blocks over many tasks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.staging import Staging

MIN_LETTERS = 6
MIN_OCCURRENCES = 5
#: How much more frequent the form of a variant must be.
FORM_RATIO = 5
#: Parts of a word in which the first difference can lie.
PARTS = 3
#: Characters on each side of a dense comparison.
BLOCK_CHARS = 8_000
#: Characters of the words that one task compares at a time.
TASK_CHARS = 1_000_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000

_LONG_RUN = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}")
_NEAR = "word string, n_near long, near struct<order: long, word: string>"


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of the long words of a partition's texts, A-Z in lower case."""
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        words, n = pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())
        counts.clear()
        return pa.RecordBatch.from_arrays([words, n], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            lower = (text.as_py() or "").encode().lower().decode()  # bytes: only A-Z change
            counts.update(map(re.Match.group, _LONG_RUN.finditer(lower)))
            if len(counts) > COUNTED_WORDS:
                yield counted()
    yield counted()


def frequent_words(docs: DataFrame) -> DataFrame:
    """Words of at least six letters that occur five times or more: word and n."""
    return (
        docs.select("text")
        .mapInArrow(_count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= MIN_OCCURRENCES)
    )


def _bounds(longer: int | Column, ceil: Callable) -> list:
    """Where each part of a word of the longer length starts, and the word's end."""
    return [ceil(longer * k / PARTS) for k in range(PARTS + 1)]


def _groups(words: DataFrame) -> DataFrame:
    """The groups in which words can meet near ones: word, n, longer, part, group.

    The longer length of a pair is a word's own, or one more.
    """
    longer = F.col("longer")
    bounds = _bounds(longer, F.ceil)
    keys = [
        F.struct(
            F.lit(k).alias("part"),
            F.xxhash64(
                longer,
                F.lit(k),
                F.substring("word", F.lit(1), bounds[k]),
                F.right("word", longer - bounds[k + 1]),
            ).alias("group"),
        )
        for k in range(PARTS)
    ]
    return words.select(
        "word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    ).select("*", F.inline(F.array(*keys)))


def _tiles(groups: DataFrame) -> DataFrame:
    """Split groups into tiles, pairs of blocks, which tasks can compare on their own.

    A small group is one block and one tile. In the tile of two different
    blocks, ``side`` tells them apart; a block compared with itself has side 0.
    """
    blocks = F.ceil(F.col("size") * F.col("longer") / BLOCK_CHARS)
    sizes = groups.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    placed = (
        groups.join(sizes, "group")
        .withColumn("blocks", F.least(blocks, "size"))
        .withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    )
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    tile = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    return placed.select("word", "n", "longer", "part", tile.alias("tile"), side.alias("side"))


def code_points(words: list[str], width: int) -> np.ndarray:
    """Words as rows of code points, padded with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def shared_starts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many leading code points each row of one matrix shares with each of another.

    Equal rows count as sharing none.
    """
    return (left[:, None, :] != right[None, :, :]).argmax(axis=2)


def _near_in_task(rows: pa.Table) -> pa.Table:
    """The near words that each row meets in its tile: their number and the most frequent one."""
    words, n = rows["word"].to_pylist(), rows["n"].to_pylist()
    tile, longer, part, side = (rows[c].to_numpy() for c in ("tile", "longer", "part", "side"))
    by_frequency = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[by_frequency] = np.arange(len(words))
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    order = np.lexsort((side, tile, part, longer))
    lengths = np.array([len(word) for word in words])
    for width in np.unique(longer).tolist():
        bounds = _bounds(width, math.ceil)
        members = order[longer[order] == width]
        forward = code_points([words[i] for i in members], width)
        backward = code_points([words[i][::-1] for i in members], width)
        full = lengths[members] == width
        changes = np.diff(tile[members]) != 0
        changes |= np.diff(part[members]) != 0
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(members)]
        for first, last in zip(edges, edges[1:], strict=False):
            if last - first == 1:
                continue
            middle = first + np.searchsorted(side[members[first:last]], 2)
            # Two blocks meet, or one meets itself.
            two = side[members[first]] > 0
            left, right = (slice(first, middle), slice(middle, last)) if two else (slice(first, last),) * 2
            if left.start == left.stop or right.start == right.stop:
                continue
            start = shared_starts(forward[left], forward[right])
            near = start + shared_starts(backward[left], backward[right]) >= width - 1
            near &= full[left][:, None] | full[right][None, :]
            # Each pair counts in the one group that its first difference belongs to.
            k = part[members[first]]
            near &= (start >= bounds[k]) & (start < bounds[k + 1])
            i, j = np.nonzero(near)
            i, j = members[left][i], members[right][j]
            for one, other in ((i, j), (j, i)) if two else ((i, j),):
                np.add.at(n_near, one, 1)
                np.minimum.at(best, one, rank[other])
    found = np.flatnonzero(n_near)
    nearest = [by_frequency[r] for r in best[found]]
    return pa.table(
        {
            "word": pa.array([words[i] for i in found], pa.string()),
            "n_near": n_near[found],
            "near": pa.StructArray.from_arrays(
                [pa.array([-n[i] for i in nearest], pa.int64()), pa.array([words[i] for i in nearest], pa.string())],
                ["order", "word"],
            ),
        }
    )


def near_words(staging: Staging, words: DataFrame) -> DataFrame:
    """Words that have near ones: word, n_near (how many) and near, the most frequent.

    ``near`` is a struct of minus its occurrences and the word; of equally
    frequent words it is the first in code-point order.
    """
    tiles = staging.write(_tiles(_groups(words)), "tiles")
    chars = tiles.agg(F.sum("longer")).first()[0] or 0
    return (
        tiles.groupBy(F.pmod("tile", F.lit(chars // TASK_CHARS + 1)).alias("task"))
        .applyInArrow(_near_in_task, _NEAR)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    )


def _roots(staging: Staging, forms: DataFrame) -> DataFrame:
    """The last form that each variant leads to: word and root.

    Every turn doubles the steps taken. Forms are ever more frequent, so there
    are no circles.
    """
    turn, roots = 0, staging.write(forms.select("word", F.col("form").alias("root")), "roots-0")
    while True:
        turn += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staging.write(roots.join(further, "root", "left"), f"roots-{turn}")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.filter("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of ``docs`` (text, ...) and the forms they are variants of.

    Words are maximal runs of Latin letters, with A-Z in lower case. Returns
    word, n (occurrences), n_near (near words), form (the most frequent near
    word, if at least five times as frequent; else null), form_n (its
    occurrences) and root (where the forms of forms end; the word itself if it
    has none). A null text has no words.
    """
    staging = Staging(docs.sparkSession, "spelling")
    words = staging.write(frequent_words(docs), "words")
    is_variant = -F.col("near.order") >= FORM_RATIO * F.col("n")
    known = staging.write(
        words.join(near_words(staging, words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("near.word")).alias("form"),
            F.when(is_variant, -F.col("near.order")).alias("form_n"),
        ),
        "known",
    )
    roots = _roots(staging, known.filter("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
