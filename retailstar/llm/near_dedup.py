"""Near-duplicate documents, by SetSketch registers and a check on full sets.

A document is the set of its five-word shingles. Each register of its sketch
holds the least of exponentially distributed hashes of the shingles, cut down
to a step of an exponential scale. Sketches of similar sets agree in many
registers. So:

1. Documents with equal sets are one *text*, and only texts go on.
2. Texts that agree in a whole band of registers share a bucket. In a small
   bucket all pairs are candidates. In a large one, such as a template's with
   thousands of edited copies, each text is paired with the bucket's hub: the
   text that shares the most buckets with others, which is nearest to what the
   copies were made from.
3. The likelihood of the register pairs says which candidates can reach the
   wanted similarity. Those are compared on their full sets.
4. Links join texts into components. In a large bucket, a text outside the
   hub's component may still be similar to other members, so it is compared
   with all that are in another component than its own. Buckets with the same
   hub are one family, in which a text is present once. Families are compared in
   blocks of texts, which give out only the links that join two components:
   fewer than they have texts, however many pairs are similar.
5. All links together give the final components, labelled by their smallest
   doc_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.staging import Staging
from retailstar.llm.word_hash import NOT_SPACE, run_hashes, word_hashes

SHINGLE_WORDS = 5
#: Least percentage of shingles that linked documents have in common.
SIMILAR_PERCENT = 85
#: A pair of that similarity shares no band with probability 2e-13.
BANDS = 40
BAND_REGISTERS = 4
#: Up to this many texts, all pairs of a bucket are compared at once. In larger
#: ones, those that the hub's links leave open are compared afterwards.
SMALL_BUCKET = 16
#: Texts and shingles on each side of a block, in which a family's texts are compared.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 500_000

#: Base of the registers' scale, their rate and their largest value.
BASE, RATE, TOP = 1.02, 20.0, 2**16 - 2
#: Similarity that a pair must reach by its registers to be compared in full: a
#: truly similar pair falls this low with probability under 1e-5.
LIKELY = SIMILAR_PERCENT / 100 - 0.15

_REGISTERS = BANDS * BAND_REGISTERS
# Odd multipliers, one per register.
_SEEDS = np.random.default_rng(20240611).integers(0, 2**63, _REGISTERS, np.uint64) | np.uint64(1)
_PLACE = ["hub", "x", "y", "id", "component", "seeks"]
_PROFILE = (
    T.StructType()
    .add("n_shingles", T.LongType())
    .add("shingles_hash", T.StringType())
    .add("registers", T.BinaryType())
)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word runs, or of all its words if fewer."""
    words = word_hashes(text, NOT_SPACE)
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, max(len(words), 1))))


def sketch(found: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set that isn't empty."""
    least = np.full(_REGISTERS, np.uint64(2**64 - 1))
    for start in range(0, len(found), 4096):  # bounds the memory for long texts
        hashes = found[start : start + 4096, None] * _SEEDS
        least = np.minimum(least, (hashes ^ (hashes >> np.uint64(32))).min(axis=0))
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def reaches(
    left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, similarity: float
) -> np.ndarray:
    """Whether the most likely similarity of sketched sets is at least the given one.

    Sketches are rows, and each row of one side belongs to the same row of the
    other, or to a single one. The log-likelihood of the registers' order is
    concave in the similarity, so its slope there decides.
    """
    u, v = n_left / (n_left + n_right), n_right / (n_left + n_right)
    possible = similarity <= np.minimum(u / v, v / u)  # else the sizes alone rule it out
    counts = [np.count_nonzero(left > right, axis=-1), np.count_nonzero(left < right, axis=-1)]
    scale = (BASE - 1) / BASE
    more, less = 1 - (u - v * similarity) * scale, 1 - (v - u * similarity) * scale
    chances = [-np.log(more) / np.log(BASE), -np.log(less) / np.log(BASE)]
    slopes = [-v * scale / more / np.log(BASE), -u * scale / less / np.log(BASE)]
    slope = -(_REGISTERS - sum(counts)) * sum(slopes) / np.maximum(1 - sum(chances), 1e-12)
    slope += sum(n * s / np.maximum(p, 1e-12) for n, s, p in zip(counts, slopes, chances, strict=True))
    return possible & (slope >= 0)


def _sketches(registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Sketches as the rows of a matrix."""
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(-1, _REGISTERS)


@F.arrow_udf(_PROFILE)
def _profile(texts: pa.Array) -> pa.Array:
    sets = [shingles(text) for text in texts.to_pylist()]
    return pa.StructArray.from_arrays(
        [
            pa.array([len(found) for found in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_hexdigest(found.tobytes()) for found in sets], pa.string()),
            pa.array([sketch(x).tobytes() if len(x) else None for x in sets], pa.binary()),
        ],
        _PROFILE.names,
    )


@F.arrow_udf(T.ArrayType(T.LongType()))
def _buckets(registers: pa.Array) -> pa.Array:
    width = 2 * BAND_REGISTERS
    rows = [
        [xxhash.xxh64_intdigest(x[k : k + width], k) - 2**63 for k in range(0, len(x), width)]
        for x in registers.to_pylist()
    ]
    return pa.array(rows, pa.list_(pa.int64()))


@F.arrow_udf(T.BooleanType())
def _likely(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
    sizes = (n.to_numpy(zero_copy_only=False) for n in (n_left, n_right))
    return pa.array(reaches(_sketches(left), _sketches(right), *sizes, LIKELY), pa.bool_())


def _likely_members(block: pa.Table) -> pa.Table:
    """The rows of a block with a likely partner in another component."""
    sketches = _sketches(block["registers"])
    groups, sizes, role = (block[name].to_numpy() for name in ("component", "n_shingles", "seeks"))
    members, partnered = np.flatnonzero(~role), np.zeros(len(role), np.bool_)
    for i in np.flatnonzero(role):
        open_ = members[groups[members] != groups[i]]
        near = open_[reaches(sketches[i], sketches[open_], sizes[i], sizes[open_], LIKELY)]
        partnered[near] = True
        partnered[i] = len(near) > 0
    return block.filter(pa.array(partnered)).select(_PLACE)


def joining_links(
    ids: np.ndarray, groups: np.ndarray, seeks: np.ndarray, sets: list[np.ndarray]
) -> list[tuple[int, int]]:
    """Links between similar sets of different groups, as few as join those groups.

    Sets that seek are compared with those that don't.
    """
    members, groups, links = np.flatnonzero(~seeks), groups.copy(), []
    if not len(members):
        return links
    sizes = np.array([len(found) for found in sets])
    known, place = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
    starts = np.cumsum(sizes[members]) - sizes[members]
    for i in np.flatnonzero(seeks):
        sought = np.isin(known, sets[i], assume_unique=True)
        common = np.add.reduceat(sought[place], starts, dtype=np.int64)
        similar = 100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes[members] - common)
        for j in members[similar]:
            if groups[i] != groups[j]:
                groups[groups == groups[j]] = groups[i]
                links.append((int(ids[i]), int(ids[j])))
    return links


def _joining_in_block(block: pa.Table) -> pa.Table:
    sets = [np.frombuffer(found, np.uint64) for found in block["set"].to_pylist()]
    links = joining_links(*(block[name].to_numpy() for name in ("id", "component", "seeks")), sets)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


@F.arrow_udf(T.BinaryType())
def _shingle_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(text).tobytes() for text in texts.to_pylist()], pa.binary())


@F.arrow_udf(T.BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        common = len(np.intersect1d(a, b, assume_unique=True))
        found.append(100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common))
    return pa.array(found, pa.bool_())


def _shared_buckets(staging: Staging, texts: DataFrame) -> DataFrame:
    """Buckets of two texts and more: bucket, id of each text, size."""
    members = staging.write(
        texts.select(F.col("text_id").alias("id"), F.explode(_buckets("registers")).alias("bucket")),
        "members",
    )
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = staging.write(members.join(sizes, "bucket"), "shared")
    staging.drop("members")
    return shared


def _families(shared: DataFrame) -> DataFrame:
    """The texts that share a large bucket with its hub: hub and id, the hub's own included."""
    large = shared.filter(F.col("size") > SMALL_BUCKET)
    centrality = shared.groupBy("id").agg(F.sum("size").alias("centrality"))
    hubs = (
        large.join(centrality, "id")
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", (-F.col("id")).alias("first"))).alias("hub"))
        .select("bucket", (-F.col("hub.first")).alias("hub"))
    )
    return large.join(hubs, "bucket").select("hub", "id").distinct()


def _candidates(shared: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs (a, b) of small buckets, and of large ones' hubs, each once, with a < b."""
    small = shared.filter(F.col("size") <= SMALL_BUCKET).select("bucket", "id")
    pairs = (
        small.withColumnRenamed("id", "a")
        .join(small.withColumnRenamed("id", "b"), "bucket")
        .filter("a < b")
        .select("a", "b")
    )
    stars = families.filter("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    return pairs.union(stars).distinct()


def _open_links(
    staging: Staging, docs: DataFrame, families: DataFrame, labels: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Links (a, b) that join components of the texts of a family.

    One of the two texts at least is outside the component of the family's hub.
    """
    homes = labels.select(F.col("id").alias("hub"), F.col("component").alias("home"))
    texts = sketches.withColumnRenamed("text_id", "id")
    standing = texts.select("id", "n_shingles").join(labels, "id", "left")
    placed = staging.write(
        families.join(standing, "id")
        .withColumn("component", F.coalesce("component", "id"))
        .join(homes, "hub", "left")
        .withColumn("outside", F.col("component") != F.coalesce("home", "hub"))
        .drop("home"),
        "placed",
    )
    # A block is one part of the outsiders and one part of all members.
    parts = [
        F.greatest(F.ceil(F.count(n) / BLOCK_TEXTS), F.ceil(F.sum(n) / BLOCK_SHINGLES))
        for n in (F.when(F.col("outside"), F.col("n_shingles")), F.col("n_shingles"))
    ]
    split = placed.groupBy("hub").agg(parts[0].alias("n_x"), parts[1].alias("n_y")).filter("n_x > 0")
    rows = placed.join(split, "hub")
    own = [F.pmod(F.xxhash64("id"), n) for n in ("n_x", "n_y")]
    every = [F.sequence(F.lit(0).cast("long"), F.col(n) - 1) for n in ("n_x", "n_y")]
    seeking = rows.filter("outside").select("*", own[0].alias("x"), F.explode(every[1]).alias("y"))
    sought = rows.select("*", F.explode(every[0]).alias("x"), own[1].alias("y"))
    partnered = staging.write(
        seeking.withColumn("seeks", F.lit(True))
        .union(sought.select(seeking.columns).withColumn("seeks", F.lit(False)))
        .select(_PLACE)
        .join(texts, "id")
        .groupBy("hub", "x", "y")
        .applyInArrow(_likely_members, "hub long, x long, y long, id long, component long, seeks boolean"),
        "partnered",
    )
    sets = _sets_of(staging, docs, partnered.select(F.col("id").alias("text_id")), "open")
    return (
        partnered.join(sets.withColumnRenamed("text_id", "id"), "id")
        .groupBy("hub", "x", "y")
        .applyInArrow(_joining_in_block, "a long, b long")
    )


def _of_pair(pairs: DataFrame, table: DataFrame, side: str) -> DataFrame:
    """Add the columns of ``table`` (text_id, ...) for one side of each pair."""
    renamed = [F.col(c).alias(side if c == "text_id" else f"{side}_{c}") for c in table.columns]
    return pairs.join(table.select(renamed), side)


def _sets_of(staging: Staging, docs: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """The full sets of some texts, which may be listed repeatedly: text_id and set."""
    # Written first: Spark then knows how few ids these are, and need not shuffle the texts.
    compared = staging.write(texts.distinct(), f"{name}-compared")
    return staging.write(
        docs.join(compared, docs["doc_id"] == compared["text_id"], "left_semi")
        .select(F.col("doc_id").alias("text_id"), _shingle_bytes("text").alias("set"))
        .dropDuplicates(["text_id"]),
        f"{name}-sets",
    )


def _links(staging: Staging, docs: DataFrame, likely: DataFrame) -> DataFrame:
    """Those of the likely pairs (a, b) of texts whose full sets are similar enough."""
    likely = staging.write(likely, "likely")
    sets = _sets_of(staging, docs, likely.select(F.explode(F.array("a", "b")).alias("text_id")), "likely")
    links = _of_pair(_of_pair(likely, sets, "a"), sets, "b").filter(_similar("a_set", "b_set"))
    links = staging.write(links.select("a", "b"), "links")
    staging.drop("likely-sets")
    return links


def _text_components(staging: Staging, docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The component of every text that has links: id and component."""
    sketches = texts.select("text_id", "n_shingles", "registers")
    shared = _shared_buckets(staging, texts)
    families = staging.write(_families(shared), "families")
    pairs = _of_pair(_of_pair(_candidates(shared, families), sketches, "a"), sketches, "b")
    likely = pairs.filter(_likely("a_registers", "b_registers", "a_n_shingles", "b_n_shingles"))
    links = _links(staging, docs, likely.select("a", "b"))
    labels = components(staging, links, "first")
    further = staging.write(_open_links(staging, docs, families, labels, sketches), "further")
    staging.drop("open-sets")
    return labels if further.isEmpty() else components(staging, links.union(further), "all")


def components(staging: Staging, links: DataFrame, name: str) -> DataFrame:
    """The smallest id that each linked id can reach: id and component.

    Every round takes the least label among neighbours, then the label of that
    label, so long chains need few rounds. It ends when no label changes.
    """
    edges = links.union(links.select("b", "a")).toDF("id", "other")
    labels = staging.write(
        edges.groupBy("id").agg(F.min("other").alias("other")).select(
            "id", F.least("id", "other").alias("component")
        ),
        f"{name}-labels-0",
    )
    turn = 0
    while True:
        turn += 1
        around = (
            edges.join(labels.select(F.col("id").alias("other"), "component"), "other")
            .groupBy("id")
            .agg(F.min("component").alias("around"))
        )
        lower = labels.join(around, "id").select(
            "id", F.col("component").alias("was"), F.least("component", "around").alias("via")
        )
        further = labels.select(F.col("id").alias("via"), F.col("component").alias("further"))
        moved = staging.write(
            lower.join(further, "via").select("id", "was", F.least("via", "further").alias("component")),
            f"{name}-labels-{turn}",
        )
        labels = moved.select("id", "component")
        if moved.filter("component != was").isEmpty():
            return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of near-duplicates of every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, its own included) and kept (whether that is its own). Texts
    without words, null ones among them, are linked with nothing. Rows that
    share a doc_id should share their text; a null doc_id is never linked.
    """
    staging = Staging(docs.sparkSession, "near-dedup")
    profiles = staging.write(
        docs.select("doc_id", _profile("text").alias("profile")).select("doc_id", "profile.*"), "profiles"
    )
    filled = profiles.filter("n_shingles > 0 and doc_id is not null")
    firsts = filled.groupBy("shingles_hash").agg(F.min("doc_id").alias("text_id"))
    texts = staging.write(
        filled.withColumnRenamed("doc_id", "text_id")
        .join(firsts, ["shingles_hash", "text_id"])
        .dropDuplicates(["text_id"]),
        "texts",
    )
    labels = _text_components(staging, docs, texts).withColumnRenamed("id", "text_id")
    groups = texts.join(labels, "text_id", "left").select(
        "shingles_hash", F.coalesce("component", "text_id").alias("component_id")
    )
    component: Column = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return (
        profiles.select("doc_id", "n_shingles", "shingles_hash")
        .join(groups, "shingles_hash", "left")
        .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component of near-duplicates, with all its columns."""
    dropped = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
