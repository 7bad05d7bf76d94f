"""Merkle manifest of a table: one root digest, and a proof for every row.

Each row's digest is a leaf. The leaves of one part of the table (a language,
say) are ordered by key, and every eight consecutive nodes are hashed into
their parent until one is left, the part's subroot. The subroots form a tree of
their own, whose top is the root. A row's proof holds the siblings met on the
way up: whoever has the root can check a row without the rest of the table.

Nodes are worked on in aligned blocks of 512. A block keeps each of its levels
as one string of hex digests, so parents are hashes of fixed-width substrings,
and siblings are the substrings to the left and right of a node. The tops of
all blocks are the nodes of the next round, which is 512 times smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.staging import Staging

#: Nodes hashed into one parent, and the levels that a block holds.
FAN = 8
BLOCK_LEVELS = 3
_BLOCK = FAN**BLOCK_LEVELS
_HEX = 64  # characters of a digest
_PATH = "array<struct<before: string, after: string>>"

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else byte count, ``:`` and the value."""
    values = [column.cast("string") for column in columns]
    fields = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return F.sha2(F.concat(*[F.coalesce(field, F.lit("-")) for field in fields]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to when hashed with its siblings, level by level."""
    return F.aggregate(
        path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256)
    )


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root, left to right."""
    siblings = F.transform(path, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _numbered(staging: Staging, nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each node's position in its tree, in the given order, and the tree's size.

    Nodes are sorted by ranges; the counts of each range then give the positions.
    """
    placed = staging.write(
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("range", F.shiftright("place", 33)),
        name,
    )
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = ranges.select(
        "tree",
        "range",
        (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return placed.join(starts, ["tree", "range"]).withColumn("position", F.col("place") + F.col("shift"))


def _parents(level: Column) -> Column:
    """The level above: digests of every eight digests, as one string."""
    width = FAN * _HEX
    starts = F.sequence(F.lit(1), F.length(level), F.lit(width))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i, F.lit(width)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of consecutive nodes with their levels; a tree of one node has no further levels.

    ``size`` counts the nodes of the whole tree, so a short last block rises as
    high as its neighbours.
    """
    blocks = (
        nodes.groupBy("tree", F.floor(F.col("position") / _BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "node", "row"))).alias("nodes"), F.max("size").alias("size"))
        .select("tree", "block", "size", "nodes.row", F.array_join("nodes.node", "").alias("level_0"))
    )
    for k in range(BLOCK_LEVELS):
        above = F.when(F.col("size") > FAN**k, _parents(F.col(f"level_{k}")))
        blocks = blocks.withColumn(f"level_{k + 1}", above)
    return blocks


def _grown(staging: Staging, nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All rounds of blocks above the nodes, and the top of every tree."""
    rounds: list[DataFrame] = []
    while True:
        blocks = staging.write(_blocks(nodes), f"{name}-{len(rounds)}")
        rounds.append(blocks)
        nodes = blocks.select(
            "tree",
            F.col("block").alias("position"),
            F.ceil(F.col("size") / _BLOCK).alias("size"),
            F.coalesce(*[f"level_{k}" for k in range(BLOCK_LEVELS, -1, -1)]).alias("node"),
            F.lit(None).cast("string").alias("row"),
        )
        if nodes.filter("size > 1").isEmpty():
            return rounds, nodes.select("tree", "position", "node")


def _steps(index: Column) -> Column:
    """The siblings of a block's node on each level of the block."""
    steps = []
    for k in range(BLOCK_LEVELS):
        node = F.floor(index / FAN**k).cast("int")
        within, level = node % FAN, F.col(f"level_{k}")
        before = F.substring(level, (node - within) * _HEX + 1, within * _HEX)
        after = F.substring(level, (node + 1) * _HEX + 1, (FAN - 1 - within) * _HEX)
        steps.append(F.when(F.col(f"level_{k + 1}").isNotNull(), F.struct(before.alias("before"), after.alias("after"))))
    return F.array_compact(F.array(*steps))


def _with_paths(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The rows of the first round with their whole paths.

    ``tops`` has tree, position, path and further columns, which every row of the tree gets.
    """
    above = tops
    for blocks in reversed(rounds):
        given = [c for c in above.columns if c not in ("tree", "position", "path")]
        above = (
            blocks.join(above.withColumnRenamed("position", "block"), ["tree", "block"])
            .select("*", F.posexplode("row").alias("index", "found"))
            .select(
                "tree",
                (F.col("block") * _BLOCK + F.col("index")).alias("position"),
                F.concat(_steps(F.col("index")), "path").alias("path"),
                F.substring("level_0", F.col("index") * _HEX + 1, F.lit(_HEX)).alias("node"),
                F.col("found").alias("row"),
                *given,
            )
        )
        if blocks is not rounds[0]:
            above = above.drop("node", "row")
    return above


def merkle_proofs(rows: DataFrame, part: str, key: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row, the leaf of a tree.

    ``rows`` should be narrow: digests and keys, not texts. Trees are the parts
    (a null part comes first, the others in byte order), their leaves ordered by
    key, null first, and rows of equal keys by digest. ``path`` lists the
    siblings before and after the row's node on each level, lowest first. A
    table of one row has an empty path and its leaf as root.
    """
    staging = Staging(rows.sparkSession, "merkle")
    leaves = staging.write(
        rows.select(
            F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("tree"),
            F.col(key).alias("key"),
            F.col(leaf).alias("node"),
            F.monotonically_increasing_id().alias("tie"),  # spreads repeated rows over ranges
            F.struct(*rows.columns).alias("row"),
        ),
        "leaves",
    )
    rounds, subroots = _grown(staging, _numbered(staging, leaves, ["key", "node", "tie"], "ordered"), "part")
    parts = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "node")
    top_rounds, top = _grown(staging, _numbered(staging, parts, ["row"], "parts"), "top")
    roots = top.select("tree", "position", F.array().cast(_PATH).alias("path"), F.col("node").alias("root"))
    tops = _with_paths(top_rounds, roots).select(
        F.col("row").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("node").alias("subroot"), "root"
    )
    return _with_paths(rounds, tops).select("row.*", "subroot", "root", "path")


def checked_copies(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check the received copy of every document's text against the manifest of the originals.

    ``docs`` has the columns of documents, and the text that was received.
    Returns doc_id, leaf, subroot, root, proof_sha256 (the digest of the row's
    siblings), folded_root (what the received row leads to) and verified. Nulls
    differ from empty texts. Repeated rows are leaves of their own.
    """
    columns = [F.col(name) for name in DOCUMENT_COLUMNS]
    digests = docs.select(
        "doc_id",
        "lang",
        row_digest(*columns).alias("leaf"),
        row_digest(*columns[:-1], F.col(received)).alias("received_leaf"),
    )
    proofs = merkle_proofs(digests, "lang", "doc_id", "leaf")
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("received_leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
