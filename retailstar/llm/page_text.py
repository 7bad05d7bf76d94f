"""Main text of web pages, by comparing each page with its neighbours on the host.

Pages of a host are ordered by URL path, and each page is compared with the
pages before and after it. Lines that it shares with both, in the same order,
are the site's furniture and are deleted. Markup helps twice: menus, adverts
and the like are left out before, and paragraphs of a marked article are kept
whatever the neighbours say, since articles quote each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.page_lines import page_lines, shared_lines
from retailstar.llm.staging import Staging

#: Neighbours that share more than this part of their text are copies of one
#: article, and tell nothing about the site's furniture.
COPY_SHARE = 0.5

_LINES = (
    T.StructType()
    .add("hashes", T.ArrayType(T.LongType()))
    .add("lengths", T.ArrayType(T.IntegerType()))
    .add("open", T.ArrayType(T.IntegerType()))
)


@F.arrow_udf(_LINES)
def _outline(pages: pa.Array) -> pa.Array:
    """Hash and length of each line, and the places of lines that may be deleted."""
    rows = [page_lines(page) for page in pages.to_pylist()]
    hashes = [[xxhash.xxh64_intdigest(x.text) - 2**63 for x in lines] for lines in rows]
    lengths = [[len(x.text) for x in lines] for lines in rows]
    places = [[i for i, x in enumerate(lines) if not x.settled] for lines in rows]
    return pa.StructArray.from_arrays(
        [
            pa.array(hashes, pa.list_(pa.int64())),
            pa.array(lengths, pa.list_(pa.int32())),
            pa.array(places, pa.list_(pa.int32())),
        ],
        ["hashes", "lengths", "open"],
    )


def furniture(page: dict, neighbours: list[dict]) -> list[int]:
    """Places of the lines that a page shares with all neighbours that aren't copies of it."""
    places = set(page["open"])
    compared = False
    for other in neighbours if places else ():
        shared = shared_lines(page["hashes"], other["hashes"])
        length = sum(page["lengths"][i] for i in shared)
        if length <= COPY_SHARE * min(sum(page["lengths"]), sum(other["lengths"])):
            places &= set(shared)
            compared = True
    return sorted(places) if compared else []


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _furniture(pages: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
    rows = zip(pages.to_pylist(), before.to_pylist(), after.to_pylist(), strict=True)
    found = [furniture(page, [x for x in others if x]) for page, *others in rows]
    return pa.array(found, pa.list_(pa.int32()))


@F.arrow_udf(T.StringType())
def _text_without(pages: pa.Array, deleted: pa.Array) -> pa.Array:
    texts = []
    for page, places in zip(pages.to_pylist(), deleted.to_pylist(), strict=True):
        gone = set(places or ())
        texts.append(" ".join(x.text for i, x in enumerate(page_lines(page)) if i not in gone))
    return pa.array(texts, pa.string())


def _numbered(staging: Staging, outlines: DataFrame) -> DataFrame:
    """Outlines sorted by host and path and numbered without gaps, in many partitions."""
    # Written before sorting, which reads its input twice.
    rows = staging.write(
        staging.write(outlines, "unsorted")
        .repartitionByRange("host", "path", "page_id", "html_hash")
        .sortWithinPartitions("host", "path", "page_id", "html_hash")
        .withColumn("row", F.monotonically_increasing_id()),
        "outlines",
    ).withColumn("part", F.shiftright("row", 33))
    sizes = rows.groupBy("part").count().orderBy("part").collect()  # a number per partition
    first = np.cumsum([0, *(size["count"] for size in sizes)])
    offsets = [(size["part"], int(n)) for size, n in zip(sizes, first, strict=False)]
    starts = staging.spark.createDataFrame(offsets, "part long, first long")
    place = F.col("first") + F.col("row") - F.shiftleft("part", 33)
    return rows.join(F.broadcast(starts), "part").withColumn("place", place)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html, ...).

    Returns page_id, url, text and n_chars. A null or empty page has an empty
    text. A page without a URL, or alone on its host, is compared with none.
    """
    staging = Staging(pages.sparkSession, "page-text")
    keyed = pages.select("page_id", "url", "html", F.xxhash64("html").alias("html_hash"))
    address = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    outlines = keyed.select(
        "page_id",
        "html_hash",
        F.lower(F.regexp_extract("url", address, 1)).alias("host"),
        F.regexp_extract("url", address, 2).alias("path"),
        _outline("html").alias("lines"),
    )
    rows = _numbered(staging, outlines.filter("host != '' and size(lines.hashes) > 0"))
    other = rows.select("host", "place", "lines")
    before = other.select("host", (F.col("place") + 1).alias("place"), F.col("lines").alias("before"))
    after = other.select("host", (F.col("place") - 1).alias("place"), F.col("lines").alias("after"))
    deleted = staging.write(
        rows.filter(F.size("lines.open") > 0)
        .join(before, ["host", "place"], "left")
        .join(after, ["host", "place"], "left")
        .select("page_id", "html_hash", _furniture("lines", "before", "after").alias("deleted"))
        .dropDuplicates(["page_id", "html_hash"]),
        "deleted",
    ).filter(F.size("deleted") > 0)
    same_page = F.col("p.page_id").eqNullSafe(F.col("d.page_id")) & (
        F.col("p.html_hash") == F.col("d.html_hash")
    )
    return (
        keyed.alias("p")
        .join(deleted.alias("d"), same_page, "left")
        .select("p.page_id", "url", _text_without("html", "deleted").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
