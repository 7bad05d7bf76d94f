"""The Merkle manifest against a plain version that hashes lists in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from retailstar.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string, row string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    values = (doc_id, source, lang, n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(nodes):
    """The top of a list of nodes, and for each the siblings (before, after) on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i - i % 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        at = [i // 8 for i in at]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_check(data):
    """Sorted (doc_id, leaf, subroot, root, proof, folded root, verified) of every row."""
    parts = {}
    for row in sorted(data, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:5]))):
        parts.setdefault(row[2], []).append(row)
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [grow([leaf_of(*row[:5]) for row in parts[lang]]) for lang in order]
    root, tops = grow([top for top, _ in trees])
    found = []
    for lang, (subroot, paths), above in zip(order, trees, tops, strict=True):
        for row, path in zip(parts[lang], paths, strict=True):
            node = leaf_of(*row[:4], row[5])
            for before, after in path + above:
                node = digest(before, node, after)
            proof = digest(*[before + after for before, after in path + above])
            found.append((row[0], leaf_of(*row[:5]), subroot, root, proof, node, node == root))
    return sorted(found, key=str)


def document(i, lang, text, received=None):
    return (i, "web", lang, len(text or ""), text, text if received is None else received, "t", "r")


# Made up: short texts, some of which arrive changed.
MANY = [document(i, "en", f"Text {i}", f"text {i}" if i % 5 == 0 else None) for i in range(1, 1200)]
SEVERAL = [document(i, lang, "é 😀") for lang, n in (("de", 8), ("fr", 9), ("", 1), ("Ü", 65)) for i in range(n)]
ODD = [
    document(7, None, None),
    document(8, None, ""),
    (None, None, None, None, None, "", None, None),
    document(9, "en", "x" * 100_000),
    document(9, "en", "same id"),
    document(9, "en", "same id"),
]


@pytest.mark.parametrize("data", [MANY + SEVERAL + ODD, SEVERAL, ODD[:1], MANY[:2]])
def test_manifest_equals_a_plain_one(spark, data):
    checked = merkle.checked_copies(spark.createDataFrame(data, DOCS).repartition(5))
    assert sorted((tuple(row) for row in checked.collect()), key=str) == plain_check(data)


def test_an_empty_table_has_no_proofs(spark):
    assert merkle.checked_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_a_row_that_moved_to_another_part_is_noticed(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2], digest(str(i))) for i in range(40)], "id long, part string, leaf string")
    proofs = merkle.merkle_proofs(rows, "part", "id", "leaf")
    swapped = F.when(F.col("id") == 3, digest("4")).otherwise(F.col("leaf"))
    bad = proofs.filter(merkle.folded(swapped, F.col("path")) != F.col("root"))
    assert [row.id for row in bad.collect()] == [3]
