"""Licences of texts, recognised by the digest of their canonical wording.

A text is brought to one form (case, punctuation, copyright lines, spellings),
hashed whole, and joined to the digests of known licence texts. Documents often
carry a licence as one line of their own, so each line is looked up as a text
too. A licence quoted in the middle of a line, or broken over several lines of
a longer document, is not reported. Nor is a licence broken into other lines if
one of them then starts with a copyright notice that it quotes as an example.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.staging import Staging

#: Spellings that mean the same in a licence: what is found, what it becomes.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("acknowledgement", "acknowledgment"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("non-commercial", "noncommercial"),
    ("share-alike", "sharealike"),
    ("copyright owner", "copyright holder"),
    ("https://", "http://"),
    ("creative commons", "cc"),
    ("version ", "v"),
    ("&", "and"),
)

#: Names under which licences are referred to, by SPDX identifier.
LICENCE_NAMES = (
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
)

#: How a notice introduces the name of a licence.
NOTICES = (
    "{}",
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    'Licensed under {} (the "License");',
)

#: Full texts of short licences, by SPDX identifier; longer ones are files of the folder ``licences``.
LICENCE_TEXTS = (
    (
        "MIT",
        """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    ),
    (
        "ISC",
        """ISC License

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    ),
)


#: A line that states a copyright, with its year or sign. Other lines may start with the
#: word, or with a "(c)" that numbers a clause, wherever a text is broken into lines.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n©(]*(?:copyright\b(?=[^\p{L}\n]*(?:\d{4}|\(c\)|©)|[^\n]*\d{4}\W*$)|©|\(c\)(?=[^\n]*\d{4}))[^\n]*$"
)


def canonical_lines(text: Column) -> Column:
    """The text in canonical wording, one line for each line of the text.

    Lines that only state a copyright become empty.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, _COPYRIGHT_LINE, "")
    for found, becomes in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(found), F.lit(becomes))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def canonical_digests(text: Column) -> Column:
    """Digests of the canonical text as a whole and of each of its lines."""
    lines = F.split(canonical_lines(text), "\n")
    whole = F.regexp_replace(F.array_join(lines, " "), " +", " ")
    for found, becomes in EQUIVALENT_SPELLINGS:
        if " " in found:  # it may have been broken over two lines
            whole = F.replace(whole, F.lit(found), F.lit(becomes))
    texts = F.array_distinct(F.transform(F.concat(F.array(whole), lines), lambda x: F.trim(x)))
    return F.transform(F.filter(texts, lambda x: x != ""), lambda x: F.sha2(x, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and notices: licence and text."""
    notices = [(key, form.format(name)) for key, name in LICENCE_NAMES for form in NOTICES]
    files = sorted((resources.files(__package__) / "licences").iterdir(), key=lambda x: x.name)
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files]
    return spark.createDataFrame([*LICENCE_TEXTS, *texts, *notices], "licence string, text string")


def licences_of(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences found in every row of ``docs`` (doc_id, text, ...).

    ``known`` has licence and text. Returns doc_id, licences (sorted, none for
    a text without any, null or empty) and licensed.
    """
    staging = Staging(docs.sparkSession, "licence-scan")
    digests = known.select(
        "licence", F.element_at(canonical_digests(F.col("text")), 1).alias("digest")
    ).distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = staging.write(
        rows.select("doc_id", "text_hash", F.explode(canonical_digests(F.col("text"))).alias("digest"))
        .join(staging.write(digests, "known"), "digest")
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("licence")).alias("licences")),
        "found",
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (
        F.col("d.text_hash") == F.col("f.text_hash")
    )
    return (
        rows.drop("text")
        .alias("d")
        .join(found.alias("f"), same, "left")
        .select(
            "d.doc_id",
            F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
            F.col("licences").isNotNull().alias("licensed"),
        )
    )
