"""Recognising licence texts by digests of their canonical form.

Letter case, punctuation, white space, copyright lines and equivalent spellings don't matter: texts
that differ in these alone have one digest.  Digests are then joined to those of known licences.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_source

#: Spellings that licence texts use for one another, and the canonical one.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "merchantibility": "merchantability",
    "noninfringement": "non infringement",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "honour": "honor",
    "organisation": "organization",
    "wilful": "willful",
    "copyright owner": "copyright holder",
    "https": "http",
}

#: Notices of one line by which a text names its licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

#: Names that the usual machine-readable line may give.
IDENTIFIERS = """0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause CC-BY-4.0 CC-BY-NC-4.0 CC-BY-SA-4.0
CC0-1.0 EPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later
LGPL-3.0-only LGPL-3.0-or-later MIT MPL-2.0 Unlicense Zlib""".split()
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS]

#: Short whole licences, without their copyright lines.  Longer ones are in the folder `licences`.
TEXTS = [
    (
        "MIT",
        """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    ),
]


def whole_licences() -> list[tuple[str, str]]:
    """(licence, text) of all known whole licences.

    A file of the folder `licences` is named by its licence; what follows a "_" tells apart the
    wordings of one licence.
    """
    files = sorted((resources.files("tidemark.llm") / "licences").iterdir(), key=lambda file: file.name)
    return TEXTS + [(file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")) for file in files]


#: A copyright statement, in lower case: it begins a line or sentence or follows a title, and goes on to
#: the end of its line or to where the licence itself begins.
COPYRIGHT = (
    r"(?m)(?:^|(?<=[.;:]\s)|(?<=licen[cs]e\s))\W*(?:portions\s+)?(?:copyright|\(c\)|©).*?\b(?:19|20)\d\d\b.*?"
    r"(?=$|\b(?:released under|licen[cs]ed under|permission (?:is|to)|redistribution and use|this work is)\b)"
)
#: A title such as "MIT License", on its own line or before the first sentence.
TITLE = r"\A\s*(?:the )?[\w .-]{1,40} licen[cs]e\s*(?:\n|(?=permission (?:is|to)\b))"


def canonical(text: Column) -> Column:
    """A text's canonical form: lower-case words in usual spellings, one space apart.

    Copyright statements (the word, or the sign, with a year) and titles that end in "License" are left
    out, unless nothing else would remain.  Null gives null.
    """
    lower = F.lower(text)
    bare = F.regexp_replace(F.regexp_replace(lower, COPYRIGHT, ""), TITLE, "")
    bare = F.when(bare.rlike(r"[\p{L}\p{N}]"), bare).otherwise(lower)
    # Two spaces between words, so that neighbours don't share the one that bounds them.
    words = F.concat(F.lit(" "), F.regexp_replace(bare, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for other, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other.replace(' ', '  ')} "), F.lit(f" {usual.replace(' ', '  ')} "))
    return F.trim(F.replace(words, F.lit("  "), F.lit(" ")))


def known_licences(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """(digest, licence) for each known text; the list's length bounds the table."""
    table = spark.createDataFrame(known, "licence string, text string")
    return table.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").dropDuplicates(["digest"])


def match_licences(docs: DataFrame, known: list[tuple[str, str]], text: str = "text") -> DataFrame:
    """`docs` with `digest` of the whole canonical text and `licence`, null if it is none of `known`.

    Null texts have neither.  Every row stays; columns with these names are replaced.
    """
    table = F.broadcast(known_licences(docs.sparkSession, known))
    marked = docs.drop("digest", "licence").withColumn("digest", F.sha2(canonical(F.col(text)), 256))
    return marked.join(table, "digest", "left").select(*marked.columns, "licence")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence that each document is, and those that its own notice lines name.

    Lines are texts of their own here, matched whole.  Returns doc_id, digest, licence and
    `notices`, a sorted list of licence names.
    """
    docs = read_source(spark, sf_dir, "documents").select("doc_id", "text")
    lines = F.filter(F.split("text", "\n"), lambda x: F.lower(x).rlike("licen[cs]ed|released|spdx-license"))
    lines = docs.select("doc_id", F.explode(lines).alias("line"))
    named = match_licences(lines, NOTICES, "line").where("licence is not null")
    named = named.groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    whole = match_licences(docs, whole_licences() + NOTICES).select("doc_id", "digest", "licence")
    return whole.join(named, "doc_id", "left").withColumn("notices", F.coalesce("notices", F.array().cast("array<string>")))
