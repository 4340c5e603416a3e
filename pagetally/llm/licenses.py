"""Licence texts found by the digest of their canonical form.

Case, punctuation, white space, title and copyright lines and equivalent spellings don't
change what a licence says. Texts without them are hashed, and the hashes are
joined with those of known licences. Whole texts and single lines are looked
up alike, so that a notice inside a document counts too.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short licence texts and the notices by which works name their licence; long texts are in license_texts.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]
# Spellings that licence matching treats as the same word.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
    "organisation": "organization", "favour": "favor", "honour": "honor", "whilst": "while",
    "per cent": "percent",
    "copyright owner": "copyright holder", "copyright holders": "copyright holder", "creative commons": "cc", "https": "http",
}


# Lines that begin a sentence with "copyright" or an item (c) belong to the licence.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright\b(?!\s*(?:,|(?:holders?|owners?|notices?|licen[sc]es?|laws?|and|or|in|"
    r"is|on|to|by|for|the|statement|treaty|interest|permission|protection|disclaimer)\b))|"
    r"\(c\)(?=[^\n]*\b(?:19|20)[0-9]{2}\b)|©|all rights reserved\W*$)[^\n]*$"
)
TITLE_LINE = (
    r"(?m)^ ?(?:the )?(?:(?:mit|isc|expat|(?:(?:new|modified|revised|simplified) )?(?:[23] clause )?bsd"
    r"(?: [23] clause)?) )?license(?: (?:mit|isc|expat))? ?$"
)
# The organisation's name differs from work to work.
NAMED = r"neither the names? of .{1,200}? nor the names? of"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without title, copyright and empty lines."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for old, new in SPELLINGS.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.regexp_replace(text, TITLE_LINE, "")
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line))
    return F.filter(lines, lambda line: line != "")


def text_digest(lines: Column) -> Column:
    return F.sha2(F.regexp_replace(F.array_join(lines, " "), NAMED, "neither the name nor"), 256)


def known_texts() -> list[tuple[str, str]]:
    """All known texts, the long ones also without their appendix and without numbers of list items."""
    texts = list(KNOWN)
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        whole = file.read_text("utf-8")
        terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)", whole)[0]
        for text in {whole, terms, terms.removesuffix("END OF TERMS AND CONDITIONS")}:
            texts += [(file.name.removesuffix(".txt"), t) for t in (text, re.sub(r"(?m)^\s*[0-9]\. ", "", text))]
    return texts


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Digest and id of each known text; texts that say the same count once."""
    table = spark.createDataFrame(texts or known_texts(), "license_id string, text string")
    digests = table.select(text_digest(canonical_lines(F.col("text"))).alias("digest"), "license_id")
    return digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Known licences in every document: whether one is the whole text, and how many lines hold it.

    One row per document and licence; documents without one, NULL and empty
    texts have none. Rows with equal ids count as one document.
    """
    lines = docs.select(F.col(id_col), canonical_lines(F.col(text_col)).alias("lines"))
    digests = lines.select(
        id_col,
        # Outer, because for an inner one Spark makes all digests twice to drop empty arrays.
        F.posexplode_outer(F.concat(
            F.array(text_digest(F.col("lines"))), F.transform("lines", lambda x: F.sha2(x, 256))
        )).alias("place", "digest"),
    )
    return digests.join(known, "digest").groupBy(id_col, "license_id").agg(
        F.max(F.col("place") == 0).alias("whole_text"),
        F.count_if(F.col("place") > 0).alias("n_lines"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs, known_licenses(spark))
