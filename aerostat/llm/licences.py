"""Licence detection: whole texts looked up by the digest of their canonical form."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: (licence, text): full texts of short public licences, and the notices that name longer ones,
#: whose full texts are the files of the folder licence_texts.
KNOWN_LICENCES = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

#: Spellings that mean the same in a licence, in canonical form: words in lower case.
SAME_SPELLINGS = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("favour", "favor"),
    ("programme", "program"),
    ("v2 0", "version 2 0"),
    ("v3", "version 3"),
    ("https", "http"),
]

_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*((copyright|\(c\)|©)\s*(\(c\)|©|[0-9]).*|all rights reserved\W*)$"


def canonical(text: Column) -> Column:
    """Lower-case words split by single spaces, line by line, without copyright lines."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SAME_SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return text


def _digest(canonical_text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"\s+", " ")), 256)


def full_texts() -> Iterator[tuple[str, str]]:
    """(licence, text) of the complete licence files, in the forms that are in use.

    The appendix on how to apply a licence is often left out, and BSD licences
    come with or without a title and numbers before their conditions.
    """
    for file in files(__package__).joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt").partition("_")[0], file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = {text, terms + end, terms}
        if name.startswith("BSD"):
            forms |= {re.sub(r"(?m)^[0-9]\. ", "", form) for form in forms}
            title = name.replace("BSD-", "BSD ") + " License\n"
            forms |= {heading + form for heading in (title, "The " + title, "BSD License\n") for form in forms}
        yield from ((name, form) for form in sorted(forms))


def known_licences(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([*KNOWN_LICENCES, *full_texts()], "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, unit, position, licence): every text unit that is, as a whole, a known licence.

    Units are the document, its blocks between empty lines, and its lines; a
    unit equal to the next larger one is only reported as the larger. Positions
    count from 0 within their kind. Licences with an empty canonical text, and
    null or empty documents, match nothing. Repeated rows and rows without an
    id are reported like any other.
    """
    digests = (
        licences.select("licence", _digest(canonical(F.col("text"))).alias("digest"))
        .filter(F.col("digest") != F.sha2(F.lit(""), 256))
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"))
    )
    clean = docs.select(F.col(id_col).alias("doc"), canonical(F.col(text_col)).alias("clean"))
    unit = lambda kind, parts: F.transform(
        parts, lambda part, i: F.struct(F.lit(kind).alias("unit"), i.cast("long").alias("position"), _digest(part).alias("digest"))
    )
    blocks = F.split("clean", r"\n(?: *\n)+")
    lines = F.split("clean", "\n")
    nothing = F.array().cast("array<struct<unit:string,position:bigint,digest:string>>")
    units = F.concat(
        unit("document", F.array("clean")),
        F.when(F.size(blocks) > 1, unit("block", blocks)).otherwise(nothing),
        F.when(F.size(lines) > F.size(blocks), unit("line", lines)).otherwise(nothing),
    )
    found = clean.select("doc", F.inline(units)).join(digests, "digest")
    return found.select(F.col("doc").alias(id_col), "unit", "position", "licence")
