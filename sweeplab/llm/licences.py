"""Find licences by canonical digest: a hash join of entire texts with known licence texts.

Texts that differ only in case, punctuation, line breaks, copyright lines or
equivalent spellings get the same digest.  Every document is looked up as a
whole and line by line, since a licence can be the document or a notice of
one line in it.

The full texts of Apache-2.0, BSD-2-Clause, BSD-3-Clause, CC0-1.0, GPL-1.0 to
3.0, ISC, LGPL-2.0 to 3.0, MIT, MPL-2.0 and the Unlicense are known, and the
notices in ``NOTICES``.  A text with other words, such as another postal
address in a GPL, has another digest and isn't found.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.llm.text import whole

# Spellings that licence texts use interchangeably: each left side is read as its right side.
EQUIVALENT = (("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
              ("organisation", "organization"), ("behaviour", "behavior"), ("favour", "favor"),
              ("acknowledgement", "acknowledgment"), ("copyright owner", "copyright holder"),
              ("copyright holders", "copyright holder"), ("https ", "http "), ("version ", "v"))

# Known texts: public licence texts and the notices that stand for one.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("proprietary", "All rights reserved."),
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Titles that may stand above texts that have none of their own.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License"),
}


def usual_forms(name: str, text: str) -> list[tuple[str, str]]:
    """(name, text) of a full licence text as it is usually found: under a title, below a reservation of
    rights, with or without list numbers, and with or without the advice after its terms."""
    texts = {text, re.sub(r"(END OF TERMS AND CONDITIONS).*", r"\1", text, flags=re.DOTALL)}
    if name in TITLES:
        texts |= {re.sub(r"(?m)^[1-3]\. ", "* ", text)}
        texts = {f"{title}\n{rights}\n{t}" for title in ("", *TITLES[name]) for rights in ("", "All rights reserved.")
                 for t in texts}
    return [(name, t) for t in sorted(texts)]




def stored_texts() -> dict[str, str]:
    """Licence texts that come with the package, whether it is a folder or a zip file."""
    files = resources.files(__package__).joinpath("licence_texts").iterdir()
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}
    if not texts:
        raise FileNotFoundError("the package lacks its folder licence_texts")
    return dict(sorted(texts.items()))


FULL_TEXTS = {"MIT": MIT, "ISC": ISC} | stored_texts()

LICENCES = (*NOTICES, *(form for name, text in FULL_TEXTS.items() for form in usual_forms(name, text)))

# A line that states a copyright: a sign, a year, a placeholder or a name follows.  Licences themselves have
# lines that begin with "copyright holders" or with "(c)" as the letter of a clause.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n(©]*(?:©|(?i:\(c\)[ \t]*(?:copyright\b|[12]\d{3}\b))"
                  r"|(?i:copyright)[ \t:,]*(?:©|(?i:\(c\))|[12]\d{3}\b|[\[<{]"
                  r"|(?!(?i:holders?|owners?|notices?|licen[cs]es?|laws?|and|or|on|in)\b)\p{Lu})).*$")


def canonical(text: Column) -> Column:
    """The words of a text in lower case and equivalent spelling, joined by single spaces."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    for spelling, read_as in EQUIVALENT:
        plain = F.replace(plain, F.lit(spelling), F.lit(read_as))
    return F.trim(plain)


def with_digest(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``: SHA-256 of the canonical text; null when nothing is left of it."""
    return (df.withColumn("__canonical", canonical(text))
            .withColumn(out, F.when(F.length("__canonical") > 0, F.sha2("__canonical", 256))).drop("__canonical"))


def without_copyright_lines(text: Column) -> Column:
    return F.regexp_replace(text, COPYRIGHT_LINE, "")


def known_licences(spark: SparkSession, texts=LICENCES) -> DataFrame:
    """(digest, licence) of ``texts``, one row per digest."""
    rows = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in texts])
    flat = spark.range(1).select(F.inline(rows))
    return (with_digest(flat, without_copyright_lines(F.col("text")), "digest")
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def scan_licences(docs: DataFrame, texts=LICENCES) -> DataFrame:
    """Licences of every document: doc_id, text_digest, licence, notices.

    ``licence`` names the licence whose text the whole document is (null: it
    is none), ``notices`` all licences found in single lines, sorted.  Null,
    empty and punctuation-only texts have a null digest and no licence; rows
    that repeat a doc_id, or have none, share what is found under it.  The known texts are a
    list in code, so their table is small enough to broadcast.
    """
    known = F.broadcast(known_licences(docs.sparkSession, texts))
    lines = docs.select("doc_id", F.explode(F.split(whole("text"), "\n")).alias("line"))
    notices = (with_digest(lines, F.col("line"), "digest")
               .join(known, "digest")
               .groupBy(F.col("doc_id").alias("noticed_id"))
               .agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    digests = with_digest(docs.select("doc_id", whole("text").alias("text")),
                          without_copyright_lines(F.col("text")), "text_digest")
    return (digests.join(known.withColumnRenamed("digest", "text_digest"), "text_digest", "left")
            .join(notices, F.col("doc_id").eqNullSafe(F.col("noticed_id")), "left")
            .select("doc_id", "text_digest", "licence",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
