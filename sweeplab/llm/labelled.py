"""Labelled documents for fitting a classifier: all known labels, or a bounded sample of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.text import whole


def held_out(parts: int, part: int) -> Column:
    """True where the checksum of doc_id, written as text, leaves ``part`` when divided by ``parts``.

    A null doc_id counts as an empty text.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return F.crc32(key) % parts == part


def known_labels(labels: DataFrame, label: str, unseen: Column) -> DataFrame:
    """(doc_id, label) of every document for which ``unseen`` is false.

    A doc_id with contradicting or null labels teaches nothing.
    """
    return (labels.where(F.col("doc_id").isNotNull() & ~unseen).groupBy("doc_id")
            .agg(F.min(label).alias("label"), F.max(label).alias("__most"))
            .where("label = __most").select("doc_id", "label"))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, unseen: Column, rows: int) -> DataFrame:
    """(text, label) of up to ``rows`` labelled documents for which ``unseen`` is false.

    A fixed hash order picks the documents, so reruns fit the same model.  The
    picked ids are at most ``rows`` small rows, which bounds the broadcast.
    """
    known = known_labels(labels, label, unseen).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", whole("text").alias("text")).join(F.broadcast(known), "doc_id").select("text", "label")


def one_of_each_copy(texts: DataFrame) -> DataFrame:
    """``texts`` with one row for each sketch of three word hashes, so that copied texts don't vote many times."""
    pieces = F.split("text", r"\s+")
    sketch = [F.array_min(F.transform(pieces, lambda w, n=n: F.xxhash64(w, F.lit(n)))).alias(f"sketch_{n}")
              for n in range(3)]
    return texts.groupBy(*sketch, "label").agg(F.min("text").alias("text")).select("text", "label")
