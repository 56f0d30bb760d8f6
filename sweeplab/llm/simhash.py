"""Near-duplicate texts by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints within 2r bits of each other have a common variant within r
bits of both.  So every fingerprint emits all its variants within r bits, and
equal variants bring linked fingerprints together.  The reverse holds too: two
fingerprints in one bucket are at most 2r bits apart, so a bucket of any size
needs only a link from its smallest member to each other one, never all pairs.

A fingerprint has 2,081 variants within two bits, most of which meet nothing.
Before that, fingerprints without any partner are set aside: at most four
changed bits leave at least four of the eight bytes equal, so a fingerprint
that shares no four bytes with another has no link to lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.graph import components
from sweeplab.llm.text import lower_words
from sweeplab.session import materialize

BITS, SEED = 64, 42
# Shingles counted at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 16
# About so many variants are made by one task, and so many documents of one fingerprint stay together.
VARIANTS_A_TASK, DOCUMENTS_TOGETHER = 1 << 22, 1 << 16


def fingerprint(text: str | None, width: int) -> int:
    """Signed 64-bit SimHash: bits set in over half the XXH64 of all word shingles; 0 without words."""
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    shingles = max(1, len(words) - width + 1)
    ends = stops[min(width, len(words)) - 1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, shingles, CHUNK):
        pairs = zip(starts[at:min(at + CHUNK, shingles)].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in pairs], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column | str, width: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")
    return of(text)


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def ball(radius: int) -> list[int]:
    """Every mask that changes at most ``radius`` of the 64 bits."""
    return [signed(sum(1 << b for b in bits)) for r in range(radius + 1) for bits in combinations(range(BITS), r)]


def byte_masks(equal: int) -> list[int]:
    """Masks that keep ``equal`` of the eight bytes."""
    return [signed(sum(255 << 8 * b for b in kept)) for kept in combinations(range(8), equal)]


def meetings(keyed: DataFrame) -> DataFrame:
    """(first, fp) for the members of a bucket (equal ``key``) that are not in the ``part`` of its smallest ``fp``."""
    keyed = keyed.repartition("key")  # one shuffle serves both the buckets' minima and the join with them
    shared = (keyed.groupBy("key").agg(F.min("fp").alias("first"), F.min_by("part", "fp").alias("first_part"),
                                       F.min("part").alias("low"), F.max("part").alias("high")).where("low < high"))
    return keyed.join(shared, "key").where("part <> first_part").select("first", "fp")


def ball_links(labelled: DataFrame, radius: int) -> DataFrame:
    """Verified links (a, b) between parts of ``labelled`` (fp, part) that are at most 2 * radius bits apart."""
    masks = ball(radius)
    # A file's worth of fingerprints in one task would become billions of variants there.
    tasks = -(-labelled.count() * len(masks) // VARIANTS_A_TASK)
    variants = labelled.repartition(max(1, tasks)).select("fp", "part", F.explode(F.lit(masks)).alias("mask"))
    return (meetings(variants.select("fp", "part", F.col("fp").bitwiseXOR(F.col("mask")).alias("key"))).distinct()
            .where(F.bit_count(F.col("first").bitwiseXOR(F.col("fp"))) <= 2 * radius)
            .select(F.col("first").alias("a"), F.col("fp").alias("b")))


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` within ``max_distance`` bits, directly or through others.

    The smallest balls go first.  What they connect is one part from then on,
    so that a large group of near copies doesn't meet itself again in every
    bucket of the larger balls.
    """
    if max_distance % 2 or not 0 < max_distance < 8:
        raise ValueError("max_distance must be 2, 4 or 6")
    masks = byte_masks(8 - max_distance)
    blocks = fingerprints.select("fp", F.posexplode(F.lit(masks)).alias("which", "mask"))
    partnered = meetings(blocks.select("fp", F.col("fp").alias("part"), F.xxhash64(
        "which", F.col("mask").bitwiseAND(F.col("fp"))).alias("key")))
    candidates = materialize(partnered.select(F.explode(F.array("first", "fp")).alias("fp")).distinct())
    links = materialize(ball_links(candidates.withColumn("part", F.col("fp")), 1))
    for radius in range(2, max_distance // 2 + 1):
        parts = components(links).withColumnRenamed("id", "fp")
        labelled = candidates.join(parts, "fp", "left").select("fp", F.coalesce("root", "fp").alias("part"))
        links = materialize(links.union(ball_links(labelled, radius)))
    return links


def with_group(marked: DataFrame, groups: DataFrame, copies: DataFrame) -> DataFrame:
    """``marked`` joined with its row of ``groups`` by fp; documents with a very common one are dealt to several tasks.

    ``copies`` has the number of documents by fp.  At most one fingerprint in
    ``DOCUMENTS_TOGETHER`` documents is very common, so few are broadcast.
    """
    common = copies.where(F.col("copies") > DOCUMENTS_TOGETHER).select(
        "fp", F.ceil(F.col("copies") / DOCUMENTS_TOGETHER).cast("int").alias("parts"))
    common = F.broadcast(materialize(common))
    dealt = (marked.join(common, "fp", "left")
             .withColumn("part", F.pmod(F.monotonically_increasing_id(), F.coalesce("parts", F.lit(1))).cast("int")).drop("parts"))
    every = (groups.join(common, "fp", "left")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts"))
    return dealt.join(every, ["fp", "part"]).drop("part")


def near_duplicate_groups(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """doc_id, fp, component_id of every document, whatever its text.

    ``component_id`` is the smallest doc_id among the documents that links
    (fingerprints at most ``max_distance`` bits apart) reach.  Texts without
    words, null ones included, share fingerprint 0.  Equal fingerprints are
    handled as one, so copies cost nothing however many there are.
    """
    marked = materialize(docs.select("doc_id", fingerprint_column("text", width).alias("fp")))
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("copies")))
    roots = components(fingerprint_links(distinct.select("fp"), max_distance)).withColumnRenamed("id", "fp")
    linked = distinct.join(roots, "fp")
    smallest = linked.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = distinct.join(roots.join(smallest, "root").select("fp", "component_id"), "fp", "left")
    groups = groups.select("fp", F.coalesce("component_id", "smallest").alias("component_id"))
    return with_group(marked, groups, distinct).select("doc_id", "fp", "component_id")


def near_duplicates(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits), component_id."""
    return near_duplicate_groups(docs, width, max_distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Groups depend on the texts alone: different texts stay even if they share
    a doc_id or have none.  Rows without one come last in their group.
    """
    # A null leaves a hash as it is, so the hash also covers where the nulls are.
    row_hash = F.xxhash64(*[x for c in docs.columns for x in (docs[c], docs[c].isNull())])
    marked = materialize(docs.select("doc_id", fingerprint_column("text", width).alias("fp"), row_hash.alias("hash")))
    first = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "hash")
    firsts = materialize(marked.groupBy("fp").agg(F.min(first).alias("first")))
    roots = components(fingerprint_links(firsts.select("fp"), max_distance)).withColumnRenamed("id", "fp")
    kept = (firsts.join(roots, "fp", "left").groupBy(F.coalesce("root", "fp")).agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("id"), F.col("first.hash").alias("kept_hash")))
    packed = docs.select("doc_id", row_hash.alias("hash"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    chosen = packed.join(kept, packed["doc_id"].eqNullSafe(kept["id"]) & (packed["hash"] == kept["kept_hash"]), "left_semi")
    # Only rows that are equal in every column are left to tell apart.
    return chosen.groupBy("doc_id", "hash").agg(F.first("row").alias("row")).select("row.*")
