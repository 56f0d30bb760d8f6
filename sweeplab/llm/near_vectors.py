"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is turned by a few random rotations, and the signs of the results
are its code.  The code is stored with a correction factor, the inner product
of the turned vector with its own signs.  The signs times another vector,
divided by that factor, estimate the cosine of the two without bias and with
a known error.  The other vector takes part in a form of four bits a
component, so comparisons need neither of the whole vectors.  These are
fetched only for pairs that the bounds of the estimate leave open, and
decide by their exact cosine.

Candidates meet in buckets of equal sign bits, in as many tables as it takes
for a pair at the threshold to miss all of them once in ten thousand times.
A bucket with more rows than a block is split, and pairs of blocks are
compared, so the rows of a large group are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.graph import components
from sweeplab.llm.worker import kept_by_worker
from sweeplab.session import materialize

BLOCK_ROWS = 2048
BUCKET_ROWS = 800  # unrelated vectors in a bucket; larger buckets need fewer tables
MISSED = 1e-4
# Standard errors that an estimate may be off before a pair is given up unseen.
CONFIDENCE = 5.0
ROWS_AT_ONCE = 128
PAIRS_AT_ONCE = 50_000
LEVELS = 7  # on each side of zero: four bits


def plan_tables(rows: int, least_cosine: float) -> tuple[int, int]:
    """Bits of a bucket and the number of tables."""
    bits = min(40, max(4, round(log2(max(rows, 1) / BUCKET_ROWS + 1))))
    meet = (1 - acos(least_cosine) / pi) ** bits
    return bits, ceil(log(MISSED) / log(1 - meet))


def rotations(size: int, number: int) -> np.ndarray:
    """The same random rotations in every task, side by side."""
    kept, name = kept_by_worker(), f"rotations {size} {number}"
    if name not in kept:
        draw = np.random.default_rng(size)
        turns = [np.linalg.qr(draw.standard_normal((size, size))) for _ in range(number)]
        kept[name] = np.hstack([(q * np.sign(np.diag(r))).T for q, r in turns])
    return kept[name]


def unit(rows: list) -> np.ndarray:
    vectors = np.array([np.asarray(v, np.float64) for v in rows])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def in_four_bits(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components as levels of the largest one, two in a byte, and that largest one.

    Rounding up or down by a random number for each component makes no error on average.
    """
    size = vectors.shape[1]
    top = np.abs(vectors).max(axis=1)
    level = np.floor((vectors / top[:, None] + 1) * LEVELS + np.random.default_rng(size).random(size)).astype(np.uint8)
    level = np.pad(level, ((0, 0), (0, size % 2)))
    return level[:, ::2] << 4 | level[:, 1::2], top


def from_four_bits(packed: np.ndarray, top: np.ndarray, size: int) -> np.ndarray:
    level = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), -1)[:, :size]
    return (level / LEVELS - 1) * top[:, None]


class Coder:
    """Codes for a number of tables with buckets of so many bits."""

    def __init__(self, bits: int, tables: int, least_cosine: float):
        self.bits, self.tables, self.least = bits, tables, least_cosine

    def turns(self, size: int) -> int:
        return ceil(self.bits * self.tables / size)

    def buckets(self, signs: np.ndarray) -> np.ndarray:
        """Bucket number in every table."""
        used = signs[:, :self.bits * self.tables].reshape(len(signs), self.tables, self.bits)
        return used @ (1 << np.arange(self.bits, dtype=np.int64))

    def encode(self, vectors: np.ndarray) -> dict[str, list]:
        size = vectors.shape[1]
        turned = vectors @ rotations(size, self.turns(size))
        signs = turned > 0
        code = np.packbits(signs, axis=1)
        code = np.pad(code, ((0, 0), (0, -code.shape[1] % 8)))  # whole 64-bit words
        few, top = in_four_bits(vectors)
        return {"code": [c.tobytes() for c in code], "factor": np.abs(turned).sum(axis=1) / sqrt(size),
                "few": [f.tobytes() for f in few], "top": top, "buckets": list(self.buckets(signs))}

    def open_pairs(self, rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows of a block that meet in this table first and that the codes can't rule out."""
        size, table, low, high = (int(rows[c].iloc[0]) for c in ("size", "table", "low", "high"))
        turns, part = self.turns(size), rows["part"].to_numpy()
        stacked = lambda name: np.frombuffer(b"".join(rows[name]), np.uint8).reshape(len(rows), -1)
        code, factor, top = stacked("code"), rows["factor"].to_numpy(np.float64), rows["top"].to_numpy(np.float64)
        words, signs = code.view(np.uint64), np.unpackbits(code, axis=1, count=turns * size)
        number = self.buckets(signs)
        turned = from_four_bits(stacked("few"), top, size) @ rotations(size, turns)
        # Vectors at the threshold differ in so many signs at most.
        share, n = acos(self.least) / pi, turns * size
        most = n * share + CONFIDENCE * sqrt(n * share * (1 - share))
        by_code = (1 - self.least ** 2) * np.maximum(0, turns - factor ** 2 / turns) / max(1, size - 1) / factor ** 2
        by_rounding = (turns / factor) ** 2 / 6
        for start in range(0, len(rows), ROWS_AT_ONCE):
            a = np.arange(start, min(start + ROWS_AT_ONCE, len(rows)))
            apart = sum(np.bitwise_count(w[a, None] ^ w[None, :]).astype(np.int32) for w in words.T)
            pairs = (apart <= most) & (a[:, None] < np.arange(len(rows)))
            if low != high:
                pairs &= part[a, None] != part
            a, b, pairs = a[pairs.any(axis=1)], np.flatnonzero(pairs.any(axis=0)), pairs[pairs.any(axis=1)]
            if not len(a):
                continue
            pairs = pairs[:, b]
            for earlier in range(table):
                pairs &= number[a, earlier][:, None] != number[b, earlier]
            estimate = (2.0 * signs[a] - 1) @ turned[b].T / (factor[a] * sqrt(size))[:, None]
            error = np.sqrt(by_code[a][:, None] + by_rounding[a][:, None] * (top[b] / LEVELS) ** 2)
            x, y = np.nonzero(pairs & (estimate >= self.least - CONFIDENCE * error - 1e-9))
            yield a[x], b[y]


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows the first row that the links a-b reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_vectors(table: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Links and groups of all vectors of ``table`` (vec_id, embedding).

    Returns one row for each vec_id: n_links (other vectors with a cosine of
    ``least_cosine`` or more), component_id (smallest vec_id reachable by
    links) and kept (whether that is the vector itself).  Vectors that are
    null, zero, or hold null or non-finite components link with nothing, and
    so do a null vec_id and vectors of different lengths.  Where rows repeat
    a vec_id, the largest embedding in array order stands for all.
    """
    # Copies share two 64-bit digests, which stand for the vector in later joins.
    digest = F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))
    vectors = materialize(table.groupBy("vec_id").agg(F.max("embedding").alias("embedding")).withColumn("digest", digest))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite)
                           & F.exists("embedding", lambda x: x != 0))
    # Exact copies are one vector with a weight from here on.
    single = materialize(usable.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    coder = Coder(*plan_tables(single.count(), least_cosine), least_cosine)

    def to_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, b in batch.groupby(batch["embedding"].map(len)):
                yield pd.DataFrame({"id": b["id"].to_numpy(), "size": size, **coder.encode(unit(b["embedding"].tolist()))})

    whole = usable.select(F.col("vec_id").alias("id"), "embedding").join(single.select("id", "weight"), "id")
    coded = materialize(whole.select("id", "embedding").mapInPandas(
        to_codes, "id long, size int, code binary, factor float, few binary, top float, buckets array<long>"))
    in_table = ["size", "table", "bucket"]
    block = [*in_table, "low", "high"]
    large = (coded.select("size", F.posexplode("buckets").alias("table", "bucket")).groupBy(*in_table).count()
             .where(F.col("count") > BLOCK_ROWS).withColumn("parts", F.ceil(F.col("count") / BLOCK_ROWS)).drop("count"))
    codes = ["id", "code", "factor", "few", "top"]
    rows = (coded.select(*codes, "size", F.posexplode("buckets").alias("table", "bucket"))
            .join(large, in_table, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("id", "table"), "parts").cast("int")))
    other = F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int")))
    blocks = (rows.withColumn("other", other).withColumn("low", F.least("part", "other"))
              .withColumn("high", F.greatest("part", "other")).drop("other", "parts"))

    def left_open(rows: pd.DataFrame) -> pd.DataFrame:
        needed = np.zeros(len(rows), bool)
        for a, b in coder.open_pairs(rows):
            needed[a] = needed[b] = True
        return rows.loc[needed, [*block, "part", "id"]]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        vectors, ids, weight = unit(rows["embedding"].tolist()), rows["id"].to_numpy(), rows["weight"].to_numpy()
        count, root = np.zeros(len(ids)), np.arange(len(ids))
        for a, b in coder.open_pairs(rows):
            near = [np.einsum("ij,ij->i", vectors[a[i:i + PAIRS_AT_ONCE]], vectors[b[i:i + PAIRS_AT_ONCE]])
                    for i in range(0, len(a), PAIRS_AT_ONCE)]
            near = np.concatenate([np.zeros(0), *near]) >= least_cosine
            a, b = a[near], b[near]
            count += np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
            root = roots(len(ids), np.concatenate([np.arange(len(ids)), a]), np.concatenate([root, b]))
        result = pd.DataFrame({"id": ids, "links": count.astype(np.int64), "first": ids[root]})
        return result[result["links"] > 0]

    still_open = materialize(blocks.groupBy(*block).applyInPandas(
        left_open, "size int, table int, bucket long, low int, high int, part int, id long"))
    found = materialize(still_open.join(coded.select(*codes), "id").join(whole, "id").groupBy(*block)
                        .applyInPandas(links, "id long, links long, first long"))
    joined = components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    smallest = joined.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = (single.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(joined.join(smallest, "root").drop("root"), "id", "left")
              .select("digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    linked = usable.select("vec_id", "digest").join(groups, "digest").drop("digest")
    alone = vectors.select("vec_id").join(linked, "vec_id", "left")
    return alone.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id"),
                        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
