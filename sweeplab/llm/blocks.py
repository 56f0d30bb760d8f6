"""Documents packed into blocks, each with dictionaries of its distinct words, word pairs and word triples.

Most tokens of a corpus repeat.  A block holds up to about a million tokens
as numbers into its own dictionaries, so a job that needs something for every
token asks once for each dictionary entry of a block, and a token that a
third of all texts contain costs no more than one row a block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.session import work_dir

BLOCK_TOKENS = 1_000_000
SCHEMA = ("block long, n_docs int, doc_ids binary, no_id binary, learn binary, sizes binary, words array<binary>, "
          "pairs array<binary>, triples array<binary>, hashes binary")
MOST_BUCKETS = 100_000  # what Spark allows by default


@contextmanager
def packed(docs: DataFrame, tokenise: Callable[[str | None], list[bytes]],
           block_tokens: int = BLOCK_TOKENS) -> Iterator[DataFrame]:
    """Stored blocks of ``docs`` (doc_id, text, learn): one row each.

    ``sizes`` has every document's number of tokens.  ``triples`` numbers the
    triples that the tokens end, ``pairs`` the pairs that end the distinct
    triples, ``words`` the words that end the distinct pairs, all in order of
    appearance (see ``appearing``).  A text longer than a block makes one
    block of its own.  Null doc_ids are marked in ``no_id``.  The dictionary
    of words is stored as 64-bit ``hashes``.
    """
    def block(number: int, docs_in: list[tuple], tokens: list[bytes]) -> pd.DataFrame:
        ids, learn, sizes = zip(*docs_in)
        words = pa.array(tokens, pa.large_binary()).dictionary_encode()
        known, codes = words.dictionary.to_numpy(zero_copy_only=False), words.indices.to_numpy().astype(np.int64)
        pairs, triples = grams(codes, np.array(sizes))
        of_triple, of_pair = first_seen(triples), first_seen(pairs)
        return pd.DataFrame([{
            "block": number, "n_docs": len(ids), "doc_ids": planes(np.array([i or 0 for i in ids], np.int64)),
            "no_id": np.packbits([i is None for i in ids]).tobytes(),
            "learn": np.packbits(np.array(learn, bool)).tobytes(), "sizes": planes(np.array(sizes, np.int64)),
            "words": appearing(codes[of_pair]), "pairs": appearing(pairs[of_triple]), "triples": appearing(triples),
            "hashes": np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known)).tobytes()}])

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, docs_in, so_far = TaskContext.get().partitionId() << 32, [], []
        for batch in batches:
            for doc_id, text, learn in zip(batch["doc_id"], batch["text"], batch["learn"]):
                tokens = tokenise(text)
                if docs_in and len(so_far) + len(tokens) > block_tokens:
                    yield block(number, docs_in, so_far)
                    number, docs_in, so_far = number + 1, [], []
                so_far += tokens
                docs_in.append((None if doc_id is None else int(doc_id), learn, len(tokens)))
        if docs_in:
            yield block(number, docs_in, so_far)

    # An integer column with nulls would arrive as floating point, which rounds large ids.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce("learn", F.lit(False)).alias("learn"))
    with bucketed(docs.sparkSession, "blocks") as store:
        with small_batches(docs.sparkSession):
            blocks = store(rows.mapInPandas(of, SCHEMA))
        yield blocks


@contextmanager
def bucketed(spark: SparkSession, kind: str, *folders: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that adds rows to a stored table and returns the table, which is bucketed by ``block``.

    Tables of this kind are joined without moving their rows.  The table is
    known to the catalogue as long as the context lasts.
    """
    name, path = f"{kind}_{uuid.uuid4().hex}", work_dir(spark, kind)

    def store(rows: DataFrame) -> DataFrame:
        writer = rows.write.mode("append").bucketBy(n_buckets(spark), "block").option("path", path)
        (writer.partitionBy(*folders) if folders else writer).saveAsTable(name)
        return spark.table(name)

    try:
        yield store
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def n_buckets(spark: SparkSession) -> int:
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_BUCKETS)


def grams(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the numbers of the pair and of the triple that it ends, in order of appearance.

    Every document ends with the end mark, which is also what stands before its first word, twice.
    """
    width = int(codes.max()) + 1
    pairs = pd.factorize(np.roll(codes, 1) * width + codes)[0]
    context = np.roll(pairs, 1)
    context[np.cumsum(sizes) - sizes] = pairs.max() + 1
    return pairs, pd.factorize(context * width + codes)[0]


def first_seen(numbers: np.ndarray) -> np.ndarray:
    """Where each number stands first, if they are numbered in order of appearance."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1))


def appearing(numbers: np.ndarray) -> list[bytes]:
    """Numbers in order of appearance: a bit for each that is new, and those that are not."""
    new = np.zeros(len(numbers), bool)
    new[first_seen(numbers)] = True
    return [np.packbits(new).tobytes(), planes(numbers[~new])]


def from_appearing(data: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers, and where each stands first."""
    new = np.unpackbits(np.frombuffer(data[0], np.uint8), count=size).astype(bool)
    numbers, first = np.empty(size, np.int64), np.flatnonzero(new)
    numbers[first], numbers[~new] = np.arange(len(first)), from_planes(data[1], np.int64)
    return numbers, first


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m"):
    """For jobs that store their result: hand Python about ``size`` of rows at a time, as a block is a row of
    several MB and whole texts take several times their size as Python strings, and remove a job's shuffle
    files when it ends."""
    wanted = {"spark.sql.execution.arrow.maxBytesPerBatch": size,
              "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def planes(numbers: np.ndarray) -> bytes:
    """The numbers in no more bytes than the largest needs, all lowest bytes first, compressed.

    High bytes are mostly 0, and low ones of counts and codes mostly small.
    """
    numbers = numbers.view(np.uint64 if numbers.dtype.itemsize == 8 else numbers.dtype)
    numbers = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    data = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)
    return np.array([numbers.itemsize, len(numbers)], np.uint64).tobytes() + pa.compress(data, "zstd", asbytes=True)


def from_planes(data: bytes, kind) -> np.ndarray:
    width, size = np.frombuffer(data, np.uint64, 2).tolist()
    columns = np.frombuffer(pa.decompress(memoryview(data)[16:], width * size, "zstd"), np.uint8).reshape(width, size)
    numbers = np.ascontiguousarray(columns.T).view(f"u{width}").reshape(-1)
    return numbers.astype(np.uint64).view(kind) if np.dtype(kind).itemsize == 8 else numbers.astype(kind)


def doc_ids(block) -> list[int | None]:
    ids = from_planes(block.doc_ids, np.int64).tolist()
    missing = np.unpackbits(np.frombuffer(block.no_id, np.uint8), count=block.n_docs)
    return [None if gone else i for i, gone in zip(ids, missing)]
