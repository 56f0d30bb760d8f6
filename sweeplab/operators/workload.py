"""The benchmark's keyed workload: scale a key, redistribute rows, count per key.

These are the operators the timed query is made of, plus skew profiles of the
workload keys.  All aggregations are algebraic (partial aggregation on the map
side), so a key holding a large share of the rows collapses before the shuffle.
"""

from __future__ import annotations

import contextlib
import io
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Session settings a child session copies from its parent so that a query
# planned there behaves like one planned in the caller's session.
_COPIED_PREFIXES = ("spark.sql.",)


def checked_multiply(col: str | Column, factor: int) -> Column:
    """col * factor as bigint; overflow beyond 64 bits fails the job, never wraps.

    ``try_multiply`` yields null on overflow whatever the ANSI setting, and a
    non-null input with a null product raises an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    product = F.try_multiply(c.cast("bigint"), F.lit(factor).cast("bigint"))
    return (F.when(c.isNotNull() & product.isNull(),
                   F.raise_error(F.lit("ARITHMETIC_OVERFLOW: scaled key exceeds 64 bits")))
            .otherwise(product)).cast("bigint")


def scale_column(df: DataFrame, col: str = "key", factor: int = 10,
                 out: str = "new_column") -> DataFrame:
    """Append ``out`` = ``col`` * ``factor`` and keep every input column."""
    return df.withColumn(out, checked_multiply(col, factor))


def redistribute(df: DataFrame, partitions: int) -> DataFrame:
    """Keyless round-robin shuffle into exactly ``partitions`` partitions.

    Placement ignores column values, so partition sizes stay even whatever the
    key skew.  Rows are unchanged.
    """
    if partitions < 1:
        raise ValueError("partitions must be a positive integer")
    return df.repartition(partitions)


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per distinct key combination; null keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def scaled_key_count(df: DataFrame, key: str = "key", factor: int = 10,
                     partitions: int | None = None) -> DataFrame:
    """The benchmark query: optionally redistribute, derive new_column, count per new_column."""
    src = df.select(key)
    if partitions is not None:
        src = redistribute(src, partitions)
    return group_count(scale_column(src, key, factor).select("new_column"), ["new_column"])


def with_shuffle_width(spark: SparkSession, width: int,
                       build: Callable[[SparkSession], DataFrame], stable_input: bool = False) -> DataFrame:
    """Build one query whose aggregation shuffle is planned with ``width`` partitions.

    The query is built in a child session that shares the SparkContext but has
    its own SQL settings, so the caller's session is never changed.  The
    child copies the caller's SQL settings first (time zone, adaptive
    execution, ...), then sets the shuffle width.

    ``stable_input`` declares that every round-robin repartition in the query
    reads its rows straight from files or a generated range, so a recomputed
    task sees them in the same order.  Spark's local sort before a
    round-robin repartition, which exists to make retries deterministic for
    inputs of unstable order, is then skipped.
    """
    if width < 1:
        raise ValueError("shuffle width must be a positive integer")
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith(_COPIED_PREFIXES):
            try:
                child.conf.set(key, value)
            except Exception:
                # Static settings are shared with the parent already.
                pass
    child.conf.set("spark.sql.shuffle.partitions", str(width))
    if stable_input:
        child.conf.set("spark.sql.execution.sortBeforeRepartition", "false")
    return build(child)


def deliver_rows(df: DataFrame) -> Iterator:
    """Deliver every row to the calling program, one partition at a time.

    ``toLocalIterator`` fetches partitions one by one, so the calling process
    holds at most one partition instead of the whole result.
    """
    return df.toLocalIterator()


def preview(df: DataFrame, n: int = 20) -> str:
    """Print the first ``n`` rows as a text table and return the printed text."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.show(n)
    text = buffer.getvalue()
    print(text, end="")
    return text


def key_count_frequency(df: DataFrame, key: str = "key") -> DataFrame:
    """How many distinct keys occur exactly c times, for each occurring c."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return (per_key.groupBy(F.col("c").alias("rows_per_key"))
            .agg(F.count(F.lit(1)).alias("keys"))
            .withColumn("rows", F.col("rows_per_key") * F.col("keys")))


def hot_keys(df: DataFrame, key: str = "key", threshold: float = 0.01) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with share and rank.

    The total is a scalar subquery over the same input (null keys count
    toward it but are never reported).  At most 1/threshold keys qualify, so
    ranking them needs no large window.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]: it bounds how many keys are ranked together")
    total = df.select(F.count(F.lit(1))).scalar()
    per_key = (df.where(F.col(key).isNotNull())
               .groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("share", F.col("rows").cast("double") / total)
               .where(F.col("share") >= F.lit(threshold)))
    return (per_key.withColumn("rank", F.rank().over(Window.orderBy(F.col("rows").desc())).cast("int"))
            .select(key, "rows", "share", "rank"))


def approx_distinct_per_slice(df: DataFrame, key: str = "key", slice_col: str = "slice",
                              rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct-key estimates per slice plus a grand total.

    The grand-total row has a null slice (rollup).  Sketches merge on the map
    side, so a slice holding most rows costs no more than any other.
    """
    return (df.rollup(slice_col)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(key, rsd).alias("approx_keys"))
            .select(F.col(slice_col).cast("int").alias(slice_col), "rows", "approx_keys"))


def _misra_gries(capacity: int, key: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Every key's summary count underestimates its true count in the partition
    by at most rows/(capacity+1).
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[key].value_counts()
            if counts.empty:
                continue
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest count from every counter, dropping those at or below it.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype("int64"), "est": counters.to_numpy(dtype="int64")})
    return summarise


def approx_heavy_keys(df: DataFrame, key: str = "key", threshold: float = 0.01,
                      capacity: int = 2000) -> DataFrame:
    """Heavy hitters in bounded memory: keys with at least ``threshold`` of the rows.

    Pass 1 keeps a Misra-Gries summary of ``capacity`` counters per input
    partition (bounded memory per task) and merges the summaries by key; a key
    holding ``threshold`` of the rows keeps a merged estimate of at least
    ``(threshold - 1/capacity) * N``.  Pass 2 counts the few surviving
    candidates exactly with a broadcast semi-join (at most
    ``1 / (threshold - 1/capacity)`` keys), so reported counts are exact.
    """
    if threshold * capacity <= 1:
        raise ValueError("capacity must exceed 1/threshold")
    total = df.select(F.count(F.lit(1))).scalar()
    # Nulls would turn the keys into floating point in pandas, which rounds those beyond 2^53.
    keys = df.select(key).where(F.col(key).isNotNull())
    summaries = keys.mapInPandas(_misra_gries(capacity, key), f"{key} bigint, est bigint")
    candidates = (summaries.groupBy(key).agg(F.sum("est").alias("est"))
                  .where(F.col("est") >= (F.lit(threshold) - F.lit(1.0 / capacity)) * total)
                  .select(key))
    exact = (df.where(F.col(key).isNotNull())
             .join(F.broadcast(candidates), on=key, how="left_semi")
             .groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows")))
    return exact.where(F.col("approx_rows") >= F.lit(threshold) * total)


def collect_rows(df: DataFrame) -> list:
    """Every result row in the calling program, in no particular order.

    Rows arrive partition by partition (see ``deliver_rows``); use this only
    for results the caller has to hold whole, as the timed benchmark does.
    """
    return list(deliver_rows(df))
