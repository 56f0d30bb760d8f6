"""Workload jobs: the benchmark's timed query and profiles of the workload keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.operators import workload as W
from sweeplab.session import materialize
from sweeplab.sources import generated as G
from sweeplab.sources.generated import literal_table
from sweeplab.sources.tables import read_table


def _session_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sweep_key_count_benchmark(spark: SparkSession, base_dir: str, partitions: int = 26,
                              shuffle_width: int | None = None) -> DataFrame:
    """Redistribute workload rows over P partitions, derive key * 10, count rows per value.

    The aggregation shuffle width is the session's unless ``shuffle_width`` is
    given, which then holds for this query only (child session).
    The rows are redistributed straight from the Parquet scan, whose order is
    the same on every recomputation, so the round-robin shuffle needs no
    stabilising sort.
    """
    if partitions < 1:
        raise ValueError("partitions must be a positive integer")
    return W.with_shuffle_width(
        spark, _session_width(spark) if shuffle_width is None else shuffle_width,
        lambda s: W.scaled_key_count(read_table(s, base_dir, "workload_rows"), "key", 10, partitions),
        stable_input=True)


SCALED_KEY_COUNT_SQL = """
SELECT key * 10 AS new_column, count(*) AS count FROM workload_rows GROUP BY key * 10
"""


def with_shuffle_width(spark: SparkSession, base_dir: str, width: int = 51) -> DataFrame:
    """The scaled key count planned with an aggregation shuffle of ``width`` partitions."""
    return W.with_shuffle_width(
        spark, width, lambda s: W.scaled_key_count(read_table(s, base_dir, "workload_rows")))


def collect_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scaled key count, stored, after every row of it was delivered to the calling program."""
    counts = materialize(W.scaled_key_count(read_table(spark, base_dir, "workload_rows")))
    for _ in W.deliver_rows(counts):
        pass
    return counts


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per distinct workload key; null keys form one group."""
    return W.group_count(read_table(spark, base_dir, "workload_rows").select("key"), ["key"])


GROUP_COUNT_SQL = "SELECT key, count(*) AS count FROM workload_rows GROUP BY key"


def scale_column(spark: SparkSession, base_dir: str, factor: int = 10) -> DataFrame:
    """Workload rows with new_column = key * factor appended."""
    return W.scale_column(read_table(spark, base_dir, "workload_rows"), "key", factor)


SCALE_COLUMN_SQL = "SELECT row_id, key, slice, key * 10 AS new_column FROM workload_rows"


def redistribute(spark: SparkSession, base_dir: str, partitions: int = 26) -> DataFrame:
    """Workload rows spread round-robin over ``partitions`` partitions, unchanged."""
    return W.redistribute(read_table(spark, base_dir, "workload_rows"), partitions)


REDISTRIBUTE_SQL = "SELECT row_id, key, slice FROM workload_rows"


def _row_count(spark: SparkSession, base_dir: str) -> int:
    return read_table(spark, base_dir, "workload_rows").count()


def range_source(spark: SparkSession, base_dir: str, start: int = 0, stop: int | None = None,
                 step: int = 1) -> DataFrame:
    """Ids start, start+step, ... before stop; stop defaults to the workload's row count."""
    stop = _row_count(spark, base_dir) if stop is None else stop
    return G.range_source(spark, start, stop, step)


RANGE_SOURCE_SQL = "SELECT range AS id FROM range(0, (SELECT count(*) FROM workload_rows), 1)"


def sliced_range(spark: SparkSession, base_dir: str, start: int = 0, stop: int | None = None,
                     slices: int | None = None) -> DataFrame:
    """Workload ids produced by D generating tasks; D defaults to the number of slices."""
    wl = read_table(spark, base_dir, "workload_rows")
    if stop is None or slices is None:
        row = wl.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("slice").alias("d")).first()
        stop = row["n"] if stop is None else stop
        slices = row["d"] if slices is None else slices
    return G.sliced_range(spark, start, stop, slices)


def generated_key_count(spark: SparkSession, base_dir: str, n: int | None = None,
                        partitions: int = 26, slices: int = 26, shuffle_width: int | None = None) -> DataFrame:
    """The benchmark on generated ids 0..N-1.

    N defaults to the workload row count, the aggregation shuffle width to the session's.
    """
    shuffle_width = _session_width(spark) if shuffle_width is None else shuffle_width
    n = _row_count(spark, base_dir) if n is None else n
    for name, v in (("partitions", partitions), ("slices", slices), ("shuffle_width", shuffle_width)):
        if v < 1:
            raise ValueError(f"{name} must be a positive integer")
    return W.with_shuffle_width(
        spark, shuffle_width,
        lambda s: W.scaled_key_count(G.sliced_range(s, 0, n, slices), "id", 10, partitions),
        stable_input=True)


GENERATED_KEY_COUNT_SQL = """
SELECT range * 10 AS new_column, CAST(1 AS BIGINT) AS count
FROM range(0, (SELECT count(*) FROM workload_rows))
"""


def key_count_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct keys occur exactly c times, per occurring c."""
    return W.key_count_frequency(read_table(spark, base_dir, "workload_rows").select("key"))


KEY_COUNT_FREQUENCY_SQL = """
SELECT c AS rows_per_key, count(*) AS keys, c * count(*) AS rows
FROM (SELECT key, count(*) AS c FROM workload_rows GROUP BY key) GROUP BY c
"""


def hot_workload_keys(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Workload keys holding at least ``threshold`` of all rows, with share and rank."""
    return W.hot_keys(read_table(spark, base_dir, "workload_rows").select("key"), "key", threshold)


HOT_WORKLOAD_KEYS_SQL = """
WITH k AS (SELECT key, count(*) AS rows FROM workload_rows WHERE key IS NOT NULL GROUP BY key),
     t AS (SELECT count(*) AS n FROM workload_rows),
     h AS (SELECT key, rows, rows::DOUBLE / n AS share FROM k, t WHERE rows::DOUBLE / n >= 0.01)
SELECT key, rows, share, CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank FROM h
"""


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows and approximate distinct keys per slice, plus a whole-table row (slice null)."""
    return W.approx_distinct_per_slice(read_table(spark, base_dir, "workload_rows").select("key", "slice"))


def approx_heavy_keys(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Keys with at least ``threshold`` of the rows, found with bounded-memory summaries."""
    return W.approx_heavy_keys(read_table(spark, base_dir, "workload_rows").select("key"), "key", threshold)


def literal_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the table store is readable, then build and print a one-row literal table."""
    # Reading the schema and one row of hosts fails fast when the store is unreadable.
    read_table(spark, base_dir, "hosts").select("host_id").limit(1).collect()
    table = literal_table(spark, [("Hello", "World")], "Word1 string, Word2 string")
    W.preview(table)
    return table


LITERAL_PREVIEW_SQL = "SELECT 'Hello' AS Word1, 'World' AS Word2"
