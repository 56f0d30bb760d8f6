"""Generated sources: integer ranges and literal tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def range_source(spark: SparkSession, start: int, stop: int, step: int = 1,
                 num_partitions: int | None = None) -> DataFrame:
    """Half-open sequence start, start+step, ... strictly before stop, as column ``id``.

    A negative step counts down (values strictly after stop); an empty range
    gives no rows with the schema kept.  A step of zero is an error.
    """
    if step == 0:
        raise ValueError("range step must not be zero")
    return spark.range(start, stop, step, numPartitions=num_partitions)


def sliced_range(spark: SparkSession, start: int, stop: int, slices: int) -> DataFrame:
    """Ids start..stop-1 produced by exactly ``slices`` generating tasks.

    This is what default parallelism controls at the source of the benchmark.
    """
    if slices < 1:
        raise ValueError("slices must be a positive integer")
    return spark.range(start, stop, 1, numPartitions=slices)


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema) -> DataFrame:
    """A small table from in-memory tuples; ``schema`` is a DDL string, StructType or column names."""
    return spark.createDataFrame(list(rows), schema)
