"""Read the stored sweep tables.

Each table is one Parquet folder or file ``<base_dir>/<name>.parquet``.  The
reader is lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SWEEP_TABLES = ("hosts", "experiments", "sweep_axes", "readings", "log_lines",
                "run_corrections", "workload_rows")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one stored table."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the stored tables of one folder: ``Tables(spark, d).readings``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
