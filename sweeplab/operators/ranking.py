"""Skew-safe ranking: top-k rows per group, ties kept.

``rank() over (partition by g order by v)`` puts a whole group in one task.
Here each group is first split into salted buckets by a hash of the row key;
a row of global rank <= k also has rank <= k within its bucket, and every row
ranked above it survives too, so ranking the survivors again gives the exact
global rank for all rows that matter.  The second window sees at most
k * buckets rows per group (plus ties).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweeplab.functions.columns import tie_key


def top_k_with_ties(df: DataFrame, groups: Sequence[str], value: str, k: int,
                    row_key: Sequence[str], buckets: int = 64, out: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows of the group with strictly smaller ``value``) is <= k.

    Values are compared after ``tie_key`` rounding, so equal means tie.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in row_key]), F.lit(buckets))
    local = Window.partitionBy(*groups, "__bucket").orderBy(F.col("__v").asc())
    survivors = (df.withColumn("__v", tie_key(value)).withColumn("__bucket", salt)
                 .withColumn("__local", F.rank().over(local))
                 .where(F.col("__local") <= k))
    ranked = survivors.withColumn(out, F.rank().over(Window.partitionBy(*groups).orderBy(F.col("__v").asc()))
                                  .cast("int"))
    return ranked.where(F.col(out) <= k).drop("__bucket", "__local", "__v")
