"""Skew-safe ordered positions and null-safe joins.

A window ``row_number() over (partition by g order by o)`` sends every row of
a group to one task.  When one group holds a large share of the rows (the
year-long soak experiment, say), that task becomes the bottleneck.  The
helpers here number rows within groups with a range-partitioned sort instead:
range partitioning on (group, order) splits a hot group over many tasks, and
a small per-(group, partition) count table supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweeplab.session import materialize


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value (``<=>``); key columns appear once."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(f"__r_{k}"), left[k]))
    elif how in ("full", "outer", "full_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])


def ranged_frame(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                 num_partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned by (group, order), sorted, tagged ``__pid`` and ``__mid``, and stored.

    ``__mid`` grows with the order inside each partition and partitions
    follow each other in order, so (``__pid``, ``__mid``) orders every group
    even when one group spans many partitions.  ``order`` must be total.
    """
    group_cols = [F.col(g).asc_nulls_first() for g in groups]
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = (df.repartitionByRange(int(n), *group_cols, *order)
              .sortWithinPartitions(*group_cols, *order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    return materialize(ranged)


def scan(ranged: DataFrame, groups: Sequence[str], value: Column, how: str, out: str,
         inclusive: bool = True) -> DataFrame:
    """Running ``max`` or ``sum`` of ``value`` within each group, in the order of ``ranged_frame``.

    Each row combines the running value inside its partition (a window over
    one partition's slice of the group) with a carry from the group's
    earlier partitions (a window over one row per (group, partition)).
    ``inclusive=False`` leaves the row's own value out.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    tagged = ranged.withColumn("__val", value)
    local_frame = (Window.partitionBy(*groups, "__pid").orderBy("__mid")
                   .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = tagged.withColumn("__local", agg("__val").over(local_frame))
    pieces = tagged.groupBy(*groups, "__pid").agg(agg("__val").alias("__piece"))
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carries = pieces.withColumn("__carry", agg("__piece").over(before)).select(*groups, "__pid", "__carry")
    joined = null_safe_join(local, carries, [*groups, "__pid"], "left")
    if how == "max":
        combined = F.greatest("__carry", "__local")
    else:
        combined = F.when(F.col("__carry").isNull() & F.col("__local").isNull(), F.lit(None)).otherwise(
            F.coalesce("__carry", F.lit(0)) + F.coalesce("__local", F.lit(0)))
    return joined.withColumn(out, combined).drop("__val", "__local", "__carry")


def ordered_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                      out: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in ``order``.

    ``order`` must make the order total (end it with a unique column) so the
    numbering is deterministic.  Rows of a hot group are spread over several
    range partitions; each row's position is its offset inside its partition
    plus the number of the group's rows in earlier partitions.  An empty
    ``groups`` numbers the whole table.
    """
    ranged = ranged_frame(df, groups, order, num_partitions)
    # One row per (group, partition): bounded by groups + partitions.
    pieces = (ranged.groupBy(*groups, "__pid")
              .agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__m0")))
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = null_safe_join(ranged, offsets.select(*groups, "__pid", "__m0", "__before"),
                              [*groups, "__pid"])
    return (numbered.withColumn(out, (F.col("__before") + F.col("__mid") - F.col("__m0") + 1).cast("bigint"))
            .drop("__pid", "__mid", "__m0", "__before"))


def trailing_mean(df: DataFrame, groups: Sequence[str], order: Sequence[Column], value: str,
                  width: int, block: int = 4096) -> DataFrame:
    """Add ``__prev_n`` and ``__prev_mean``: count and mean of ``value`` over the ``width`` rows
    just before each row of its group, in ``order``.

    Rows are numbered per group (skew-safe), cut into blocks of ``block``
    positions, and the last ``width`` rows of each block are copied into the
    next block as halo rows; a bounded window per (group, block) then sees
    every predecessor it needs, and halo copies are dropped afterwards.
    """
    if width >= block:
        raise ValueError("block must be larger than the window width")
    numbered = ordered_positions(df, groups, order, out="__pos")
    blk = F.floor((F.col("__pos") - 1) / block)
    own = numbered.withColumn("__blk", blk).withColumn("__halo", F.lit(False))
    halo = (numbered.where(F.pmod(F.col("__pos") - 1, F.lit(block)) >= block - width)
            .withColumn("__blk", blk + 1).withColumn("__halo", F.lit(True)))
    w = Window.partitionBy(*groups, "__blk").orderBy("__pos").rowsBetween(-width, -1)
    both = own.unionByName(halo)
    out = (both.withColumn("__prev_n", F.count(value).over(w))
           .withColumn("__prev_mean", F.avg(value).over(w))
           .where(~F.col("__halo")))
    return out.drop("__blk", "__halo")
