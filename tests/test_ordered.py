"""Skew-safe numbering, trailing windows and top-k against plain window functions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sweeplab.operators.ordered import ordered_positions, trailing_mean
from sweeplab.operators.ranking import top_k_with_ties


def _hot_rows(spark):
    random.seed(3)
    # Made-up groups: group 'a' is hot, 'b' small, one null group; values repeat to force ties.
    rows = [("a" if i % 10 < 8 else ("b" if i % 10 == 8 else None), random.randint(0, 50), i) for i in range(5000)]
    return spark.createDataFrame(rows, "g string, v int, id bigint")


def test_ordered_positions_equal_row_number(spark):
    df = _hot_rows(spark)
    ours = ordered_positions(df, ["g"], [F.col("v").asc(), F.col("id").asc()], num_partitions=16)
    brute = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    a = sorted((r.id, r.pos) for r in ours.select("id", "pos").collect())
    b = sorted((r.id, r.pos) for r in brute.select("id", "pos").collect())
    assert a == b


def test_trailing_mean_with_halo_equals_window(spark):
    df = _hot_rows(spark).withColumn("t", F.col("v").cast("double"))
    order = [F.col("id").asc()]
    ours = trailing_mean(df, ["g"], order, "t", 5, block=64)
    w = Window.partitionBy("g").orderBy("id").rowsBetween(-5, -1)
    brute = df.withColumn("n", F.count("t").over(w)).withColumn("m", F.avg("t").over(w))
    a = sorted((r.id, r["__prev_n"], round(r["__prev_mean"] or -1, 9)) for r in ours.collect())
    b = sorted((r.id, r.n, round(r.m or -1, 9)) for r in brute.collect())
    assert a == b


def test_top_k_with_ties_equals_rank(spark):
    df = _hot_rows(spark)
    ours = top_k_with_ties(df, ["g"], "v", 3, ["id"], buckets=8)
    brute = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy("v"))).where("rank <= 3")
    assert sorted((r.id, r["rank"]) for r in ours.collect()) == sorted((r.id, r["rank"]) for r in brute.collect())


def test_scan_max_and_sum_equal_windows(spark):
    from sweeplab.operators.ordered import ranged_frame, scan
    df = _hot_rows(spark)
    ranged = ranged_frame(df, ["g"], [F.col("id").asc()], num_partitions=16)
    out = scan(scan(ranged, ["g"], F.col("v"), "max", "mx", inclusive=False), ["g"], F.col("v"), "sum", "sm")
    w = Window.partitionBy("g").orderBy("id")
    brute = (df.withColumn("mx", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("sm", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    a = sorted((r.id, r.mx, r.sm) for r in out.select("id", "mx", "sm").collect())
    b = sorted((r.id, r.mx, r.sm) for r in brute.select("id", "mx", "sm").collect())
    assert a == b


def test_ordered_positions_without_groups_numbers_the_table(spark):
    df = _hot_rows(spark)
    ours = ordered_positions(df, [], [F.col("v").asc(), F.col("id").asc()], num_partitions=7)
    expected = {r.id: i + 1 for i, r in enumerate(sorted(df.collect(), key=lambda r: (r.v, r.id)))}
    assert {r.id: r.pos for r in ours.collect()} == expected
