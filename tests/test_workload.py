"""Workload operators on hand-made rows: counts, overflow, placement and sketches."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sweeplab.operators import workload as W
from sweeplab.plans import workload_jobs as WJ
from sweeplab.sources import generated as G

# Every workload row below is made up for the test.


def test_scaled_key_count_keeps_null_group_and_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key bigint")
    rows = {r["new_column"]: r["count"] for r in W.scaled_key_count(df, partitions=3).collect()}
    assert rows == {10: 2, 20: 1, None: 1}


def test_scale_column_overflow_fails(spark):
    df = spark.createDataFrame([(2 ** 62,)], "key bigint")
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        W.scale_column(df).collect()


def test_scale_column_keeps_columns_and_nulls(spark):
    df = spark.createDataFrame([(1, 5, 0), (2, None, 1)], "row_id bigint, key bigint, slice int")
    out = W.scale_column(df).orderBy("row_id").collect()
    assert [tuple(r) for r in out] == [(1, 5, 0, 50), (2, None, 1, None)]


def test_redistribute_sets_partitions_and_keeps_rows(spark):
    df = spark.range(1000).withColumn("key", F.lit(0))
    out = W.redistribute(df, 7)
    assert out.rdd.getNumPartitions() == 7
    assert sorted(r.id for r in out.collect()) == list(range(1000))
    with pytest.raises(ValueError):
        W.redistribute(df, 0)


def test_sliced_range_partitions_and_rows(spark):
    for slices in (1, 26, 51):
        df = G.sliced_range(spark, 0, 1000, slices)
        assert df.rdd.getNumPartitions() == slices
        assert df.count() == 1000
    with pytest.raises(ValueError):
        G.sliced_range(spark, 0, 10, 0)


def test_range_source_laws(spark):
    assert [r.id for r in G.range_source(spark, 1, 151, 25).collect()] == [1, 26, 51, 76, 101, 126]
    assert [r.id for r in G.range_source(spark, 10, 0, -4).collect()] == [10, 6, 2]
    assert G.range_source(spark, 5, 5).count() == 0
    with pytest.raises(ValueError):
        G.range_source(spark, 0, 10, 0)


def test_with_shuffle_width_plans_width_and_leaves_session(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    df = W.with_shuffle_width(spark, 13, lambda s: W.scaled_key_count(s.range(100).withColumnRenamed("id", "key")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "13" in plan and "hashpartitioning" in plan
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert df.count() == 100


def test_generated_workload_closed_form(spark):
    n = 1000
    df = W.with_shuffle_width(spark, 5, lambda s: W.scaled_key_count(G.sliced_range(s, 0, n, 3), "id", 10, 4))
    agg = df.agg(F.count(F.lit(1)), F.sum("new_column"), F.max("count"), F.max("new_column")).first()
    assert tuple(agg) == (n, 5 * n * (n - 1), 1, 10 * (n - 1))


def _skewed(spark):
    # Made-up workload: key 0 holds a third of the rows, a few other keys are warm.
    rows = [(i, 0 if i % 3 == 0 else (i % 7 if i % 5 == 0 else 1000 + i)) for i in range(30000)]
    rows += [(40000, None), (40001, None)]
    return spark.createDataFrame(rows, "row_id bigint, key bigint").repartition(6)


def test_approx_heavy_keys_guarantees(spark):
    df = _skewed(spark)
    n = df.count()
    exact = {r["key"]: r["c"] for r in df.where("key is not null").groupBy("key")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["key"]: r["approx_rows"] for r in W.approx_heavy_keys(df, threshold=0.01, capacity=200).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * n
    assert 0 in got


def test_hot_keys_rank_and_share(spark):
    df = _skewed(spark)
    rows = W.hot_keys(df, threshold=0.01).orderBy("rank").collect()
    assert rows[0]["key"] == 0 and rows[0]["rank"] == 1
    zeros = df.where("key = 0").count()
    assert rows[0]["rows"] == zeros
    assert rows[0]["share"] == pytest.approx(zeros / 30002)


def test_approx_distinct_within_five_percent(spark):
    rows = [(i, i % 4, i % 2000 if i % 10 else None) for i in range(20000)]
    df = spark.createDataFrame(rows, "row_id bigint, slice int, key bigint")
    got = {r["slice"]: (r["rows"], r["approx_keys"]) for r in W.approx_distinct_per_slice(df).collect()}
    exact = {s: df.where(F.col("slice") == s).select("key").where("key is not null").distinct().count()
             for s in range(4)}
    exact[None] = df.select("key").where("key is not null").distinct().count()
    for s, e in exact.items():
        assert abs(got[s][1] - e) <= 0.05 * e
    assert got[None][0] == 20000


def test_key_count_frequency_laws(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (3,)], "key bigint")
    rows = {r["rows_per_key"]: (r["keys"], r["rows"]) for r in W.key_count_frequency(df).collect()}
    assert rows == {2: (2, 4), 1: (2, 2)}


def test_preview_prints_header(spark, capsys):
    text = W.preview(spark.createDataFrame([("Hello", "World")], "Word1 string, Word2 string"))
    assert "Word1" in capsys.readouterr().out
    assert "|Hello|World|" in text


def test_stable_input_keeps_result_and_session(spark):
    before = spark.conf.get("spark.sql.execution.sortBeforeRepartition")
    df = W.with_shuffle_width(spark, 9, lambda s: W.scaled_key_count(G.sliced_range(s, 0, 5000, 3), "id", 10, 7),
                              stable_input=True)
    rows = df.collect()
    assert len(rows) == 5000 and sum(r["count"] for r in rows) == 5000
    assert spark.conf.get("spark.sql.execution.sortBeforeRepartition") == before


def test_hot_keys_rejects_unbounded_threshold(spark):
    with pytest.raises(ValueError):
        W.hot_keys(spark.createDataFrame([(1,)], "key bigint"), threshold=0.0)


def test_key_count_takes_the_session_width_unless_given(spark, small_dir):
    def widths(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan)

    width = spark.conf.get("spark.sql.shuffle.partitions")
    assert widths(WJ.sweep_key_count_benchmark(spark, small_dir)) == [width]
    assert widths(WJ.sweep_key_count_benchmark(spark, small_dir, shuffle_width=5)) == ["5"]
    assert widths(WJ.generated_key_count(spark, small_dir)) == [width]
