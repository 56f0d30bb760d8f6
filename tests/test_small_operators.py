"""Small generic operators: deltas, sentences, appended sweeps, fixed trial counts, delivery."""

from __future__ import annotations

import pytest

from sweeplab.operators import grids as G
from sweeplab.operators import runlog as R
from sweeplab.operators import workload as W

# Every input row below is made up for the test.


def test_elapsed_and_resource_deltas_keep_sign_and_nulls(spark):
    df = spark.createDataFrame([(10.0, 37.5, 100, 100, 12.0, 4.1), (5.0, None, None, 200, 3.0, None)],
                               "start_time double, end_time double, start_memory bigint, end_memory bigint, "
                               "start_cpu double, end_cpu double")
    rows = R.resource_deltas(R.elapsed_time(df)).collect()
    assert (rows[0].time_s, rows[0].memory_kb, rows[0].cpu_delta) == (27.5, 0, 4.1 - 12.0)
    assert (rows[1].time_s, rows[1].memory_kb, rows[1].cpu_delta) == (None, None, None)


def test_repeat_trials_fixed_count(spark):
    grid = spark.createDataFrame([(1, "FIFO", 1, 1, 1), (1, "FAIR", 1, 1, 1)],
                                 "experiment_id bigint, scheduler string, partitions int, parallelism int, "
                                 "shuffle_partitions int")
    assert G.repeat_trials(grid, iterations=10).count() == 20
    with pytest.raises(ValueError):
        G.repeat_trials(grid, iterations=0)


def test_collect_rows_delivers_everything(spark):
    rows = W.collect_rows(spark.range(0, 2500, 1, 7))
    assert sorted(r.id for r in rows) == list(range(2500))


def test_config_means_edge_cases(spark):
    # Made-up runs of one configuration plus an unfinished one and a null key.
    rows = [("FIFO", 1, 9.0, -8.0), ("FIFO", 2, 3.0, 2.0), ("FIFO", 3, 3.0, 4.0), ("FIFO", 4, 5.0, 6.0),
            ("FAIR", 1, 1.0, 1.0), ("FAIR", 1, 3.0, 1.0), ("FAIR", 2, 2.0, None), ("FAIR", 3, 2.0, None),
            (None, 1, 4.0, 0.0)]
    df = spark.createDataFrame(rows, "scheduler string, iteration int, time_s double, cpu_delta double")
    every = {r.scheduler: (r.runs, r.iterations_done, r.avg_time_s, r.avg_cpu_delta)
             for r in R.config_means(df, ["scheduler"]).collect()}
    assert every["FIFO"] == (4, 4, 5.0, 1.0)
    assert every["FAIR"] == (4, 3, 2.0, 1.0)
    assert every[None] == (1, 1, 4.0, 0.0)
    finished = {r.scheduler for r in R.config_means(df, ["scheduler"], iterations=4).collect()}
    assert finished == {"FIFO"}
    assert {r.scheduler for r in R.config_means(df, ["scheduler"], iterations=1).collect()} == {"FIFO", "FAIR", None}
    with pytest.raises(ValueError):
        R.config_means(df, ["scheduler"], iterations=0)


def test_sizing_conf_scales_with_input():
    from sweeplab.session import sizing_conf
    small = sizing_conf(10 * 1024 * 1024, cores=8)
    big = sizing_conf(100 * 1024 ** 4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 819200
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 * 1024 * 1024)


def test_literal_table_keeps_names_and_types(spark):
    from sweeplab.sources.generated import literal_table
    df = literal_table(spark, [("Hello", "World")], ["Word1", "Word2"])
    assert df.dtypes == [("Word1", "string"), ("Word2", "string")]
    assert [tuple(r) for r in df.collect()] == [("Hello", "World")]
