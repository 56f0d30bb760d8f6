"""Grid expansion and trial plans on hand-made axes."""

from __future__ import annotations

import pytest

from sweeplab.operators import grids as G
from sweeplab.plans.grid_jobs import resume_pending_trials

# Experiments and axis rows below are made up for the tests.
EXP_SCHEMA = "experiment_id bigint, grid string, schedulers array<string>, iterations int, source string"
AXIS_SCHEMA = "experiment_id bigint, scheduler string, axis string, start int, stop int, step int"


def test_axis_values_half_open_and_empty(spark):
    axes = spark.createDataFrame([(1, None, "partitions", 1, 151, 25), (1, None, "parallelism", 5, 5, 1),
                                  (1, None, "tied", 3, 10, 0)], AXIS_SCHEMA)
    rows = [(r.value, r.idx) for r in G.axis_values(axes).orderBy("idx").collect()]
    assert rows == [(1, 0), (26, 1), (51, 2), (76, 3), (101, 4), (126, 5)]


def test_full_grid_sizes(spark):
    exps = spark.createDataFrame([(1, "full", ["FIFO", "Fair"], None, "probe"),
                                  (2, "full", ["FIFO", "FAIR"], 4, "probe")], EXP_SCHEMA)
    axes = spark.createDataFrame(
        [(1, None, a, 100, 501, 100) for a in ("partitions", "parallelism", "shuffle_partitions")]
        + [(2, None, a, 1, 151, 25) for a in ("partitions", "parallelism", "shuffle_partitions")], AXIS_SCHEMA)
    counts = {r.experiment_id: r["count"] for r in G.full_grid(exps, axes).groupBy("experiment_id").count().collect()}
    assert counts == {1: 250, 2: 432}


def test_tied_grid_and_repeat_trials(spark):
    exps = spark.createDataFrame([(1, "tied", ["FIFO", "FAIR"], 2, "probe")], EXP_SCHEMA)
    axes = spark.createDataFrame([(1, None, "tied", 100, 1001, 100)], AXIS_SCHEMA)
    grid = G.tied_grid(exps, axes)
    assert grid.count() == 20
    assert grid.where("partitions <> parallelism or parallelism <> shuffle_partitions").count() == 0
    trials = G.repeat_trials(grid.withColumn("k", grid.partitions * 0 + 2))
    assert trials.count() == 40


def test_repeat_trials_rejects_zero(spark):
    df = spark.createDataFrame([(1, 0)], "experiment_id bigint, k int")
    with pytest.raises(Exception, match="iterations must be at least 1"):
        G.repeat_trials(df).collect()


def test_trial_plan_scoped_axes_override_and_seq(spark):
    exps = spark.createDataFrame([(1, "uneven", ["FIFO", " fair"], None, "probe")], EXP_SCHEMA)
    axes = spark.createDataFrame([(1, "FIFO", "partitions", 100, 301, 100), (1, "Fair ", "partitions", 10, 11, 1),
                                  (1, None, "partitions", 1, 2, 1), (1, None, "parallelism", 1, 2, 1),
                                  (1, None, "shuffle_partitions", 1, 2, 1)], AXIS_SCHEMA)
    plan = [(r.scheduler, r.partitions, r.iteration, r.seq) for r in G.trial_plan(exps, axes).orderBy("seq").collect()]
    assert plan == [("FAIR", 10, None, 1), ("FIFO", 100, None, 2), ("FIFO", 200, None, 3), ("FIFO", 300, None, 4)]


def test_concat_sweeps_keeps_repeats(spark):
    exps = spark.createDataFrame([(1, "uneven", ["FIFO", "FAIR"], None, "probe")], EXP_SCHEMA)
    axes = spark.createDataFrame([(1, "FIFO", "partitions", 100, 201, 100), (1, "FIFO", "partitions", 100, 101, 1),
                                  (1, "FAIR", "partitions", 10, 11, 1),
                                  (1, None, "parallelism", 1, 2, 1), (1, None, "shuffle_partitions", 1, 2, 1)],
                                 AXIS_SCHEMA)
    rows = sorted((r.scheduler, r.partitions) for r in G.concat_sweeps(exps, axes).collect())
    assert rows == [("FAIR", 10), ("FIFO", 100), ("FIFO", 100), ("FIFO", 200)]


def test_literal_axes_grid_order(spark):
    sched = spark.createDataFrame([("FIFO", 0), ("FAIR", 1)], "scheduler string, slot int")
    axis = list(range(1, 151, 25))
    grid = G.literal_axes_grid(sched, axis, axis, axis)
    rows = grid.orderBy("seq").collect()
    assert len(rows) == 432 and [r.seq for r in rows] == list(range(1, 433))
    assert [(r.scheduler, r.partitions, r.parallelism, r.shuffle_partitions) for r in rows[:3]] == [
        ("FIFO", 1, 1, 1), ("FAIR", 1, 1, 1), ("FIFO", 1, 1, 26)]
    wide = list(range(100, 501, 100))
    assert G.literal_axes_grid(sched, wide, wide, wide).count() == 250
    assert G.literal_axes_grid(sched, [], axis, axis).count() == 0


def test_pending_trials_of_started_sweeps(spark, scratch_dir):
    tables = {
        "experiments": ([(1, "probe", "tied", ["fifo"], 2), (2, "probe", "tied", ["FIFO"], 2), (3, "probe", "tied", ["FIFO"], None),
                         (4, "probe", "tied", ["FIFO"], 1), (4, "probe", "tied", ["FIFO"], 1)],
                        "experiment_id bigint, source string, grid string, schedulers array<string>, iterations int"),
        "sweep_axes": ([(e, None, "tied", 1, 3, 1) for e in (1, 2, 3, 4)],
                       "experiment_id bigint, scheduler string, axis string, start int, stop int, step int"),
        # Made-up runs: a re-delivered copy, a crash, one outside the plan and one without an iteration.
        "readings": ([(1, 1, " fifo", 1, 1, 1, 1, 9.0), (1, 1, " fifo", 1, 1, 1, 1, 9.0), (2, 1, "FIFO", 2, 2, 2, 1, None),
                      (3, 2, "FIFO", 7, 7, 7, 1, 9.0), (4, 3, "FIFO", 1, 1, 1, None, 9.0), (5, 4, "FIFO", 1, 1, 1, 1, 9.0)],
                     "reading_id bigint, experiment_id bigint, scheduler string, partitions int, parallelism int, "
                     "shuffle_partitions int, iteration int, end_time double")}
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        if name == "readings":
            table = table.selectExpr("*", "0.0D start_time", "0L start_memory", "0L end_memory", "0.0D start_cpu", "0.0D end_cpu")
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    pending = resume_pending_trials(spark, scratch_dir)
    scans = [line for line in pending._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert sum("end_time" in line for line in scans) == 1  # runs are matched with the plan once
    found = sorted((r.experiment_id, r.seq, r.partitions, r.iteration) for r in pending.collect())
    assert found == [(1, 2, 1, 2), (1, 3, 2, 1), (1, 4, 2, 2), (3, 2, 2, None), (4, 3, 2, 1), (4, 4, 2, 1)]
