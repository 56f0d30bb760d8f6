"""Stalled sweeps: made-up readings with stalls worked out by hand, in any order and in any batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sweeplab.streaming import stalls
from tests.compare import assert_same_rows
from tests.conftest import duck_for

START = dt.datetime(2025, 3, 30, 1, 0)
READING = ("reading_id bigint, experiment_id bigint, scheduler string, partitions int, parallelism int, "
           "shuffle_partitions int, iteration int, logged_at timestamp_ntz")
# (experiment, partitions, second of arrival); every sweep plans partitions 1 to 4
ARRIVALS = [(1, 1, 0), (1, 2, 601), (1, 1, 700), (1, 9, 900), (1, 3, 1201), (1, 4, 1300),  # silent once; 600 s are no stall
            (2, 1, 0), (2, 3, 10), (2, 2, 800), (2, 3, 10),  # position 2 after 3 is no progress
            (3, 4, 5),  # complete
            (4, 1, 2500), (5, 1, 0), (None, 1, 3000), (1, 1, None)]


def store(spark, folder: str) -> None:
    at = lambda s: None if s is None else START + dt.timedelta(seconds=s)
    rows = [(n, e, " fifo", p, 1, 1, None, at(s)) for n, (e, p, s) in enumerate(ARRIVALS)]
    for n, i in enumerate((8, 3, 14, 0, 5, 11)):  # files of different order; some readings come twice
        part = rows[i:i + 5] + rows[:max(0, i - 10)]
        spark.createDataFrame(part, READING).coalesce(1).write.mode("append").parquet(os.path.join(folder, "readings.parquet"))
    exps = [(e, "upload" if e == 5 else "probe", "full", ["FIFO"], None) for e in range(1, 7)]
    spark.createDataFrame(exps, "experiment_id bigint, source string, grid string, schedulers array<string>, iterations int") \
        .coalesce(1).write.parquet(os.path.join(folder, "experiments.parquet"))
    axes = [(e, None, a, 1, 5 if a == "partitions" else 2, 1) for e in range(1, 7)
            for a in ("partitions", "parallelism", "shuffle_partitions")]
    spark.createDataFrame(axes, "experiment_id bigint, scheduler string, axis string, start int, stop int, step int") \
        .write.parquet(os.path.join(folder, "sweep_axes.parquet"))


@pytest.mark.parametrize("files", [None, 2])
def test_stalls_in_any_batches(spark, scratch_dir, files):
    store(spark, scratch_dir)
    root = os.path.join(scratch_dir, "stored")
    found = stalls.stalled_sweeps(spark, scratch_dir, root=root, max_files_per_trigger=files).collect()
    second = lambda t: None if t is None else (t - START).total_seconds()
    assert {(r.experiment_id, second(r.silent_since), second(r.resumed_at), r.planned, r.pending) for r in found} == {
        (1, 0, 601, 4, 3), (2, 10, None, 4, 1)}
    alerts = stalls.alert_table(spark, root).read().select(*stalls.STALL)
    assert alerts.count() == alerts.distinct().count() and alerts.where("experiment_id = 2").count() >= 1

    # Started again with a reading that shows one more sweep to be silent.
    late = [(99, 6, "FIFO", 1, 1, 1, None, START + dt.timedelta(seconds=3200))]
    spark.createDataFrame(late, READING).coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, "readings.parquet"))
    again = stalls.stalled_sweeps(spark, scratch_dir, root=root)
    assert {r.experiment_id for r in again.collect()} == {1, 2, 4}
    new = stalls.alert_table(spark, root).read().select(*stalls.STALL)
    assert new.count() == new.distinct().count() == alerts.count() + 1


def test_a_stored_plan_is_not_copied_to_every_worker(spark, scratch_dir):
    trials = "1L experiment_id", "'FIFO' scheduler", "int(id) partitions", "1 parallelism", "1 shuffle_partitions", "1 iteration"
    plan = os.path.join(scratch_dir, "plan")
    spark.range(1, 9).selectExpr(*trials, "id seq", "8L planned").write.parquet(plan)
    read = spark.range(1, 4).selectExpr(*trials, "timestamp_ntz'2025-03-30 01:00:00' logged_at")
    joined = stalls.planned_arrivals(read, spark.read.parquet(plan))
    assert joined.count() == 3
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_readings_equal_the_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(stalls.stalled_sweeps(spark, base), duck_for(base).sql(stalls.STALLED_SWEEPS_SQL))
