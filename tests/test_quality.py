"""Corrections, validation rules and report lines on hand-made readings."""

from __future__ import annotations

import datetime as dt

from sweeplab.operators import quality as Q
from sweeplab.operators import run_states as S
from sweeplab.operators import runlog as R

READING_SCHEMA = ("reading_id bigint, experiment_id bigint, scheduler string, partitions int, parallelism int, "
                  "shuffle_partitions int, iteration int, start_time double, end_time double, start_memory bigint, "
                  "end_memory bigint, start_cpu double, end_cpu double, logged_at timestamp_ntz, message string")
T = dt.datetime(2025, 3, 1, 12, 0)


def _readings(spark):
    # Made-up probe readings, including a crash, a re-delivered copy and odd spellings.
    rows = [
        (1, 10, "FIFO", 1, 1, 1, 1, 100.0, 127.702057, 1000, 1000, 10.0, 8.1, T, "ok"),
        (1, 10, "FIFO", 1, 1, 1, 1, 100.0, 127.702057, 1000, 1000, 10.0, 8.1, T, "ok"),
        (2, 10, " fair", 1, 1, 1, 1, 200.0, None, 1000, None, 10.0, None, T, "crash"),
        (3, 10, "FAIR ", 0, 1, 1, 2, 300.0, 320.0, 2000, 1000, 5.0, 120.0, T, "ok"),
        (4, 99, None, 1, 1, 1, 3, 400.0, 390.0, None, None, None, None, T, "ok"),
    ]
    return spark.createDataFrame(rows, READING_SCHEMA)


def test_invalid_reason_order(spark):
    r = R.distinct_readings(_readings(spark))
    known = spark.createDataFrame([(10,)], "experiment_id bigint").selectExpr("experiment_id", "true as k")
    out = {row.reading_id: row.reason for row in
           r.join(known, "experiment_id", "left").select("reading_id", Q.invalid_reason(
               __import__("pyspark.sql.functions", fromlist=["coalesce"]).coalesce("k", __import__(
                   "pyspark.sql.functions", fromlist=["lit"]).lit(False))).alias("reason")).collect()}
    assert out == {1: None, 2: "crashed", 3: "bad_setting", 4: "unknown_experiment"}


CORRECTION_SCHEMA = ("correction_id bigint, reading_id bigint, action string, time_s double, cpu_delta double, "
                     "memory_kb bigint, corrected_at timestamp_ntz")


def test_latest_correction_counts_in_any_order(spark):
    readings = S.reading_states(_readings(spark))
    corrections = S.correction_states(spark.createDataFrame([
        (1, 1, "update", 30.0, None, None, dt.datetime(2025, 3, 2)),
        (2, 1, "Delete ", None, None, None, dt.datetime(2025, 3, 3)),
        (3, 1, "UPDATE", 99.0, 1.0, 5, dt.datetime(2025, 3, 1)),   # older: loses
        (4, 3, "update", 21.0, None, None, dt.datetime(2025, 3, 2)),
        (5, 3, "update", 22.0, None, None, dt.datetime(2025, 3, 2)),  # same time, greater id wins
        (6, 2, "delete", None, None, None, dt.datetime(2025, 3, 2)),
        (7, 77, "update", 1.0, None, None, dt.datetime(2025, 3, 2)),  # unknown reading: ignored
    ], CORRECTION_SCHEMA))
    first, last = corrections.where("reading_id = 1"), corrections.where("reading_id <> 1")
    for states in (S.merge_states(readings, corrections), S.merge_states(S.merge_states(readings, last), first)):
        got = {r.reading_id: (r.time_s, r.cpu_delta, r.corrected) for r in S.current_runs(states).collect()}
        assert got == {3: (22.0, 115.0, True), 4: (-10.0, None, False)}
        assert S.changed_states(states, readings, corrections).collect() == []


def test_readings_move_once_to_be_merged(spark):
    readings = _readings(spark)
    states = S.merge_states(S.reading_states(readings.union(readings)),
                            S.correction_states(spark.createDataFrame([], CORRECTION_SCHEMA)))
    assert states._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r.reading_id for r in states.collect()) == [1, 2, 3, 4]


def test_report_lines_forms(spark):
    exps = spark.createDataFrame([(10, "resources")], "experiment_id bigint, layout string")
    runs = R.run_log(_readings(spark))
    lines = {r.reading_id: r.line for r in R.report_lines(runs, exps).collect()}
    assert lines[1] == ("Time taken with 1 partitions, 1 parallelism, 1 shuffle partitions: 27.702057 seconds, "
                        "Memory used: 0 kilobytes, CPU used: -1.900000 percent")
    assert lines[4] is None


def test_run_log_dedup_and_normalise(spark):
    runs = R.run_log(_readings(spark)).collect()
    assert sorted(r.reading_id for r in runs) == [1, 3, 4]
    assert {r.reading_id: r.scheduler for r in runs} == {1: "FIFO", 3: "FAIR", 4: None}
