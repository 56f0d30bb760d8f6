"""Jobs on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from sweeplab.operators.stats import sigma_clip
from sweeplab.operators.workload import approx_heavy_keys
from sweeplab.plans import grid_jobs, quality_jobs, runlog_jobs
from sweeplab.sources.uploads import classify_raw_lines
from sweeplab.streaming.store import BucketedTable

READING = ("reading_id bigint, experiment_id bigint, scheduler string, partitions int, parallelism int, "
           "shuffle_partitions int, iteration int, start_time double, end_time double, start_memory bigint, "
           "end_memory bigint, start_cpu double, end_cpu double, logged_at timestamp_ntz, message string")
START = 1738540800.0


def reading(number: int, experiment: int, start: float, end: float | None) -> tuple:
    return (number, experiment, "FIFO", 1, 1, 1, number, start, end, None, None, None, None, dt.datetime(2025, 2, 3), "ok")


def store(spark, folder: str, **tables) -> None:
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_heavy_key_beyond_53_bits_beside_nulls(spark):
    key = 2 ** 59 + 1
    rows = [(key,)] * 40 + [(None,)] * 20 + [(i,) for i in range(60)]
    found = approx_heavy_keys(spark.createDataFrame(rows, "key bigint").coalesce(1), threshold=0.1, capacity=50)
    assert [(r.key, r.approx_rows) for r in found.collect()] == [(key, 40)]


def test_equal_runs_are_never_clipped(spark):
    row = sigma_clip(spark.createDataFrame([("a", 0.1)] * 3, "c string, t double"), ["c"], "t").first()
    assert (row.runs, row.kept, row.rounds) == (3, 3, 0) and abs(row.clipped_mean - 0.1) < 1e-12


def test_uploaded_setting_beyond_int_is_a_bad_value(spark):
    lines = [(1, "Scheduler,Partitions,Parallelism,Shuffle Partitions,Time"), (2, "FIFO,3000000000,1,1,2.5"),
             (3, "FIFO,3,1,1,2.5")]
    table = spark.createDataFrame([("uploads/e7/results.csv", n, text, dt.datetime(2025, 2, 3)) for n, text in lines],
                                  "file_name string, line_no int, line string, uploaded_at timestamp_ntz")
    assert {r.line_no: r.status for r in classify_raw_lines(table).collect()} == {1: "header", 2: "bad_value", 3: "good"}


def test_constant_values_have_no_correlation(spark, scratch_dir):
    cpu = {1: (5.0, 5.0, 5.0), 2: (1.0, 2.0, 3.0)}
    rows = [reading(10 * e + i, e, 0.0, 10.0 * i)[:11] + (0.0, c) + reading(0, 0, 0.0, None)[13:]
            for e, values in cpu.items() for i, c in enumerate(values)]
    store(spark, scratch_dir, readings=spark.createDataFrame(rows, READING))
    found = {r.experiment_id: r.pearson_r for r in runlog_jobs.time_cpu_correlation(spark, scratch_dir).collect()}
    assert found[1] is None and abs(found[2] - 1) < 1e-12


def test_span_begins_with_a_crashed_run(spark, small_dir, scratch_dir):
    probes = spark.read.parquet(os.path.join(small_dir, "experiments.parquet")).where("source = 'probe'").limit(1)
    number = probes.first().experiment_id
    store(spark, scratch_dir, experiments=probes, hosts=spark.read.parquet(os.path.join(small_dir, "hosts.parquet")),
          readings=spark.createDataFrame([reading(1, number, START, None), reading(2, number, START + 50, START + 80)],
                                         READING))
    row = runlog_jobs.experiment_overview(spark, scratch_dir).first()
    assert (row.runs, row.crashed, row.span_s, row.avg_time_s) == (2, 1, 80.0, 30.0)


def test_every_reading_is_clean_or_in_quarantine(spark, odd_dir, scratch_dir):
    path = os.path.join(scratch_dir, "checked")
    invalid = quality_jobs.invalid_readings(spark, odd_dir, store=path)
    clean = spark.read.parquet(path).where("valid = 'true'")
    readings = spark.read.parquet(os.path.join(odd_dir, "readings.parquet")).select("reading_id").distinct()
    both = clean.select("reading_id").union(invalid.select("reading_id"))
    assert both.count() == both.distinct().count() == readings.count()


def test_merging_corrections_again_changes_nothing(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "runs")
    first = sorted(map(tuple, quality_jobs.corrections_merge(spark, small_dir, store=path).collect()), key=repr)
    again = sorted(map(tuple, quality_jobs.corrections_merge(spark, small_dir, store=path).collect()), key=repr)
    assert first and first == again


CORRECTION = ("correction_id bigint, reading_id bigint, action string, time_s double, cpu_delta double, "
              "memory_kb bigint, corrected_at timestamp_ntz, reason string")


def correction(number: int, reading_id: int, action: str, time_s: float | None, day: int) -> tuple:
    return (number, reading_id, action, time_s, None, None, dt.datetime(2025, 3, day), None)


def test_newer_corrections_and_readings_reach_an_existing_store(spark, scratch_dir):
    path = os.path.join(scratch_dir, "runs")
    readings = [reading(1, 5, START, START + 10), reading(2, 5, START, START + 9)]
    corrections = [correction(1, 1, "update", 5.0, 1), correction(2, 2, "delete", None, 1)]

    def merged() -> dict:
        folder = tempfile.mkdtemp(dir=scratch_dir)
        store(spark, folder, readings=spark.createDataFrame(readings, READING),
              run_corrections=spark.createDataFrame(corrections, CORRECTION))
        return {r.reading_id: (r.time_s, r.corrected) for r in quality_jobs.corrections_merge(spark, folder, path).collect()}

    assert merged() == {1: (5.0, True)}
    # The first correction is replaced by one that corrects something else, the deleted run comes back, one is new.
    corrections += [correction(3, 1, "update", None, 2), correction(4, 2, "Update", 8.0, 2)]
    readings.append(reading(3, 5, START, START + 10))
    assert merged() == {1: (10.0, True), 2: (8.0, True), 3: (10.0, False)}
    versions = BucketedTable(spark, path, ["reading_id"]).version_numbers()
    assert merged() == {1: (10.0, True), 2: (8.0, True), 3: (10.0, False)}
    assert BucketedTable(spark, path, ["reading_id"]).version_numbers() == versions


# Experiment 1 plans two iterations of each configuration, 2 any number; FAIR, 1, 1, 1 of experiment 1 has one.
SWEEP_RUNS = [(1, 1, "FIFO", 1, 1, 10.0), (2, 1, " fifo", 1, 2, 20.0), (3, 1, "Fair", 1, 1, 5.0), (4, 1, "FAIR", 2, 1, 7.0),
              (5, 1, "FAIR", 2, 2, 9.0), (6, 1, "FIFO", 2, 1, 6.0), (7, 1, "FIFO", 2, 2, 8.0), (8, 2, None, 1, None, 30.0),
              (9, 2, "FIFO", 1, None, 40.0), (10, 2, "other", 1, None, 50.0), (11, 1, "FIFO", 2, 2, 13.0)]


def store_sweep_runs(spark, folder: str) -> None:
    rows = [(n, e, s, p, 1, 1, i, START, START + t, None, None, None, None, dt.datetime(2025, 2, 3), "ok")
            for n, e, s, p, i, t in SWEEP_RUNS]
    store(spark, folder, readings=spark.createDataFrame(rows, READING),
          experiments=spark.createDataFrame([(1, 2), (2, None)], "experiment_id bigint, iterations int"))


def test_means_mark_unfinished_configurations(spark, scratch_dir):
    store_sweep_runs(spark, scratch_dir)
    got = {(r.experiment_id, r.scheduler, r.partitions): (r.runs, r.iterations_done, r.avg_time_s, r.finished)
           for r in runlog_jobs.config_means(spark, scratch_dir).collect()}
    assert got == {(1, "FIFO", 1): (2, 2, 15.0, True), (1, "FAIR", 1): (1, 1, 5.0, False), (1, "FAIR", 2): (2, 2, 8.0, True),
                   (1, "FIFO", 2): (3, 2, 9.0, True), (2, None, 1): (1, 0, 30.0, True), (2, "FIFO", 1): (1, 0, 40.0, True),
                   (2, "other".upper(), 1): (1, 0, 50.0, True)}


def test_schedulers_side_by_side_with_one_side_missing(spark, scratch_dir):
    store_sweep_runs(spark, scratch_dir)
    got = {(r.experiment_id, r.partitions): (r.fifo_time_s, r.fair_time_s, r.fair_minus_fifo)
           for r in runlog_jobs.compare_schedulers(spark, scratch_dir).collect()}
    assert got == {(1, 1): (15.0, None, None), (1, 2): (9.0, 8.0, -1.0), (2, 1): (40.0, None, None)}


def test_runs_in_the_order_of_either_nesting(spark, scratch_dir):
    store_sweep_runs(spark, scratch_dir)
    order = lambda **how: [[r.reading_id for r in sorted(runlog_rows, key=lambda r: r.pos) if r.experiment_id == e]
                           for runlog_rows in [grid_jobs.sweep_order(spark, scratch_dir, **how).collect()] for e in (1, 2)]
    assert order() == [[1, 2, 3, 6, 7, 11, 4, 5], [9, 10, 8]]
    assert order(scheduler_first=True) == [[1, 2, 6, 7, 11, 3, 4, 5], [9, 10, 8]]
