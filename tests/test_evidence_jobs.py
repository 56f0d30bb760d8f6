"""Contended runs and settings advice on made-up sweeps, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sweeplab.plans import evidence_jobs
from tests.conftest import duck_for
from tests.compare import assert_same_rows

READING = ("reading_id bigint, experiment_id bigint, scheduler string, partitions int, parallelism int, "
           "shuffle_partitions int, start_time double, end_time double")


def store(spark, folder: str, runs: list[tuple], sweeps: list[tuple], hosts=((1, "x86_64"), (2, "ARM64"), (3, "aarch64"))) -> None:
    tables = {"readings": spark.createDataFrame(runs, READING),
              "experiments": spark.createDataFrame(sweeps, "experiment_id bigint, host_id bigint, started_at timestamp_ntz"),
              "hosts": spark.createDataFrame(list(hosts), "host_id bigint, arch string")}
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("slot_s", [7.0, 600.0])
def test_shared_time_counts_once(spark, scratch_dir, slot_s):
    at = dt.datetime(2025, 1, 1)
    spans = {1: (10, 0, 100), 2: (20, 10, 30), 3: (20, 20, 40), 4: (30, 35, 50), 5: (20, 100, 120), 6: (10, 40, 60),
             7: (40, 0, 100), 8: (20, 70, None), 9: (20, 30, 30), 10: (50, 0, 10), 11: (99, 0, 100)}
    runs = [(n, e, "FIFO", 1, 1, 1, float(s), None if t is None else float(t)) for n, (e, s, t) in spans.items()]
    store(spark, scratch_dir, [*runs, runs[0]], [(e, 2 if e == 40 else 1, at) for e in (10, 20, 30, 40, 50)])
    found = evidence_jobs.contended_runs(spark, scratch_dir, slot_s)
    got = {r.reading_id: (r.overlapping_runs, r.overlapping_experiments, r.overlap_s, r.overlap_share) for r in found.collect()}
    assert got == {1: (4, 3, 50.0, 0.5), 2: (1, 1, 20.0, 1.0), 3: (2, 2, 20.0, 1.0), 4: (3, 2, 15.0, 1.0),
                   6: (1, 1, 10.0, 0.5), 10: (1, 1, 10.0, 1.0)}
    assert_same_rows(found, duck_for(scratch_dir).sql(evidence_jobs.CONTENDED_RUNS_SQL))


def test_advice_from_sweeps_that_had_ended(spark, scratch_dir):
    day = lambda n: dt.datetime(1970, 1, 1 + n)
    run = lambda n, e, s, p, start, t: (n, e, s, p, 1, 1, 86400.0 * start, 86400.0 * start + t)
    runs = [run(1, 2, "FIFO", 1, 1, 10), run(2, 2, " fair", 1, 1, 20), run(3, 2, "FIFO", 2, 1, 30),  # rel 1, 2, 3
            run(4, 3, "FIFO", 1, 3, 30), run(5, 3, "FAIR", 1, 3, 10),  # rel 3, 1
            run(6, 4, "FIFO", 1, 5, 12), run(7, 4, "FAIR", 1, 5, 10), run(8, 4, "FIFO", 2, 5, 40),  # rel 1.2, 1, 4
            run(9, 5, "FIFO", 1, 6, 10), run(10, 6, "FIFO", 1, 2, 10), run(11, 1, "FIFO", 1, 0, 5), run(12, 7, "FIFO", 9, 7, 5)]
    sweeps = [(2, 2, day(1)), (3, 3, day(3)), (4, 2, day(5)), (5, 1, day(6)), (6, 3, dt.datetime(1970, 1, 2, 0, 0, 30)),
              (1, 2, day(0)), (7, 2, day(7))]
    store(spark, scratch_dir, runs, sweeps)
    found = evidence_jobs.settings_advice_backtest(spark, scratch_dir)
    got = {r.experiment_id: (r.arch, r.scheduler, r.partitions, r.evidence, r.expected_rel, r.actual_rel) for r in found.collect()}
    # Sweep 6 starts at the very second in which 2 ended, so nothing is known yet; 7 ran what no other sweep did.
    assert got == {3: ("aarch64", "FIFO", 1, 2, 1.0, 3.0), 4: ("aarch64", "FAIR", 1, 2, 1.5, 1.0)}
    assert_same_rows(found, duck_for(scratch_dir).sql(evidence_jobs.SETTINGS_ADVICE_BACKTEST_SQL))
