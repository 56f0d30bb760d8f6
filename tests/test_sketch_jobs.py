"""Quantiles from stored daily sketches against the exact ranks of the runs."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from sweeplab.plans import sketch_jobs

READING = ("reading_id bigint, experiment_id bigint, scheduler string, partitions int, parallelism int, "
           "shuffle_partitions int, start_time double, end_time double")
START = 1738540800.0  # 3 February 2025


def store(spark, folder: str, runs: list[tuple]) -> str:
    spark.createDataFrame(runs, READING).write.parquet(os.path.join(folder, "readings.parquet"))
    spark.createDataFrame([(5, 1), (6, 2)], "experiment_id bigint, host_id bigint").write.parquet(
        os.path.join(folder, "experiments.parquet"))
    return folder


def test_ranks_of_merged_days_and_late_runs(spark, scratch_dir):
    # Made-up runs over 50 days; experiment 9 is unknown, and some runs have no scheduler or crashed.
    times = np.random.default_rng(3).exponential(20, 30_000)
    runs = [(i, 5 if i % 7 else 6, "fair " if i % 3 else None, 1, 1, 1, START + 144.0 * i, START + 144.0 * i + float(t))
            for i, t in enumerate(times)]
    odd = [(10 ** 6, 9, "FIFO", 1, 1, 1, START, START + 1), (10 ** 6 + 1, 5, "FIFO", 1, 1, 1, START, None)]
    table = os.path.join(scratch_dir, "sketches")
    late = {i for i, r in enumerate(runs) if r[6] < START + 86400 and i % 2}

    def check(rows: list[tuple], folder: str, periods=None) -> None:
        found = sketch_jobs.stored_time_sketches(spark, store(spark, folder, [*rows, *odd]), table, periods).collect()
        groups = {}
        for _, e, scheduler, *_, start, end in rows:
            day = dt.datetime.fromtimestamp(start, dt.timezone.utc).date()
            for first, last in {(r.first_day, r.last_day) for r in found}:
                if first <= day <= last:
                    groups.setdefault((first, last, e - 4, scheduler and "FAIR"), []).append(end - start)
        assert {(r.first_day, r.last_day, r.host_id, r.scheduler): r.runs for r in found} == {k: len(v) for k, v in groups.items()}
        for r in found:
            ordered = sorted(groups[r.first_day, r.last_day, r.host_id, r.scheduler])
            assert r.p50_s <= r.p90_s <= r.p99_s
            for q, value in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
                low, high = bisect.bisect_left(ordered, value) + 1, bisect.bisect_right(ordered, value)
                wanted, most = math.ceil(q * len(ordered)), 0.01 * len(ordered) + 1
                assert low <= high and low - most <= wanted <= high + most

    check([r for i, r in enumerate(runs) if i not in late], os.path.join(scratch_dir, "first"))
    days = lambda: {r.day: bytes(r.all) for r in sketch_jobs.sketch_store(spark, table).read().groupBy("day").agg(
        F.max("sketch").alias("all")).collect()}
    before = days()
    check(runs, os.path.join(scratch_dir, "second"), spark.createDataFrame(
        [(dt.date(2025, 2, 3), dt.date(2025, 2, 3)), (dt.date(2025, 2, 1), dt.date(2025, 12, 31))], "first_day date, last_day date"))
    after = days()
    assert [d for d in after if after[d] != before[d]] == [dt.date(2025, 2, 3)]
