"""Shares of pending work: every task once, and no worker far above another."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from sweeplab.operators import work_split
from sweeplab.plans import grid_jobs, planning_jobs
from tests.compare import normalised


def assert_even(rows, workers: dict[str, set]) -> None:
    """``rows``: (group, length, worker)."""
    load, shortest = defaultdict(float), {}
    for group, length, worker in rows:
        assert worker in workers[group]
        load[group, worker] += length
        shortest[group, worker] = min(length, shortest.get((group, worker), length))
    for (group, worker), least in shortest.items():
        assert load[group, worker] - least <= min(load[group, w] for w in workers[group]) + 1e-3


def test_equal_tasks_go_to_the_least_loaded():
    draw = np.random.default_rng(2)
    for _ in range(300):
        load, length, count = draw.integers(0, 40, 5).astype(float), float(draw.integers(0, 9)), int(draw.integers(1, 60))
        singly = load.copy()
        for _ in range(count):
            singly[singly.argmin()] += length
        given = work_split.share_out(load, length, count)
        assert given.sum() == count and sorted(load + length * given) == pytest.approx(sorted(singly))


def test_made_up_tasks_are_shared_evenly(spark):
    draw = np.random.default_rng(4)
    tasks = [("a", float(x), i) for i, x in enumerate([*draw.exponential(50, 300), *[7.5] * 500, *[0.0] * 5])]
    tasks += [("b", 3.0, 9000), ("c", 1.0, 9001)]
    workers = [("a", w) for w in range(7)] + [("b", 10), ("b", 11), ("b", 11), ("d", 12)]
    found = work_split.longest_first(spark.createDataFrame(tasks, "arch string, est_s double, task long"),
                                     spark.createDataFrame(workers, "arch string, host_id long"),
                                     "arch", "est_s", "host_id", ["task"]).collect()
    assert sorted(r["task"] for r in found) == sorted(t[2] for t in tasks if t[0] != "c")
    assert_even([(r["arch"], r["est_s"], r["host_id"]) for r in found], {"a": set(range(7)), "b": {10, 11}})


def test_pending_trials_are_each_given_to_one_host(spark, small_dir):
    found = planning_jobs.pending_trial_split(spark, small_dir)
    pending = grid_jobs.resume_pending_trials(spark, small_dir)
    assert normalised(found.select(*pending.columns).collect()) == normalised(pending.collect())
    hosts = defaultdict(set)
    for host_id, arch in spark.read.parquet(f"{small_dir}/hosts.parquet").select("host_id", "arch").collect():
        hosts[arch.strip().lower().replace("arm64", "aarch64")].add(host_id)
    assert_even([(r["arch"], r["est_s"], r["host_id"]) for r in found.collect()], hosts)
