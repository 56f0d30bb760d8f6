"""Covering grids checked pair by pair, and early ends against a plain replay."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from sweeplab.operators import grids, shorter_sweeps
from sweeplab.plans import grid_jobs, planning_jobs

EXPERIMENT = "experiment_id bigint, grid string, schedulers array<string>, iterations int"
AXIS = "experiment_id bigint, scheduler string, axis string, start int, stop int, step int"


def assert_covers(full: list, chosen: list) -> None:
    rows, picked = defaultdict(set), defaultdict(list)
    for r in full:
        rows[r[0]].add(tuple(r[1:]))
    for r in chosen:
        picked[r[0]].append(tuple(r[1:]))
    assert set(rows) == set(picked)
    for e, all_rows in rows.items():
        assert len(set(picked[e])) == len(picked[e]) and set(picked[e]) <= all_rows
        for i, j in itertools.combinations(range(4), 2):
            assert {(r[i], r[j]) for r in picked[e]} == {(r[i], r[j]) for r in all_rows}, e
        a, b = sorted(len({r[i] for r in all_rows}) for i in range(4))[2:]
        assert a * b <= len(picked[e]) <= 1.25 * a * b + 1


def test_every_pair_of_values_meets(spark):
    sizes = [(s, *axes) for s in (1, 2, 3, 4, 6) for axes in itertools.product((1, 2, 3, 4, 6, 7), repeat=3)]
    exps = [(n, "full", [f"s{i}" for i in range(s)], None) for n, (s, *_) in enumerate(sizes)]
    axes = [(n, None, a, 1, 1 + 5 * size, 5) for n, (_, *of) in enumerate(sizes) for a, size in zip(grids.AXIS_NAMES, of)]
    exps += [(9001, "full", ["FIFO"], None), (9002, "tied", ["FIFO"], None), (9003, "full", [], None),
             (9004, "full", [" fifo", "FIFO", None], None)]
    axes += [(e, None, a, 1, 4, 1) for e in (9002, 9003, 9004) for a in grids.AXIS_NAMES]
    axes += [(9001, None, "partitions", 1, 4, 1), (9004, None, "partitions", 3, 9, 1), (9004, "FIFO", "partitions", 50, 60, 1)]
    e, a = spark.createDataFrame(exps, EXPERIMENT), spark.createDataFrame(axes, AXIS)
    assert_covers(grids.full_grid(e, a).collect(), shorter_sweeps.covering_grid(e, a).collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_full_grids_are_covered(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_covers(grid_jobs.full_grid(spark, base).distinct().collect(), planning_jobs.covering_grid(spark, base).collect())


def plain_replay(times: dict, k: int) -> dict:
    """One test at a time; the t distribution is integrated numerically."""
    def tail(t: float, df: float) -> float:
        angle = np.linspace(math.atan(t / math.sqrt(df)), math.pi / 2, 200_001)
        density = np.cos(angle) ** (df - 1)
        return float(np.trapezoid(density, angle)) * math.gamma((df + 1) / 2) / math.gamma(df / 2) / math.sqrt(math.pi)

    left, result = sorted(times, key=lambda c: (c[1:], c[0] != "FIFO")), {}
    for i in range(2, k + 1):
        mean = {c: sum(times[c][:i]) / i for c in left}
        var = {c: sum((x - mean[c]) ** 2 for x in times[c][:i]) / (i - 1) / i for c in left}
        leader = min(left, key=lambda c: mean[c])
        for c in [c for c in left if mean[c] > mean[leader]]:
            both = var[c] + var[leader]
            df = both ** 2 / ((var[c] ** 2 + var[leader] ** 2) / (i - 1)) if both else None
            if not both or tail((mean[c] - mean[leader]) / math.sqrt(both), df) < 0.05 / ((len(times) - 1) * (k - 1)):
                result[c] = (True, i, sum(times[c][i:]))
                left.remove(c)
    return result | {c: (False, k, 0.0) for c in left}


@pytest.mark.parametrize("scale", [1.0, 1024.0])
def test_early_ends_equal_a_plain_replay(spark, scale):
    draw = np.random.default_rng(5)
    times = {(s, p, 1, 1): [float(x) for x in draw.normal(10 + 3 * p, 0.3, 6)] for s in ("FIFO", "FAIR") for p in range(1, 5)}
    times |= {("FIFO", 8, 1, 1): [90.0] * 6, ("FAIR", 9, 1, 1): [91.0] * 6}
    runs = [(1, *c, i + 1, scale * x) for c, of in times.items() for i, x in enumerate(of)]
    runs += [(2, s, 1, 1, 1, i, 5.0 * scale) for s in ("FIFO", "FAIR") for i in (1, 2)]  # equal means: nobody is slower
    runs += [(1, "FIFO", 99, 1, 1, i, 1.0) for i in (1, 2, 7)] + [(1, None, 1, 1, 1, 1, 1.0)]  # rounds missing; no scheduler
    runs += [(3, "FIFO", 1, 1, 1, 1, 5.0), (3, "FIFO", 1, 1, 1, 2, 5.0), (4, "FIFO", 1, 1, 1, 1, 5.0)]
    table = spark.createDataFrame(runs, "experiment_id bigint, scheduler string, partitions int, parallelism int, "
                                        "shuffle_partitions int, iteration int, time_s double")
    exps = spark.createDataFrame([(1, "full", None, 6), (2, "full", None, 2), (3, "full", None, 2), (4, "full", None, 1)],
                                 EXPERIMENT)
    found = {tuple(r[:5]): tuple(r[5:]) for r in shorter_sweeps.early_ends(table, exps).collect()}
    expected = {(1, *c): v for c, v in plain_replay(times, 6).items()} | {(2, s, 1, 1, 1): (False, 2, 0.0) for s in ("FIFO", "FAIR")}
    assert set(found) == set(expected) and any(v[0] and v[1] < 6 for v in expected.values())
    for c, (dropped, rounds, saved) in expected.items():
        assert found[c][:2] == (dropped, rounds) and found[c][2] == pytest.approx(scale * saved)


def test_the_best_is_rarely_dropped():
    draw = np.random.default_rng(11)
    lost = sum(shorter_sweeps.eliminate(draw.normal([[10.0], [10.1], [10.3], [12.0]], 1.0, (4, 8)))[1][0] for _ in range(1000))
    assert lost <= 50
