"""Ways to measure less: grids that cover pairs of values, and early ends for slow configurations."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweeplab.functions.columns import CONFIG_KEYS, SETTING_KEYS
from sweeplab.functions.stats_math import student_t_two_sided
from sweeplab.operators.grids import AXIS_NAMES, axis_value_array, experiment_schedulers

FACTORS = ["scheduler", *SETTING_KEYS]
SAME = 1e-12  # relative difference of means that differ only by the order of their sums


def covering_rows(sizes: list[Column]) -> Column:
    """Array of rows (a, b, c, d) of value numbers in which any two values of two factors meet.

    ``sizes`` are the factors' numbers of values, largest first.  Every pair
    (a, b) has one row, and c and d are read from two Latin squares over b.
    The squares are orthogonal when there is an odd number of b's.  When it
    is even, c and d never differ by half of it; values that therefore don't
    meet get rows of their own, at most one for each b.
    """
    n_a, n_b, n_c, n_d = sizes
    upto = lambda n: F.sequence(F.lit(0), (n - 1).cast("int"))
    half = F.when(n_b % 2 == 0, n_b / 2).cast("int")  # null for an odd number
    row = lambda a, b, c, d: F.struct(*[v.cast("int").alias(k) for k, v in zip("abcd", (a, b, c, d))])

    def square_row(a: Column, b: Column) -> Column:
        shift = F.when(b >= half, 1).otherwise(0)
        return row(a, b, (a + b) % n_b % n_c, (a + 2 * b + shift) % n_b % n_d)

    squares = F.flatten(F.transform(upto(n_a), lambda a: F.transform(upto(n_b), lambda b: square_row(a, b))))
    # A value with a second place in its square meets all others.
    apart = F.filter(upto(n_c), lambda c: (c + n_c >= n_b) & ((c + half) % n_b < n_d) & ((c + half) % n_b + n_d >= n_b))
    return F.concat(squares, F.transform(F.coalesce(apart, F.array().cast("array<int>")),
                                         lambda c: row(F.lit(0), F.lit(0), c, (c + half) % n_b)))


def covering_grid(experiments: DataFrame, axes: DataFrame) -> DataFrame:
    """Few configurations of each 'full' experiment that hold every pair of values of two settings.

    Only the values of each setting are gathered; the full grid is never made.
    """
    exps = experiments.where("grid = 'full'").select("experiment_id", "schedulers")
    values = (axes.where("scheduler is null").join(exps, "experiment_id", "left_semi")
              .select("experiment_id", "axis", F.explode(axis_value_array()).alias("value")))
    # Structs, since a collected set has no place for a null.
    lists = (values.groupBy("experiment_id").agg(*[
        F.collect_set(F.when(F.col("axis") == a, F.struct(F.col("value").cast("int").alias("v")))).alias(k)
        for a, k in zip(AXIS_NAMES, SETTING_KEYS)])
        .join(experiment_schedulers(exps).groupBy("experiment_id")
              .agg(F.collect_set(F.struct(F.col("scheduler").alias("v"))).alias("scheduler")), "experiment_id"))
    complete = reduce(lambda x, y: x & y, [F.size(k) > 0 for k in FACTORS])
    by_size = F.array_sort(F.array(*[F.struct((-F.size(k)).alias("less"), F.lit(i).alias("factor"))
                                     for i, k in enumerate(FACTORS)]))
    ranked = (lists.where(complete).select("experiment_id", *[F.array_sort(k).alias(k) for k in FACTORS])
              .withColumn("ranked", by_size))
    rows = ranked.withColumn("row", F.explode(covering_rows([-F.col("ranked")[i]["less"] for i in range(4)])))
    numbers = F.array(*[F.col("row")[x] for x in "abcd"])
    place = lambda i: F.array_position(F.transform("ranked", lambda r: r["factor"]), i).cast("int")
    return rows.select("experiment_id", *[
        F.element_at(k, F.element_at(numbers, place(i)) + 1)["v"].alias(k) for i, k in enumerate(FACTORS)])


def eliminate(times: np.ndarray, error: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Round in which each row of ``times`` (one column a round) is dropped as slower than the best, and whether it is.

    ``error`` is shared among all tests that can happen, so it bounds the
    chance to drop the best row in any round.  Equal means keep the row order.
    """
    rows, rounds = times.shape
    left, ended = np.ones(rows, bool), np.full(rows, rounds)
    for n in range(2, rounds + 1):
        seen = times[:, :n]
        mean, level = seen.mean(axis=1), np.abs(seen).max(axis=1)
        spread = np.where(np.ptp(seen, axis=1) <= SAME * level, 0.0, seen.var(axis=1, ddof=1)) / n
        least = mean[left].min()
        leader = np.flatnonzero(left & (mean <= least + SAME * abs(least)))[0]
        ahead, both = mean - mean[leader], spread + spread[leader]
        with np.errstate(divide="ignore", invalid="ignore"):
            freedom = both ** 2 / ((spread ** 2 + spread[leader] ** 2) / (n - 1))
            chance = student_t_two_sided(ahead / np.sqrt(both), freedom) / 2
        slower = np.where(both > 0, chance < error / ((rows - 1) * (rounds - 1)), True)
        out = left & slower & (ahead > SAME * abs(least))
        ended[out], left = n, left & ~out
    return ended, ~left


def early_ends(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Replay repeated sweeps round by round: which configurations could have been dropped, when, and the time saved.

    ``runs`` are averaged to one time for each configuration and iteration
    first, so the rows of an experiment in one task follow from its grid and
    not from the number of runs.
    """
    planned = experiments.where("iterations >= 2").select("experiment_id", F.col("iterations").alias("k")).distinct()
    per_round = (runs.where("scheduler is not null").join(planned, "experiment_id")
                 .where("iteration between 1 and k").groupBy(*CONFIG_KEYS, "k", "iteration").agg(F.avg("time_s").alias("x")))
    whole = (per_round.groupBy(*CONFIG_KEYS, "k").agg(F.array_sort(F.collect_list(F.struct("iteration", "x"))).alias("rounds"))
             .where(F.size("rounds") == F.col("k")).select(*CONFIG_KEYS, F.col("rounds.x").alias("x")))

    def replay(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(rank=group["scheduler"].map({"FIFO": 0, "FAIR": 1}).fillna(2))
        group = group.sort_values([*SETTING_KEYS, "rank", "scheduler"])
        times = np.stack(group["x"].to_numpy())
        if len(group) < 2:
            return group.iloc[:0][CONFIG_KEYS].assign(dropped=False, rounds=0, saved_s=0.0)
        ended, dropped = eliminate(times)
        after = np.arange(1, times.shape[1] + 1) > ended[:, None]
        return group[CONFIG_KEYS].assign(dropped=dropped, rounds=ended, saved_s=np.where(after, times, 0.0).sum(axis=1))

    return whole.groupBy("experiment_id").applyInPandas(
        replay, "experiment_id bigint, scheduler string, partitions int, parallelism int, shuffle_partitions int, "
                "dropped boolean, rounds int, saved_s double")
