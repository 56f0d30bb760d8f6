"""Even division of tasks of known length among workers."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweeplab.operators.ordered import ordered_positions


def share_out(load: np.ndarray, length: float, count: int) -> np.ndarray:
    """How many of ``count`` equal tasks each worker gets if every task goes to the one with the least ``load``."""
    given = np.zeros(len(load), np.int64)
    if length > 0:
        # Where the loads would end level, whole tasks below that line are certain; a few are left to deal singly.
        lowest = np.sort(load)
        levels = (np.cumsum(lowest) + length * count) / np.arange(1, len(load) + 1)
        level = levels[np.flatnonzero(levels > lowest)[-1]]
        given = np.maximum(0, np.floor((level - load) / length * (1 - 1e-12))).astype(np.int64)
    queue = [(x, i) for i, x in enumerate((load + length * given).tolist())]
    heapq.heapify(queue)
    for _ in range(count - int(given.sum()) if length > 0 else 1):
        x, i = queue[0]
        given[i] += 1 if length > 0 else count
        heapq.heapreplace(queue, (x + length, i))
    return given


def longest_first(tasks: DataFrame, workers: DataFrame, group: str, length: str, worker: str, key: Sequence[str]) -> DataFrame:
    """``tasks`` with the ``worker`` of its ``group`` that is to do each of them.

    Tasks go in order of falling ``length`` to the worker with the least to
    do, so no worker has more than its shortest task above any other.  Tasks
    of equal length are dealt together: one row for each distinct length of a
    group is in one task, never the tasks themselves.  ``key`` tells tasks
    apart; ``tasks`` must give the same rows each time it is read.  Tasks of
    groups without workers are left out.
    """
    lengths = tasks.groupBy(group, length).agg(F.count("*").alias("n"))
    teams = workers.groupBy(group).agg(F.array_sort(F.collect_set(worker)).alias("team"))

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(length, ascending=False)
        load, upto = np.zeros(len(rows["team"].iloc[0])), []
        for size, n in zip(rows[length].tolist(), rows["n"].tolist()):
            given = share_out(load, size, n)
            load += size * given
            upto.append(np.cumsum(given))
        return rows[[group, length, "team"]].assign(upto=upto)

    joined = lengths.join(teams, group)
    schema = T.StructType([*[joined.schema[c] for c in (group, length, "team")], T.StructField("upto", T.ArrayType(T.LongType()))])
    dealt = joined.groupBy(group).applyInPandas(deal, schema)
    numbered = ordered_positions(tasks, [group, length], [F.col(k).asc() for k in key], "__number")
    passed = F.size(F.filter("upto", lambda last: last < F.col("__number")))
    return (numbered.join(dealt, [group, length]).withColumn(worker, F.get("team", passed))
            .drop("team", "upto", "__number"))
