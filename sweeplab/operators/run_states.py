"""The run table under manual corrections, as states that can be merged in any order.

A state is what is known of one reading: the run as the probe measured it and
the correction that counts.  Either may come first, copies change nothing, and
of two corrections the later one wins, so states of parts of the data merge to
the state of the whole.  A deleted run's state stays out of sight, which lets
a newer update bring the run back with its own values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweeplab.functions.columns import SETTING_KEYS, norm_action
from sweeplab.operators import runlog as R

VALUES = ["time_s", "cpu_delta", "memory_kb"]
RUN_FIELDS = ["experiment_id", "scheduler", *SETTING_KEYS, "iteration", *VALUES]
# Compared from left to right, so the greatest correction is the one that counts.
CORRECTION_FIELDS = ["corrected_at", "correction_id", "action", *VALUES]
RUN_TABLE_COLUMNS = ["reading_id", *RUN_FIELDS, "corrected"]


def reading_states(readings: DataFrame) -> DataFrame:
    """(reading_id, run, correction) of probe readings, crashed runs and copies included; merging removes copies."""
    runs = R.run_log(readings, completed_only=False, columns=RUN_FIELDS, copies=True)
    return runs.select("reading_id", F.struct(*RUN_FIELDS).alias("run"))


def correction_states(corrections: DataFrame) -> DataFrame:
    """(reading_id, run, correction) of manual corrections."""
    fields = [norm_action("action").alias(c) if c == "action" else c for c in CORRECTION_FIELDS]
    return corrections.select("reading_id", F.struct(*fields).alias("correction"))


def merge_states(*states: DataFrame) -> DataFrame:
    """One state for each reading_id of all ``states``.

    Maxima are combined before the shuffle, so copies and repeated
    corrections cost one row a task.
    """
    every = states[0]
    for more in states[1:]:
        every = every.unionByName(more, allowMissingColumns=True)
    return every.groupBy("reading_id").agg(F.max("run").alias("run"), F.max("correction").alias("correction"))


def changed_states(stored: DataFrame, *news: DataFrame) -> DataFrame:
    """States that ``news`` changes or adds to those ``stored``."""
    before = stored.withColumn("before", F.struct("run", "correction"))
    every = before
    for more in news:
        every = every.unionByName(more, allowMissingColumns=True)
    merged = every.groupBy("reading_id").agg(F.max("run").alias("run"), F.max("correction").alias("correction"),
                                             F.max("before").alias("before"))
    return merged.where(~F.col("before").eqNullSafe(F.struct("run", "correction"))).drop("before")


def current_runs(states: DataFrame) -> DataFrame:
    """The run table: known runs that are not deleted, with the values of the correction that counts."""
    action = F.coalesce("correction.action", F.lit(""))
    updated = action == "update"
    values = [F.when(updated, F.coalesce(f"correction.{v}", f"run.{v}")).otherwise(F.col(f"run.{v}")).alias(v) for v in VALUES]
    others = [F.col(f"run.{c}").alias(c) for c in RUN_FIELDS if c not in VALUES]
    return (states.where(F.col("run").isNotNull() & (action != "delete"))
            .select("reading_id", *others, *values, updated.alias("corrected")))
