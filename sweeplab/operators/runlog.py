"""Run logs: probe readings turned into one typed row per timed run, and their means.

A reading may be delivered more than once; copies share ``reading_id`` and are
identical, so every job deduplicates on that id after pruning columns and
pushing its filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweeplab.functions.columns import (CONFIG_KEYS, SETTING_KEYS, fixed6, minute_stamp,
                                        norm_scheduler, scheduler_rank)
from sweeplab.operators.ordered import ordered_positions

READING_COLUMNS = ["reading_id", "experiment_id", "scheduler", "partitions", "parallelism",
                   "shuffle_partitions", "iteration", "start_time", "end_time", "start_memory",
                   "end_memory", "start_cpu", "end_cpu", "logged_at", "message"]

RUN_COLUMNS = ["reading_id", "experiment_id", "scheduler", "partitions", "parallelism",
               "shuffle_partitions", "iteration", "time_s", "memory_kb", "cpu_delta"]


def distinct_readings(readings: DataFrame, columns: Sequence[str] | None = None,
                      completed_only: bool = False) -> DataFrame:
    """One row per reading_id with the chosen columns.

    Copies of a reading are identical rows, so ``distinct`` over the pruned
    columns removes them.  It plans as a hash aggregate keyed by the columns
    (combined on the map side), where ``dropDuplicates`` on the id would need
    ``first()`` over string columns and fall back to a sort-based aggregate.
    """
    cols = list(columns or READING_COLUMNS)
    if "reading_id" not in cols:
        cols = ["reading_id", *cols]
    src = readings.where(F.col("end_time").isNotNull()) if completed_only else readings
    return src.select(*cols).distinct()


def _run_columns() -> dict:
    return {
        "reading_id": F.col("reading_id"),
        "experiment_id": F.col("experiment_id"),
        "scheduler": norm_scheduler("scheduler"),
        "partitions": F.col("partitions"),
        "parallelism": F.col("parallelism"),
        "shuffle_partitions": F.col("shuffle_partitions"),
        "iteration": F.col("iteration"),
        "time_s": F.col("end_time") - F.col("start_time"),
        "memory_kb": F.col("end_memory") - F.col("start_memory"),
        "cpu_delta": F.col("end_cpu") - F.col("start_cpu"),
    }


def run_log(readings: DataFrame, completed_only: bool = True, extra: Sequence[str] = (),
            columns: Sequence[str] | None = None, copies: bool = False) -> DataFrame:
    """Typed run log, one row per reading: scheduler trimmed and upper-cased, end-minus-start deltas.

    ``time_s``, ``memory_kb`` and ``cpu_delta`` are null when either reading is
    null; signs are kept.  With ``completed_only`` crashed runs (null end_time)
    are left out.  ``columns`` narrows the run-log columns (``reading_id`` is
    always kept); ``extra`` adds raw reading columns.  The derived columns are
    computed before copies are removed, so the deduplicating shuffle carries
    only the columns the caller asked for.  ``copies`` leaves copies in, for
    callers that merge rows by ``reading_id`` anyway.
    """
    derived = _run_columns()
    names = list(columns) if columns else list(RUN_COLUMNS)
    if "reading_id" not in names:
        names = ["reading_id", *names]
    src = readings.where(F.col("end_time").isNotNull()) if completed_only else readings
    log = src.select(*[derived[n].alias(n) for n in names], *[c for c in extra if c not in names])
    return log if copies else log.distinct()


def config_stats(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per configuration: runs, iterations done, plain means and whether it finished.

    A configuration finished when its experiment plans no iteration count, or
    every iteration 1..k has a run.  The aggregation runs in two algebraic
    levels, (configuration, iteration) then configuration, instead of a
    distinct count, so no Expand doubles the rows and a hot configuration is
    combined on the map side.
    """
    k = experiments.select("experiment_id", F.col("iterations").alias("__k"))
    per_iteration = (runs.groupBy(*CONFIG_KEYS, "iteration")
                     .agg(F.count(F.lit(1)).alias("__runs"),
                          F.sum("time_s").alias("__t_sum"), F.count("time_s").alias("__t_n"),
                          F.sum("cpu_delta").alias("__c_sum"), F.count("cpu_delta").alias("__c_n")))
    with_k = per_iteration.join(k, "experiment_id", "left")
    in_plan = F.col("iteration").between(F.lit(1), F.col("__k"))
    stats = (with_k.groupBy(*CONFIG_KEYS)
             .agg(F.sum("__runs").alias("runs"),
                  F.count("iteration").alias("iterations_done"),
                  (F.sum("__t_sum") / F.sum("__t_n")).alias("avg_time_s"),
                  (F.sum("__c_sum") / F.sum("__c_n")).alias("avg_cpu_delta"),
                  F.sum(F.when(in_plan, 1).otherwise(0)).alias("__in_plan"),
                  F.first("__k").alias("__k")))
    finished = F.col("__k").isNull() | (F.col("__in_plan") == F.col("__k"))
    return (stats.withColumn("finished", finished)
            .select(*CONFIG_KEYS, F.col("runs").cast("bigint"),
                    F.col("iterations_done").cast("bigint"),
                    "avg_time_s", "avg_cpu_delta", "finished"))


def restated_stats(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per configuration of known ``experiments``: whether any run changed, and its means before and after.

    ``runs`` has CONFIG_KEYS, iteration, and ``old`` and ``new``, structs of
    time_s and cpu_delta; a side without a time has no such run.  The columns
    of a side are null where the configuration isn't finished on it.
    """
    value = lambda side, c: F.when(F.col(f"{side}.time_s").isNotNull(), F.col(f"{side}.{c}"))
    shown = lambda side: F.when(F.col(f"{side}.time_s").isNotNull(), F.col(side))
    per_iteration = runs.groupBy(*CONFIG_KEYS, "iteration").agg(
        F.max(~shown("old").eqNullSafe(shown("new"))).alias("touched"),
        *[f(value(side, c)).alias(f"{side}_{name}_{c}") for side in ("old", "new") for c in ("time_s", "cpu_delta")
          for name, f in (("sum", F.sum), ("n", F.count))])
    planned = experiments.select("experiment_id", F.col("iterations").alias("__k"))
    columns = []
    for side in ("old", "new"):
        n = F.sum(f"{side}_n_time_s")
        in_plan = F.col("iteration").between(F.lit(1), F.col("__k")) & (F.col(f"{side}_n_time_s") > 0)
        finished = (n > 0) & (F.first("__k").isNull() | (F.count_if(in_plan) == F.first("__k")))
        columns += [F.when(finished, n).alias(f"{side}_runs"), *[
            F.when(finished, F.try_divide(F.sum(f"{side}_sum_{c}"), F.sum(f"{side}_n_{c}"))).alias(f"{side}_avg_{c}")
            for c in ("time_s", "cpu_delta")]]
    return per_iteration.join(planned, "experiment_id").groupBy(*CONFIG_KEYS).agg(F.max("touched").alias("touched"), *columns)


def finished_means(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Configurations that finished their planned iterations, with their means."""
    return config_stats(runs, experiments).where("finished").drop("finished")


def compare_schedulers(means: DataFrame) -> DataFrame:
    """FIFO and FAIR mean time side by side per experiment and setting.

    One row per (experiment, settings) with a configuration for at least one
    of the two schedulers; a missing side is null, and so is the difference.
    """
    both = means.where(F.col("scheduler").isin("FIFO", "FAIR"))
    side = (both.groupBy("experiment_id", *SETTING_KEYS)
            .agg(F.max(F.when(F.col("scheduler") == "FIFO", F.col("avg_time_s"))).alias("fifo_time_s"),
                 F.max(F.when(F.col("scheduler") == "FAIR", F.col("avg_time_s"))).alias("fair_time_s")))
    return side.withColumn("fair_minus_fifo", F.col("fair_time_s") - F.col("fifo_time_s"))


def report_lines(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """One console sentence per completed run, in the form of the experiment's layout."""
    layouts = experiments.select("experiment_id", "layout")
    base = F.concat(F.lit("Time taken with "), F.col("partitions").cast("string"),
                    F.lit(" partitions, "), F.col("parallelism").cast("string"),
                    F.lit(" parallelism, "), F.col("shuffle_partitions").cast("string"),
                    F.lit(" shuffle partitions: "), fixed6("time_s"), F.lit(" seconds"))
    cpu = F.concat(F.lit(", CPU used: "), fixed6("cpu_delta"), F.lit(" percent"))
    memory = F.concat(F.lit(", Memory used: "), F.col("memory_kb").cast("string"), F.lit(" kilobytes"))
    line = (F.when(F.col("layout") == "timing", base)
            .when(F.col("layout") == "iterations", F.concat(base, cpu))
            .when(F.col("layout") == "resources", F.concat(base, memory, cpu)))
    return runs.join(layouts, "experiment_id", "left").select("reading_id", line.alias("line"))


def stamp_names(experiments: DataFrame, ts: str = "started_at", key: str = "experiment_id") -> DataFrame:
    """Minute stamp of each experiment and the names of its raw and summary files."""
    stamp = minute_stamp(ts)
    return experiments.select(
        key, stamp.alias("run_stamp"),
        F.concat(stamp, F.lit("-raw_results.csv")).alias("raw_file"),
        F.concat(stamp, F.lit("-results.csv")).alias("summary_file"))


def sweep_sort_order(scheduler_first: bool = False) -> list:
    """Loop order of a sweep: settings, FIFO before FAIR, iteration (nulls first), reading id."""
    sched = [scheduler_rank("scheduler").asc(), F.col("scheduler").asc_nulls_last()]
    settings = [F.col(k).asc_nulls_first() for k in SETTING_KEYS]
    tail = [F.col("iteration").asc_nulls_first(), F.col("reading_id").asc()]
    return [*sched, *settings, *tail] if scheduler_first else [*settings, *sched, *tail]


def sweep_order(runs: DataFrame, scheduler_first: bool = False) -> DataFrame:
    """Number each experiment's runs in sweep-loop order (skew-safe numbering)."""
    numbered = ordered_positions(runs.select("experiment_id", "reading_id", "scheduler",
                                             *SETTING_KEYS, "iteration"),
                                 ["experiment_id"], sweep_sort_order(scheduler_first))
    return numbered.select("experiment_id", "pos", "reading_id")


def first_runs_in_order(runs: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` runs over all experiments in sweep order, numbered 1..n.

    A top-k sort keeps at most ``n`` rows per task, so the full log is never sorted.
    """
    order = [F.col("experiment_id").asc(), *sweep_sort_order(False)]
    top = runs.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def elapsed_time(readings: DataFrame, start: str = "start_time", end: str = "end_time",
                 out: str = "time_s") -> DataFrame:
    """Append ``out`` = end clock minus start clock (null when either is null, sign kept)."""
    return readings.withColumn(out, F.col(end) - F.col(start))


DEFAULT_DELTA_PAIRS = {"memory_kb": ("start_memory", "end_memory"), "cpu_delta": ("start_cpu", "end_cpu")}


def resource_deltas(readings: DataFrame, pairs: dict | None = None) -> DataFrame:
    """Append end-minus-start columns, one per ``out: (start, end)`` pair, signs kept."""
    pairs = pairs or DEFAULT_DELTA_PAIRS
    return readings.withColumns({out: F.col(end) - F.col(start) for out, (start, end) in pairs.items()})


def config_means(runs: DataFrame, keys: Sequence[str] = tuple(CONFIG_KEYS), iterations: int | None = None,
                 time_col: str = "time_s", cpu_col: str = "cpu_delta") -> DataFrame:
    """Plain means of run time and CPU change per configuration ``keys``.

    With ``iterations`` only configurations having every iteration 1..k are
    kept (a repeated iteration counts twice in the means but once toward
    completeness); without it every configuration is kept.  Null keys form
    their own group; means skip nulls.
    """
    if iterations is not None and iterations < 1:
        raise ValueError("iterations must be at least 1")
    keys = list(keys)
    per_iteration = runs.groupBy(*keys, "iteration").agg(
        F.count(F.lit(1)).alias("__runs"), F.sum(time_col).alias("__ts"), F.count(time_col).alias("__tn"),
        F.sum(cpu_col).alias("__cs"), F.count(cpu_col).alias("__cn"))
    in_plan = F.col("iteration").between(1, iterations) if iterations is not None else F.lit(False)
    means = per_iteration.groupBy(*keys).agg(
        F.sum("__runs").cast("bigint").alias("runs"), F.count("iteration").alias("iterations_done"),
        (F.sum("__ts") / F.sum("__tn")).alias("avg_time_s"), (F.sum("__cs") / F.sum("__cn")).alias("avg_cpu_delta"),
        F.sum(in_plan.cast("int")).alias("__in_plan"))
    if iterations is not None:
        means = means.where(F.col("__in_plan") == iterations)
    return means.drop("__in_plan")
