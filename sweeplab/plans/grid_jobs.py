"""Grid jobs: declared axes expanded into grids and trial plans, and plans checked against runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.functions.columns import SETTING_KEYS
from sweeplab.operators import grids as G
from sweeplab.operators.ordered import null_safe_join
from sweeplab.operators.runlog import run_log, sweep_order as order_runs
from sweeplab.sources.tables import Tables

TRIAL_KEYS = ["experiment_id", "scheduler", *SETTING_KEYS, "iteration"]
CONFIG_COLUMNS = ["experiment_id", "scheduler", *SETTING_KEYS]

# Reference axis values of the final sweep: 1 to 151 by 25, end excluded.
REFERENCE_AXIS = list(range(1, 151, 25))


def axis_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared axis row expanded into its values with 0-based positions."""
    return G.axis_values(Tables(spark, base_dir).sweep_axes)


AXIS_VALUES_SQL = """
SELECT experiment_id, scheduler, axis, CAST(value AS INTEGER) AS value,
       CAST(idx - 1 AS INTEGER) AS idx
FROM (SELECT experiment_id, scheduler, axis,
             unnest(range(start, stop, step)) AS value,
             unnest(range(1, 1 + len(range(start, stop, step)))) AS idx
      FROM sweep_axes WHERE step > 0 AND stop > start)
"""


def full_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every combination of the shared axes and schedulers for 'full' experiments."""
    t = Tables(spark, base_dir)
    return G.full_grid(t.experiments, t.sweep_axes)


_SQL_SCHEDULERS = """
s AS (SELECT DISTINCT experiment_id, upper(trim(unnest(schedulers))) AS scheduler FROM e)"""

FULL_GRID_SQL = """
WITH e AS (SELECT experiment_id, schedulers FROM experiments WHERE grid = 'full'),""" + _SQL_SCHEDULERS + """,
v AS (SELECT DISTINCT a.experiment_id, a.axis, unnest(range(a.start, a.stop, a.step)) AS value
      FROM sweep_axes a JOIN e USING (experiment_id)
      WHERE a.scheduler IS NULL AND a.step > 0 AND a.stop > a.start)
SELECT s.experiment_id, s.scheduler, CAST(p.value AS INTEGER) AS partitions,
       CAST(d.value AS INTEGER) AS parallelism, CAST(x.value AS INTEGER) AS shuffle_partitions
FROM s JOIN v p ON p.experiment_id = s.experiment_id AND p.axis = 'partitions'
       JOIN v d ON d.experiment_id = s.experiment_id AND d.axis = 'parallelism'
       JOIN v x ON x.experiment_id = s.experiment_id AND x.axis = 'shuffle_partitions'
"""


def tied_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """One value in all three settings, once per scheduler, for 'tied' experiments."""
    t = Tables(spark, base_dir)
    return G.tied_grid(t.experiments, t.sweep_axes)


TIED_GRID_SQL = """
WITH e AS (SELECT experiment_id, schedulers FROM experiments WHERE grid = 'tied'),""" + _SQL_SCHEDULERS + """,
v AS (SELECT DISTINCT a.experiment_id, unnest(range(a.start, a.stop, a.step)) AS value
      FROM sweep_axes a JOIN e USING (experiment_id)
      WHERE a.axis = 'tied' AND a.step > 0 AND a.stop > a.start)
SELECT s.experiment_id, s.scheduler, CAST(v.value AS INTEGER) AS partitions,
       CAST(v.value AS INTEGER) AS parallelism, CAST(v.value AS INTEGER) AS shuffle_partitions
FROM s JOIN v USING (experiment_id)
"""


def repeat_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered trials 1..k for every full-grid and tied-grid configuration with a k."""
    t = Tables(spark, base_dir)
    configs = G.full_grid(t.experiments, t.sweep_axes).unionByName(G.tied_grid(t.experiments, t.sweep_axes))
    k = t.experiments.select("experiment_id", F.col("iterations").alias("k"))
    return G.repeat_trials(configs.join(k, "experiment_id"))


REPEAT_TRIALS_SQL = """
WITH g AS ((""" + FULL_GRID_SQL + """) UNION ALL (""" + TIED_GRID_SQL + """))
SELECT g.*, CAST(unnest(range(1, x.iterations + 1)) AS INTEGER) AS iteration
FROM g JOIN experiments x USING (experiment_id) WHERE x.iterations IS NOT NULL
"""


def concat_sweeps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scheduler's own sweep of an 'uneven' experiment, labelled and appended."""
    t = Tables(spark, base_dir)
    return G.concat_sweeps(t.experiments, t.sweep_axes)


def trial_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned trials of every non-soak experiment, numbered in sweep order."""
    t = Tables(spark, base_dir)
    return G.trial_plan(t.experiments, t.sweep_axes).select(*TRIAL_KEYS, "seq")


# The plan of every non-soak experiment, as SQL: scoped axis rows replace the
# shared rows of their name, repeated rows give the union of their values.
TRIAL_PLAN_CTES = """
e AS (SELECT experiment_id, schedulers, iterations AS k, source FROM experiments WHERE grid <> 'soak'),""" + _SQL_SCHEDULERS + """,
r AS (SELECT a.experiment_id, upper(trim(a.scheduler)) AS scope, a.axis, a.start, a.stop, a.step
      FROM sweep_axes a JOIN e USING (experiment_id)),
scoped AS (SELECT s.experiment_id, s.scheduler, r.axis, r.start, r.stop, r.step
           FROM r JOIN s ON r.experiment_id = s.experiment_id AND r.scope = s.scheduler),
shared AS (SELECT s.experiment_id, s.scheduler, r.axis, r.start, r.stop, r.step
           FROM r JOIN s ON r.experiment_id = s.experiment_id
           WHERE r.scope IS NULL AND NOT EXISTS (
             SELECT 1 FROM scoped x WHERE x.experiment_id = s.experiment_id
               AND x.scheduler = s.scheduler AND x.axis = r.axis)),
ar AS (SELECT * FROM scoped UNION ALL SELECT * FROM shared),
vals AS (SELECT DISTINCT experiment_id, scheduler, axis, unnest(range(start, stop, step)) AS value
         FROM ar WHERE step > 0 AND stop > start),
tied_keys AS (SELECT DISTINCT experiment_id, scheduler FROM ar WHERE axis = 'tied'),
configs AS (
  SELECT experiment_id, scheduler, value AS partitions, value AS parallelism, value AS shuffle_partitions
  FROM vals WHERE axis = 'tied'
  UNION ALL
  SELECT p.experiment_id, p.scheduler, p.value, d.value, x.value
  FROM vals p
  JOIN vals d ON d.experiment_id = p.experiment_id AND d.scheduler = p.scheduler AND d.axis = 'parallelism'
  JOIN vals x ON x.experiment_id = p.experiment_id AND x.scheduler = p.scheduler AND x.axis = 'shuffle_partitions'
  WHERE p.axis = 'partitions' AND NOT EXISTS (
    SELECT 1 FROM tied_keys t WHERE t.experiment_id = p.experiment_id AND t.scheduler = p.scheduler)),
trials AS (
  SELECT c.experiment_id, c.scheduler, CAST(c.partitions AS INTEGER) AS partitions,
         CAST(c.parallelism AS INTEGER) AS parallelism,
         CAST(c.shuffle_partitions AS INTEGER) AS shuffle_partitions,
         CAST(unnest(CASE WHEN e.k IS NULL THEN [NULL] ELSE range(1, e.k + 1) END) AS INTEGER) AS iteration
  FROM configs c JOIN e USING (experiment_id)),
plan AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY partitions, parallelism, shuffle_partitions,
         CASE scheduler WHEN 'FIFO' THEN 0 WHEN 'FAIR' THEN 1 ELSE 2 END, scheduler,
         iteration NULLS FIRST) AS seq
  FROM trials)"""

TRIAL_PLAN_SQL = "WITH " + TRIAL_PLAN_CTES + "\nSELECT * FROM plan"

# Completed runs once per reading, scheduler normalised, as SQL.
RUN_LOG_CTE = """
runs AS (SELECT DISTINCT ON (reading_id) reading_id, experiment_id, upper(trim(scheduler)) AS scheduler,
                partitions, parallelism, shuffle_partitions, iteration, start_time, end_time,
                end_time - start_time AS time_s, end_cpu - start_cpu AS cpu_delta,
                end_memory - start_memory AS memory_kb
         FROM readings WHERE end_time IS NOT NULL)"""


def literal_axes_grid(spark: SparkSession, base_dir: str, experiment_id: int | None = None,
                      partitions: Sequence[int] = tuple(REFERENCE_AXIS),
                      parallelism: Sequence[int] = tuple(REFERENCE_AXIS),
                      shuffle_partitions: Sequence[int] = tuple(REFERENCE_AXIS),
                      schedulers: Sequence[str] = ("FIFO", "FAIR")) -> DataFrame:
    """The standard sweep grid from literal axis lists, numbered in nested-loop order.

    Given ``experiment_id``, the schedulers come from that experiment instead
    (trimmed, upper-cased, repeats dropped, first order kept).
    """
    exps = Tables(spark, base_dir).experiments
    if experiment_id is None:
        sched = spark.createDataFrame([(s, i) for i, s in enumerate(schedulers)], "scheduler string, slot int")
    else:
        listed = (exps.where(F.col("experiment_id") == F.lit(experiment_id))
                  .select(F.array_distinct(F.transform("schedulers", lambda x: F.upper(F.trim(x)))).alias("l")))
        sched = listed.select(F.posexplode("l").alias("slot", "scheduler"))
    return G.literal_axes_grid(sched, partitions, parallelism, shuffle_partitions)


def sweep_order(spark: SparkSession, base_dir: str, scheduler_first: bool = False) -> DataFrame:
    """Each experiment's completed runs numbered in sweep-loop order."""
    return order_runs(run_log(Tables(spark, base_dir).readings), scheduler_first)


SWEEP_ORDER_SQL = "WITH " + RUN_LOG_CTE + """
SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY partitions, parallelism,
       shuffle_partitions, CASE WHEN scheduler IS NULL THEN 3 WHEN scheduler = 'FIFO' THEN 0
       WHEN scheduler = 'FAIR' THEN 1 ELSE 2 END, scheduler, iteration NULLS FIRST, reading_id) AS pos,
       reading_id
FROM runs
"""


def _probe_plan(t: Tables, numbered: bool = True) -> tuple[DataFrame, DataFrame]:
    probe = t.experiments.where((F.col("source") == "probe") & (F.col("grid") != "soak"))
    plan = G.trial_plan(probe, t.sweep_axes.join(probe.select("experiment_id"), "experiment_id", "left_semi"),
                        numbered=numbered)
    return probe, plan


def _done_trials(plan: DataFrame, runs: DataFrame) -> DataFrame:
    """Plan rows with ``done``: a completed run matches (null iteration matches null)."""
    run_keys = runs.select(*TRIAL_KEYS).distinct().withColumn("done", F.lit(True))
    return (null_safe_join(plan, run_keys, TRIAL_KEYS, "left")
            .withColumn("done", F.coalesce(F.col("done"), F.lit(False))))


def planned_trial_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned trials against completed runs, per probe experiment."""
    t = Tables(spark, base_dir)
    probe, plan = _probe_plan(t, numbered=False)
    runs = run_log(t.readings.join(probe.select("experiment_id"), "experiment_id", "left_semi"))
    marked = _done_trials(plan, runs)
    per_plan = marked.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("trials_planned"),
        F.sum(F.col("done").cast("long")).alias("trials_done"))
    per_runs = runs.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("runs"))
    crashed = (t.readings.where(F.col("end_time").isNull()).groupBy("experiment_id")
               .agg(F.countDistinct("reading_id").alias("crashed")))
    out = (probe.select("experiment_id").join(per_plan, "experiment_id", "left")
           .join(per_runs, "experiment_id", "left").join(crashed, "experiment_id", "left")
           .na.fill(0, ["trials_planned", "trials_done", "runs", "crashed"]))
    return out.select("experiment_id", F.col("trials_planned").cast("bigint"),
                      F.col("trials_done").cast("bigint"),
                      (F.col("trials_planned") - F.col("trials_done")).cast("bigint").alias("trials_missing"),
                      F.col("runs").cast("bigint"),
                      (F.col("runs") - F.col("trials_done")).cast("bigint").alias("extra_runs"),
                      F.col("crashed").cast("bigint"))


PLANNED_TRIAL_COUNTS_SQL = "WITH " + TRIAL_PLAN_CTES + "," + RUN_LOG_CTE + """,
pe AS (SELECT experiment_id FROM experiments WHERE source = 'probe' AND grid <> 'soak'),
rk AS (SELECT DISTINCT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, iteration FROM runs),
marked AS (SELECT p.experiment_id, EXISTS (SELECT 1 FROM rk WHERE rk.experiment_id = p.experiment_id
             AND rk.scheduler IS NOT DISTINCT FROM p.scheduler AND rk.partitions = p.partitions
             AND rk.parallelism = p.parallelism AND rk.shuffle_partitions = p.shuffle_partitions
             AND rk.iteration IS NOT DISTINCT FROM p.iteration) AS done
           FROM plan p),
pp AS (SELECT experiment_id, count(*) AS planned, sum(done::INT) AS done FROM marked GROUP BY 1),
pr AS (SELECT experiment_id, count(*) AS runs FROM runs GROUP BY 1),
pc AS (SELECT experiment_id, count(DISTINCT reading_id) AS crashed FROM readings WHERE end_time IS NULL GROUP BY 1)
SELECT pe.experiment_id, coalesce(planned, 0)::BIGINT AS trials_planned, coalesce(done, 0)::BIGINT AS trials_done,
       (coalesce(planned, 0) - coalesce(done, 0))::BIGINT AS trials_missing, coalesce(runs, 0)::BIGINT AS runs,
       (coalesce(runs, 0) - coalesce(done, 0))::BIGINT AS extra_runs, coalesce(crashed, 0)::BIGINT AS crashed
FROM pe LEFT JOIN pp USING (experiment_id) LEFT JOIN pr USING (experiment_id) LEFT JOIN pc USING (experiment_id)
"""


def empty_grid_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experiments (soak excluded) whose declared axes plan no trial, with the cause."""
    t = Tables(spark, base_dir)
    exps = t.experiments.where(F.col("grid") != "soak")
    ax = t.sweep_axes.join(exps.select("experiment_id"), "experiment_id", "left_semi")
    planned = G.trial_plan(exps, ax, numbered=False).select("experiment_id").distinct()
    empty = exps.join(planned, "experiment_id", "left_anti")
    has_empty_axis = ax.where(G.axis_is_empty()).select("experiment_id").distinct() \
        .withColumn("__empty_axis", F.lit(True))
    res = G.resolved_axes(exps.select("experiment_id", "schedulers"), ax)
    complete = F.col("has_tied") | (F.col("has_partitions") & F.col("has_parallelism")
                                    & F.col("has_shuffle_partitions"))
    missing = (res.where(~complete).select("experiment_id").distinct()
               .withColumn("__missing", F.lit(True)))
    reason = (F.when(F.col("__empty_axis"), F.lit("empty_axis"))
              .when(F.col("__missing"), F.lit("missing_axis"))
              .when(F.size(F.coalesce(F.col("schedulers"), F.array())) == 0, F.lit("no_scheduler")))
    return (empty.join(has_empty_axis, "experiment_id", "left").join(missing, "experiment_id", "left")
            .select("experiment_id", "source", reason.alias("reason")))


def grid_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each probe experiment's planned configurations with a completed run."""
    t = Tables(spark, base_dir)
    probe, plan = _probe_plan(t, numbered=False)
    configs = plan.select(*CONFIG_COLUMNS).distinct()
    runs = run_log(t.readings.join(probe.select("experiment_id"), "experiment_id", "left_semi"))
    run_configs = runs.select(*CONFIG_COLUMNS).distinct()
    covered = null_safe_join(configs, run_configs.withColumn("__ran", F.lit(1)), CONFIG_COLUMNS, "left")
    per_plan = covered.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("configs_planned"), F.count("__ran").alias("configs_run"))
    unplanned = (null_safe_join(run_configs, configs, CONFIG_COLUMNS, "left_anti")
                 .groupBy("experiment_id").agg(F.count(F.lit(1)).alias("unplanned_configs")))
    out = (probe.select("experiment_id").join(per_plan, "experiment_id", "left")
           .join(unplanned, "experiment_id", "left")
           .na.fill(0, ["configs_planned", "configs_run", "unplanned_configs"]))
    coverage = F.when(F.col("configs_planned") > 0, F.col("configs_run") / F.col("configs_planned"))
    return out.select("experiment_id", F.col("configs_planned").cast("bigint"),
                      F.col("configs_run").cast("bigint"), coverage.cast("double").alias("coverage"),
                      F.col("unplanned_configs").cast("bigint"))


def _pending(t: Tables) -> DataFrame:
    """Numbered plan rows with ``done``, and ``started`` if any trial of the experiment is done.

    Runs are matched before the trials are numbered, as numbering brings each
    experiment's trials together, which ``started`` needs too.
    """
    probe, plan = _probe_plan(t, numbered=False)
    runs = run_log(t.readings.join(probe.select("experiment_id"), "experiment_id", "left_semi"))
    return G.numbered_trials(_done_trials(plan, runs), started=F.max("done"))


def resume_pending_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned trials still lacking a completed run, for experiments that completed some.

    Restarting a sweep from these rows, lowest seq first, never re-runs a
    completed trial.
    """
    return _pending(Tables(spark, base_dir)).where("started and not done").select(*TRIAL_KEYS, "seq")


def interrupted_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experiments that stopped before finishing their plan: clean stop versus holes."""
    marked = _pending(Tables(spark, base_dir))
    per = marked.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("planned"),
        F.sum(F.col("done").cast("long")).alias("done"),
        F.max(F.when(F.col("done"), F.col("seq"))).alias("last_done_seq"))
    pend = (marked.where(~F.col("done")).join(per.select("experiment_id", "last_done_seq"), "experiment_id")
            .groupBy("experiment_id").agg(
                F.sum((F.col("seq") > F.col("last_done_seq")).cast("long")).alias("pending_after"),
                F.sum((F.col("seq") < F.col("last_done_seq")).cast("long")).alias("holes")))
    return (per.where((F.col("done") > 0) & (F.col("done") < F.col("planned")))
            .join(pend, "experiment_id")
            .select("experiment_id", F.col("planned").cast("bigint"), F.col("done").cast("bigint"),
                    F.col("last_done_seq").cast("bigint"), F.col("pending_after").cast("bigint"),
                    F.col("holes").cast("bigint")))


SLICED_RANGE_SQL = "SELECT range AS id FROM range(0, (SELECT count(*) FROM workload_rows))"

CONCAT_SWEEPS_SQL = """
WITH e AS (SELECT experiment_id, upper(trim(unnest(schedulers))) AS scheduler FROM experiments WHERE grid = 'uneven'),
r AS (SELECT a.experiment_id, upper(trim(a.scheduler)) AS scope, a.axis, a.start, a.stop, a.step
      FROM sweep_axes a WHERE a.experiment_id IN (SELECT experiment_id FROM e)),
scoped AS (SELECT e.experiment_id, e.scheduler, r.axis, r.start, r.stop, r.step
           FROM r JOIN e ON r.experiment_id = e.experiment_id AND r.scope = e.scheduler),
shared AS (SELECT e.experiment_id, e.scheduler, r.axis, r.start, r.stop, r.step
           FROM r JOIN e ON r.experiment_id = e.experiment_id WHERE r.scope IS NULL AND NOT EXISTS (
             SELECT 1 FROM scoped x WHERE x.experiment_id = e.experiment_id AND x.scheduler = e.scheduler
               AND x.axis = r.axis)),
v AS (SELECT experiment_id, scheduler, axis, unnest(range(start, stop, step)) AS value
      FROM (SELECT * FROM scoped UNION ALL SELECT * FROM shared) WHERE step > 0 AND stop > start)
SELECT p.experiment_id, p.scheduler, CAST(p.value AS INTEGER) AS partitions, CAST(d.value AS INTEGER) AS parallelism,
       CAST(x.value AS INTEGER) AS shuffle_partitions
FROM v p JOIN v d ON d.experiment_id = p.experiment_id AND d.scheduler = p.scheduler AND d.axis = 'parallelism'
         JOIN v x ON x.experiment_id = p.experiment_id AND x.scheduler = p.scheduler AND x.axis = 'shuffle_partitions'
WHERE p.axis = 'partitions'
"""

# Planned trials of probe experiments marked done by a matching completed run.
_MARKED_PLAN_CTES = TRIAL_PLAN_CTES + "," + RUN_LOG_CTE + """,
pp AS (SELECT p.* FROM plan p JOIN e USING (experiment_id) WHERE e.source = 'probe'),
rk AS (SELECT DISTINCT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, iteration FROM runs),
marked AS (SELECT pp.*, EXISTS (SELECT 1 FROM rk WHERE rk.experiment_id = pp.experiment_id
             AND rk.scheduler IS NOT DISTINCT FROM pp.scheduler AND rk.partitions = pp.partitions
             AND rk.parallelism = pp.parallelism AND rk.shuffle_partitions = pp.shuffle_partitions
             AND rk.iteration IS NOT DISTINCT FROM pp.iteration) AS done
           FROM pp)"""

RESUME_PENDING_TRIALS_SQL = "WITH " + _MARKED_PLAN_CTES + """
SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, iteration, seq FROM marked
WHERE NOT done AND experiment_id IN (SELECT experiment_id FROM marked WHERE done)
"""

INTERRUPTED_EXPERIMENTS_SQL = "WITH " + _MARKED_PLAN_CTES + """,
per AS (SELECT experiment_id, count(*) AS planned, count(*) FILTER (WHERE done) AS done,
               max(seq) FILTER (WHERE done) AS last_done_seq FROM marked GROUP BY experiment_id)
SELECT per.experiment_id, per.planned, per.done, per.last_done_seq,
       count(*) FILTER (WHERE NOT m.done AND m.seq > per.last_done_seq) AS pending_after,
       count(*) FILTER (WHERE NOT m.done AND m.seq < per.last_done_seq) AS holes
FROM per JOIN marked m USING (experiment_id)
WHERE per.done > 0 AND per.done < per.planned
GROUP BY per.experiment_id, per.planned, per.done, per.last_done_seq
"""

GRID_COVERAGE_SQL = "WITH " + TRIAL_PLAN_CTES + "," + RUN_LOG_CTE + """,
pe AS (SELECT experiment_id FROM experiments WHERE source = 'probe' AND grid <> 'soak'),
pc AS (SELECT DISTINCT experiment_id, scheduler, partitions, parallelism, shuffle_partitions FROM plan),
rc AS (SELECT DISTINCT experiment_id, scheduler, partitions, parallelism, shuffle_partitions FROM runs),
cov AS (SELECT experiment_id, count(*) AS planned,
               count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rc WHERE rc.experiment_id = pc.experiment_id
                 AND rc.scheduler IS NOT DISTINCT FROM pc.scheduler AND rc.partitions = pc.partitions
                 AND rc.parallelism = pc.parallelism AND rc.shuffle_partitions = pc.shuffle_partitions)) AS ran
        FROM pc GROUP BY experiment_id),
unp AS (SELECT experiment_id, count(*) AS n FROM rc WHERE NOT EXISTS (
          SELECT 1 FROM pc WHERE rc.experiment_id = pc.experiment_id
            AND rc.scheduler IS NOT DISTINCT FROM pc.scheduler AND rc.partitions = pc.partitions
            AND rc.parallelism = pc.parallelism AND rc.shuffle_partitions = pc.shuffle_partitions)
        GROUP BY experiment_id)
SELECT pe.experiment_id, coalesce(planned, 0)::BIGINT AS configs_planned, coalesce(ran, 0)::BIGINT AS configs_run,
       CASE WHEN coalesce(planned, 0) > 0 THEN ran / planned END AS coverage,
       coalesce(n, 0)::BIGINT AS unplanned_configs
FROM pe LEFT JOIN cov USING (experiment_id) LEFT JOIN unp USING (experiment_id)
"""


EMPTY_GRID_EXPERIMENTS_SQL = "WITH " + TRIAL_PLAN_CTES + """,
complete AS (SELECT experiment_id, scheduler,
                    bool_or(axis = 'tied') OR (bool_or(axis = 'partitions') AND bool_or(axis = 'parallelism')
                                               AND bool_or(axis = 'shuffle_partitions')) AS ok
             FROM ar GROUP BY experiment_id, scheduler),
missing AS (SELECT DISTINCT s.experiment_id FROM s LEFT JOIN complete c
              ON c.experiment_id = s.experiment_id AND c.scheduler = s.scheduler
            WHERE c.ok IS NULL OR NOT c.ok),
empty_axis AS (SELECT DISTINCT experiment_id FROM sweep_axes WHERE step <= 0 OR stop <= start)
SELECT x.experiment_id, x.source,
       CASE WHEN x.experiment_id IN (SELECT experiment_id FROM empty_axis) THEN 'empty_axis'
            WHEN x.experiment_id IN (SELECT experiment_id FROM missing) THEN 'missing_axis'
            WHEN len(coalesce(x.schedulers, [])) = 0 THEN 'no_scheduler' END AS reason
FROM experiments x
WHERE x.grid <> 'soak' AND x.experiment_id NOT IN (SELECT experiment_id FROM plan)
"""
