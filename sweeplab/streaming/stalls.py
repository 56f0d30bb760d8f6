"""Alerts for sweeps that make no more progress although planned trials are left.

A sweep's progress is the largest planned position that a reading has arrived
for.  Only the moments when it rose are stored, at most one for each planned
trial.  They merge to the same rows in any order and any number of times, so
batch sizes, stops and restarts leave no mark on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sweeplab.functions.columns import norm_scheduler
from sweeplab.operators.grids import trial_plan
from sweeplab.operators.ordered import null_safe_join
from sweeplab.plans.grid_jobs import TRIAL_KEYS, TRIAL_PLAN_CTES
from sweeplab.session import materialize, work_dir
from sweeplab.sources.tables import Tables
from sweeplab.streaming.jobs import computed_once, run_to_end, table_stream
from sweeplab.streaming.store import BucketedTable

STALL = ["experiment_id", "silent_since"]


def rises(arrivals: DataFrame) -> DataFrame:
    """The arrivals (experiment_id, planned, seq, at) that moved a sweep beyond all earlier ones.

    A row without an experiment is the clock: the latest arrival of any reading.
    """
    at = F.when(F.col("experiment_id").isNull(), F.max("at")).otherwise(F.min("at"))
    first = arrivals.groupBy("experiment_id", "planned", "seq").agg(at.alias("at"))
    before = Window.partitionBy("experiment_id").orderBy("at", F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    return (first.withColumn("before", F.max("seq").over(before)).where("before is null or seq > before").drop("before"))


def stalls(progress: DataFrame, pause_s: float) -> DataFrame:
    """Pauses of more than ``pause_s`` between two rises, or since the last one."""
    now = progress.where("experiment_id is null").select(F.max("at")).scalar()
    risen = (progress.where("experiment_id is not null")
             .withColumn("resumed_at", F.lead("at").over(Window.partitionBy("experiment_id").orderBy("at"))))
    pause = F.make_dt_interval(secs=F.lit(pause_s).cast("decimal(18,6)"))
    return (risen.where("seq < planned").where(F.coalesce("resumed_at", now) > F.col("at") + pause)
            .select("experiment_id", F.col("at").alias("silent_since"), "resumed_at", "planned",
                    (F.col("planned") - F.col("seq")).alias("pending")))


def planned_arrivals(read: DataFrame, plan: DataFrame) -> DataFrame:
    """Readings of planned trials, with their place in the plan.

    A stored plan takes few bytes for its many rows, so by its size alone it
    would be copied whole to every worker.  It is joined by sorting instead.
    """
    return null_safe_join(read.select(*TRIAL_KEYS, F.col("logged_at").alias("at")), plan.hint("merge"), TRIAL_KEYS, "inner")


def merge_batch(progress: BucketedTable, batch: DataFrame, plan: DataFrame) -> None:
    """Merge arriving readings into the stored rises of their sweeps, and move the clock."""
    read = batch.where("logged_at is not null").withColumn("scheduler", norm_scheduler("scheduler"))
    new = planned_arrivals(read, plan)
    clock = read.groupBy().agg(F.max("logged_at").alias("at")).where("at is not null").select(
        F.lit(None).cast("long").alias("experiment_id"), F.lit(0).cast("long").alias("planned"),
        F.lit(0).cast("long").alias("seq"), "at")
    new = rises(new.select("experiment_id", "planned", "seq", "at").unionByName(clock))
    with computed_once(new):
        touched = new.select("experiment_id").distinct()
        stored = progress.matching(touched)
        progress.upsert(new if stored is None else rises(new.unionByName(stored.select(*new.columns))), affected=touched)


def stalls_query(readings: DataFrame, plan: DataFrame, progress: BucketedTable, alerts: BucketedTable, checkpoint: str,
                 pause_s: float = 600.0, available_now: bool = False) -> StreamingQuery:
    """Keep ``progress`` current from a stream of readings and add each stall to ``alerts`` once.

    ``plan`` has the planned trials with ``seq`` and ``planned``, the number of
    them in their sweep.  A sweep is seen to be silent as soon as readings of
    any sweep are more than ``pause_s`` younger than its last progress.  An
    alert stays when readings that arrive out of order prove it wrong.  Runs
    until it is stopped, or with ``available_now`` until all input is read.
    """
    def watch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            merge_batch(progress, batch, plan)
        if progress.exists():
            found = stalls(progress.read(), pause_s)
            if alerts.exists():
                found = found.join(alerts.read().select(*STALL), STALL, "left_anti")
            with computed_once(found):
                if not found.isEmpty():
                    alerts.upsert(found)

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def alert_table(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root + "/alerts", STALL)


def stalled_sweeps(spark: SparkSession, base_dir: str, pause_s: float = 600.0, root: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Every pause in which a sweep made no progress although planned trials were left, from a stream of readings."""
    root = (root or work_dir(spark, "stalled-sweeps")).rstrip("/")
    t = Tables(spark, base_dir)
    trials = trial_plan(t.experiments.where("source = 'probe'"), t.sweep_axes)
    planned = F.count("*").over(Window.partitionBy("experiment_id"))
    plan = materialize(trials.select(*TRIAL_KEYS, "seq", planned.alias("planned")))
    progress = BucketedTable(spark, root + "/progress", ["experiment_id"])
    run_to_end(stalls_query(table_stream(spark, base_dir, "readings", max_files_per_trigger), plan, progress,
                            alert_table(spark, root), root + "/checkpoint", pause_s, available_now=True))
    if not progress.exists():
        return spark.createDataFrame([], "experiment_id long, silent_since timestamp_ntz, resumed_at timestamp_ntz, "
                                         "planned long, pending long")
    return stalls(progress.read(), pause_s)


STALLED_SWEEPS_SQL = "WITH " + TRIAL_PLAN_CTES + """,
sizes AS (SELECT experiment_id, count(*) AS planned FROM plan GROUP BY experiment_id),
arrivals AS (SELECT p.experiment_id, p.seq, min(r.logged_at) AS at_time
             FROM plan p JOIN experiments x ON x.experiment_id = p.experiment_id AND x.source = 'probe'
             JOIN readings r ON r.experiment_id = p.experiment_id AND upper(trim(r.scheduler)) IS NOT DISTINCT FROM p.scheduler
              AND r.partitions = p.partitions AND r.parallelism = p.parallelism
              AND r.shuffle_partitions = p.shuffle_partitions AND r.iteration IS NOT DISTINCT FROM p.iteration
             WHERE r.logged_at IS NOT NULL GROUP BY p.experiment_id, p.seq),
highest AS (SELECT *, max(seq) OVER (PARTITION BY experiment_id ORDER BY at_time, seq DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM arrivals),
risen AS (SELECT *, lead(at_time) OVER (PARTITION BY experiment_id ORDER BY at_time) AS resumed_at
          FROM highest WHERE seq > coalesce(earlier, 0))
SELECT experiment_id, at_time AS silent_since, resumed_at, planned, planned - seq AS pending
FROM risen JOIN sizes USING (experiment_id)
WHERE seq < planned AND coalesce(resumed_at, (SELECT max(logged_at) FROM readings)) > at_time + INTERVAL 600 SECOND
"""
