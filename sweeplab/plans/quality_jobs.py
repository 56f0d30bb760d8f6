"""Data-quality jobs: copies, invalid and late readings, corrections and sweep sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.functions.columns import SETTING_KEYS, norm_action
from sweeplab.operators import quality as Q
from sweeplab.operators import run_states as S
from sweeplab.operators import runlog as R
from sweeplab.operators.ordered import ranged_frame, scan
from sweeplab.plans.grid_jobs import RUN_LOG_CTE
from sweeplab.session import materialize, work_dir
from sweeplab.sources.tables import Tables
from sweeplab.streaming.store import BucketedTable

SOAK_EXPERIMENT = 1


def dedup_readings(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every probe reading exactly once, all columns unchanged, written as a stored table.

    ``out_path`` must name a new folder; existing output is never replaced.
    """
    deduped = R.distinct_readings(Tables(spark, base_dir).readings)
    path = out_path or work_dir(spark, "readings-deduplicated")
    deduped.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


DEDUP_READINGS_SQL = """
SELECT DISTINCT reading_id, experiment_id, scheduler, partitions, parallelism, shuffle_partitions, iteration,
       start_time, end_time, start_memory, end_memory, start_cpu, end_cpu, logged_at, message FROM readings
"""


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings delivered more than once, with their number of copies."""
    r = Tables(spark, base_dir).readings.select("reading_id", "experiment_id")
    # Copies are identical, so grouping by (reading_id, experiment_id) keeps one group per reading.
    return (r.groupBy("reading_id", "experiment_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


DUPLICATE_DELIVERIES_SQL = """
SELECT reading_id, any_value(experiment_id) AS experiment_id, count(*) AS copies
FROM readings GROUP BY reading_id HAVING count(*) >= 2
"""


def invalid_readings(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Readings that break a validation rule, each with the first rule broken.

    All readings are written to ``store`` once each: the clean run log in its
    folder ``valid=true``, the quarantine in ``valid=false``.
    """
    t = Tables(spark, base_dir)
    r = R.distinct_readings(t.readings, ["experiment_id", "scheduler", *SETTING_KEYS, "start_time", "end_time",
                                         "start_memory", "end_memory", "start_cpu", "end_cpu"])
    known = t.experiments.select("experiment_id", F.lit(True).alias("__known"))
    j = r.join(known, "experiment_id", "left")
    reason = Q.invalid_reason(F.coalesce(F.col("__known"), F.lit(False)))
    checked = j.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("__known")
    store = store or work_dir(spark, "checked-readings")
    checked.write.partitionBy("valid").parquet(store)
    return (spark.read.schema(checked.schema).parquet(store).where("not valid")
            .select("reading_id", "experiment_id", "reason"))


INVALID_READINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings)
SELECT reading_id, experiment_id, reason FROM (
  SELECT reading_id, experiment_id,
    CASE WHEN experiment_id NOT IN (SELECT experiment_id FROM experiments) THEN 'unknown_experiment'
         WHEN scheduler IS NULL OR trim(scheduler) = '' THEN 'no_scheduler'
         WHEN upper(trim(scheduler)) NOT IN ('FIFO', 'FAIR') THEN 'unknown_scheduler'
         WHEN partitions < 1 OR parallelism < 1 OR shuffle_partitions < 1 THEN 'bad_setting'
         WHEN end_time IS NULL THEN 'crashed'
         WHEN end_time < start_time THEN 'negative_time'
         WHEN (start_cpu IS NOT NULL AND (start_cpu < 0 OR start_cpu > 100))
           OR (end_cpu IS NOT NULL AND (end_cpu < 0 OR end_cpu > 100)) THEN 'cpu_out_of_range'
         WHEN start_memory IS NOT NULL AND end_memory IS NOT NULL AND end_memory < start_memory
           THEN 'memory_shrank' END AS reason
  FROM r) WHERE reason IS NOT NULL
"""


def late_readings(spark: SparkSession, base_dir: str, threshold_s: float = 3600.0) -> DataFrame:
    """Readings stored more than ``threshold_s`` seconds after their run ended."""
    r = R.distinct_readings(Tables(spark, base_dir).readings,
                            ["experiment_id", "start_time", "end_time", "logged_at"])
    return (r.select("reading_id", "experiment_id", Q.arrival_lag().alias("lag_s"),
                     F.col("end_time").isNull().alias("crashed"))
            .where(F.col("lag_s") > F.lit(threshold_s)))


_LAG_SQL = "(epoch_us(logged_at) / 1e6 - coalesce(end_time, start_time))"

LATE_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings)
SELECT reading_id, experiment_id, {_LAG_SQL} AS lag_s, end_time IS NULL AS crashed
FROM r WHERE {_LAG_SQL} > 3600
"""


def orphan_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections that point at no known reading."""
    t = Tables(spark, base_dir)
    ids = t.readings.select("reading_id")
    return (t.run_corrections.join(ids, "reading_id", "left_anti")
            .select("correction_id", "reading_id", norm_action("action").alias("action"), "corrected_at"))


ORPHAN_CORRECTIONS_SQL = """
SELECT correction_id, reading_id, lower(trim(action)) AS action, corrected_at FROM run_corrections
WHERE reading_id NOT IN (SELECT reading_id FROM readings)
"""


def correction_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose latest corrections share one timestamp, decided only by the id tie-break."""
    c = Tables(spark, base_dir).run_corrections
    latest = c.groupBy("reading_id").agg(F.max("corrected_at").alias("__latest"))
    tied = c.join(latest, "reading_id").where(F.col("corrected_at") == F.col("__latest"))
    same = F.struct(norm_action("action").alias("a"), "time_s", "cpu_delta", "memory_kb")
    return (tied.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("tied"),
        F.array_sort(F.collect_set(norm_action("action"))).alias("actions"),
        F.max("correction_id").alias("winner_id"),
        (F.size(F.collect_set(same)) == 1).alias("agree"))
        .where(F.col("tied") >= 2))


def experiment_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per probe experiment: deliveries, copies, crashes, late arrivals and odd scheduler spellings."""
    t = Tables(spark, base_dir)
    # Copies are identical rows: grouping by all used columns keeps one group per reading.
    per_reading = (t.readings.groupBy("reading_id", "experiment_id", "scheduler", "start_time", "end_time",
                                      "logged_at").agg(F.count(F.lit(1)).alias("n")))
    odd = F.col("scheduler").isNull() | ~F.col("scheduler").isin("FIFO", "FAIR")
    per = per_reading.groupBy("experiment_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("end_time").isNull().cast("long")).alias("crashed"),
        F.sum((Q.arrival_lag() > Q.LATE_AFTER_S).cast("long")).alias("late"),
        F.sum(odd.cast("long")).alias("odd_scheduler"))
    probe = t.experiments.where(F.col("source") == "probe").select("experiment_id")
    out = probe.join(per, "experiment_id", "left").na.fill(0, ["rows", "readings", "crashed", "late",
                                                               "odd_scheduler"])
    return out.select("experiment_id", F.col("rows").cast("bigint"), F.col("readings").cast("bigint"),
                      (F.col("rows") - F.col("readings")).cast("bigint").alias("copies"),
                      F.col("crashed").cast("bigint"), F.col("late").cast("bigint"),
                      F.col("odd_scheduler").cast("bigint"))


EXPERIMENT_DATA_QUALITY_SQL = f"""
WITH pr AS (SELECT reading_id, count(*) AS n, any_value(experiment_id) AS experiment_id,
                   any_value(scheduler) AS scheduler, any_value(end_time) AS end_time,
                   any_value({_LAG_SQL}) AS lag FROM readings GROUP BY reading_id),
pe AS (SELECT experiment_id, sum(n) AS rows, count(*) AS readings,
              count(*) FILTER (WHERE end_time IS NULL) AS crashed, count(*) FILTER (WHERE lag > 3600) AS late,
              count(*) FILTER (WHERE scheduler IS NULL OR scheduler NOT IN ('FIFO', 'FAIR')) AS odd_scheduler
       FROM pr GROUP BY experiment_id)
SELECT x.experiment_id, coalesce(rows, 0)::BIGINT AS rows, coalesce(readings, 0)::BIGINT AS readings,
       (coalesce(rows, 0) - coalesce(readings, 0))::BIGINT AS copies, coalesce(crashed, 0)::BIGINT AS crashed,
       coalesce(late, 0)::BIGINT AS late, coalesce(odd_scheduler, 0)::BIGINT AS odd_scheduler
FROM experiments x LEFT JOIN pe USING (experiment_id) WHERE x.source = 'probe'
"""


def corrections_merge(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Upsert readings and the latest manual corrections into the stored run table.

    ``store`` keeps each reading's own values beside the correction that
    counts.  A later call adds new readings and applies newer corrections, so
    a deleted run returns when a newer update says so, and a replaced
    correction leaves no trace.  Only buckets with changed runs are written,
    and merging the same data again writes nothing.
    """
    t = Tables(spark, base_dir)
    news = [S.reading_states(t.readings), S.correction_states(t.run_corrections)]
    table = BucketedTable(spark, store or work_dir(spark, "run-table"), ["reading_id"])
    if table.exists():
        table.upsert(materialize(S.changed_states(table.read(), *news)))
    else:
        table.upsert(S.merge_states(*news))
    return S.current_runs(table.read())


CORRECTIONS_MERGE_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, experiment_id, upper(trim(scheduler)) AS scheduler,
                  partitions, parallelism, shuffle_partitions, iteration, end_time - start_time AS time_s,
                  end_cpu - start_cpu AS cpu_delta, end_memory - start_memory AS memory_kb FROM readings),
c AS (SELECT reading_id, lower(trim(action)) AS action, time_s, cpu_delta, memory_kb FROM run_corrections
      QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY corrected_at DESC, correction_id DESC) = 1)
SELECT r.reading_id, r.experiment_id, r.scheduler, r.partitions, r.parallelism, r.shuffle_partitions, r.iteration,
       CASE WHEN c.action = 'update' THEN coalesce(c.time_s, r.time_s) ELSE r.time_s END AS time_s,
       CASE WHEN c.action = 'update' THEN coalesce(c.cpu_delta, r.cpu_delta) ELSE r.cpu_delta END AS cpu_delta,
       CASE WHEN c.action = 'update' THEN coalesce(c.memory_kb, r.memory_kb) ELSE r.memory_kb END AS memory_kb,
       coalesce(c.action = 'update', false) AS corrected
FROM r LEFT JOIN c USING (reading_id) WHERE c.action IS NULL OR c.action <> 'delete'
"""


def resumed_reruns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trials run more than once because a stopped sweep was resumed."""
    r = R.run_log(Tables(spark, base_dir).readings, extra=["start_time"])
    r = r.where(F.col("iteration").isNotNull() & (F.col("experiment_id") != SOAK_EXPERIMENT))
    keys = ["experiment_id", "scheduler", *SETTING_KEYS, "iteration"]
    g = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), F.min("start_time").alias("first_start"),
                             F.max("start_time").alias("last_start"),
                             (F.max("time_s") - F.min("time_s")).alias("time_spread_s"))
    return (g.where(F.col("attempts") >= 2)
            .select(*keys, "attempts", "first_start", "last_start",
                    (F.col("last_start") - F.col("first_start")).alias("gap_s"), "time_spread_s"))


RESUMED_RERUNS_SQL = "WITH " + RUN_LOG_CTE + """
SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, iteration,
       count(*) AS attempts, min(start_time) AS first_start, max(start_time) AS last_start,
       max(start_time) - min(start_time) AS gap_s, max(time_s) - min(time_s) AS time_spread_s
FROM runs WHERE iteration IS NOT NULL AND experiment_id <> 1 GROUP BY ALL HAVING count(*) >= 2
"""


def sweep_sessions(spark: SparkSession, base_dir: str, gap_s: float = 600.0) -> DataFrame:
    """Each experiment's runs split into sessions separated by pauses longer than ``gap_s``.

    A run opens a session when it starts more than ``gap_s`` after the latest
    finish of all earlier runs.  Both the latest earlier finish and the
    session number are running aggregates (max, then sum), computed as
    skew-safe scans over range partitions, so no experiment sits in one task.
    """
    r = R.distinct_readings(Tables(spark, base_dir).readings.where(F.col("experiment_id") != SOAK_EXPERIMENT),
                            ["experiment_id", "start_time", "end_time"])
    finish = F.coalesce("end_time", "start_time")
    order = [F.col("start_time").asc(), F.col("reading_id").asc()]

    def opens(prev: str):
        return (F.col(prev).isNull() | (F.col("start_time") > F.col(prev) + F.lit(gap_s))).cast("long")

    ranged = ranged_frame(r, ["experiment_id"], order)
    flagged = scan(ranged, ["experiment_id"], finish, "max", "__prev_finish", inclusive=False)
    numbered = scan(flagged, ["experiment_id"], opens("__prev_finish"), "sum", "session", inclusive=True)
    return numbered.groupBy("experiment_id", F.col("session").cast("int").alias("session")).agg(
        F.count(F.lit(1)).alias("runs"), F.min("start_time").alias("first_start"),
        F.max(finish).alias("last_finish"), F.sum(F.col("end_time").isNull().cast("long")).alias("crashed"))


SWEEP_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, experiment_id, start_time, end_time,
                  coalesce(end_time, start_time) AS finish FROM readings WHERE experiment_id <> 1),
f AS (SELECT *, max(finish) OVER (PARTITION BY experiment_id ORDER BY start_time, reading_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_finish FROM r),
s AS (SELECT *, sum(CASE WHEN prev_finish IS NULL OR start_time > prev_finish + 600 THEN 1 ELSE 0 END)
               OVER (PARTITION BY experiment_id ORDER BY start_time, reading_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT experiment_id, CAST(session AS INTEGER) AS session, count(*) AS runs, min(start_time) AS first_start,
       max(finish) AS last_finish, count(*) FILTER (WHERE end_time IS NULL) AS crashed
FROM s GROUP BY ALL
"""


CORRECTION_CONFLICTS_SQL = """
WITH l AS (SELECT reading_id, max(corrected_at) AS m FROM run_corrections GROUP BY reading_id),
t AS (SELECT c.* FROM run_corrections c JOIN l ON c.reading_id = l.reading_id AND c.corrected_at = l.m)
SELECT reading_id, count(*) AS tied, list_sort(list_distinct(list(lower(trim(action))))) AS actions,
       max(correction_id) AS winner_id,
       count(DISTINCT (lower(trim(action)), time_s, cpu_delta, memory_kb)) = 1 AS agree
FROM t GROUP BY reading_id HAVING count(*) >= 2
"""
