"""What other sweeps say about a sweep: whether they disturbed it, and what their results would have advised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweeplab.functions.columns import SETTING_KEYS, norm_arch, norm_scheduler, ntz_to_epoch, scheduler_rank, tie_key
from sweeplab.operators import runlog as R
from sweeplab.operators.intervals import fresh_seconds, overlapping_pairs
from sweeplab.operators.ordered import ranged_frame, scan
from sweeplab.sources.tables import Tables

SOAK_EXPERIMENT = 1
CONFIG = ["scheduler", *SETTING_KEYS]


def contended_runs(spark: SparkSession, base_dir: str, slot_s: float = 600.0) -> DataFrame:
    """Timed runs during which another sweep was timing a query on the same host, and for how long.

    Hosts are cut into slots of time, so a busy host is spread over many
    tasks, and each pair of runs meets once.  Time shared with several runs
    counts once.
    """
    t = Tables(spark, base_dir)
    runs = (R.distinct_readings(t.readings.where("end_time > start_time"), ["experiment_id", "start_time", "end_time"])
            .join(t.experiments.select("experiment_id", "host_id"), "experiment_id")
            .select("host_id", F.col("reading_id").alias("item"), "experiment_id", F.col("start_time").alias("start_s"),
                    F.col("end_time").alias("end_s")))
    pairs = overlapping_pairs(runs, ["host_id"], slot_s).where("a_experiment_id <> b_experiment_id")
    until = F.least("a_end_s", "b_end_s")
    sides = F.array(*[F.struct(
        F.col(f"{me}_item").alias("reading_id"), F.col(f"{me}_experiment_id").alias("experiment_id"),
        (F.col(f"{me}_end_s") - F.col(f"{me}_start_s")).alias("time_s"), F.col(f"{other}_experiment_id").alias("other"),
        F.col("b_start_s").alias("from_s"), until.alias("to_s")) for me, other in ("ab", "ba")])
    shared = pairs.select("host_id", F.inline(sides)).withColumn("fresh_s", fresh_seconds("reading_id", "from_s", "to_s"))
    run = ["reading_id", "experiment_id", "host_id", "time_s"]
    found = (shared.groupBy(*run, "other").agg(F.count("*").alias("n"), F.sum("fresh_s").alias("fresh_s"))
             .groupBy(*run).agg(F.sum("n").alias("overlapping_runs"), F.count("*").alias("overlapping_experiments"),
                                F.least(F.sum("fresh_s"), "time_s").alias("overlap_s")))
    return found.withColumn("overlap_share", F.col("overlap_s") / F.col("time_s"))


CONTENDED_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, experiment_id, host_id, start_time AS s, end_time AS e
           FROM readings JOIN experiments USING (experiment_id) WHERE end_time > start_time),
p AS (SELECT a.reading_id, a.experiment_id, a.host_id, a.e - a.s AS time_s, b.experiment_id AS other,
             greatest(a.s, b.s) AS f, least(a.e, b.e) AS t
      FROM r a JOIN r b ON a.host_id = b.host_id AND a.experiment_id <> b.experiment_id AND a.s < b.e AND b.s < a.e),
u AS (SELECT *, greatest(0, t - greatest(f, coalesce(max(t) OVER (PARTITION BY reading_id ORDER BY f, t
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), f))) AS part FROM p)
SELECT reading_id, experiment_id, host_id, time_s, count(*) AS overlapping_runs,
       count(DISTINCT other) AS overlapping_experiments, sum(part) AS overlap_s, sum(part) / time_s AS overlap_share
FROM u GROUP BY reading_id, experiment_id, host_id, time_s
"""


def settings_advice_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the settings that did best in earlier sweeps would have been a good choice in each later one.

    A configuration's results enter a running sum when their sweep ends, and
    a sweep looks its own configurations up when it starts.  Both are rows of
    one table in order of time, so no sweep is joined with the earlier ones.
    """
    t = Tables(spark, base_dir)
    runs = (R.distinct_readings(t.readings.where("end_time > start_time").where(F.col("experiment_id") != SOAK_EXPERIMENT),
                                ["experiment_id", *CONFIG, "start_time", "end_time"])
            .withColumn("scheduler", norm_scheduler("scheduler")).where(F.col("scheduler").isin("FIFO", "FAIR")))
    sweeps = (t.experiments.join(t.hosts.select("host_id", norm_arch("arch").alias("arch")), "host_id")
              .select("experiment_id", "arch", ntz_to_epoch("started_at").alias("started_s")))
    in_sweep = Window.partitionBy("experiment_id")
    results = (runs.groupBy("experiment_id", *CONFIG).agg(F.avg(F.col("end_time") - F.col("start_time")).alias("mean_s"),
                                                          F.max("end_time").alias("ended_s"))
               .withColumn("rel", F.col("mean_s") / F.min("mean_s").over(in_sweep))
               .withColumn("ended_s", F.max("ended_s").over(in_sweep)).join(sweeps, "experiment_id"))

    # A look at the moment when a sweep ended doesn't see it yet.
    moments = F.array(F.struct(F.col("started_s").alias("at_s"), F.lit(0).alias("is_result")),
                      F.struct(F.col("ended_s").alias("at_s"), F.lit(1).alias("is_result")))
    events = results.select("*", F.inline(moments))
    group, order = ["arch", *CONFIG], [F.col("at_s").asc(), F.col("is_result").asc(), F.col("experiment_id").asc()]
    summed = scan(ranged_frame(events, group, order), group, F.col("is_result").cast("long"), "sum", "evidence")
    summed = scan(summed, group, F.col("is_result") * F.col("rel"), "sum", "rel_sum")

    own = F.col("ended_s") < F.col("started_s")  # a sweep with a wrong clock is still no evidence for itself
    looked = (summed.where("is_result = 0").withColumn("evidence", F.col("evidence") - own.cast("long"))
              .where("evidence > 0").withColumn("expected_rel", (F.col("rel_sum") - F.when(own, F.col("rel")).otherwise(0.0))
                                                / F.col("evidence")))
    best = F.min(F.struct(tie_key("expected_rel").alias("tie"), (-F.col("evidence")).alias("less"), *SETTING_KEYS,
                          scheduler_rank("scheduler").alias("rank"), "scheduler", "evidence", "expected_rel", "rel"))
    return (looked.groupBy("experiment_id", "arch").agg(best.alias("best"))
            .select("experiment_id", "arch", *[f"best.{c}" for c in (*CONFIG, "evidence", "expected_rel")],
                    F.col("best.rel").alias("actual_rel")))


SETTINGS_ADVICE_BACKTEST_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) *, upper(trim(scheduler)) AS s FROM readings
           WHERE end_time > start_time AND experiment_id <> 1 AND upper(trim(scheduler)) IN ('FIFO', 'FAIR')),
m AS (SELECT experiment_id, s AS scheduler, partitions, parallelism, shuffle_partitions,
             avg(end_time - start_time) AS mean_s, max(end_time) AS ended FROM r GROUP BY ALL),
c AS (SELECT m.* EXCLUDE (ended), mean_s / min(mean_s) OVER w AS rel, max(ended) OVER w AS ended,
             epoch_us(x.started_at) / 1e6 AS started,
             CASE lower(trim(h.arch)) WHEN 'arm64' THEN 'aarch64' ELSE lower(trim(h.arch)) END AS arch
      FROM m JOIN experiments x USING (experiment_id) JOIN hosts h USING (host_id) WINDOW w AS (PARTITION BY experiment_id)),
e AS (SELECT c.experiment_id, c.arch, c.scheduler, c.partitions, c.parallelism, c.shuffle_partitions,
             count(*) AS evidence, avg(o.rel) AS expected_rel, any_value(c.rel) AS actual_rel
      FROM c JOIN c o ON o.arch = c.arch AND o.scheduler = c.scheduler AND o.partitions = c.partitions
           AND o.parallelism = c.parallelism AND o.shuffle_partitions = c.shuffle_partitions
           AND o.experiment_id <> c.experiment_id AND o.ended < c.started GROUP BY ALL)
SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY round(expected_rel, 9), evidence DESC,
    partitions, parallelism, shuffle_partitions, scheduler DESC) = 1
"""
