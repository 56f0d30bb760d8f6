"""Comparisons that take a known disturbance out: the order of runs, and the speed of the host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweeplab.functions.columns import CONFIG_KEYS, SETTING_KEYS, norm_arch, norm_scheduler
from sweeplab.operators import runlog as R
from sweeplab.plans.grid_jobs import RUN_LOG_CTE
from sweeplab.sources.tables import Tables


def scheduler_order_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sweep and setting, how much the second place of a round costs, apart from the scheduler.

    A round is one iteration of one setting, run under both schedulers.  Its
    earliest run is the first, all others are second; crashed runs and runs
    without a scheduler keep their place but enter no mean.  Both effects are
    null where a sweep never alternated the order.
    """
    setting = ["sweep_id", *SETTING_KEYS]
    runs = Tables(spark, base_dir).alternating_runs.select(
        "run_id", *setting, "iteration", "start_time", norm_scheduler("scheduler").alias("scheduler"),
        (F.col("end_time") - F.col("start_time")).alias("time_s")).distinct()
    in_round = Window.partitionBy(*setting, "iteration").orderBy("start_time", "run_id")
    placed = runs.withColumn("place", F.when(F.row_number().over(in_round) == 1, "first").otherwise("second"))
    means = [F.avg(F.when((F.col("scheduler") == scheduler.upper()) & (F.col("place") == place), F.col("time_s")))
             .alias(f"{scheduler}_{place}_s") for scheduler in ("fifo", "fair") for place in ("first", "second")]
    fifo_first, fifo_second, fair_first, fair_second = (
        F.col(f"{scheduler}_{place}_s") for scheduler in ("fifo", "fair") for place in ("first", "second"))
    return (placed.groupBy(*setting).agg(*means)
            .where(F.coalesce(fifo_first, fifo_second, fair_first, fair_second).isNotNull())
            .withColumn("order_effect_s", ((fifo_second - fifo_first) + (fair_second - fair_first)) / 2)
            .withColumn("scheduler_effect_s", ((fair_first - fifo_first) + (fair_second - fifo_second)) / 2))


SCHEDULER_ORDER_EFFECT_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) *, upper(trim(scheduler)) AS s, end_time - start_time AS t
           FROM alternating_runs),
p AS (SELECT *, row_number() OVER (PARTITION BY sweep_id, partitions, parallelism, shuffle_partitions, iteration
                                   ORDER BY start_time, run_id) AS place FROM r),
m AS (SELECT sweep_id, partitions, parallelism, shuffle_partitions,
             avg(t) FILTER (WHERE s = 'FIFO' AND place = 1) AS fifo_first_s,
             avg(t) FILTER (WHERE s = 'FIFO' AND place > 1) AS fifo_second_s,
             avg(t) FILTER (WHERE s = 'FAIR' AND place = 1) AS fair_first_s,
             avg(t) FILTER (WHERE s = 'FAIR' AND place > 1) AS fair_second_s
      FROM p GROUP BY sweep_id, partitions, parallelism, shuffle_partitions)
SELECT *, ((fifo_second_s - fifo_first_s) + (fair_second_s - fair_first_s)) / 2 AS order_effect_s,
       ((fair_first_s - fifo_first_s) + (fair_second_s - fifo_second_s)) / 2 AS scheduler_effect_s
FROM m WHERE coalesce(fifo_first_s, fifo_second_s, fair_first_s, fair_second_s) IS NOT NULL
"""


def host_arch_normalised_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time of every configuration on a host, relative to that host's FIFO run with all settings 1.

    Runs are summed per experiment before they meet the experiments table, so
    a long experiment sends one row a configuration.  Without a positive
    baseline for the same workload size ``relative_time`` is null.
    """
    t = Tables(spark, base_dir)
    runs = R.run_log(t.readings, columns=[*CONFIG_KEYS, "time_s"]).where(F.col("scheduler").isNotNull())
    sums = runs.groupBy(*CONFIG_KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum("time_s").alias("total_s"))
    keys = ["host_id", "workload_rows", "scheduler", *SETTING_KEYS]
    means = (sums.join(t.experiments.select("experiment_id", "host_id", "workload_rows"), "experiment_id")
             .groupBy(*keys).agg(F.sum("n").alias("runs"), (F.sum("total_s") / F.sum("n")).alias("avg_time_s")))
    is_baseline = (F.col("scheduler") == "FIFO") & (F.greatest(*SETTING_KEYS) == 1) & (F.least(*SETTING_KEYS) == 1)
    baseline = F.max(F.when(is_baseline, F.col("avg_time_s"))).over(Window.partitionBy("host_id", "workload_rows"))
    return (means.withColumn("baseline_time_s", baseline)
            .join(t.hosts.select("host_id", norm_arch("arch").alias("arch")), "host_id")
            .select("host_id", "arch", *keys[1:], "runs", "avg_time_s", "baseline_time_s",
                    F.when(F.col("baseline_time_s") > 0, F.col("avg_time_s") / F.col("baseline_time_s"))
                    .alias("relative_time")))


HOST_ARCH_NORMALISED_MEANS_SQL = "WITH " + RUN_LOG_CTE + """,
m AS (SELECT x.host_id, x.workload_rows, scheduler, partitions, parallelism, shuffle_partitions, count(*) AS runs,
             avg(time_s) AS avg_time_s
      FROM runs JOIN experiments x USING (experiment_id) WHERE scheduler IS NOT NULL GROUP BY ALL),
b AS (SELECT host_id, workload_rows, avg_time_s AS baseline_time_s FROM m
      WHERE scheduler = 'FIFO' AND partitions = 1 AND parallelism = 1 AND shuffle_partitions = 1)
SELECT m.host_id, CASE lower(trim(h.arch)) WHEN 'arm64' THEN 'aarch64' ELSE lower(trim(h.arch)) END AS arch,
       m.workload_rows, scheduler, partitions, parallelism, shuffle_partitions, runs, avg_time_s, baseline_time_s,
       CASE WHEN baseline_time_s > 0 THEN avg_time_s / baseline_time_s END AS relative_time
FROM m JOIN hosts h USING (host_id) LEFT JOIN b ON b.host_id = m.host_id AND b.workload_rows = m.workload_rows
"""
