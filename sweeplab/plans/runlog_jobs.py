"""Run-log jobs: per-run derivations, per-configuration means, comparisons and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweeplab.functions.columns import CONFIG_KEYS, SETTING_KEYS, epoch_day, norm_arch, tie_key
from sweeplab.operators import runlog as R
from sweeplab.operators.ordered import null_safe_join, ordered_positions
from sweeplab.operators.ranking import top_k_with_ties
from sweeplab.operators.workload import preview
from sweeplab.plans.grid_jobs import RUN_LOG_CTE, TRIAL_PLAN_CTES
from sweeplab.sources.tables import Tables

SOAK_EXPERIMENT = 1


def _runs(t: Tables, completed_only: bool = True, extra=()) -> DataFrame:
    return R.run_log(t.readings, completed_only=completed_only, extra=extra)


def elapsed_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wall-clock seconds of every run (null for crashed runs), one row per reading."""
    r = R.distinct_readings(Tables(spark, base_dir).readings, ["experiment_id", "start_time", "end_time"])
    return R.elapsed_time(r).select("reading_id", "experiment_id", "time_s")


ELAPSED_TIME_SQL = """
SELECT DISTINCT reading_id, experiment_id, end_time - start_time AS time_s FROM readings
"""


def resource_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory growth and CPU change of every run, end minus start, signs kept."""
    r = R.distinct_readings(Tables(spark, base_dir).readings,
                            ["experiment_id", "start_memory", "end_memory", "start_cpu", "end_cpu"])
    return R.resource_deltas(r).select("reading_id", "experiment_id", "memory_kb", "cpu_delta")


RESOURCE_DELTAS_SQL = """
SELECT DISTINCT reading_id, experiment_id, end_memory - start_memory AS memory_kb,
       end_cpu - start_cpu AS cpu_delta FROM readings
"""


def config_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time and CPU change per configuration, marking finished configurations."""
    t = Tables(spark, base_dir)
    return R.config_stats(_runs(t), t.experiments)


CONFIG_STATS_CTE = RUN_LOG_CTE + """,
cs AS (SELECT r.experiment_id, r.scheduler, r.partitions, r.parallelism, r.shuffle_partitions,
              count(*) AS runs, count(DISTINCT r.iteration) AS iterations_done,
              avg(r.time_s) AS avg_time_s, avg(r.cpu_delta) AS avg_cpu_delta,
              any_value(x.iterations) IS NULL
                OR count(DISTINCT CASE WHEN r.iteration BETWEEN 1 AND x.iterations THEN r.iteration END)
                   = any_value(x.iterations) AS finished
       FROM runs r LEFT JOIN experiments x USING (experiment_id)
       GROUP BY r.experiment_id, r.scheduler, r.partitions, r.parallelism, r.shuffle_partitions),
fm AS (SELECT * FROM cs WHERE finished)"""

CONFIG_MEANS_SQL = "WITH " + CONFIG_STATS_CTE + "\nSELECT * FROM cs"


def _finished(t: Tables) -> DataFrame:
    runs = R.run_log(t.readings, columns=[*CONFIG_KEYS, "iteration", "time_s", "cpu_delta"])
    return R.finished_means(runs, t.experiments)


def compare_schedulers(spark: SparkSession, base_dir: str) -> DataFrame:
    """FIFO and FAIR mean times side by side per experiment and setting."""
    return R.compare_schedulers(_finished(Tables(spark, base_dir)))


COMPARE_CTE = CONFIG_STATS_CTE + """,
cmp AS (SELECT experiment_id, partitions, parallelism, shuffle_partitions,
               max(CASE WHEN scheduler = 'FIFO' THEN avg_time_s END) AS fifo_time_s,
               max(CASE WHEN scheduler = 'FAIR' THEN avg_time_s END) AS fair_time_s
        FROM fm WHERE scheduler IN ('FIFO', 'FAIR')
        GROUP BY experiment_id, partitions, parallelism, shuffle_partitions)"""

COMPARE_SCHEDULERS_SQL = "WITH " + COMPARE_CTE + """
SELECT *, fair_time_s - fifo_time_s AS fair_minus_fifo FROM cmp
"""


def report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One console sentence per completed run, in its experiment's layout."""
    t = Tables(spark, base_dir)
    return R.report_lines(_runs(t), t.experiments)


def stamp_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each experiment's minute stamp and result-file names."""
    return R.stamp_names(Tables(spark, base_dir).experiments)


STAMP_NAMES_SQL = """
SELECT experiment_id, strftime(started_at, '%Y-%m-%d-%H_%M') AS run_stamp,
       strftime(started_at, '%Y-%m-%d-%H_%M') || '-raw_results.csv' AS raw_file,
       strftime(started_at, '%Y-%m-%d-%H_%M') || '-results.csv' AS summary_file
FROM experiments
"""


def preview_run_log(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Print and return the first ``n`` runs of the run log in sweep order."""
    top = R.first_runs_in_order(_runs(Tables(spark, base_dir)), n)
    out = top.select("pos", "experiment_id", "scheduler", *SETTING_KEYS, "iteration", "time_s")
    preview(out.orderBy("pos"), n)
    return out


PREVIEW_RUN_LOG_SQL = "WITH " + RUN_LOG_CTE + """
SELECT CAST(row_number() OVER w AS INTEGER) AS pos, experiment_id, scheduler, partitions, parallelism,
       shuffle_partitions, iteration, time_s
FROM runs
WINDOW w AS (ORDER BY experiment_id, partitions, parallelism, shuffle_partitions,
             CASE WHEN scheduler IS NULL THEN 3 WHEN scheduler = 'FIFO' THEN 0 WHEN scheduler = 'FAIR' THEN 1
             ELSE 2 END, scheduler, iteration NULLS FIRST, reading_id)
QUALIFY row_number() OVER w <= 20
"""


def memory_growth_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how much the driver's peak memory grew per configuration."""
    t = Tables(spark, base_dir)
    r = R.run_log(t.readings.where(F.col("start_memory").isNotNull() & F.col("end_memory").isNotNull()),
                  completed_only=False)
    return r.groupBy(*CONFIG_KEYS).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum((F.col("memory_kb") == 0).cast("long")).alias("zero_growth_runs"),
        F.avg("memory_kb").alias("avg_memory_kb"),
        F.max("memory_kb").alias("max_memory_kb"))


MEMORY_GROWTH_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) experiment_id, upper(trim(scheduler)) AS scheduler, partitions,
                  parallelism, shuffle_partitions, end_memory - start_memory AS memory_kb
           FROM readings WHERE start_memory IS NOT NULL AND end_memory IS NOT NULL)
SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, count(*) AS runs,
       sum(CASE WHEN memory_kb = 0 THEN 1 ELSE 0 END)::BIGINT AS zero_growth_runs,
       avg(memory_kb) AS avg_memory_kb, max(memory_kb) AS max_memory_kb
FROM r GROUP BY ALL
"""


def cpu_delta_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs per five-point bin of CPU change, per scheduler."""
    t = Tables(spark, base_dir)
    r = R.run_log(t.readings.where(F.col("start_cpu").isNotNull() & F.col("end_cpu").isNotNull()),
                  completed_only=False)
    bin_start = (F.floor(F.col("cpu_delta") / 5) * 5).cast("double")
    return r.groupBy("scheduler", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("runs"))


CPU_DELTA_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) upper(trim(scheduler)) AS scheduler, end_cpu - start_cpu AS d
           FROM readings WHERE start_cpu IS NOT NULL AND end_cpu IS NOT NULL)
SELECT scheduler, CAST(5 * floor(d / 5) AS DOUBLE) AS bin_start, count(*) AS runs FROM r GROUP BY ALL
"""


def one_sided_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings an experiment ran under only one of FIFO and FAIR."""
    r = _runs(Tables(spark, base_dir)).where(F.col("scheduler").isin("FIFO", "FAIR"))
    per = r.groupBy("experiment_id", *SETTING_KEYS).agg(
        F.sum((F.col("scheduler") == "FIFO").cast("long")).alias("__fifo"),
        F.sum((F.col("scheduler") == "FAIR").cast("long")).alias("__fair"))
    one = per.where((F.col("__fifo") == 0) | (F.col("__fair") == 0))
    return one.select("experiment_id", *SETTING_KEYS,
                      F.when(F.col("__fifo") > 0, F.lit("FIFO")).otherwise(F.lit("FAIR")).alias("present"),
                      F.greatest("__fifo", "__fair").alias("runs"))


ONE_SIDED_SETTINGS_SQL = "WITH " + RUN_LOG_CTE + """,
p AS (SELECT experiment_id, partitions, parallelism, shuffle_partitions,
             count(*) FILTER (WHERE scheduler = 'FIFO') AS f, count(*) FILTER (WHERE scheduler = 'FAIR') AS a
      FROM runs WHERE scheduler IN ('FIFO', 'FAIR') GROUP BY ALL)
SELECT experiment_id, partitions, parallelism, shuffle_partitions,
       CASE WHEN f > 0 THEN 'FIFO' ELSE 'FAIR' END AS present, greatest(f, a) AS runs
FROM p WHERE f = 0 OR a = 0
"""


def shared_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configurations run by two or more experiments, with the spread of their means."""
    r = _runs(Tables(spark, base_dir)).where(F.col("scheduler").isNotNull())
    per_exp = r.groupBy(*CONFIG_KEYS).agg(F.count(F.lit(1)).alias("n"), F.avg("time_s").alias("m"))
    cfg = ["scheduler", *SETTING_KEYS]
    return (per_exp.groupBy(*cfg).agg(F.count(F.lit(1)).alias("experiments"), F.sum("n").alias("runs"),
                                      F.min("m").alias("min_exp_time_s"), F.max("m").alias("max_exp_time_s"))
            .where(F.col("experiments") >= 2)
            .select(*cfg, "experiments", F.col("runs").cast("bigint"), "min_exp_time_s", "max_exp_time_s"))


SHARED_CONFIGS_SQL = "WITH " + RUN_LOG_CTE + """,
pe AS (SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, count(*) AS n,
              avg(time_s) AS m FROM runs WHERE scheduler IS NOT NULL GROUP BY ALL)
SELECT scheduler, partitions, parallelism, shuffle_partitions, count(*) AS experiments,
       sum(n)::BIGINT AS runs, min(m) AS min_exp_time_s, max(m) AS max_exp_time_s
FROM pe GROUP BY ALL HAVING count(*) >= 2
"""


def setting_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean run time by partitions, then parallelism, then shuffle partitions, with subtotals."""
    r = _runs(Tables(spark, base_dir)).where(F.col("experiment_id") != SOAK_EXPERIMENT)
    level = (3 - F.grouping("partitions") - F.grouping("parallelism") - F.grouping("shuffle_partitions"))
    return (r.rollup(*SETTING_KEYS)
            .agg(level.cast("int").alias("level"), F.count(F.lit(1)).alias("runs"),
                 F.avg("time_s").alias("avg_time_s"))
            .select(*SETTING_KEYS, "level", "runs", "avg_time_s"))


SETTING_ROLLUP_SQL = "WITH " + RUN_LOG_CTE + """
SELECT partitions, parallelism, shuffle_partitions,
       CAST(3 - grouping(partitions) - grouping(parallelism) - grouping(shuffle_partitions) AS INTEGER) AS level,
       count(*) AS runs, avg(time_s) AS avg_time_s
FROM runs WHERE experiment_id <> 1
GROUP BY ROLLUP (partitions, parallelism, shuffle_partitions)
"""


def _with_arch(t: Tables, df: DataFrame) -> DataFrame:
    hosts = t.hosts.select("host_id", norm_arch("arch").alias("arch"))
    exps = t.experiments.select("experiment_id", "host_id")
    return df.join(exps, "experiment_id", "left").join(hosts, "host_id", "left")


def arch_scheduler_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """FIFO against FAIR mean time and CPU change per host architecture."""
    t = Tables(spark, base_dir)
    r = _with_arch(t, _runs(t).where(F.col("scheduler").isNotNull()))
    # Two algebraic levels: per experiment first, so distinct counts need no Expand.
    per_exp = r.groupBy("arch", "scheduler", "host_id", "experiment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("time_s").alias("ts"), F.count("time_s").alias("tn"),
        F.sum("cpu_delta").alias("cs"), F.count("cpu_delta").alias("cn"))
    return per_exp.groupBy("arch", "scheduler").agg(
        F.countDistinct("host_id").alias("hosts"), F.count(F.lit(1)).alias("experiments"),
        F.sum("n").cast("bigint").alias("runs"),
        (F.sum("ts") / F.sum("tn")).alias("avg_time_s"), (F.sum("cs") / F.sum("cn")).alias("avg_cpu_delta"))


ARCH_CTE = """
ha AS (SELECT x.experiment_id, x.host_id,
              CASE WHEN lower(trim(h.arch)) = 'arm64' THEN 'aarch64' ELSE lower(trim(h.arch)) END AS arch
       FROM experiments x LEFT JOIN hosts h USING (host_id))"""

ARCH_SCHEDULER_MEANS_SQL = "WITH " + RUN_LOG_CTE + "," + ARCH_CTE + """
SELECT ha.arch, r.scheduler, count(DISTINCT ha.host_id) AS hosts, count(DISTINCT r.experiment_id) AS experiments,
       count(*) AS runs, avg(r.time_s) AS avg_time_s, avg(r.cpu_delta) AS avg_cpu_delta
FROM runs r LEFT JOIN ha USING (experiment_id) WHERE r.scheduler IS NOT NULL GROUP BY ALL
"""


def throughput_per_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished configuration means as queries per second and workload rows per second."""
    t = Tables(spark, base_dir)
    m = _finished(t).join(t.experiments.select("experiment_id", "workload_rows"), "experiment_id", "left")
    ok = F.col("avg_time_s").isNotNull() & (F.col("avg_time_s") > 0)
    return m.select(*CONFIG_KEYS, "avg_time_s",
                    F.when(ok, 1.0 / F.col("avg_time_s")).alias("queries_per_s"),
                    F.when(ok, F.col("workload_rows") / F.col("avg_time_s")).alias("rows_per_s"))


THROUGHPUT_PER_CONFIG_SQL = "WITH " + CONFIG_STATS_CTE + """
SELECT fm.experiment_id, scheduler, partitions, parallelism, shuffle_partitions, avg_time_s,
       CASE WHEN avg_time_s > 0 THEN 1.0 / avg_time_s END AS queries_per_s,
       CASE WHEN avg_time_s > 0 THEN x.workload_rows / avg_time_s END AS rows_per_s
FROM fm LEFT JOIN experiments x USING (experiment_id)
"""


def best_config_per_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each experiment's fastest finished configuration(s), ties kept."""
    t = Tables(spark, base_dir)
    stats = R.config_stats(_runs(t), t.experiments)
    m = stats.where("finished").where(F.col("scheduler").isNotNull() & F.col("avg_time_s").isNotNull())
    best = top_k_with_ties(m, ["experiment_id"], "avg_time_s", 1, CONFIG_KEYS)
    return best.select(*CONFIG_KEYS, "avg_time_s", "runs")


BEST_CONFIG_PER_EXPERIMENT_SQL = "WITH " + CONFIG_STATS_CTE + """
SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, avg_time_s, runs
FROM fm WHERE scheduler IS NOT NULL AND avg_time_s IS NOT NULL
QUALIFY rank() OVER (PARTITION BY experiment_id ORDER BY round(avg_time_s, 9)) = 1
"""


def top_configs_per_arch(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The five fastest finished configurations per host architecture, ties kept."""
    t = Tables(spark, base_dir)
    m = _finished(t).where(F.col("scheduler").isNotNull() & F.col("avg_time_s").isNotNull())
    m = _with_arch(t, m)
    top = top_k_with_ties(m, ["arch"], "avg_time_s", k, CONFIG_KEYS)
    return top.select("arch", "rank", "experiment_id", "host_id", "scheduler", *SETTING_KEYS, "avg_time_s")


TOP_CONFIGS_PER_ARCH_SQL = "WITH " + CONFIG_STATS_CTE + "," + ARCH_CTE + """,
ranked AS (SELECT ha.arch, CAST(rank() OVER (PARTITION BY ha.arch ORDER BY round(fm.avg_time_s, 9)) AS INTEGER) AS rank,
                  fm.experiment_id, ha.host_id, fm.scheduler, fm.partitions, fm.parallelism,
                  fm.shuffle_partitions, fm.avg_time_s
           FROM fm LEFT JOIN ha USING (experiment_id)
           WHERE fm.scheduler IS NOT NULL AND fm.avg_time_s IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 5
"""


def fair_wins_by_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment: settings where FAIR beat FIFO, FIFO beat FAIR, ties, and the mean difference."""
    pairs = R.compare_schedulers(_finished(Tables(spark, base_dir)))
    both = pairs.where(F.col("fifo_time_s").isNotNull() & F.col("fair_time_s").isNotNull())
    fair, fifo = tie_key("fair_time_s"), tie_key("fifo_time_s")
    return both.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum((fair < fifo).cast("long")).alias("fair_faster"),
        F.sum((fifo < fair).cast("long")).alias("fifo_faster"),
        F.sum((fifo == fair).cast("long")).alias("equal"),
        F.avg("fair_minus_fifo").alias("mean_fair_minus_fifo"))


FAIR_WINS_BY_EXPERIMENT_SQL = "WITH " + COMPARE_CTE + """
SELECT experiment_id, count(*) AS pairs,
       count(*) FILTER (WHERE round(fair_time_s, 9) < round(fifo_time_s, 9)) AS fair_faster,
       count(*) FILTER (WHERE round(fifo_time_s, 9) < round(fair_time_s, 9)) AS fifo_faster,
       count(*) FILTER (WHERE round(fifo_time_s, 9) = round(fair_time_s, 9)) AS equal,
       avg(fair_time_s - fifo_time_s) AS mean_fair_minus_fifo
FROM cmp WHERE fifo_time_s IS NOT NULL AND fair_time_s IS NOT NULL GROUP BY experiment_id
"""


def pareto_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished configurations not beaten on both mean time and mean CPU change.

    In two dimensions a configuration is non-dominated exactly when its CPU
    change is the smallest among configurations of equal time and smaller
    than every CPU change at strictly smaller times, so a running minimum
    over time-ordered groups replaces any pairwise comparison.
    """
    t = Tables(spark, base_dir)
    m = (_finished(t).where(F.col("avg_time_s").isNotNull() & F.col("avg_cpu_delta").isNotNull())
         .withColumn("__t", tie_key("avg_time_s")).withColumn("__c", tie_key("avg_cpu_delta")))
    per_time = m.groupBy("experiment_id", "__t").agg(F.min("__c").alias("__tie_min"))
    earlier = Window.partitionBy("experiment_id").orderBy("__t").rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("__prev_min", F.min("__tie_min").over(earlier))
    j = m.join(per_time, ["experiment_id", "__t"])
    keep = (F.col("__c") == F.col("__tie_min")) & (
        F.col("__prev_min").isNull() | (F.col("__prev_min") > F.col("__c")))
    return j.where(keep).select(*CONFIG_KEYS, "avg_time_s", "avg_cpu_delta")


PARETO_CONFIGS_SQL = "WITH " + CONFIG_STATS_CTE + """,
c AS (SELECT *, round(avg_time_s, 9) AS t, round(avg_cpu_delta, 9) AS u FROM fm
      WHERE avg_time_s IS NOT NULL AND avg_cpu_delta IS NOT NULL)
SELECT a.experiment_id, a.scheduler, a.partitions, a.parallelism, a.shuffle_partitions, a.avg_time_s, a.avg_cpu_delta
FROM c a WHERE NOT EXISTS (
  SELECT 1 FROM c b WHERE b.experiment_id = a.experiment_id AND b.t <= a.t
    AND b.u <= a.u AND (b.t < a.t OR b.u < a.u))
"""


def host_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each configuration's mean against the same configuration in the host's previous experiment."""
    t = Tables(spark, base_dir)
    r = _runs(t).where((F.col("experiment_id") != SOAK_EXPERIMENT) & F.col("scheduler").isNotNull())
    m = r.groupBy(*CONFIG_KEYS).agg(F.avg("time_s").alias("avg_time_s"))
    m = m.join(t.experiments.select("experiment_id", "host_id", "started_at"), "experiment_id")
    w = Window.partitionBy("host_id", "scheduler", *SETTING_KEYS).orderBy("started_at", "experiment_id")
    m = (m.withColumn("prev_experiment_id", F.lag("experiment_id").over(w))
          .withColumn("prev_avg_time_s", F.lag("avg_time_s").over(w)))
    return (m.where(F.col("prev_experiment_id").isNotNull())
            .select("host_id", *CONFIG_KEYS, "avg_time_s", "prev_experiment_id", "prev_avg_time_s",
                    (F.try_divide(F.col("avg_time_s"), F.col("prev_avg_time_s")) - 1).alias("change")))


HOST_REGRESSIONS_SQL = "WITH " + RUN_LOG_CTE + """,
m AS (SELECT r.experiment_id, x.host_id, x.started_at, r.scheduler, r.partitions, r.parallelism,
             r.shuffle_partitions, avg(r.time_s) AS avg_time_s
      FROM runs r JOIN experiments x USING (experiment_id)
      WHERE r.experiment_id <> 1 AND r.scheduler IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(experiment_id) OVER w AS prev_experiment_id, lag(avg_time_s) OVER w AS prev_avg_time_s
      FROM m WINDOW w AS (PARTITION BY host_id, scheduler, partitions, parallelism, shuffle_partitions
                          ORDER BY started_at, experiment_id))
SELECT host_id, experiment_id, scheduler, partitions, parallelism, shuffle_partitions, avg_time_s,
       prev_experiment_id, prev_avg_time_s, avg_time_s / prev_avg_time_s - 1 AS change
FROM l WHERE prev_experiment_id IS NOT NULL
"""


def first_run_penalty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warm-up cost: mean time of iteration 1 against later iterations per configuration."""
    r = _runs(Tables(spark, base_dir)).where(
        F.col("iteration").isNotNull() & (F.col("experiment_id") != SOAK_EXPERIMENT))
    first = F.col("iteration") == 1
    per = r.groupBy(*CONFIG_KEYS).agg(
        F.avg(F.when(first, F.col("time_s"))).alias("first_time_s"),
        F.avg(F.when(F.col("iteration") > 1, F.col("time_s"))).alias("rest_time_s"),
        F.sum(first.cast("long")).alias("__n1"), F.sum((F.col("iteration") > 1).cast("long")).alias("__n2"))
    return (per.where((F.col("__n1") > 0) & (F.col("__n2") > 0))
            .select(*CONFIG_KEYS, "first_time_s", "rest_time_s",
                    (F.col("first_time_s") - F.col("rest_time_s")).alias("penalty_s"),
                    F.try_divide(F.col("first_time_s"), F.col("rest_time_s")).alias("penalty_ratio")))


FIRST_RUN_PENALTY_SQL = "WITH " + RUN_LOG_CTE + """,
p AS (SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions,
             avg(time_s) FILTER (WHERE iteration = 1) AS first_time_s,
             avg(time_s) FILTER (WHERE iteration > 1) AS rest_time_s,
             count(*) FILTER (WHERE iteration = 1) AS n1, count(*) FILTER (WHERE iteration > 1) AS n2
      FROM runs WHERE iteration IS NOT NULL AND experiment_id <> 1 GROUP BY ALL)
SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, first_time_s, rest_time_s,
       first_time_s - rest_time_s AS penalty_s, first_time_s / rest_time_s AS penalty_ratio
FROM p WHERE n1 > 0 AND n2 > 0
"""


def iteration_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in time from the previous run of the same configuration, in iteration order.

    Positions come from a skew-safe range-partitioned numbering, and the
    previous run is found with an equi-join on (configuration, position - 1),
    so the year-long soak configurations never sit in a single task.
    """
    r = _runs(Tables(spark, base_dir), extra=["start_time"]).where(F.col("iteration").isNotNull())
    order = [F.col("iteration").asc(), F.col("start_time").asc(), F.col("reading_id").asc()]
    numbered = ordered_positions(r.select(*CONFIG_KEYS, "reading_id", "iteration", "start_time", "time_s"),
                                 CONFIG_KEYS, order, out="run_index")
    prev = numbered.select(*CONFIG_KEYS, (F.col("run_index") + 1).alias("run_index"),
                           F.col("time_s").alias("prev_time_s"))
    j = null_safe_join(numbered, prev, [*CONFIG_KEYS, "run_index"], "left")
    return j.select("reading_id", "experiment_id", "iteration", "time_s", "prev_time_s",
                    (F.col("time_s") - F.col("prev_time_s")).alias("delta_s"), "run_index")


ITERATION_DRIFT_SQL = "WITH " + RUN_LOG_CTE + """,
o AS (SELECT *, row_number() OVER w AS run_index, lag(time_s) OVER w AS prev_time_s
      FROM runs WHERE iteration IS NOT NULL
      WINDOW w AS (PARTITION BY experiment_id, scheduler, partitions, parallelism, shuffle_partitions
                   ORDER BY iteration, start_time, reading_id))
SELECT reading_id, experiment_id, iteration, time_s, prev_time_s, time_s - prev_time_s AS delta_s, run_index FROM o
"""


def soak_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean time of the soak experiment per configuration, with a trailing seven-day mean.

    Runs are first reduced to one row per (configuration, day); the seven-day
    window then runs over those daily sums, never over individual runs.
    """
    t = Tables(spark, base_dir)
    r = R.run_log(t.readings.where(F.col("experiment_id") == SOAK_EXPERIMENT), extra=["start_time"])
    cfg = ["scheduler", *SETTING_KEYS]
    daily = r.groupBy(*cfg, epoch_day("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("time_s").alias("__sum"), F.count("time_s").alias("__n"))
    w = Window.partitionBy(*cfg).orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(*cfg, "day", "runs", (F.col("__sum") / F.col("__n")).alias("avg_time_s"),
                        (F.sum("__sum").over(w) / F.sum("__n").over(w)).alias("trailing_7d_time_s"))


SOAK_DAILY_TREND_SQL = "WITH " + RUN_LOG_CTE + """,
d AS (SELECT scheduler, partitions, parallelism, shuffle_partitions,
             CAST(to_timestamp(floor(start_time / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) AS runs, sum(time_s) AS s, count(time_s) AS n
      FROM runs WHERE experiment_id = 1 GROUP BY ALL)
SELECT scheduler, partitions, parallelism, shuffle_partitions, day, runs, s / n AS avg_time_s,
       sum(s) OVER w / sum(n) OVER w AS trailing_7d_time_s
FROM d WINDOW w AS (PARTITION BY scheduler, partitions, parallelism, shuffle_partitions ORDER BY day
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def host_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs started, crashes and busy time per host and UTC day."""
    t = Tables(spark, base_dir)
    r = R.distinct_readings(t.readings, ["experiment_id", "start_time", "end_time"])
    r = r.join(t.experiments.select("experiment_id", "host_id"), "experiment_id")
    per_exp = r.groupBy("host_id", epoch_day("start_time").alias("day"), "experiment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("end_time").isNull().cast("long")).alias("c"),
        F.sum(F.coalesce(F.col("end_time") - F.col("start_time"), F.lit(0.0))).alias("b"))
    return per_exp.groupBy("host_id", "day").agg(
        F.sum("n").cast("bigint").alias("runs"), F.sum("c").cast("bigint").alias("crashed"),
        F.sum("b").alias("busy_s"), F.count(F.lit(1)).alias("experiments"))


HOST_DAILY_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, experiment_id, start_time, end_time FROM readings)
SELECT x.host_id, CAST(to_timestamp(floor(r.start_time / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS runs, count(*) FILTER (WHERE r.end_time IS NULL) AS crashed,
       coalesce(sum(r.end_time - r.start_time), 0.0) AS busy_s, count(DISTINCT r.experiment_id) AS experiments
FROM r JOIN experiments x USING (experiment_id) GROUP BY ALL
"""


def experiment_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per probe experiment: host, architecture, layout, runs, crashes, span, mean time."""
    t = Tables(spark, base_dir)
    probe = t.experiments.where(F.col("source") == "probe").select("experiment_id", "host_id", "layout")
    r = R.run_log(t.readings, completed_only=False, extra=["start_time", "end_time"])
    cfg = r.select("experiment_id", "scheduler", *SETTING_KEYS).distinct() \
        .groupBy("experiment_id").agg(F.count(F.lit(1)).alias("configs"))
    per = r.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum(F.col("end_time").isNull().cast("long")).alias("crashed"),
        (F.max("end_time") - F.min("start_time")).alias("span_s"),
        F.avg("time_s").alias("avg_time_s"))
    hosts = t.hosts.select("host_id", "host_name", norm_arch("arch").alias("arch"))
    out = (probe.join(hosts, "host_id", "left").join(per, "experiment_id", "left")
           .join(cfg, "experiment_id", "left").na.fill(0, ["runs", "crashed", "configs"]))
    return out.select("experiment_id", "host_name", "arch", "layout", F.col("runs").cast("bigint"),
                      F.col("crashed").cast("bigint"), F.col("configs").cast("bigint"), "span_s", "avg_time_s")


EXPERIMENT_OVERVIEW_SQL = "WITH " + ARCH_CTE + """,
r AS (SELECT DISTINCT ON (reading_id) reading_id, experiment_id, upper(trim(scheduler)) AS scheduler, partitions,
             parallelism, shuffle_partitions, start_time, end_time FROM readings),
per AS (SELECT experiment_id, count(*) AS runs, count(*) FILTER (WHERE end_time IS NULL) AS crashed,
               count(DISTINCT (scheduler, partitions, parallelism, shuffle_partitions)) AS configs,
               max(end_time) - min(start_time) AS span_s,
               avg(end_time - start_time) AS avg_time_s
        FROM r GROUP BY experiment_id)
SELECT x.experiment_id, h.host_name, ha.arch, x.layout, coalesce(runs, 0) AS runs,
       coalesce(crashed, 0) AS crashed, coalesce(configs, 0) AS configs, span_s, avg_time_s
FROM experiments x LEFT JOIN hosts h USING (host_id) LEFT JOIN ha USING (experiment_id)
LEFT JOIN per USING (experiment_id) WHERE x.source = 'probe'
"""


def _fixed6_sql(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38, 6)) AS VARCHAR)"


REPORT_LINES_SQL = "WITH " + RUN_LOG_CTE + """,
b AS (SELECT r.*, x.layout, 'Time taken with ' || r.partitions || ' partitions, ' || r.parallelism
             || ' parallelism, ' || r.shuffle_partitions || ' shuffle partitions: ' || """ + _fixed6_sql("r.time_s") + """
             || ' seconds' AS base
      FROM runs r LEFT JOIN experiments x USING (experiment_id))
SELECT reading_id, CASE layout WHEN 'timing' THEN base
  WHEN 'iterations' THEN base || ', CPU used: ' || """ + _fixed6_sql("cpu_delta") + """ || ' percent'
  WHEN 'resources' THEN base || ', Memory used: ' || memory_kb || ' kilobytes, CPU used: '
                      || """ + _fixed6_sql("cpu_delta") + """ || ' percent' END AS line
FROM b
"""


def partition_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed-up from adding partitions, per experiment, scheduler and other settings.

    For each (experiment, scheduler, parallelism, shuffle partitions) the
    configuration with the fewest partitions is the base; every
    configuration's speed-up is the base mean time divided by its own.  The
    window runs over one row per configuration, never over runs.
    """
    m = _runs(Tables(spark, base_dir)).where(F.col("scheduler").isNotNull()) \
        .groupBy(*CONFIG_KEYS).agg(F.count(F.lit(1)).alias("runs"), F.avg("time_s").alias("avg_time_s"))
    series = Window.partitionBy("experiment_id", "scheduler", "parallelism", "shuffle_partitions")
    base = F.min_by(F.struct("partitions", "avg_time_s"), "partitions").over(series)
    return (m.withColumn("__base", base)
            .select(*CONFIG_KEYS, "runs", "avg_time_s", F.col("__base.partitions").alias("base_partitions"),
                    F.try_divide(F.col("__base.avg_time_s"), F.col("avg_time_s")).alias("speedup")))


PARTITION_SCALING_SQL = "WITH " + RUN_LOG_CTE + """,
m AS (SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, count(*) AS runs,
             avg(time_s) AS avg_time_s FROM runs WHERE scheduler IS NOT NULL GROUP BY ALL),
b AS (SELECT *, first_value(partitions) OVER w AS base_partitions, first_value(avg_time_s) OVER w AS base_time
      FROM m WINDOW w AS (PARTITION BY experiment_id, scheduler, parallelism, shuffle_partitions ORDER BY partitions
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, runs, avg_time_s, base_partitions,
       base_time / avg_time_s AS speedup FROM b
"""


def config_stability(spark: SparkSession, base_dir: str, noisy_cv: float = 0.05) -> DataFrame:
    """How repeatable each configuration's run time is: coefficient of variation and spread.

    Configurations with at least two runs; ``noisy`` flags a coefficient of
    variation above ``noisy_cv``, where scheduler comparisons need more runs.
    """
    r = _runs(Tables(spark, base_dir))
    g = r.groupBy(*CONFIG_KEYS).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("time_s").alias("avg_time_s"),
        F.stddev_samp("time_s").alias("stddev_time_s"), F.min("time_s").alias("__min"),
        F.max("time_s").alias("__max"))
    g = g.where(F.col("runs") >= 2)
    cv = F.when(F.col("avg_time_s") > 0, F.col("stddev_time_s") / F.col("avg_time_s"))
    return g.select(*CONFIG_KEYS, "runs", "avg_time_s", "stddev_time_s", cv.alias("cv"),
                    F.when(F.col("__min") > 0, F.col("__max") / F.col("__min")).alias("spread_ratio"),
                    F.coalesce(cv > F.lit(noisy_cv), F.lit(False)).alias("noisy"))


CONFIG_STABILITY_SQL = "WITH " + RUN_LOG_CTE + """,
g AS (SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, count(*) AS runs,
             avg(time_s) AS avg_time_s, stddev_samp(time_s) AS stddev_time_s, min(time_s) AS mn, max(time_s) AS mx
      FROM runs GROUP BY ALL HAVING count(*) >= 2)
SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, runs, avg_time_s, stddev_time_s,
       CASE WHEN avg_time_s > 0 THEN stddev_time_s / avg_time_s END AS cv,
       CASE WHEN mn > 0 THEN mx / mn END AS spread_ratio,
       coalesce(CASE WHEN avg_time_s > 0 THEN stddev_time_s / avg_time_s END > 0.05, false) AS noisy
FROM g
"""


def sweep_duration_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected wall-clock length of each probe sweep's plan, against what it took.

    The estimate sums, over planned trials, the mean time of the trial's
    configuration where it has runs and the experiment's overall mean time
    otherwise; the actual figure is the span from first start to last end.
    """
    from sweeplab.plans.grid_jobs import _probe_plan
    t = Tables(spark, base_dir)
    probe, plan = _probe_plan(t, numbered=False)
    runs = R.run_log(t.readings.join(probe.select("experiment_id"), "experiment_id", "left_semi"),
                     extra=["start_time", "end_time"])
    cfg = runs.groupBy(*CONFIG_KEYS).agg(F.avg("time_s").alias("__cfg_mean"))
    per_exp = runs.groupBy("experiment_id").agg(
        F.avg("time_s").alias("__exp_mean"), F.count(F.lit(1)).alias("runs"),
        (F.max("end_time") - F.min("start_time")).alias("actual_span_s"))
    est = (null_safe_join(plan.select(*CONFIG_KEYS), cfg, CONFIG_KEYS, "left")
           .join(per_exp.select("experiment_id", "__exp_mean"), "experiment_id", "left")
           .groupBy("experiment_id").agg(
               F.count(F.lit(1)).alias("trials_planned"),
               F.sum(F.coalesce("__cfg_mean", "__exp_mean")).alias("estimated_s")))
    return (probe.select("experiment_id").join(est, "experiment_id", "left").join(per_exp, "experiment_id", "left")
            .select("experiment_id", F.coalesce("trials_planned", F.lit(0)).cast("bigint").alias("trials_planned"),
                    F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"), "estimated_s", "actual_span_s"))


SWEEP_DURATION_ESTIMATE_SQL = "WITH " + TRIAL_PLAN_CTES + "," + RUN_LOG_CTE + """,
pe AS (SELECT experiment_id FROM experiments WHERE source = 'probe' AND grid <> 'soak'),
pr AS (SELECT * FROM runs WHERE experiment_id IN (SELECT experiment_id FROM pe)),
cm AS (SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, avg(time_s) AS m
       FROM pr GROUP BY ALL),
em AS (SELECT experiment_id, avg(time_s) AS m, count(*) AS runs, max(end_time) - min(start_time) AS span
       FROM pr GROUP BY experiment_id),
est AS (SELECT p.experiment_id, count(*) AS planned, sum(coalesce(cm.m, em.m)) AS estimated_s
        FROM plan p LEFT JOIN cm ON cm.experiment_id = p.experiment_id
          AND cm.scheduler IS NOT DISTINCT FROM p.scheduler AND cm.partitions = p.partitions
          AND cm.parallelism = p.parallelism AND cm.shuffle_partitions = p.shuffle_partitions
        LEFT JOIN em ON em.experiment_id = p.experiment_id
        GROUP BY p.experiment_id)
SELECT pe.experiment_id, coalesce(planned, 0)::BIGINT AS trials_planned, coalesce(em.runs, 0)::BIGINT AS runs,
       estimated_s, em.span AS actual_span_s
FROM pe LEFT JOIN est USING (experiment_id) LEFT JOIN em USING (experiment_id)
"""


def crash_rate_by_setting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of timed runs that crashed, per combination of the three settings.

    Every reading counts once, crashed or not; a high rate marks settings
    that run the driver out of memory or otherwise kill the timed query.
    """
    r = R.run_log(Tables(spark, base_dir).readings, completed_only=False,
                  columns=[*SETTING_KEYS, "time_s"], extra=["end_time"])
    g = r.groupBy(*SETTING_KEYS).agg(F.count(F.lit(1)).alias("runs"),
                                     F.sum(F.col("end_time").isNull().cast("long")).alias("crashed"))
    return g.select(*SETTING_KEYS, "runs", "crashed", (F.col("crashed") / F.col("runs")).alias("crash_rate"))


CRASH_RATE_BY_SETTING_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) partitions, parallelism, shuffle_partitions, end_time FROM readings)
SELECT partitions, parallelism, shuffle_partitions, count(*) AS runs,
       count(*) FILTER (WHERE end_time IS NULL) AS crashed,
       count(*) FILTER (WHERE end_time IS NULL) / count(*) AS crash_rate
FROM r GROUP BY ALL
"""


def time_cpu_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment, how strongly run time and CPU change move together (Pearson r).

    Experiments with at least three runs carrying both values; r is null
    when either value is constant.
    """
    r = R.run_log(Tables(spark, base_dir).readings, columns=["experiment_id", "time_s", "cpu_delta"])
    both = r.where(F.col("time_s").isNotNull() & F.col("cpu_delta").isNotNull())
    # corr() itself fails on a constant value: it divides by a spread of 0.
    r = F.try_divide(F.covar_pop("time_s", "cpu_delta"), F.stddev_pop("time_s") * F.stddev_pop("cpu_delta"))
    g = both.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("runs"), r.alias("pearson_r"))
    return g.where(F.col("runs") >= 3)


TIME_CPU_CORRELATION_SQL = "WITH " + RUN_LOG_CTE + """
SELECT experiment_id, count(*) AS runs,
       CASE WHEN isnan(corr(time_s, cpu_delta)) THEN NULL ELSE corr(time_s, cpu_delta) END AS pearson_r
FROM runs WHERE time_s IS NOT NULL AND cpu_delta IS NOT NULL
GROUP BY experiment_id HAVING count(*) >= 3
"""


def driver_memory_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean run time and crash share by the driver memory setting and workload size of the sweep.

    Readings of probe experiments, once each; experiments with no memory
    setting recorded form their own group.
    """
    t = Tables(spark, base_dir)
    exps = t.experiments.where(F.col("source") == "probe").select(
        "experiment_id", F.lower(F.trim("driver_memory")).alias("driver_memory"), "workload_rows")
    r = R.run_log(t.readings, completed_only=False, columns=["experiment_id", "time_s"], extra=["end_time"])
    per_exp = r.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("end_time").isNull().cast("long")).alias("c"),
        F.sum("time_s").alias("ts"), F.count("time_s").alias("tn"))
    g = exps.join(per_exp, "experiment_id").groupBy("driver_memory", "workload_rows").agg(
        F.count(F.lit(1)).alias("experiments"), F.sum("n").cast("bigint").alias("runs"),
        (F.sum("ts") / F.sum("tn")).alias("avg_time_s"), (F.sum("c") / F.sum("n")).alias("crash_rate"))
    return g


DRIVER_MEMORY_EFFECT_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) experiment_id, end_time - start_time AS time_s, end_time FROM readings)
SELECT lower(trim(x.driver_memory)) AS driver_memory, x.workload_rows, count(DISTINCT r.experiment_id) AS experiments,
       count(*) AS runs, avg(r.time_s) AS avg_time_s,
       count(*) FILTER (WHERE r.end_time IS NULL) / count(*) AS crash_rate
FROM r JOIN experiments x USING (experiment_id) WHERE x.source = 'probe' GROUP BY ALL
"""
