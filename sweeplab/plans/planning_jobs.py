"""Jobs that plan shorter sweeps and share out what stopped ones left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.functions.columns import CONFIG_KEYS, norm_arch
from sweeplab.operators import shorter_sweeps
from sweeplab.operators.ordered import null_safe_join
from sweeplab.operators.runlog import run_log
from sweeplab.operators.work_split import longest_first
from sweeplab.plans.grid_jobs import resume_pending_trials
from sweeplab.session import materialize
from sweeplab.sources.tables import Tables


def covering_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """A small part of each full grid in which every two setting values are still measured together."""
    t = Tables(spark, base_dir)
    return shorter_sweeps.covering_grid(t.experiments, t.sweep_axes)


def adaptive_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """When repeated sweeps could have stopped measuring clearly slower configurations, and the time that saves."""
    t = Tables(spark, base_dir)
    runs = run_log(t.readings, columns=["experiment_id", "scheduler", "partitions", "parallelism", "shuffle_partitions",
                                        "iteration", "time_s"])
    return shorter_sweeps.early_ends(runs, t.experiments)


def pending_trial_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pending trials of stopped sweeps, shared among the hosts of the same architecture so that all end early.

    A trial is expected to take as long as the sweep's runs of the same
    configuration did on average, or all its runs where there are none.
    """
    t = Tables(spark, base_dir)
    pending = resume_pending_trials(spark, base_dir)
    runs = run_log(t.readings, columns=[*CONFIG_KEYS, "time_s"])
    sums = materialize(runs.groupBy(*CONFIG_KEYS).agg(F.sum("time_s").alias("total_s"), F.count("time_s").alias("n")))
    of_config = sums.select(*CONFIG_KEYS, (F.col("total_s") / F.col("n")).alias("config_s"))
    of_sweep = sums.groupBy("experiment_id").agg((F.sum("total_s") / F.sum("n")).alias("sweep_s"))
    hosts = t.hosts.select("host_id", norm_arch("arch").alias("arch")).where("arch is not null").distinct()
    archs = t.experiments.select("experiment_id", "host_id").join(hosts, "host_id").select("experiment_id", "arch")
    expected = (null_safe_join(pending, of_config, CONFIG_KEYS, "left").join(of_sweep, "experiment_id").join(archs, "experiment_id")
                .select(*pending.columns, "arch", F.greatest(F.coalesce("config_s", "sweep_s"), F.lit(0.0)).alias("est_s")))
    split = longest_first(materialize(expected), hosts, "arch", "est_s", "host_id", ["experiment_id", "seq"])
    return split.select(*expected.columns, "host_id")
