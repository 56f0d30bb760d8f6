"""Quantiles of run time for any period, from small summaries stored per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.functions.columns import SETTING_KEYS, epoch_day
from sweeplab.operators import runlog as R
from sweeplab.session import materialize, work_dir
from sweeplab.sources.tables import Tables
from sweeplab.streaming.store import BucketedTable

GROUP = ["host_id", "scheduler", *SETTING_KEYS]
# Size of a sketch: ranks are off by a third of a percent at most, however many sketches are merged.
SKETCH_SIZE = 1000
QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def sketch_store(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable(spark, path, ["day"])


def update_sketches(store: BucketedTable, runs: DataFrame) -> None:
    """Bring the stored summaries up to date with ``runs`` (GROUP, reading_id, day, time_s).

    A day whose runs are the ones that were summarised is left alone, so a
    late run costs the summaries of its own day.
    """
    mark = F.sum(F.xxhash64("reading_id") % (1 << 40))
    days = runs.groupBy("day").agg(F.count("*").alias("runs"), mark.alias("mark"))
    if store.exists():
        known = store.read().groupBy("day").agg(F.sum("runs").alias("known_runs"), F.sum("mark").alias("known_mark"))
        days = days.join(known, "day", "full").where(
            ~(F.col("runs").eqNullSafe(F.col("known_runs")) & F.col("mark").eqNullSafe(F.col("known_mark"))))
    changed = materialize(days.select("day"))
    fresh = runs.join(changed, "day", "left_semi").groupBy("day", *GROUP).agg(
        F.count("*").alias("runs"), mark.alias("mark"), F.kll_sketch_agg_double("time_s", SKETCH_SIZE).alias("sketch"))
    store.upsert(fresh, affected=changed)


def period_quantiles(store: BucketedTable, periods: DataFrame | None = None) -> DataFrame:
    """Runs and quantiles of each group in each of ``periods`` (first_day, last_day; default: every month with runs)."""
    sketches = store.read()
    if periods is None:
        periods = sketches.select(F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day"))
    days = periods.where("first_day <= last_day").distinct().select(
        "first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = sketches.join(days, "day").groupBy("first_day", "last_day", *GROUP).agg(
        F.sum("runs").alias("runs"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("first_day", "last_day", *GROUP, "runs", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def stored_time_sketches(spark: SparkSession, base_dir: str, path: str | None = None,
                         periods: DataFrame | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of run time per host, configuration and period, from stored daily summaries."""
    t = Tables(spark, base_dir)
    runs = (R.run_log(t.readings, columns=["experiment_id", "scheduler", *SETTING_KEYS, "time_s"], extra=["start_time"])
            .join(t.experiments.select("experiment_id", "host_id"), "experiment_id")
            .select("reading_id", *GROUP, epoch_day("start_time").alias("day"), "time_s"))
    store = sketch_store(spark, path or work_dir(spark, "time-sketches"))
    update_sketches(store, runs)
    return period_quantiles(store, periods)
