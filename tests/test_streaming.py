"""Streaming jobs fed in several arrivals, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sweeplab.operators import runlog as R
from sweeplab.plans import quality_jobs as QJ
from sweeplab.streaming import jobs as ST
from tests.compare import normalised


def _stage(spark, source_dir, target_dir, name, parts, upto):
    """Copy the first ``upto`` of ``parts`` slices of a stored table into a streamed folder."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(upto):
        out = os.path.join(target_dir, f"{name}.parquet")
        sliced.where(F.col("__slice") == i).drop("__slice").coalesce(1).write.mode("append").parquet(out)


def test_run_log_stream_restarts_without_loss(spark, odd_dir, scratch_dir):
    src = os.path.join(scratch_dir, "tables")
    root = os.path.join(scratch_dir, "job")
    _stage(spark, odd_dir, src, "readings", 4, 2)
    first = ST.stream_run_log(spark, src, root=root, max_files_per_trigger=1).count()
    assert first > 0
    # Copies of readings already seen arrive again, with the rest of the table.
    staged = os.path.join(src, "readings.parquet")
    spark.read.parquet(os.path.join(odd_dir, "readings.parquet")).coalesce(1).write.mode("append").parquet(staged)
    final = ST.stream_run_log(spark, src, root=root, max_files_per_trigger=1)
    batch = R.run_log(spark.read.parquet(os.path.join(odd_dir, "readings.parquet")), extra=["logged_at"])
    assert normalised(final.select(*batch.columns).collect()) == normalised(batch.collect())


def test_config_means_stream_equals_batch(spark, odd_dir, scratch_dir):
    src = os.path.join(scratch_dir, "tables")
    _stage(spark, odd_dir, src, "readings", 3, 3)
    got = ST.stream_config_means(spark, src, root=os.path.join(scratch_dir, "job"), max_files_per_trigger=1)
    runs = R.run_log(spark.read.parquet(os.path.join(odd_dir, "readings.parquet")))
    want = runs.groupBy("experiment_id", "scheduler", "partitions", "parallelism", "shuffle_partitions").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("time_s").alias("avg_time_s"), F.avg("cpu_delta").alias("avg_cpu_delta"))
    assert normalised(got.select(*want.columns).collect()) == normalised(want.collect())


def test_corrections_stream_equals_batch_merge(spark, odd_dir, scratch_dir):
    src = os.path.join(scratch_dir, "tables")
    spark.read.parquet(os.path.join(odd_dir, "readings.parquet")).write.parquet(os.path.join(src, "readings.parquet"))
    _stage(spark, odd_dir, src, "run_corrections", 3, 3)
    got = ST.stream_corrections_merge(spark, src, root=os.path.join(scratch_dir, "job"), max_files_per_trigger=1)
    want = QJ.corrections_merge(spark, odd_dir, store=os.path.join(scratch_dir, "batch"))
    assert normalised(got.select(*want.columns).collect()) == normalised(want.collect())


def test_file_ingest_stream_lines_before_header(spark, odd_dir, scratch_dir):
    src = os.path.join(scratch_dir, "tables")
    lines = spark.read.parquet(os.path.join(odd_dir, "log_lines.parquet"))
    out = os.path.join(src, "log_lines.parquet")
    # Later lines arrive first; headers (line 1) arrive in the last file.
    lines.where("line_no > 1").coalesce(1).write.parquet(out)
    lines.where("line_no = 1").coalesce(1).write.mode("append").parquet(out)
    got = ST.stream_result_file_ingest(spark, src, root=os.path.join(scratch_dir, "job"), max_files_per_trigger=1)
    from sweeplab.sources import uploads as U
    want = U.typed_raw_rows(U.classify_raw_lines(lines))
    assert normalised(got.select(*want.columns).collect()) == normalised(want.collect())


READING_SCHEMA = ("reading_id bigint, experiment_id bigint, scheduler string, partitions int, parallelism int, "
                  "shuffle_partitions int, iteration int, start_time double, end_time double, start_memory bigint, "
                  "end_memory bigint, start_cpu double, end_cpu double, logged_at timestamp_ntz, message string")


def _soak_rows():
    import datetime as dt
    # Made-up soak readings: steady 10 s runs with a few slow spikes, plus a copy.
    rows = []
    for i in range(300):
        t = 20.0 if i in (50, 120, 121, 250) else 10.0 + (i % 7) * 0.1
        sched = "FIFO" if i % 2 == 0 else " fair"
        rows.append((i, 1, sched, 1, 1, 1, i, 1000.0 * i, 1000.0 * i + t, None, None, None, None,
                     dt.datetime(2025, 2, 3), "ok"))
    rows.append(rows[120])
    return rows


def test_soak_alerts_with_late_middle_arrivals(spark, scratch_dir):
    rows = _soak_rows()
    src = os.path.join(scratch_dir, "tables")
    out = os.path.join(src, "readings.parquet")
    early = [r for r in rows if r[0] < 100 or r[0] >= 200]
    late = [r for r in rows if 100 <= r[0] < 200]
    spark.createDataFrame(early, READING_SCHEMA).coalesce(1).write.parquet(out)
    root = os.path.join(scratch_dir, "job")
    ST.stream_soak_slow_runs(spark, src, root=root)
    spark.createDataFrame(late, READING_SCHEMA).coalesce(1).write.mode("append").parquet(out)
    got = ST.stream_soak_slow_runs(spark, src, root=root)
    want = ST.slow_runs(R.run_log(spark.createDataFrame(rows, READING_SCHEMA), extra=["start_time"])
                        .where("experiment_id = 1"))
    assert normalised(got.select(*want.columns).collect()) == normalised(want.collect())
    ids = sorted(r.reading_id for r in got.collect())
    assert 120 in ids and 250 in ids


def test_slow_runs_matches_pandas_rolling(spark):
    rows = _soak_rows()
    runs = R.run_log(spark.createDataFrame(rows, READING_SCHEMA), extra=["start_time"])
    got = {r.reading_id: r.baseline_s for r in ST.slow_runs(runs).collect()}
    pdf = runs.toPandas().sort_values(["scheduler", "start_time", "reading_id"])
    pdf["base"] = pdf.groupby("scheduler")["time_s"].transform(lambda s: s.rolling(20).mean().shift(1))
    hit = pdf[pdf["base"].notna() & (pdf["time_s"] > 1.25 * pdf["base"])]
    assert sorted(got) == sorted(hit["reading_id"].tolist())
    for rid, base in zip(hit["reading_id"], hit["base"]):
        assert abs(got[rid] - base) < 1e-9


def test_hourly_and_arrival_streams_restart_equal_sql(spark, odd_dir, scratch_dir):
    from tests.compare import assert_same_rows
    from tests.conftest import duck_for
    src = os.path.join(scratch_dir, "tables")
    _stage(spark, odd_dir, src, "readings", 3, 2)
    hourly_root, lag_root = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "lag")
    ST.stream_hourly_runs(spark, src, root=hourly_root)
    ST.stream_arrival_lag(spark, src, root=lag_root)
    # The last slice arrives after a restart.
    df = spark.read.parquet(os.path.join(odd_dir, "readings.parquet"))
    last = df.withColumn("__s", F.pmod(F.xxhash64(*df.columns), F.lit(3))).where("__s = 2").drop("__s")
    last.coalesce(1).write.mode("append").parquet(os.path.join(src, "readings.parquet"))
    con = duck_for(odd_dir)
    assert_same_rows(ST.stream_hourly_runs(spark, src, root=hourly_root), con.sql(ST.STREAM_HOURLY_RUNS_SQL))
    assert_same_rows(ST.stream_arrival_lag(spark, src, root=lag_root), con.sql(ST.STREAM_ARRIVAL_LAG_SQL))
