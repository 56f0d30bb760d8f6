"""Jobs whose results SQL cannot state exactly, checked against brute-force versions on the dirty tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from sweeplab.operators import runlog as R
from sweeplab.plans import grid_jobs as GJ
from sweeplab.plans import workload_jobs as WJ
from tests.conftest import duck_for

KEYS = ["experiment_id", "scheduler", "partitions", "parallelism", "shuffle_partitions"]


def _runs_pdf(spark, base):
    runs = R.run_log(spark.read.parquet(os.path.join(base, "readings.parquet")))
    pdf = runs.toPandas()
    pdf["scheduler"] = pdf["scheduler"].fillna("<null>")
    return pdf


def _key(row):
    return tuple("<null>" if (k == "scheduler" and row[k] is None) else row[k] for k in KEYS)


def test_approx_distinct_keys_within_five_percent(spark, odd_dir):
    got = {r.slice: (r.rows, r.approx_keys) for r in WJ.approx_distinct_keys(spark, odd_dir).collect()}
    con = duck_for(odd_dir)
    exact = dict(con.sql("SELECT slice, count(DISTINCT key) FROM workload_rows GROUP BY slice").fetchall())
    exact[None] = con.sql("SELECT count(DISTINCT key) FROM workload_rows").fetchall()[0][0]
    rows = dict(con.sql("SELECT slice, count(*) FROM workload_rows GROUP BY slice").fetchall())
    rows[None] = con.sql("SELECT count(*) FROM workload_rows").fetchall()[0][0]
    assert set(got) == set(exact)
    for s, e in exact.items():
        assert got[s][0] == rows[s]
        assert abs(got[s][1] - e) <= 0.05 * e


def test_approx_heavy_keys_guarantees_on_table(spark, odd_dir):
    con = duck_for(odd_dir)
    n = con.sql("SELECT count(*) FROM workload_rows").fetchall()[0][0]
    exact = dict(con.sql("SELECT key, count(*) FROM workload_rows WHERE key IS NOT NULL GROUP BY key").fetchall())
    got = {r.key: r.approx_rows for r in WJ.approx_heavy_keys(spark, odd_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(c - exact[k]) <= 0.001 * n for k, c in got.items())
    assert 0 in got


def _training(spark, base):
    con = duck_for(base)
    return con.sql("""
        WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings WHERE end_time IS NOT NULL)
        SELECT CASE WHEN lower(trim(h.arch)) = 'arm64' THEN 'aarch64' ELSE lower(trim(h.arch)) END AS arch,
               ln(r.partitions) AS a, ln(r.parallelism) AS b, ln(r.shuffle_partitions) AS c,
               CASE WHEN upper(trim(r.scheduler)) = 'FAIR' THEN 1.0 ELSE 0.0 END AS f, r.end_time - r.start_time AS y
        FROM r JOIN experiments x USING (experiment_id) JOIN hosts h USING (host_id)
        WHERE upper(trim(r.scheduler)) IN ('FIFO', 'FAIR')""").df()


def test_literal_axes_grid_job(spark, small_dir):
    assert GJ.literal_axes_grid(spark, small_dir).count() == 432
    exp = spark.read.parquet(os.path.join(small_dir, "experiments.parquet")).first()
    listed = [s.strip().upper() for s in exp.schedulers]
    n = len(dict.fromkeys(listed))
    assert GJ.literal_axes_grid(spark, small_dir, experiment_id=exp.experiment_id).count() == 216 * n
    assert GJ.literal_axes_grid(spark, small_dir, experiment_id=-5).count() == 0
