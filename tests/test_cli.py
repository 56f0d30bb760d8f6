"""The command line lists every job and runs one over stored tables."""

from __future__ import annotations

import os

from sweeplab.__main__ import main
from sweeplab.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)
    assert len(JOBS) >= 90


def test_run_writes_result(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "means")
    assert main(["run", "config_means", "--tables", small_dir, "--out", target], spark=spark) == 0
    assert spark.read.parquet(target).count() > 0


def test_run_prints_rows(spark, small_dir, capsys):
    assert main(["run", "stamp_names", "--tables", small_dir, "--show", "3"], spark=spark) == 0
    assert "run_stamp" in capsys.readouterr().out
