"""Uploaded result files classified line by line, on hand-made lines."""

from __future__ import annotations

import datetime as dt

from sweeplab.sources import uploads as U

T0 = dt.datetime(2025, 3, 1, 12, 0)
SCHEMA = "file_name string, line_no int, line string, uploaded_at timestamp_ntz"


def _lines(spark):
    raw = "uploads/e7/2025-03-01-12_00-raw_results.csv"
    odd = "uploads/e8/results.csv"
    summ = "uploads/e9/2025-03-01-12_00-results.csv"
    # Made-up upload lines, deliberately damaged to exercise every rejection rule.
    rows = [
        (raw, 1, "Scheduler,Partitions,Parallelism,Shuffle Partitions,Iteration,Time,CPU\r", T0),
        (raw, 2, "FIFO,1,1,1,1,29.92,-1.8999999999999986\r", T0),
        (raw, 3, "Fair,1,1,1,2,nan,2.0\r", T0),
        (raw, 4, "FAIR, 1, 1, 1, 3, 27.1, 2.0\r", T0),
        (raw, 5, "FAIR,1,1,1,4,27.1\r", T0),
        (raw, 6, "Scheduler,Partitions,Parallelism,Shuffle Partitions,Iteration,Time,CPU\r", T0),
        (raw, 7, "FAIR,1,1,1,N/A,27.1,3.5\r", T0),
        (raw, 8, ",1,1,1,5,27.1,3.5\r", T0),
        (raw, 9, "fair,1,1,1,6,1e-05,0\r", T0),
        (raw, 10, "", T0),
        (odd, 1, "scheduler;time", T0),
        (odd, 2, "FIFO;1.0", T0),
        (summ, 1, "Scheduler,Partitions,Parallelism,Shuffle Partitions,Average Time,Average CPU\r", T0),
        (summ, 2, "FIFO,1,1,1,27.702057,5.83\r", T0),
        (summ, 3, "FIFO,1,1,1,error,5.83\r", T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_statuses_and_typed_rows(spark):
    classified = U.classify_raw_lines(_lines(spark))
    status = {(r.file_name.split("/")[1], r.line_no): r.status for r in classified.collect()}
    assert status[("e7", 1)] == "header" and status[("e7", 6)] == "header"
    assert status[("e7", 2)] == "good" and status[("e7", 9)] == "good"
    assert status[("e7", 3)] == "bad_value" and status[("e7", 4)] == "bad_value"
    assert status[("e7", 5)] == "field_count" and status[("e7", 7)] == "bad_value"
    assert status[("e7", 8)] == "bad_value" and status[("e7", 10)] == "empty"
    assert status[("e8", 1)] == "unknown_header" and status[("e8", 2)] == "unknown_header"
    assert not any(k[0] == "e9" for k in status)
    good = {r.line_no: r for r in U.typed_raw_rows(classified).collect()}
    assert set(good) == {2, 9}
    assert good[2].experiment_id == 7 and good[2].iteration == 1 and good[2].cpu_delta == -1.8999999999999986
    assert good[9].scheduler == "FAIR" and good[9].time_s == 1e-05 and good[9].memory_kb is None


def test_summary_lines_can_stay(spark):
    lines = _lines(spark)
    every = {(r.file_name, r.line_no): r.status for r in U.classify_raw_lines(lines.union(lines), summaries=True).collect()}
    summary = {key: status for key, status in every.items() if "e9" in key[0]}
    assert len(every) == lines.count() and list(summary.values()) == ["summary"] * 3
    raw = {(r.file_name, r.line_no): r.status for r in U.classify_raw_lines(lines).collect()}
    assert every == raw | summary


def test_quarantine_law(spark):
    classified = U.classify_raw_lines(_lines(spark))
    raw_files = classified.where("layout is not null")
    counts = {r.status: r["count"] for r in raw_files.groupBy("status").count().collect()}
    quarantined = U.quarantined_lines(classified).where("file_name like '%e7%'").count()
    assert counts["good"] + quarantined + counts["empty"] + counts["header"] == raw_files.count()


def test_summary_rows(spark):
    rows = U.typed_summary_rows(_lines(spark)).collect()
    assert len(rows) == 1
    assert rows[0].run_stamp == "2025-03-01-12_00" and rows[0].avg_time_s == 27.702057
