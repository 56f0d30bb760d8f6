"""CSV result files: headers, CRLF line ends, round trips and layout checks."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from sweeplab.plans import files_jobs as FJ
from sweeplab.sources import result_files as RF

# Made-up runs for the round trips, including a negative CPU change and nulls.
RUN_SCHEMA = ("scheduler string, partitions int, parallelism int, shuffle_partitions int, iteration int, "
              "time_s double, memory_kb bigint, cpu_delta double")
RUNS = [("FIFO", 1, 1, 1, 1, 29.92, 0, -1.8999999999999986), ("Fair", 1, 26, 1, 2, 0.0001, 2048, 5.0),
        ("FAIR", 101, 1, 26, None, 27.5, None, None)]


def _text(path):
    data = b""
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        data += open(f, "rb").read()
    return data


@pytest.mark.parametrize("layout", ["timing", "resources", "iterations"])
def test_run_log_round_trip(spark, scratch_dir, layout):
    df = spark.createDataFrame(RUNS, RUN_SCHEMA).coalesce(1)
    path = os.path.join(scratch_dir, layout)
    RF.write_run_log(df, path, layout)
    raw = _text(path)
    assert raw.startswith((RF.header_line(layout) + "\r\n").encode())
    assert b"\n" not in raw.replace(b"\r\n", b"")
    back = RF.read_results(spark, path, layout).collect()
    present = {RF.HEADER_COLUMNS[h][0] for h in RF.layout_headers(layout)}
    expected = []
    for row in RUNS:
        vals = dict(zip(RF.RUN_LOG_COLUMNS, row))
        vals["scheduler"] = vals["scheduler"].upper()
        expected.append(tuple(vals[c] if c in present else None for c in RF.RUN_LOG_COLUMNS))
    assert sorted(map(tuple, back), key=repr) == sorted(expected, key=repr)


def test_wrong_layout_fails(spark, scratch_dir):
    df = spark.createDataFrame(RUNS, RUN_SCHEMA)
    path = os.path.join(scratch_dir, "resources")
    RF.write_run_log(df, path, "resources")
    with pytest.raises(Exception):
        RF.read_results(spark, path, "iterations").collect()
    with pytest.raises(Exception):
        RF.read_results(spark, path, "iterations").count()
    with pytest.raises(Exception):
        RF.read_results(spark, path, "iterations").select("scheduler").collect()
    with pytest.raises(ValueError):
        RF.write_run_log(df, path, "summary")


def test_overwrite_replaces_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "timing")
    RF.write_run_log(spark.createDataFrame(RUNS, RUN_SCHEMA), path, "timing")
    RF.write_run_log(spark.createDataFrame(RUNS[:1], RUN_SCHEMA), path, "timing")
    assert RF.read_results(spark, path, "timing").count() == 1


def test_summary_round_trip_and_header(spark, scratch_dir):
    rows = [("FIFO", 1, 1, 1, 27.702057, 5.83), ("FAIR", 1, 1, 1, 26.81, -0.5)]
    df = spark.createDataFrame(rows, "scheduler string, partitions int, parallelism int, shuffle_partitions int, "
                                     "avg_time_s double, avg_cpu_delta double").coalesce(1)
    path = os.path.join(scratch_dir, "summary")
    RF.write_summary(df, path)
    assert _text(path).startswith(b"Scheduler,Partitions,Parallelism,Shuffle Partitions,Average Time,Average CPU\r\n")
    assert sorted(map(tuple, RF.read_results(spark, path, "summary").collect())) == sorted(rows)


def test_empty_folder_gives_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty")
    RF.write_run_log(spark.createDataFrame([], RUN_SCHEMA), path, "iterations")
    back = RF.read_results(spark, path, "iterations")
    assert back.count() == 0 and back.columns == RF.RUN_LOG_COLUMNS


def test_summary_and_raw_log_share_the_experiment_folder(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    for _ in range(2):  # the second run replaces the files of the first
        rows = FJ.experiment_summary_export(spark, small_dir, out).collect()
    names = {(r["experiment_id"], r["file_name"]) for r in rows}
    for experiment, name in names:
        folder = os.path.join(out, f"experiment_id={experiment}")
        assert set(os.listdir(folder)) == {
            f"file_name={name}", f"file_name={name.replace('-results', '-raw_results')}"}
        for part in os.listdir(folder):
            assert len([f for f in os.listdir(os.path.join(folder, part)) if f.endswith(".csv")]) == 1


def test_exports_leave_nothing_of_experiments_that_lost_their_runs(spark, small_dir, scratch_dir):
    fewer, first = os.path.join(scratch_dir, "fewer"), os.path.join(scratch_dir, "first")
    for name in ("experiments", "readings"):
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        table.write.parquet(os.path.join(first, f"{name}.parquet"))
        table.where("experiment_id > 1").write.parquet(os.path.join(fewer, f"{name}.parquet"))
    for job, folders in ((FJ.run_log_export, RF.RAW_LAYOUTS), (FJ.experiment_summary_export, [""])):
        out = os.path.join(scratch_dir, job.__name__)
        job(spark, first, out)
        held = lambda: {f for layout in folders for f in os.listdir(os.path.join(out, layout))}
        assert "experiment_id=1" in held()
        job(spark, fewer, out)
        assert "experiment_id=1" not in held() and len(held()) > 2


def test_export_replaces_no_folder_with_other_things(spark, small_dir, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "thesis"))
    with pytest.raises(ValueError, match="thesis"):
        FJ.experiment_summary_export(spark, small_dir, scratch_dir)
    assert os.listdir(scratch_dir) == ["thesis"]


def test_only_restated_summaries_are_written_anew(spark, scratch_dir):
    # Three sweeps of two runs each. A correction changes one of 1, repeats a value of 2, and deletes all of 3.
    at = dt.datetime(2025, 2, 3, 4, 5)
    readings = [(10 * e + i, e, "FIFO", 1, 1, 1, None, 0.0, 10.0 * i, None, None, None, None, at, "ok")
                for e in (1, 2, 3) for i in (1, 2)]
    changes = [(11, "update", 30.0), (21, "update", 10.0), (31, "delete", None), (32, "DELETE", None)]
    tables = {
        "readings": spark.createDataFrame(readings, "reading_id long, experiment_id long, scheduler string, partitions int, "
            "parallelism int, shuffle_partitions int, iteration int, start_time double, end_time double, start_memory long, "
            "end_memory long, start_cpu double, end_cpu double, logged_at timestamp_ntz, message string"),
        "run_corrections": spark.createDataFrame([(i, r, a, t, None, None, at, None) for i, (r, a, t) in enumerate(changes)],
            "correction_id long, reading_id long, action string, time_s double, cpu_delta double, memory_kb long, "
            "corrected_at timestamp_ntz, reason string"),
        "experiments": spark.createDataFrame([(e, "probe", None, at, "timing") for e in (1, 2, 3)],
            "experiment_id long, source string, iterations int, started_at timestamp_ntz, layout string")}
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch_dir, "tables", f"{name}.parquet"))
    out = os.path.join(scratch_dir, "out")
    FJ.experiment_summary_export(spark, os.path.join(scratch_dir, "tables"), out)
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/*/*/part-*")}
    before = files()
    rows = FJ.restated_summaries(spark, os.path.join(scratch_dir, "tables"), out).collect()
    assert sorted((r.experiment_id, r.old_runs, r.old_avg_time_s, r.new_runs, r.new_avg_time_s) for r in rows) == [
        (1, 2, 15.0, 2, 25.0), (3, 2, 15.0, None, None)]
    changed = {f for f, t in {**before, **files()}.items() if before.get(f) != files().get(f)}
    assert {f.split("experiment_id=")[1][0] for f in changed} == {"1", "3"} and not any("raw" in f for f in changed)
    summary = lambda e: f"{out}/experiment_id={e}/file_name=2025-02-03-04_05-results.csv"
    assert [r.avg_time_s for r in RF.read_results(spark, summary(1), "summary").collect()] == [25.0]
    assert RF.read_results(spark, summary(3), "summary").collect() == []


def test_files_of_several_sweeps_stay_apart(spark, scratch_dir):
    # Two sweeps started in the same minute, a third later; all ran FIFO, 1, 1, 1.
    rows = [(7, "2024-05-04-16_54", 1, 10.0, None), (7, "2024-05-04-16_54", 2, 20.0, 4.0),
            (8, "2024-05-04-16_54", 1, 30.0, None), (9, "2024-05-04-17_59", 1, 40.0, -1.0)]
    df = spark.createDataFrame(rows, "experiment_id long, stamp string, iteration int, time_s double, cpu_delta double")
    runs = df.selectExpr("*", "'Fifo' scheduler", "1 partitions", "1 parallelism", "1 shuffle_partitions",
                         "concat(stamp, '-raw_results.csv') file_name")
    path = os.path.join(scratch_dir, "sweeps")
    RF.write_run_log(runs, path, "iterations", partition_by=["experiment_id", "file_name"])
    got = FJ.means_by_stamp(spark, path).select("run_stamp", "experiment_id", "scheduler", "runs", "avg_time_s", "avg_cpu_delta")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [
        ("2024-05-04-16_54", 7, "FIFO", 2, 15.0, 4.0), ("2024-05-04-16_54", 8, "FIFO", 1, 30.0, None),
        ("2024-05-04-17_59", 9, "FIFO", 1, 40.0, -1.0)]


def test_files_of_many_sweeps_equal_those_of_the_csv_writer(spark, scratch_dir):
    # Made-up runs; names and values with quotes, separators and nulls.
    df = spark.createDataFrame([(7, 'a b:c%"=1', *RUNS[0]), (7, 'a b:c%"=1', ' x,"y', *RUNS[1][1:]), (8, None, *RUNS[2])],
                               "e long, f string, " + RUN_SCHEMA)
    one, other = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "other")
    RF.csv_writer(df, "resources", one, ["e", "f"]).csv(one)
    RF.write_run_log(df, other, "resources", ["e", "f"])
    texts = lambda root: {os.path.relpath(d, root): sorted(_text(d).split(b"\r\n")) for d in glob.glob(f"{root}/*/*")}
    assert texts(one) == texts(other) and len(texts(other)) == 2 and os.path.exists(f"{other}/_SUCCESS")
    # No checksum file is left beside a result, so none was made by a process of its own.
    assert not glob.glob(f"{other}/*/*/.*")


def test_header_alone_where_a_sweep_has_no_summary(spark, scratch_dir):
    means = spark.createDataFrame([(1, "FIFO", 1, 1, 1, 2.5, None)], "e long, scheduler string, partitions int, "
                                  "parallelism int, shuffle_partitions int, avg_time_s double, avg_cpu_delta double")
    for name in ("new", "new"):  # into a new folder, then over what is there
        path = os.path.join(scratch_dir, name)
        RF.write_summary(means, path, ["e"], "replace parts", bare=spark.range(2, 4).selectExpr("id e"))
        assert [_text(f"{path}/e={e}").count(b"\r\n") for e in (1, 2, 3)] == [2, 1, 1]


def test_run_logs_of_all_layouts_are_written_in_one_pass(spark, scratch_dir):
    # Made-up runs; the last one's layout is unknown.
    layouts = [(7, "timing"), (8, "resources"), (9, "iterations"), (10, "other")]
    df = spark.createDataFrame([(e, layout, *run) for e, layout in layouts for run in RUNS], "e long, layout string, " + RUN_SCHEMA)
    RF.write_run_logs(df, scratch_dir, ["e"])
    RF.write_run_logs(df.where("e <> 8"), scratch_dir, ["e"])  # replaces the first output
    assert {os.path.relpath(f, scratch_dir) for f in glob.glob(f"{scratch_dir}/*/e=*")} == {"timing/e=7", "iterations/e=9"}
    for e, layout in (layouts[0], layouts[2]):
        one = os.path.join(scratch_dir, f"one-{layout}")
        RF.csv_writer(df.where(f"e = {e}").coalesce(1), layout, one).csv(one)
        assert sorted(_text(f"{scratch_dir}/{layout}/e={e}").split(b"\r\n")) == sorted(_text(one).split(b"\r\n"))


def test_many_files_are_read_without_planning_each(spark, scratch_dir):
    # Made-up runs of 40 sweeps, one with a quoted name and one file that is left unfinished.
    df = spark.createDataFrame([(e, "2024-05-04-16_54-raw_results.csv", *run) for e in range(40) for run in RUNS]
                               + [(40, "a b%.csv", 'x,"y', *RUNS[0][1:])], "experiment_id long, file_name string, " + RUN_SCHEMA)
    path = os.path.join(scratch_dir, "sweeps")
    RF.write_run_log(df, path, "iterations", ["experiment_id", "file_name"])
    with open(os.path.join(path, "experiment_id=1", ".part-unfinished.csv"), "w") as f:
        f.write("Sched")
    read = RF.read_results(spark, path, "iterations", origin=True)
    assert not [f for f in read.inputFiles() if f.endswith(".csv")]
    rows = sorted(map(tuple, read.collect()), key=repr)
    assert len(rows) == 121 and sum(r[0] is None for r in rows) == 1 and {r[1] for r in rows} == set(range(41))
    # Large files are left to Spark's reader, with the same rows.
    reader = spark.read.schema(RF.layout_schema("iterations")).option("header", True)
    columns = RF.layout_headers("iterations")
    small, large = (RF._read_many(spark, path, "iterations", reader, n).select(*columns) for n in (1 << 20, 10))
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, large.collect()), key=repr)
    with pytest.raises(Exception, match="header"):
        RF.read_results(spark, path, "resources", origin=True).count()
