"""Order and host comparisons on small tables whose results are worked out by hand."""

from __future__ import annotations

import os

from sweeplab.plans import comparison_jobs as CJ

RUN = ("run_id long, sweep_id long, scheduler string, partitions int, parallelism int, shuffle_partitions int, "
       "iteration int, start_time double, end_time double")


def test_order_and_scheduler_effects_are_told_apart(spark, scratch_dir):
    # Made-up times: FIFO 10 s, FAIR 2 s more, and 3 s less for whichever runs second.
    rows = [(1, 1, "FIFO", 1, 1, 1, 1, 0.0, 10.0), (2, 1, " fair", 1, 1, 1, 1, 20.0, 29.0),
            (3, 1, "Fair", 1, 1, 1, 2, 40.0, 52.0), (4, 1, "FIFO", 1, 1, 1, 2, 60.0, 67.0),
            (4, 1, "FIFO", 1, 1, 1, 2, 60.0, 67.0),  # a copy
            (5, 1, None, 1, 1, 1, 3, 70.0, 71.0), (6, 1, "FIFO", 1, 1, 1, 3, 80.0, 87.0),  # holds the first place
            (7, 2, "FIFO", 1, 1, 1, 1, 0.0, 5.0), (8, 2, "FAIR", 1, 1, 1, 1, 9.0, None),
            (9, 3, "FIFO", 1, 1, 1, 1, 0.0, None)]
    spark.createDataFrame(rows, RUN).write.parquet(os.path.join(scratch_dir, "alternating_runs.parquet"))
    result = {r["sweep_id"]: tuple(r)[4:] for r in CJ.scheduler_order_effect(spark, scratch_dir).collect()}
    assert result == {1: (10.0, 7.0, 12.0, 9.0, -3.0, 2.0), 2: (5.0, None, None, None, None, None)}


def test_slower_host_has_the_same_relative_times(spark, scratch_dir):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, name + ".parquet"))

    save("hosts", [(1, "x86_64"), (2, " ARM64"), (3, "x86_64")], "host_id long, arch string")
    save("experiments", [(1, 1, 100), (2, 2, 100), (3, 3, 100)], "experiment_id long, host_id long, workload_rows long")
    log = [(e, s, p, t * e) for e in (1, 2) for s, p, t in (("FIFO", 1, 4.0), ("FIFO", 1, 6.0), ("Fair", 2, 10.0))]
    log += [(3, "FAIR", 1, 8.0), (9, "FIFO", 1, 1.0), (1, None, 1, 1.0)]
    save("readings", [(i, e, s, p, p, p, 1, 0.0, t, 0, 0, 0.0, 0.0) for i, (e, s, p, t) in enumerate(log)],
         "reading_id long, experiment_id long, scheduler string, partitions int, parallelism int, "
         "shuffle_partitions int, iteration int, start_time double, end_time double, start_memory long, "
         "end_memory long, start_cpu double, end_cpu double")
    rows = CJ.host_arch_normalised_means(spark, scratch_dir).collect()
    assert {(r["host_id"], r["arch"], r["scheduler"], r["partitions"]): (r["runs"], r["avg_time_s"], r["relative_time"])
            for r in rows} == {
        (1, "x86_64", "FIFO", 1): (2, 5.0, 1.0), (1, "x86_64", "FAIR", 2): (1, 10.0, 2.0),
        (2, "aarch64", "FIFO", 1): (2, 10.0, 1.0), (2, "aarch64", "FAIR", 2): (1, 20.0, 2.0),
        (3, "x86_64", "FAIR", 1): (1, 8.0, None)}
