"""Data-quality rules for probe readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sweeplab.functions.columns import norm_scheduler, ntz_to_epoch

LATE_AFTER_S = 3600.0


def arrival_lag(end_time: str = "end_time", start_time: str = "start_time",
                logged_at: str = "logged_at") -> Column:
    """Seconds between a run's end (its start when it crashed) and its arrival in the store."""
    return ntz_to_epoch(logged_at) - F.coalesce(F.col(end_time), F.col(start_time))


def invalid_reason(known_experiment: Column) -> Column:
    """The first validation rule a reading breaks, or null when it is valid."""
    sched = norm_scheduler("scheduler")
    def cpu_bad(c: str) -> Column:
        return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 100))
    return (F.when(~known_experiment, F.lit("unknown_experiment"))
            .when(F.col("scheduler").isNull() | (F.trim("scheduler") == ""), F.lit("no_scheduler"))
            .when(~sched.isin("FIFO", "FAIR"), F.lit("unknown_scheduler"))
            .when((F.col("partitions") < 1) | (F.col("parallelism") < 1) | (F.col("shuffle_partitions") < 1),
                  F.lit("bad_setting"))
            .when(F.col("end_time").isNull(), F.lit("crashed"))
            .when(F.col("end_time") < F.col("start_time"), F.lit("negative_time"))
            .when(cpu_bad("start_cpu") | cpu_bad("end_cpu"), F.lit("cpu_out_of_range"))
            .when(F.col("start_memory").isNotNull() & F.col("end_memory").isNotNull()
                  & (F.col("end_memory") < F.col("start_memory")), F.lit("memory_shrank")))
