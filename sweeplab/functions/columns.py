"""Reusable column expressions.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so that
it stays inside whole-stage code generation.  None of them depends on the
session time zone: epoch seconds and zone-less timestamps are converted with
calendar arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "CONFIG_KEYS", "SETTING_KEYS", "SCHEDULER_ORDER",
    "norm_scheduler", "norm_arch", "norm_action", "scheduler_rank",
    "diff_or_null", "epoch_to_ntz", "ntz_to_epoch", "epoch_day",
    "fixed6", "minute_stamp", "experiment_from_path", "hour_start", "tie_key", "TIE_DECIMALS",
]

# Means are compared (ties, ranks, dominance) after rounding to this many
# decimals: sums taken in different orders differ in their last bits, and
# mathematically equal means must compare equal whatever the partitioning.
TIE_DECIMALS = 9

# Settings of one timed run, and a configuration within one experiment.
SETTING_KEYS = ["partitions", "parallelism", "shuffle_partitions"]
CONFIG_KEYS = ["experiment_id", "scheduler", *SETTING_KEYS]

# Loop order of the sweep: FIFO runs before FAIR.
SCHEDULER_ORDER = ["FIFO", "FAIR"]



def norm_scheduler(col: str | Column = "scheduler") -> Column:
    """Logged scheduler text trimmed and upper-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def norm_arch(col: str | Column = "arch") -> Column:
    """Host architecture trimmed and lower-cased, with 'arm64' read as 'aarch64'."""
    c = F.col(col) if isinstance(col, str) else col
    a = F.lower(F.trim(c))
    return F.when(a == "arm64", F.lit("aarch64")).otherwise(a)


def norm_action(col: str | Column = "action") -> Column:
    """Correction action trimmed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def scheduler_rank(col: str | Column = "scheduler") -> Column:
    """Sort rank of a normalised scheduler: FIFO 0, FAIR 1, others 2, null 3.

    Use it together with the scheduler itself so that other values sort
    ascending among themselves.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isNull(), F.lit(3))
            .when(c == "FIFO", F.lit(0))
            .when(c == "FAIR", F.lit(1))
            .otherwise(F.lit(2)))


def diff_or_null(end: str, start: str) -> Column:
    """end - start, null when either side is null (SQL semantics)."""
    return F.col(end) - F.col(start)


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds (possibly fractional) as a zone-less UTC timestamp.

    Built from calendar parts with ``make_timestamp_ntz``, so no session time
    zone (and no daylight-saving gap) is involved.
    """
    micros = F.round(seconds * F.lit(1_000_000)).cast("long")
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    in_day = micros - days.cast("long") * F.lit(86_400_000_000)
    date = F.date_from_unix_date(days)
    secs = (F.pmod(in_day, F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                F.floor(in_day / F.lit(3_600_000_000)).cast("int"),
                                F.floor(F.pmod(in_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
                                secs)


def ntz_to_epoch(ts: str | Column) -> Column:
    """A zone-less timestamp read as UTC, in epoch seconds (double).

    Calendar date, hour, minute and fractional second are read directly from
    the zone-less value, so no session time zone is involved.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.unix_date(F.to_date(c)).cast("double")
    return (days * F.lit(86400.0) + F.hour(c).cast("double") * F.lit(3600.0)
            + F.minute(c).cast("double") * F.lit(60.0) + F.date_part(F.lit("SECOND"), c).cast("double"))


def epoch_day(seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def fixed6(value: str | Column) -> Column:
    """A number rounded half-up to 6 places and written with exactly 6 decimals."""
    c = F.col(value) if isinstance(value, str) else value
    # Casting to a decimal rounds half-up from the number's shortest decimal text.
    return c.cast("double").cast("decimal(38,6)").cast("string")


def minute_stamp(ts: str | Column) -> Column:
    """Result-file stamp of a timestamp: 'yyyy-MM-dd-HH_mm' (24-hour, zero-padded)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # Formatted from calendar parts: date_format would pass through the session time zone.
    return F.format_string("%04d-%02d-%02d-%02d_%02d", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                           F.minute(c))


def experiment_from_path(path: str | Column) -> Column:
    """Experiment id taken from the digits after 'uploads/e' in an upload path."""
    c = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract(c, r"uploads/e(\d+)", 1)
    return F.when(digits == "", F.lit(None)).otherwise(digits).cast("bigint")


def hour_start(ts: str | Column) -> Column:
    """A zone-less timestamp truncated to its whole UTC hour (zone-less)."""
    seconds = ntz_to_epoch(ts)
    return epoch_to_ntz(F.floor(seconds / F.lit(3600)) * F.lit(3600))


def tie_key(value: str | Column) -> Column:
    """A mean rounded for comparisons, so that summation order cannot break ties."""
    c = F.col(value) if isinstance(value, str) else value
    return F.round(c, TIE_DECIMALS)
