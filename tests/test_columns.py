"""Column helpers: zone-free time arithmetic, stamps and number formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sweeplab.functions.columns import (epoch_day, epoch_to_ntz, fixed6, hour_start, minute_stamp, norm_arch,
                                        ntz_to_epoch)


def test_time_helpers_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    # 02:30 on 2025-03-09 does not exist in Los Angeles local time (daylight-saving gap).
    gap = dt.datetime(2025, 3, 9, 2, 30, 15, 250000)
    epoch = (gap - dt.datetime(1970, 1, 1)).total_seconds()
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(gap, epoch)], "ts timestamp_ntz, s double")
            row = df.select(ntz_to_epoch("ts").alias("e"), epoch_to_ntz(F.col("s")).alias("t"),
                            hour_start("ts").alias("h"), epoch_day("s").alias("d"),
                            minute_stamp("ts").alias("m")).first()
            assert row.e == epoch
            assert row.t == gap
            assert row.h == dt.datetime(2025, 3, 9, 2, 0)
            assert row.d == dt.date(2025, 3, 9)
            assert row.m == "2025-03-09-02_30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_fixed6_and_arch(spark):
    # Made-up values and host architectures.
    df = spark.createDataFrame([(27.7020575, " ARM64 "), (-1.9000000000000004, "x86_64"), (None, None)],
                               "v double, a string")
    rows = df.select(fixed6("v").alias("f"), norm_arch("a").alias("a")).collect()
    assert [(r.f, r.a) for r in rows] == [("27.702058", "aarch64"), ("-1.900000", "x86_64"), (None, None)]
