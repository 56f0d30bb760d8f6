"""The live run table ends up the same however its feeds arrive and wherever it is stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sweeplab.sources.tables import read_table
from sweeplab.streaming import live_runs as L
from sweeplab.streaming.jobs import table_stream
from sweeplab.streaming.store import BucketedTable
from tests.compare import assert_same_rows, normalised
from tests.conftest import duck_for


def arrive(spark, source: str, target: str, name: str, part: int, parts: int, copies: bool = False) -> None:
    """One of ``parts`` slices of a stored table arrives, in an order of its own."""
    table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    rows = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == part)
    (rows.union(rows) if copies else rows).coalesce(1).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


def test_feeds_in_any_order_with_stops(spark, odd_dir, scratch_dir, monkeypatch):
    tables, root = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "job")
    for name in L.FEEDS:  # corrections and lines come before most readings and headers
        arrive(spark, odd_dir, tables, name, 0 if name == "readings" else 1, 2)
    commit, stops = BucketedTable._commit, []

    def stopped_once(self, *arguments):
        if not stops:
            stops.append(self.path)
            raise RuntimeError("stopped before the change was in place")
        return commit(self, *arguments)

    monkeypatch.setattr(BucketedTable, "_commit", stopped_once)
    with pytest.raises(Exception):
        L.live_run_store(spark, tables, root)
    assert stops and L.live_run_store(spark, tables, root).count() > 0
    for name in L.FEEDS:
        arrive(spark, odd_dir, tables, name, 1 if name == "readings" else 0, 2, copies=name == "readings")
    assert_same_rows(L.live_run_store(spark, tables, root), duck_for(odd_dir).sql(L.LIVE_RUN_STORE_SQL))
    rejected = L.rejected_lines(L.run_store(spark, root + "/table"))
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert rejected.count() > 0 and reasons <= {"field_count", "bad_value", "unknown_header"}


def test_lines_are_read_once_besides_their_headers(spark, small_dir):
    rows = L.file_rows(read_table(spark, small_dir, "log_lines"))
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2


def test_runs_until_it_is_stopped(spark, small_dir, scratch_dir):
    tables, store = os.path.join(scratch_dir, "tables"), L.run_store(spark, os.path.join(scratch_dir, "table"))
    for name in L.FEEDS:
        arrive(spark, small_dir, tables, name, 0, 2)
    feeds = {name: table_stream(spark, tables, name) for name in L.FEEDS}
    query = L.live_runs_query(feeds, store, os.path.join(scratch_dir, "checkpoint"))
    try:
        query.processAllAvailable()
        first = normalised(L.live_runs(store).collect())
        for name in L.FEEDS:
            arrive(spark, small_dir, tables, name, 1, 2)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert 0 < len(first) < L.live_runs(store).count()
