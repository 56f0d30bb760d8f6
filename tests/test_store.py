"""The bucketed upsert store: replace by key, empty a bucket, replay safely."""

from __future__ import annotations

import os

from sweeplab.streaming.store import BucketedTable

SCHEMA = "reading_id bigint, time_s double"


def test_upsert_replaces_deletes_and_replays(spark, scratch_dir):
    table = BucketedTable(spark, os.path.join(scratch_dir, "runs"), ["reading_id"], buckets=4)
    # Made-up rows keyed by reading_id.
    table.upsert(spark.createDataFrame([(i, float(i)) for i in range(20)], SCHEMA))
    assert table.read().count() == 20
    table.upsert(spark.createDataFrame([(3, 30.0), (25, 2.5)], SCHEMA))
    rows = {r.reading_id: r.time_s for r in table.read().collect()}
    assert rows[3] == 30.0 and rows[25] == 2.5 and len(rows) == 21
    # Remove every row of one bucket: the affected keys come with no replacement rows.
    everything = table.read().select("reading_id")
    first_bucket = [r.reading_id for r in everything.withColumn("b", table.bucket_of()).where("b = 0").collect()]
    table.upsert(spark.createDataFrame([], SCHEMA),
                 affected=spark.createDataFrame([(k,) for k in first_bucket], "reading_id bigint"))
    left = {r.reading_id for r in table.read().collect()}
    assert left == set(rows) - set(first_bucket)
    # Replaying the same upsert leaves the table unchanged.
    table.upsert(spark.createDataFrame([(3, 30.0), (25, 2.5)], SCHEMA))
    table.upsert(spark.createDataFrame([(3, 30.0), (25, 2.5)], SCHEMA))
    again = {r.reading_id: r.time_s for r in table.read().collect()}
    assert len(again) == len(left | {3, 25}) and again[3] == 30.0


def test_a_stop_before_the_last_step_changes_nothing(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "runs")
    table = BucketedTable(spark, path, ["reading_id"])
    first = spark.createDataFrame([(i, float(i)) for i in range(20)], SCHEMA)
    newer = spark.createDataFrame([(3, 30.0), (25, 2.5)], SCHEMA)

    def stopped(*arguments):
        raise KeyboardInterrupt

    for rows, wanted in ((first, None), (newer, 20)):
        with monkeypatch.context() as m:
            m.setattr(BucketedTable, "_commit", stopped)
            try:
                table.upsert(rows)
            except KeyboardInterrupt:
                pass
        again = BucketedTable(spark, path, ["reading_id"])
        assert again.exists() == (wanted is not None)
        if wanted:
            assert again.read().count() == wanted and again.read().where("time_s = 30").count() == 0
        again.upsert(rows)
    assert again.read().count() == 21 and again.read().where("time_s = 30").count() == 1


def test_buckets_grow_with_the_table_and_old_versions_go(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("sweeplab.streaming.store.BUCKET_BYTES", 2000)
    table = BucketedTable(spark, os.path.join(scratch_dir, "runs"), ["reading_id"], buckets=2)
    table.upsert(spark.range(40).selectExpr("id reading_id", "rand() time_s"))
    few = table.version()["count"]
    table.upsert(spark.range(20_000).selectExpr("id reading_id", "rand() time_s"))
    assert table.version()["count"] > 8 * few and table.read().distinct().count() == 20_000
    for i in range(5):
        shown = table.read()
        table.upsert(spark.range(i, i + 1).selectExpr("id reading_id", "-1D time_s"))
        assert shown.count() == 20_000  # what was read before the change stays readable
    assert table.read().where("time_s = -1").count() == 5
    folders = [f for f in os.listdir(table.path) if f.startswith("rows-")]
    assert len(folders) <= 8
