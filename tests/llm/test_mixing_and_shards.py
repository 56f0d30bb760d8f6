"""Source targets worked out by hand, and shards that move only what they must."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sweeplab.llm import mixing, sharding
from sweeplab.llm.text import word_count


def sized(spark, sizes: dict):
    rows = [(n * 1000 + i, " ".join(["w"] * 10), source, "x") for n, (source, words) in enumerate(sizes.items())
            for i in range(words // 10)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_targets_follow_weights_up_to_three_epochs(spark):
    # Weights 5, 2, 1, 5 by code point with null last; 2,000 words in all.  "a" can take 300 of its 769,
    # the others share the remaining 1,700 as 2 : 1 : 5, of which null can take 900 of 1,062.
    docs = sized(spark, {"a": 100, "b": 1000, "c": 600, None: 300})
    rows = mixing.mix_plan_by_document(docs, word_count("text")).collect()
    targets = {r["source"]: r["target"] for r in
               docs.join(spark.createDataFrame(rows), "doc_id").select("source", "target").distinct().collect()}
    assert targets == pytest.approx({"a": 300, "b": 800 * 2 / 3, "c": 800 / 3, None: 900})
    taken = Counter()
    for r in rows:
        taken[r["source_size"]] += r["taken"]
        assert r["taken"] in (0, 10, 20, 30)
    assert all(abs(taken[size] - target) <= 10 for size, target in ((100, 300), (1000, 533), (600, 267), (300, 900)))


def test_the_mix_keeps_columns_and_repeats_documents(spark):
    docs = sized(spark, {"a": 100, "b": 1000, "c": 600})
    mix = mixing.mix_documents(docs, word_count("text"))
    assert mix.dtypes == docs.dtypes
    plan = {r["doc_id"]: r["taken"] // 10 for r in mixing.mix_plan_by_document(docs, word_count("text")).collect()}
    assert Counter(r["doc_id"] for r in mix.collect()) == {i: n for i, n in plan.items() if n}


def test_odd_documents_are_planned_too(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "one two", "a"), (3, "one two", "a"), (None, "x", "b")],
                                 "doc_id long, text string, source string")
    assert mixing.mix_plan_by_document(docs, word_count("text")).count() == 5
    assert mixing.mix_plan_by_document(docs.limit(0), word_count("text")).count() == 0


@pytest.mark.parametrize("shards", [1, 3, 16, 60])
def test_a_new_shard_takes_rows_only_into_itself(spark, shards):
    placed = sharding.assign_shards(spark.range(20_000), "id", shards)
    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert set(counts) == set(range(shards)) and max(counts.values()) < 1.4 * 20_000 / shards
    moved = placed.where("shard <> grown_shard")
    assert moved.where(F.col("grown_shard") != shards).count() == 0
    assert 0.6 < moved.count() / (20_000 / (shards + 1)) < 1.4
    assert placed.where(F.col("grown_shard") != sharding.jump_shard(F.col("id"), shards + 1)).count() == 0


def test_slots_have_no_gaps(spark):
    rows = [(i, "é" * (i % 5), "s") for i in range(500)] + [(7, "éé", "s"), (None, None, None), (None, None, None)]
    found = defaultdict(list)
    sizes = {}
    for r in sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string")).collect():
        found[r["shard"]].append(r["slot"])
        sizes[r["doc_id"]] = r["size"]
    assert all(sorted(slots) == list(range(len(slots))) for slots in found.values())
    assert sum(map(len, found.values())) == len(rows) and sizes[3] == 7 and sizes[None] == 1
