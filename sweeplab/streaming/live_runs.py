"""One run table kept current from all feeds: probe readings, uploaded result files and manual corrections.

The feeds are one streaming query, so one checkpoint says how far all of them
were read.  Each batch merges what it brings into the stored rows that it
touches.  Merging gives the same rows in any order and any number of times:
batch sizes, stops and restarts leave no mark on the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sweeplab.functions.columns import SETTING_KEYS
from sweeplab.operators import run_states as S
from sweeplab.plans.files_jobs import CLASSIFIED_LINES_CTE
from sweeplab.plans.quality_jobs import CORRECTIONS_MERGE_SQL
from sweeplab.session import work_dir
from sweeplab.sources import uploads as U
from sweeplab.streaming.jobs import computed_once, run_to_end, table_stream
from sweeplab.streaming.store import BucketedTable

FEEDS = {"readings": "reading", "run_corrections": "correction", "log_lines": "line"}
LINE_FIELDS = ["file_name", "line_no", "line", "uploaded_at"]
RUN_COLUMNS = ["source", "run_key", "experiment_id", "scheduler", *SETTING_KEYS, "iteration", "time_s", "memory_kb",
               "cpu_delta", "corrected"]


def run_store(spark: SparkSession, path: str) -> BucketedTable:
    """The stored table: a row for each reading, and for each line of an uploaded file.

    ``part`` is what a change replaces as a whole: a reading, or a file, whose
    lines are read anew when its header arrives.
    """
    return BucketedTable(spark, path, ["source", "part"])


def probe_rows(states: DataFrame) -> DataFrame:
    return states.select(F.lit("probe").alias("source"), F.col("reading_id").cast("string").alias("part"), "*")


def file_rows(lines: DataFrame) -> DataFrame:
    """Every line once with its status: good, empty, header, summary, or the reason why it is rejected."""
    values = U.raw_values()
    run = F.when(F.col("status") == "good", F.struct(*[values[f].alias(f) for f in S.RUN_FIELDS]))
    return U.classify_raw_lines(lines, summaries=True).select(
        F.lit("file").alias("source"), F.col("file_name").alias("part"), F.struct(*LINE_FIELDS).alias("line"), "status",
        run.alias("run"))


def merge_batch(store: BucketedTable, batch: DataFrame) -> None:
    """Merge a batch of the feeds (columns reading, correction, line; one is set in each row) into the stored table."""
    states = S.merge_states(
        S.reading_states(batch.where("reading is not null").select("reading.*")),
        S.correction_states(batch.where("correction is not null").select("correction.*")))
    lines = batch.where("line is not null").select("line.*")
    part = F.coalesce("reading.reading_id", "correction.reading_id").cast("string")
    touched = batch.select(F.when(F.col("line").isNull(), "probe").otherwise("file").alias("source"),
                           F.coalesce("line.file_name", part).alias("part")).distinct()
    stored = store.matching(touched)
    if stored is not None:
        states = S.merge_states(states, stored.where("source = 'probe'").select("reading_id", "run", "correction"))
        lines = lines.union(stored.where("source = 'file'").select("line.*"))
    store.upsert(probe_rows(states).unionByName(file_rows(lines), allowMissingColumns=True), affected=touched)


def live_runs(store: BucketedTable) -> DataFrame:
    """Completed runs of all feeds, corrected."""
    rows = store.read()
    probe = S.current_runs(rows.where("source = 'probe'")).where("time_s is not null").select(
        F.lit("probe").alias("source"), F.col("reading_id").cast("string").alias("run_key"), *RUN_COLUMNS[2:])
    files = rows.where("status = 'good'").select(
        "source", F.concat("line.file_name", F.lit(":"), F.col("line.line_no").cast("string")).alias("run_key"), "run.*",
        F.lit(False).alias("corrected")).select(*RUN_COLUMNS)
    return probe.unionByName(files)


def rejected_lines(store: BucketedTable) -> DataFrame:
    """Lines of uploaded raw result files that are no run, with the reason."""
    return (store.read().where("source = 'file' and status not in ('good', 'empty', 'header', 'summary')")
            .select("line.file_name", "line.line_no", "line.line", F.col("status").alias("reason")))


def live_runs_query(feeds: dict[str, DataFrame], store: BucketedTable, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    """Keep ``store`` current from the streams ``feeds`` (by the names in ``FEEDS``), in whatever order they arrive.

    Runs until it is stopped, or with ``available_now`` until all present
    input is read; started again with the same checkpoint it goes on.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            merge_batch(store, batch)

    tagged = [feeds[name].select(F.struct("*").alias(kind)) for name, kind in FEEDS.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    writer = (every.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def live_run_store(spark: SparkSession, base_dir: str, root: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One clean run table from probe readings, uploaded result files and manual corrections, read as streams."""
    root = (root or work_dir(spark, "live-runs")).rstrip("/")
    store = run_store(spark, root + "/table")
    feeds = {name: table_stream(spark, base_dir, name, max_files_per_trigger) for name in FEEDS}
    run_to_end(live_runs_query(feeds, store, root + "/checkpoint", available_now=True))
    return live_runs(store)


LIVE_RUN_STORE_SQL = f"""
WITH merged AS ({CORRECTIONS_MERGE_SQL}), {CLASSIFIED_LINES_CTE}
SELECT 'probe' AS source, CAST(reading_id AS VARCHAR) AS run_key, experiment_id, scheduler, partitions, parallelism,
       shuffle_partitions, iteration, time_s, memory_kb, cpu_delta, corrected FROM merged WHERE time_s IS NOT NULL
UNION ALL
SELECT 'file', file_name || ':' || line_no, experiment_id, scheduler, partitions, parallelism, shuffle_partitions,
       iteration, time_s, memory_kb, cpu_delta, false FROM good
"""
