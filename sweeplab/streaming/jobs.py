"""Streaming jobs over arriving readings, corrections and uploaded lines.

Each ``*_query`` function starts a Structured Streaming query and returns the
``StreamingQuery``; the matching job function of (spark, base_dir) runs it
over everything available (``availableNow``) and returns the stored result.
Progress lives in the checkpoint folder, so a stopped query resumes where it
left off; sinks are either Spark's exactly-once file sink or ``foreachBatch``
upserts that give the same table when a batch is replayed.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sweeplab.functions.columns import CONFIG_KEYS, SETTING_KEYS, epoch_to_ntz, hour_start, norm_scheduler
from sweeplab.operators import quality as Q
from sweeplab.operators import run_states as S
from sweeplab.operators.ordered import null_safe_join, trailing_mean
from sweeplab.operators.stats import first_k_per_group
from sweeplab.plans.files_jobs import RESULT_FILE_INGEST_SQL
from sweeplab.plans.grid_jobs import RUN_LOG_CTE
from sweeplab.plans.quality_jobs import CORRECTIONS_MERGE_SQL
from sweeplab.session import materialize, work_dir
from sweeplab.sources import uploads as U
from sweeplab.sources.tables import read_table, table_path
from sweeplab.streaming.store import BucketedTable

SOAK_EXPERIMENT = 1
SOAK_CONFIG = ["scheduler", *SETTING_KEYS]


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a stored table as they arrive.

    A table stored as a folder is streamed file by file; a table stored as a
    single file is streamed from its folder with a file-name filter.
    """
    path = table_path(base_dir, name)
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's own file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the query ends, and raise what made it fail."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _paths(spark: SparkSession, name: str, root: str | None) -> tuple[str, str]:
    root = root or work_dir(spark, name)
    return root.rstrip("/") + "/table", root.rstrip("/") + "/checkpoint"


def _completed_runs(stream: DataFrame) -> DataFrame:
    """Completed readings once per reading_id across all batches (streaming deduplication)."""
    return (stream.where(F.col("end_time").isNotNull()).dropDuplicates(["reading_id"])
            .select("reading_id", "experiment_id", norm_scheduler("scheduler").alias("scheduler"), *SETTING_KEYS,
                    "iteration", (F.col("end_time") - F.col("start_time")).alias("time_s"),
                    (F.col("end_memory") - F.col("start_memory")).alias("memory_kb"),
                    (F.col("end_cpu") - F.col("start_cpu")).alias("cpu_delta"), "start_time", "logged_at"))


# --- run log -------------------------------------------------------------------------------

def run_log_query(readings: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each completed reading once to a stored run table (exactly-once file sink)."""
    runs = _completed_runs(readings).drop("start_time")
    w = (runs.writeStream.format("parquet").outputMode("append")
         .option("path", table).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_run_log(spark: SparkSession, base_dir: str, root: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The deduplicated run log, built by a restartable streaming query."""
    table, ck = _paths(spark, "stream-run-log", root)
    run_to_end(run_log_query(table_stream(spark, base_dir, "readings", max_files_per_trigger), table, ck))
    return spark.read.parquet(table)


# --- aggregates kept up to date --------------------------------------------------------------

@contextmanager
def computed_once(batch: DataFrame):
    """Keep a batch's rows while it is looked at several times, so that its plan runs once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def _upsert_sink(store: BucketedTable):
    def sink(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            store.upsert(batch)
    return sink


def config_means_query(readings: DataFrame, store: BucketedTable, checkpoint: str) -> StreamingQuery:
    """Per-configuration run count and means, updated rows upserted each batch."""
    runs = _completed_runs(readings)
    agg = runs.groupBy(*CONFIG_KEYS).agg(F.count(F.lit(1)).alias("runs"), F.avg("time_s").alias("avg_time_s"),
                                         F.avg("cpu_delta").alias("avg_cpu_delta"))
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_upsert_sink(store)).trigger(availableNow=True).start())


def stream_config_means(spark: SparkSession, base_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean time and CPU change per configuration, maintained as readings stream in."""
    table, ck = _paths(spark, "stream-config-means", root)
    store = BucketedTable(spark, table, CONFIG_KEYS)
    run_to_end(config_means_query(table_stream(spark, base_dir, "readings", max_files_per_trigger), store, ck))
    return store.read()


def hourly_runs_query(readings: DataFrame, store: BucketedTable, checkpoint: str) -> StreamingQuery:
    """Runs per scheduler and whole UTC hour of start_time; late readings still count."""
    once = readings.dropDuplicates(["reading_id"])
    hour = epoch_to_ntz(F.floor(F.col("start_time") / 3600) * 3600).alias("window_start")
    agg = (once.groupBy(hour, norm_scheduler("scheduler").alias("scheduler"))
           .agg(F.count(F.lit(1)).alias("runs"), F.count("end_time").alias("completed"),
                F.avg(F.col("end_time") - F.col("start_time")).alias("avg_time_s")))
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_upsert_sink(store)).trigger(availableNow=True).start())


def stream_hourly_runs(spark: SparkSession, base_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs, completions and mean time per scheduler in hourly event-time windows."""
    table, ck = _paths(spark, "stream-hourly-runs", root)
    store = BucketedTable(spark, table, ["window_start", "scheduler"])
    run_to_end(hourly_runs_query(table_stream(spark, base_dir, "readings", max_files_per_trigger), store, ck))
    return store.read()


def arrival_lag_query(readings: DataFrame, store: BucketedTable, checkpoint: str) -> StreamingQuery:
    """Deliveries (copies included), late deliveries and largest lag per arrival hour."""
    lag = Q.arrival_lag()
    agg = (readings.groupBy(hour_start("logged_at").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("deliveries"),
                F.sum((lag > Q.LATE_AFTER_S).cast("long")).alias("late"), F.max(lag).alias("max_lag_s")))
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_upsert_sink(store)).trigger(availableNow=True).start())


def stream_arrival_lag(spark: SparkSession, base_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival hour: readings delivered, how many came more than an hour late, largest lag."""
    table, ck = _paths(spark, "stream-arrival-lag", root)
    store = BucketedTable(spark, table, ["hour_start"])
    run_to_end(arrival_lag_query(table_stream(spark, base_dir, "readings", max_files_per_trigger), store, ck))
    return store.read()


# --- soak alerts ----------------------------------------------------------------------------------

def slow_runs(runs: DataFrame, width: int = 20, factor: float = 1.25) -> DataFrame:
    """Runs slower than ``factor`` times the mean of the ``width`` runs before them (by start time)."""
    order = [F.col("start_time").asc(), F.col("reading_id").asc()]
    t = trailing_mean(runs.select("reading_id", *SOAK_CONFIG, "start_time", "time_s"), SOAK_CONFIG, order,
                      "time_s", width)
    hit = (F.col("__prev_n") == width) & (F.col("time_s") > F.lit(factor) * F.col("__prev_mean"))
    return t.where(hit).select("reading_id", *SOAK_CONFIG, "time_s", F.col("__prev_mean").alias("baseline_s"),
                               F.try_divide(F.col("time_s"), F.col("__prev_mean")).alias("ratio"))


def soak_slow_runs_query(readings: DataFrame, runs: BucketedTable, alerts: BucketedTable,
                         checkpoint: str, width: int = 20) -> StreamingQuery:
    """Store new soak runs, then re-evaluate only the runs whose predecessors changed.

    A new run changes the verdict of itself and of runs that start after it.
    Per touched configuration, the runs from the earliest new start onward
    are classified again, with the ``width`` runs before that start as context;
    their alerts replace the stored ones, and older alerts stay untouched.
    """
    soak = _completed_runs(readings.where(F.col("experiment_id") == SOAK_EXPERIMENT)) \
        .select("reading_id", *SOAK_CONFIG, "start_time", "time_s")

    def evaluate(batch: DataFrame, batch_id: int) -> None:
        # The stream has already removed copies, so each reading arrives in one batch.  A replayed
        # batch replaces its own rows again and is evaluated again, so the step is idempotent.
        fresh = materialize(batch)
        if fresh.isEmpty():
            return
        runs.upsert(fresh)
        everything = runs.read()
        since = fresh.groupBy(*SOAK_CONFIG).agg(F.min("start_time").alias("__since"))
        earlier = null_safe_join(everything, since, SOAK_CONFIG).where(F.col("__since") > F.col("start_time"))
        order = [F.col("start_time").desc(), F.col("reading_id").desc()]
        context = (first_k_per_group(earlier, SOAK_CONFIG, order, width, F.xxhash64("reading_id"))
                   .groupBy(*SOAK_CONFIG).agg(F.min("start_time").alias("__from")))
        window = null_safe_join(null_safe_join(since, context, SOAK_CONFIG, "left"), everything, SOAK_CONFIG)
        window = window.where(F.col("start_time") >= F.coalesce("__from", "__since"))
        tail = window.where(F.col("start_time") >= F.col("__since"))
        classified = slow_runs(window.select("reading_id", *SOAK_CONFIG, "start_time", "time_s"), width)
        verdicts = classified.join(tail.select("reading_id"), "reading_id", "left_semi")
        alerts.upsert(verdicts, affected=tail.select("reading_id", *SOAK_CONFIG))

    return (soak.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(evaluate).trigger(availableNow=True).start())


def stream_soak_slow_runs(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Soak runs much slower than the 20 runs before them, classified in start-time order."""
    root = root or work_dir(spark, "stream-soak-slow-runs")
    runs = BucketedTable(spark, root + "/runs", ["reading_id"], bucket_keys=SOAK_CONFIG)
    alerts = BucketedTable(spark, root + "/alerts", ["reading_id"], bucket_keys=SOAK_CONFIG)
    run_to_end(soak_slow_runs_query(table_stream(spark, base_dir, "readings", max_files_per_trigger), runs, alerts,
                              root + "/checkpoint"))
    if not alerts.exists():
        return slow_runs(spark.createDataFrame([], "reading_id bigint, scheduler string, partitions int, "
                                                   "parallelism int, shuffle_partitions int, start_time double, "
                                                   "time_s double"))
    return alerts.read()


# --- corrections ----------------------------------------------------------------------------------

def corrections_query(corrections: DataFrame, runs: BucketedTable, checkpoint: str) -> StreamingQuery:
    """Upsert each batch of corrections into the stored states of readings.

    A state keeps the latest of all corrections it has met, so a late, older
    one never overrides a newer one, and a replayed batch changes nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        with computed_once(S.correction_states(batch)) as news:
            runs.upsert(S.merge_states(runs.matching(news), news), affected=news)

    return (corrections.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(apply).trigger(availableNow=True).start())


def stream_corrections_merge(spark: SparkSession, base_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The run table with streamed corrections applied; equal to merging them all at once."""
    table, checkpoint = _paths(spark, "stream-corrections-merge", root)
    runs = BucketedTable(spark, table, ["reading_id"])
    if not runs.exists():
        readings = S.reading_states(read_table(spark, base_dir, "readings"))
        runs.upsert(S.merge_states(readings, S.correction_states(read_table(spark, base_dir, "run_corrections").limit(0))))
    run_to_end(corrections_query(table_stream(spark, base_dir, "run_corrections", max_files_per_trigger), runs, checkpoint))
    return S.current_runs(runs.read())


# --- uploaded files -------------------------------------------------------------------------------

def file_ingest_query(lines: DataFrame, stored_lines: BucketedTable, runs: BucketedTable,
                      quarantine: BucketedTable, checkpoint: str) -> StreamingQuery:
    """Store arriving lines, then re-evaluate every file they belong to against its header.

    A line that arrives before its file's header is classified again when the
    header arrives, so the tables end up as the batch ingest of all lines.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_name").distinct()
        if files.isEmpty():
            return
        new = batch.select("file_name", "line_no", "line", "uploaded_at").dropDuplicates(["file_name", "line_no"])
        if stored_lines.exists():
            old = stored_lines.read().join(files, "file_name", "left_semi")
            new = old.unionByName(null_safe_join(new, old.select("file_name", "line_no"),
                                                 ["file_name", "line_no"], "left_anti"))
        stored_lines.upsert(new, affected=files)
        classified = U.classify_raw_lines(stored_lines.read().join(files, "file_name", "left_semi"))
        runs.upsert(U.typed_raw_rows(classified), affected=files)
        quarantine.upsert(U.quarantined_lines(classified), affected=files)

    return (lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(ingest).trigger(availableNow=True).start())


def stream_result_file_ingest(spark: SparkSession, base_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed run rows of uploaded raw result files, ingested as lines arrive."""
    root = root or work_dir(spark, "stream-result-file-ingest")
    stored = BucketedTable(spark, root + "/lines", ["file_name"])
    runs = BucketedTable(spark, root + "/runs", ["file_name"])
    quarantine = BucketedTable(spark, root + "/quarantine", ["file_name"])
    stream = table_stream(spark, base_dir, "log_lines", max_files_per_trigger)
    run_to_end(file_ingest_query(stream, stored, runs, quarantine, root + "/checkpoint"))
    if not runs.exists():
        return U.typed_raw_rows(U.classify_raw_lines(read_table(spark, base_dir, "log_lines").limit(0)))
    return runs.read()


# Final tables of the streaming jobs, stated as batch SQL over the whole input.
STREAM_RUN_LOG_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, experiment_id, upper(trim(scheduler)) AS scheduler, partitions,
       parallelism, shuffle_partitions, iteration, end_time - start_time AS time_s,
       end_memory - start_memory AS memory_kb, end_cpu - start_cpu AS cpu_delta, logged_at
FROM readings WHERE end_time IS NOT NULL
"""

STREAM_CONFIG_MEANS_SQL = "WITH " + RUN_LOG_CTE + """
SELECT experiment_id, scheduler, partitions, parallelism, shuffle_partitions, count(*) AS runs,
       avg(time_s) AS avg_time_s, avg(cpu_delta) AS avg_cpu_delta
FROM runs GROUP BY ALL
"""

STREAM_HOURLY_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings)
SELECT make_timestamp(CAST(floor(start_time / 3600) * 3600 * 1000000 AS BIGINT)) AS window_start,
       upper(trim(scheduler)) AS scheduler, count(*) AS runs, count(end_time) AS completed,
       avg(end_time - start_time) AS avg_time_s
FROM r GROUP BY ALL
"""

STREAM_ARRIVAL_LAG_SQL = """
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (WHERE epoch_us(logged_at) / 1e6 - coalesce(end_time, start_time) > 3600) AS late,
       max(epoch_us(logged_at) / 1e6 - coalesce(end_time, start_time)) AS max_lag_s
FROM readings GROUP BY ALL
"""

STREAM_SOAK_SLOW_RUNS_SQL = "WITH " + RUN_LOG_CTE + """,
w AS (SELECT *, count(*) OVER p AS n, avg(time_s) OVER p AS baseline_s FROM runs WHERE experiment_id = 1
      WINDOW p AS (PARTITION BY scheduler, partitions, parallelism, shuffle_partitions
                   ORDER BY start_time, reading_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT reading_id, scheduler, partitions, parallelism, shuffle_partitions, time_s, baseline_s,
       time_s / baseline_s AS ratio
FROM w WHERE n = 20 AND time_s > 1.25 * baseline_s
"""

STREAM_CORRECTIONS_MERGE_SQL = CORRECTIONS_MERGE_SQL

STREAM_RESULT_FILE_INGEST_SQL = RESULT_FILE_INGEST_SQL
