"""Result-file jobs: CSV exports of run logs and summaries, and ingest of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.functions.columns import CONFIG_KEYS, minute_stamp
from sweeplab.operators import run_states as S
from sweeplab.operators import runlog as R
from sweeplab.plans.grid_jobs import RUN_LOG_CTE
from sweeplab.plans.quality_jobs import CORRECTIONS_MERGE_SQL
from sweeplab.plans.runlog_jobs import CONFIG_STATS_CTE
from sweeplab.session import materialize, work_dir
from sweeplab.sources import result_files as RF
from sweeplab.sources import uploads as U
from sweeplab.sources.tables import Tables


def write_run_log(spark: SparkSession, base_dir: str, layout: str = "resources",
                  path: str | None = None) -> DataFrame:
    """Write the completed run log as one CSV folder in ``layout`` and return it read back."""
    if layout not in RF.RAW_LAYOUTS:
        raise ValueError(f"unknown run-log layout {layout!r}")
    path = path or work_dir(spark, f"run-log-{layout}")
    RF.write_run_log(R.run_log(Tables(spark, base_dir).readings), path, layout)
    return RF.read_results(spark, path, layout)


def write_summary(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write finished configuration means of all probe experiments as a summary CSV, read back."""
    t = Tables(spark, base_dir)
    probe = t.experiments.where(F.col("source") == "probe")
    runs = R.run_log(t.readings).join(probe.select("experiment_id"), "experiment_id", "left_semi")
    path = path or work_dir(spark, "summary")
    RF.write_summary(R.finished_means(runs, probe), path)
    return RF.read_results(spark, path, "summary")


WRITE_SUMMARY_SQL = "WITH " + CONFIG_STATS_CTE + """
SELECT scheduler, partitions, parallelism, shuffle_partitions, avg_time_s, avg_cpu_delta
FROM fm WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE source = 'probe')
"""


def means_by_stamp(spark: SparkSession, path: str, layout: str = "iterations") -> DataFrame:
    """Configuration means of every sweep whose run log lies under ``path``, told apart by the files' paths.

    Two sweeps that ran the same configuration keep a row each, even if they
    started in the same minute.  Unfinished configurations are kept.
    """
    runs = RF.read_results(spark, path, layout, origin=True).withColumn(
        "scheduler", F.nullif("scheduler", F.lit("")))
    return R.config_means(runs, ["run_stamp", *CONFIG_KEYS]).drop("iterations_done")


def run_log_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each experiment's completed run log written as CSV in its layout, one folder per experiment.

    Output folders are ``<out>/<layout>/experiment_id=<id>/``; each file has
    the layout's header and CRLF line ends.  Returns the exported run log.
    """
    t = Tables(spark, base_dir)
    runs = R.run_log(t.readings)
    layouts = t.experiments.select("experiment_id", "layout")
    out_dir = out_dir or work_dir(spark, "run-log-export")
    RF.write_run_logs(runs.join(layouts, "experiment_id"), out_dir, partition_by=["experiment_id"])
    return runs.select(*R.RUN_COLUMNS)


def experiment_summary_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finished configuration means of each probe experiment, written as its summary CSV.

    An experiment's folder ``<out>/experiment_id=<id>/`` holds the summary in
    ``file_name=<stamp>-results.csv/`` and, beside it, the raw run log in
    ``file_name=<stamp>-raw_results.csv/``.
    """
    t = Tables(spark, base_dir)
    probe = t.experiments.where(F.col("source") == "probe")
    runs = materialize(R.run_log(t.readings).join(probe.select("experiment_id"), "experiment_id", "left_semi"))
    stats = R.config_stats(runs, probe).where("finished")
    named = probe.select("experiment_id", "layout", minute_stamp("started_at").alias("__stamp"))
    summary = stats.join(named, "experiment_id").withColumn(
        "file_name", F.concat(F.col("__stamp"), F.lit("-results.csv")))
    out_dir = out_dir or work_dir(spark, "summary-export")
    RF.write_summary(summary, out_dir, partition_by=["experiment_id", "file_name"])
    raw = runs.join(named, "experiment_id").withColumn(
        "file_name", F.concat(F.col("__stamp"), F.lit("-raw_results.csv")))
    for layout in RF.RAW_LAYOUTS:
        RF.write_run_log(raw.where(F.col("layout") == layout), out_dir, layout,
                         partition_by=["experiment_id", "file_name"], earlier="keep")
    return summary.select("experiment_id", "file_name", *CONFIG_KEYS[1:], "avg_time_s", "avg_cpu_delta", "runs")


def restated_summaries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Configuration means that manual corrections changed, before and after, with the summaries written anew.

    Runs are summed once, each with its own values and with its corrected
    ones, so both means of a configuration come from one aggregation.  Only
    the summary files of experiments with a returned row are written in
    ``out_dir`` (laid out as by ``experiment_summary_export``); an experiment
    left without a finished configuration gets a file of its header alone.
    """
    t = Tables(spark, base_dir)
    states = S.merge_states(S.reading_states(t.readings), S.correction_states(t.run_corrections))
    new = S.current_runs(states).select("reading_id", F.struct("time_s", "cpu_delta").alias("new"))
    runs = (states.where("run is not null").select("reading_id", *[F.col(f"run.{c}") for c in CONFIG_KEYS], "run.iteration",
                                                   F.struct("run.time_s", "run.cpu_delta").alias("old"), "correction")
            .withColumn("new", F.when(F.col("correction").isNull(), F.col("old"))))
    untouched, corrected = runs.where("correction is null"), runs.where("correction is not null").drop("new")
    runs = untouched.unionByName(corrected.join(new, "reading_id", "left"))
    probe = t.experiments.where(F.col("source") == "probe")
    means = materialize(R.restated_stats(runs, probe))
    changed = means.where("touched and (old_runs is not null or new_runs is not null)").drop("touched")

    named = probe.select("experiment_id", F.concat(minute_stamp("started_at"), F.lit("-results.csv")).alias("file_name"))
    written = named.join(changed.select("experiment_id").distinct(), "experiment_id", "left_semi")
    summaries = means.where("new_runs is not null").select(
        *CONFIG_KEYS, F.col("new_avg_time_s").alias("avg_time_s"), F.col("new_avg_cpu_delta").alias("avg_cpu_delta"))
    out_dir = (out_dir or work_dir(spark, "restated-summaries")).rstrip("/")
    RF.write_summary(summaries.join(written, "experiment_id"), out_dir, partition_by=["experiment_id", "file_name"],
                     earlier="replace parts", bare=written.join(summaries, "experiment_id", "left_anti"))
    return changed


RESTATED_SUMMARIES_SQL = f"""
WITH merged AS ({CORRECTIONS_MERGE_SQL}),
old AS (SELECT DISTINCT ON (reading_id) reading_id, experiment_id, upper(trim(scheduler)) AS scheduler, partitions,
               parallelism, shuffle_partitions, iteration, end_time - start_time AS time_s,
               end_cpu - start_cpu AS cpu_delta FROM readings WHERE end_time IS NOT NULL),
new AS (SELECT reading_id, experiment_id, scheduler, partitions, parallelism, shuffle_partitions, iteration, time_s,
               cpu_delta FROM merged WHERE time_s IS NOT NULL),
touched AS (SELECT DISTINCT coalesce(o.experiment_id, n.experiment_id) AS e, coalesce(o.scheduler, n.scheduler) AS s,
                   coalesce(o.partitions, n.partitions) AS p, coalesce(o.parallelism, n.parallelism) AS l,
                   coalesce(o.shuffle_partitions, n.shuffle_partitions) AS f
            FROM old o FULL JOIN new n USING (reading_id)
            WHERE (o.experiment_id IS NULL) OR (n.experiment_id IS NULL) OR o.time_s IS DISTINCT FROM n.time_s
               OR o.cpu_delta IS DISTINCT FROM n.cpu_delta),
sides AS (SELECT 'old' AS side, * FROM old UNION ALL SELECT 'new', * FROM new),
means AS (SELECT side, experiment_id, scheduler, partitions, parallelism, shuffle_partitions, count(*) AS runs,
                 avg(time_s) AS avg_time_s, avg(cpu_delta) AS avg_cpu_delta
          FROM sides JOIN experiments x USING (experiment_id) WHERE x.source = 'probe'
          GROUP BY side, experiment_id, scheduler, partitions, parallelism, shuffle_partitions, x.iterations
          HAVING x.iterations IS NULL
              OR count(DISTINCT iteration) FILTER (WHERE iteration BETWEEN 1 AND x.iterations) = x.iterations)
SELECT e AS experiment_id, s AS scheduler, p AS partitions, l AS parallelism, f AS shuffle_partitions,
       o.runs AS old_runs, o.avg_time_s AS old_avg_time_s, o.avg_cpu_delta AS old_avg_cpu_delta,
       n.runs AS new_runs, n.avg_time_s AS new_avg_time_s, n.avg_cpu_delta AS new_avg_cpu_delta
FROM touched
LEFT JOIN (SELECT * FROM means WHERE side = 'old') o ON o.experiment_id = e AND o.scheduler IS NOT DISTINCT FROM s
     AND o.partitions = p AND o.parallelism = l AND o.shuffle_partitions = f
LEFT JOIN (SELECT * FROM means WHERE side = 'new') n ON n.experiment_id = e AND n.scheduler IS NOT DISTINCT FROM s
     AND n.partitions = p AND n.parallelism = l AND n.shuffle_partitions = f
WHERE o.runs IS NOT NULL OR n.runs IS NOT NULL
"""


EXPERIMENT_SUMMARY_EXPORT_SQL = "WITH " + CONFIG_STATS_CTE + """
SELECT fm.experiment_id, strftime(x.started_at, '%Y-%m-%d-%H_%M') || '-results.csv' AS file_name, fm.scheduler,
       fm.partitions, fm.parallelism, fm.shuffle_partitions, fm.avg_time_s, fm.avg_cpu_delta, fm.runs
FROM fm JOIN experiments x USING (experiment_id) WHERE x.source = 'probe'
"""


def result_file_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed run rows from uploaded raw result files; rejected lines go to a quarantine table."""
    classified = U.classify_raw_lines(Tables(spark, base_dir).log_lines)
    out_dir = out_dir or work_dir(spark, "result-file-ingest")
    # One pass classifies every line; both tables are written from the stored verdicts.
    classified.write.mode("errorifexists").parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified")
    U.quarantined_lines(stored).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    U.typed_raw_rows(stored).write.mode("errorifexists").parquet(f"{out_dir}/runs")
    return spark.read.parquet(f"{out_dir}/runs")


# Raw-file lines classified in SQL: layout from line 1, then field count, then values.
CLASSIFIED_LINES_CTE = r"""
l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, regexp_replace(line, '\r$', '') AS text
      FROM log_lines),
h AS (SELECT file_name, CASE text
        WHEN 'Scheduler,Partitions,Parallelism,Shuffle Partitions,Time' THEN 'timing'
        WHEN 'Scheduler,Partitions,Parallelism,Shuffle Partitions,Time,Memory,CPU' THEN 'resources'
        WHEN 'Scheduler,Partitions,Parallelism,Shuffle Partitions,Iteration,Time,CPU' THEN 'iterations'
        WHEN 'Scheduler,Partitions,Parallelism,Shuffle Partitions,Average Time,Average CPU' THEN 'summary'
        END AS layout, text AS header FROM l WHERE line_no = 1),
j AS (SELECT l.*, h.layout, h.header, string_split(l.text, ',') AS f FROM l LEFT JOIN h USING (file_name)
      WHERE h.layout IS NULL OR h.layout <> 'summary'),
v AS (SELECT *,
        list_bool_and(list_transform(f, lambda x: x = trim(x))) AND f[1] <> ''
        AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
        AND regexp_full_match(f[4], '[+-]?[0-9]+')
        AND CASE layout
          WHEN 'timing' THEN regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          WHEN 'resources' THEN regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND regexp_full_match(f[6], '[+-]?[0-9]+')
            AND regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          WHEN 'iterations' THEN regexp_full_match(f[5], '[+-]?[0-9]+')
            AND regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        END AS values_ok
      FROM j),
classified AS (SELECT *, CASE WHEN text = '' THEN 'empty' WHEN layout IS NULL THEN 'unknown_header'
                          WHEN text = header THEN 'header'
                          WHEN len(f) <> CASE layout WHEN 'timing' THEN 5 ELSE 7 END THEN 'field_count'
                          WHEN NOT coalesce(values_ok, false) THEN 'bad_value' ELSE 'good' END AS status
           FROM v),
good AS (SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
                CAST(regexp_extract(file_name, 'uploads/e([0-9]+)', 1) AS BIGINT) AS experiment_id, layout,
                upper(f[1]) AS scheduler, CAST(f[2] AS INTEGER) AS partitions, CAST(f[3] AS INTEGER) AS parallelism,
                CAST(f[4] AS INTEGER) AS shuffle_partitions,
                CASE WHEN layout = 'iterations' THEN CAST(f[5] AS INTEGER) END AS iteration,
                CAST(CASE WHEN layout = 'iterations' THEN f[6] ELSE f[5] END AS DOUBLE) AS time_s,
                CASE WHEN layout = 'resources' THEN CAST(f[6] AS BIGINT) END AS memory_kb,
                CASE WHEN layout <> 'timing' THEN CAST(f[7] AS DOUBLE) END AS cpu_delta
         FROM classified WHERE status = 'good')"""

RESULT_FILE_INGEST_SQL = "WITH " + CLASSIFIED_LINES_CTE + "\nSELECT * FROM good"

RESULT_FILE_QUARANTINE_SQL = "WITH " + CLASSIFIED_LINES_CTE + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, text AS line, status AS reason
FROM classified WHERE status NOT IN ('good', 'empty', 'header')
"""

_SUMMARY_LINES_CTE = r"""
sl AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, regexp_replace(line, '\r$', '') AS text
       FROM log_lines),
sf AS (SELECT file_name FROM sl WHERE line_no = 1
       AND text = 'Scheduler,Partitions,Parallelism,Shuffle Partitions,Average Time,Average CPU'),
sj AS (SELECT sl.*, string_split(text, ',') AS f FROM sl JOIN sf USING (file_name) WHERE line_no > 1),
sg AS (SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
              CAST(regexp_extract(file_name, 'uploads/e([0-9]+)', 1) AS BIGINT) AS experiment_id,
              nullif(regexp_extract(file_name, '([^/]+)-results\.csv$', 1), '') AS run_stamp,
              upper(trim(f[1])) AS scheduler, CAST(f[2] AS INTEGER) AS partitions,
              CAST(f[3] AS INTEGER) AS parallelism, CAST(f[4] AS INTEGER) AS shuffle_partitions,
              CAST(f[5] AS DOUBLE) AS avg_time_s, CAST(f[6] AS DOUBLE) AS avg_cpu_delta
       FROM sj WHERE len(f) = 6 AND list_bool_and(list_transform(f, lambda x: x = trim(x))) AND f[1] <> ''
         AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
         AND regexp_full_match(f[4], '[+-]?[0-9]+')
         AND regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))"""

SUMMARY_FILE_INGEST_SQL = "WITH " + _SUMMARY_LINES_CTE + "\nSELECT * FROM sg"

COMBINED_EXPERIMENT_MEANS_SQL = "WITH " + RUN_LOG_CTE + "," + CLASSIFIED_LINES_CTE + "," + _SUMMARY_LINES_CTE + """
SELECT 'probe' AS source, experiment_id, scheduler, partitions, parallelism, shuffle_partitions,
       avg(time_s) AS avg_time_s, count(*) AS n FROM runs GROUP BY ALL
UNION ALL
SELECT 'raw_file', experiment_id, scheduler, partitions, parallelism, shuffle_partitions, avg(time_s), count(*)
FROM good GROUP BY ALL
UNION ALL
SELECT 'summary_file', experiment_id, scheduler, partitions, parallelism, shuffle_partitions, avg(avg_time_s),
       count(*) FROM sg GROUP BY ALL
"""


def result_file_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of uploaded raw result files that the ingest rejects, with the reason."""
    return U.quarantined_lines(U.classify_raw_lines(Tables(spark, base_dir).log_lines))


def summary_file_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed per-configuration means from uploaded summary files, written as a table."""
    rows = U.typed_summary_rows(Tables(spark, base_dir).log_lines)
    out_dir = out_dir or work_dir(spark, "summary-file-ingest")
    rows.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def combined_experiment_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time per configuration from probe readings, uploaded raw files and uploaded summaries."""
    t = Tables(spark, base_dir)
    probe = (R.run_log(t.readings).groupBy(*CONFIG_KEYS)
             .agg(F.avg("time_s").alias("avg_time_s"), F.count(F.lit(1)).alias("n"))
             .withColumn("source", F.lit("probe")))
    raw = (U.typed_raw_rows(U.classify_raw_lines(t.log_lines)).groupBy(*CONFIG_KEYS)
           .agg(F.avg("time_s").alias("avg_time_s"), F.count(F.lit(1)).alias("n"))
           .withColumn("source", F.lit("raw_file")))
    summary = (U.typed_summary_rows(t.log_lines).groupBy(*CONFIG_KEYS)
               .agg(F.avg("avg_time_s").alias("avg_time_s"), F.count(F.lit(1)).alias("n"))
               .withColumn("source", F.lit("summary_file")))
    cols = ["source", *CONFIG_KEYS, "avg_time_s", "n"]
    return probe.select(*cols).unionByName(raw.select(*cols)).unionByName(summary.select(*cols))


RUN_LOG_EXPORT_SQL = "WITH " + RUN_LOG_CTE + """
SELECT reading_id, experiment_id, scheduler, partitions, parallelism, shuffle_partitions, iteration, time_s,
       memory_kb, cpu_delta FROM runs
"""

WRITE_RUN_LOG_SQL = "WITH " + RUN_LOG_CTE + """
SELECT scheduler, partitions, parallelism, shuffle_partitions, CAST(NULL AS INTEGER) AS iteration, time_s,
       memory_kb, cpu_delta FROM runs
"""
