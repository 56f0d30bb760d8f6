"""CSV result files of sweeps: run logs in three layouts and per-configuration summaries.

Files carry a header naming the layout and end lines in CRLF.  The writer is
Spark's parallel CSV writer (one folder, one file per task), or tasks of its own
where every sweep gets a folder on a mounted disk; the reader
declares the layout's schema and lets Spark check each file's header against
it, so a file of another layout fails the read instead of being read by
position.
"""

from __future__ import annotations

import csv
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweeplab.functions.columns import norm_scheduler
from sweeplab.session import materialize

# CSV header names of each layout (the first four are shared by all).
CONFIG_HEADERS = ["Scheduler", "Partitions", "Parallelism", "Shuffle Partitions"]
LAYOUT_HEADERS = {
    "timing": [*CONFIG_HEADERS, "Time"],
    "resources": [*CONFIG_HEADERS, "Time", "Memory", "CPU"],
    "iterations": [*CONFIG_HEADERS, "Iteration", "Time", "CPU"],
    "summary": [*CONFIG_HEADERS, "Average Time", "Average CPU"],
}
RAW_LAYOUTS = ("timing", "resources", "iterations")

# Column name and type behind each CSV header name.
HEADER_COLUMNS = {
    "Scheduler": ("scheduler", T.StringType()),
    "Partitions": ("partitions", T.IntegerType()),
    "Parallelism": ("parallelism", T.IntegerType()),
    "Shuffle Partitions": ("shuffle_partitions", T.IntegerType()),
    "Iteration": ("iteration", T.IntegerType()),
    "Time": ("time_s", T.DoubleType()),
    "Memory": ("memory_kb", T.LongType()),
    "CPU": ("cpu_delta", T.DoubleType()),
    "Average Time": ("avg_time_s", T.DoubleType()),
    "Average CPU": ("avg_cpu_delta", T.DoubleType()),
}

# A result file's name begins with the minute in which its sweep started.
STAMPED_FILE = "([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}_[0-9]{2})-(?:raw_)?results[.]csv"

RUN_LOG_COLUMNS = ["scheduler", "partitions", "parallelism", "shuffle_partitions", "iteration",
                   "time_s", "memory_kb", "cpu_delta"]
SUMMARY_COLUMNS = ["scheduler", "partitions", "parallelism", "shuffle_partitions", "avg_time_s",
                   "avg_cpu_delta"]


def header_line(layout: str) -> str:
    return ",".join(layout_headers(layout))


def layout_headers(layout: str) -> list[str]:
    if layout not in LAYOUT_HEADERS:
        raise ValueError(f"unknown layout {layout!r}; expected one of {sorted(LAYOUT_HEADERS)}")
    return LAYOUT_HEADERS[layout]


def layout_schema(layout: str) -> T.StructType:
    return T.StructType([T.StructField(h, HEADER_COLUMNS[h][1], True) for h in layout_headers(layout)])


def _csv_columns(df: DataFrame, layout: str) -> list:
    return [F.col(HEADER_COLUMNS[h][0]).cast(HEADER_COLUMNS[h][1]).alias(h) for h in layout_headers(layout)]


def _only_results(spark: SparkSession, path: str, partition: str) -> None:
    """Refuse to replace a folder that holds anything but earlier output."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    if other := [n for n in names if not n.startswith((f"{partition}=", "_", "."))]:
        raise ValueError(f"{path} holds more than earlier results: {sorted(other)[:3]}")


def csv_writer(df: DataFrame, layout: str, path: str, partition_by: Sequence[str] = (), earlier: str = "replace"):
    """A configured writer: layout header and CRLF line ends.

    ``earlier`` says what becomes of output that is already there: "replace"
    puts the new output in its place, "keep" adds to it, and "replace parts"
    replaces only the folders of the partitions in ``df``.  With
    ``partition_by`` rows are first brought together by partition, so that the
    number of files follows the amount of data rather than tasks times
    partitions, and a folder with other things in it is never replaced.
    """
    rows = df.select(*_csv_columns(df, layout), *partition_by)
    if partition_by:
        if earlier == "replace":
            _only_results(df.sparkSession, path, partition_by[0])
        w = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic" if earlier == "replace parts" else "static")
    else:
        w = rows.write
    return w.mode("append" if earlier == "keep" else "overwrite").option("header", True).option("lineSep", "\r\n")


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """The folder that ``path`` names on a mounted disk; None for a path of another file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return full.getPath() if full.getScheme() == "file" else None


def _part_folder(names: Sequence[str], values: Sequence) -> str:
    """Folder of a partition, named as Spark names it."""
    escaped = [re.sub(r'[\x01-\x1f"#%\'*/:=?\\\x7f{\[\]^]', lambda m: f"%{ord(m[0]):02X}", v) if v else
               "__HIVE_DEFAULT_PARTITION__" for v in values]
    return "/".join(f"{n}={v}" for n, v in zip(names, escaped))


def _write_parts(df: DataFrame, folders: dict[str, str], partition_by: Sequence[str], bare: DataFrame | None = None) -> None:
    """Add one file for each partition (and task that holds rows of it) to a folder on a mounted disk.

    ``folders`` has the folder of each layout; ``df`` and ``bare`` name a row's
    layout in ``layout``, and rows of other layouts are left out.

    Spark's writer starts a process or more for every file and folder that it
    makes on a mounted disk, to set its permissions.  With a file for each of
    many thousand sweeps that takes far longer than the rows.  Here Spark
    formats and gathers the lines, and tasks only put them into files.
    A file gets its name when it is complete; a repeated task replaces it.
    """
    names, headers, run = list(partition_by), {n: header_line(n) for n in folders}, uuid.uuid4().hex

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{run}.csv"
        rows = (row for b in batches for row in b.itertuples(index=False, name=None))
        written = 0
        for (*values, layout), part in groupby(rows, key=lambda row: row[:-1]):
            target = os.path.join(folders[layout], _part_folder(names, values))
            os.makedirs(target, exist_ok=True)
            unfinished = os.path.join(target, f".{name}.{task.taskAttemptId()}")
            with open(unfinished, "w", encoding="utf-8", newline="") as f:
                f.write(headers[layout] + "\r\n")
                f.writelines(row[-1] + "\r\n" for row in part if row[-1] is not None)
            os.replace(unfinished, os.path.join(target, name))
            written += 1
        yield pd.DataFrame({"files": [written]})

    line = F.coalesce(*[F.when(F.col("layout") == n, F.to_csv(F.struct(*_csv_columns(df, n)), {"lineSep": "\r\n"}))
                        for n in folders])
    parts = [*[F.col(c).cast("string").alias(c) for c in names], "layout"]
    rows = df.where(F.col("layout").isin(*folders)).select(*parts, line.alias("line"))
    if bare is not None:
        rows = rows.unionByName(bare.select(*parts, F.lit(None).cast("string").alias("line")))
    rows.hint("rebalance", *names).sortWithinPartitions(*names, "layout").mapInPandas(write, "files long").agg(F.sum("files")).collect()


def _clear(nothing: DataFrame, layout: str, path: str, partition_by: Sequence[str]) -> None:
    """Let Spark take away earlier output; ``nothing`` has the columns of the new one."""
    csv_writer(nothing, layout, path, partition_by).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False).csv(path)


def _write(df: DataFrame, layout: str, path: str, partition_by: Sequence[str], earlier: str,
           bare: DataFrame | None = None) -> None:
    folder = _local_folder(df.sparkSession, path) if partition_by else None
    if folder is None or (earlier == "replace parts" and os.path.exists(folder)):
        csv_writer(df, layout, path, partition_by, earlier).csv(path)
        for row in bare.toLocalIterator() if bare is not None else ():
            part = "/".join([path.rstrip("/"), _part_folder(partition_by, [str(row[c]) for c in partition_by])])
            csv_writer(df.limit(0), layout, part).csv(part)
        return
    nothing = df.sparkSession.createDataFrame([], df.schema)
    if earlier == "replace":
        _clear(nothing, layout, path, partition_by)
    _write_parts(df.withColumn("layout", F.lit(layout)), {layout: folder}, partition_by,
                 bare if bare is None else bare.withColumn("layout", F.lit(layout)))
    csv_writer(nothing, layout, path, partition_by, "keep").csv(path)  # marks the folder as complete


def write_run_logs(runs: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write run logs of all raw layouts in one pass, each below ``<path>/<layout>/``, in place of earlier output.

    ``layout`` names the layout of a run; runs of no raw layout are left out.
    """
    paths = {layout: f"{path.rstrip('/')}/{layout}" for layout in RAW_LAYOUTS}
    if _local_folder(runs.sparkSession, path) is None:
        runs = materialize(runs)
        for layout, folder in paths.items():
            write_run_log(runs.where(F.col("layout") == layout), folder, layout, partition_by)
        return
    nothing = runs.sparkSession.createDataFrame([], runs.schema)
    for layout, folder in paths.items():
        _clear(nothing, layout, folder, partition_by)
    _write_parts(runs, {layout: _local_folder(runs.sparkSession, folder) for layout, folder in paths.items()}, partition_by)
    for layout, folder in paths.items():
        csv_writer(nothing, layout, folder, partition_by, "keep").csv(folder)  # marks the folder as complete


def write_run_log(runs: DataFrame, path: str, layout: str = "resources", partition_by: Sequence[str] = (),
                  earlier: str = "replace") -> None:
    """Write a run log in a raw layout (timing, resources or iterations); see ``csv_writer``."""
    if layout not in RAW_LAYOUTS:
        raise ValueError(f"unknown run-log layout {layout!r}; expected one of {RAW_LAYOUTS}")
    _write(runs, layout, path, partition_by, earlier)


def write_summary(summary: DataFrame, path: str, partition_by: Sequence[str] = (), earlier: str = "replace",
                  bare: DataFrame | None = None) -> None:
    """Write per-configuration means as the six-column summary layout; see ``csv_writer``.

    ``bare`` has the partitions without a row that get a file of the header alone.
    """
    _write(summary, "summary", path, partition_by, earlier, bare)


def _files_below(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size) of every data file below a folder on a mounted disk, listed by tasks and stored."""
    def named(entry: os.DirEntry) -> bool:  # Spark's readers pass over these names too
        return not (entry.name.startswith(".") or entry.name.startswith("_") and "=" not in entry.name)

    def below(top: str) -> Iterator[str]:
        with os.scandir(top) as entries:
            for entry in filter(named, entries):
                if entry.is_dir():
                    yield from below(entry.path)
                else:
                    yield entry.path

    def first_level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for top in (top for b in batches for top in b["path"]):
            with os.scandir(top) as entries:
                names = (entry.path for entry in entries if named(entry))
                while some := list(islice(names, 10_000)):
                    yield pd.DataFrame({"path": some})

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [f for path in b["path"] for f in (below(path) if os.path.isdir(path) else [path])]
            yield pd.DataFrame({"path": found, "size": [os.path.getsize(f) for f in found]})

    top = spark.createDataFrame([(folder,)], "path string").mapInPandas(first_level, "path string")
    return materialize(top.repartition(4 * spark.sparkContext.defaultParallelism, "path").mapInPandas(files, "path string, size long"))


def _read_many(spark: SparkSession, folder: str, layout: str, reader: DataFrameReader, whole_bytes: int = 16 << 20) -> DataFrame:
    """The layout's columns and ``path`` of all files below a folder on a mounted disk.

    Spark's reader plans every file on the driver and opens it at a cost that
    suits large files.  Here it reads only those above ``whole_bytes`` or with
    another ending than .csv; tasks read the lines of the others, and Spark
    parses them.  Both fail on a header of another layout.
    """
    headers = layout_headers(layout)

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for b in batches for path in b["path"]):
            with open(path, encoding="utf-8-sig", errors="replace") as f:
                rows = (line for line in f if line.strip())
                found = next(csv.reader([next(rows, header_line(layout))]))
                if [h.lower() for h in found] != [h.lower() for h in headers]:
                    raise ValueError(f"{path} has the header {found}, not that of the layout {layout}")
                while some := [line.rstrip("\n") for line in islice(rows, 10_000)]:
                    yield path, some

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paths, held = [], []
        for path, some in lines(batches):
            paths += [path] * len(some)
            held += some
            if len(held) >= 10_000:
                yield pd.DataFrame({"path": paths, "line": held})
                paths, held = [], []
        yield pd.DataFrame({"path": paths, "line": held}, dtype=object)

    files = _files_below(spark, folder)
    whole = F.col("path").endswith(".csv") & (F.col("size") <= whole_bytes)
    size = files.where(whole).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    tasks = max(4 * spark.sparkContext.defaultParallelism, size // (4 * whole_bytes))
    types = ", ".join(f"`{h}` {HEADER_COLUMNS[h][1].simpleString()}" for h in headers)
    row = F.from_csv("line", types, {"mode": "FAILFAST"}).alias("row")
    read = (files.where(whole).repartition(tasks, "path").mapInPandas(gathered, "path string, line string")
            .select("path", row).select("row.*", "path"))
    others = ["file:" + re.sub(r"([\\*?{}\[\]])", r"\\\1", r["path"]) for r in files.where(~whole).select("path").collect()]
    return read.unionByName(reader.csv(others).select(*headers, F.col("_metadata.file_path").alias("path"))) if others else read


def read_results(spark: SparkSession, paths: str | Sequence[str], layout: str, origin: bool = False) -> DataFrame:
    """Load CSV folders of a declared layout as a typed table.

    Every file's header must name the layout's columns in order; otherwise
    the read fails.  Scheduler spellings are unified (trimmed, upper-cased).
    Raw layouts return the run-log columns, the summary layout its own; a
    column outside the layout is null.

    Files of several sweeps can be loaded together.  ``origin`` then adds
    ``run_stamp`` and ``experiment_id``, read from ``<stamp>-raw_results.csv``
    (or ``-results.csv``) and ``experiment_id=<id>`` in each file's path; a
    path without them gives null.
    """
    reader = (spark.read.schema(layout_schema(layout))
              .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
              .option("columnPruning", False))  # a pruned read would check only the headers of the columns it needs
    folder = _local_folder(spark, paths) if origin and isinstance(paths, str) else None
    if folder and os.path.isdir(folder):
        raw = _read_many(spark, folder, layout, reader)
    else:
        raw = reader.csv(list(paths) if not isinstance(paths, str) else paths)
        if origin:
            raw = raw.select("*", F.col("_metadata.file_path").alias("path"))
    present = {HEADER_COLUMNS[h][0]: h for h in layout_headers(layout)}
    wanted = SUMMARY_COLUMNS if layout == "summary" else RUN_LOG_COLUMNS
    cols = []
    for c in wanted:
        typ = next(t for n, t in HEADER_COLUMNS.values() if n == c)
        if c == "scheduler":
            cols.append(norm_scheduler(F.col(present[c])).alias(c))
        elif c in present:
            cols.append(F.col(present[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(typ).alias(c))
    if origin:
        cols = [F.nullif(F.regexp_extract("path", STAMPED_FILE, 1), F.lit("")).alias("run_stamp"),
                F.nullif(F.regexp_extract("path", "experiment_id=([0-9]+)/", 1), F.lit("")).cast("long")
                .alias("experiment_id"), *cols]
    return raw.select(*cols)
