"""Uploaded result files, stored as raw lines, parsed into typed rows.

A file is all lines sharing ``file_name``; line 1 is its header and fixes the
layout.  Every line is joined with its file's header and classified with column
expressions (split, regular expressions, casts), so parsing is one
distributed pass with no per-line Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweeplab.functions.columns import experiment_from_path
from sweeplab.sources.result_files import RAW_LAYOUTS, header_line

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Position of each value in the comma-separated fields of a raw layout.
_POSITIONS = {
    "timing": {"time_s": 4},
    "resources": {"time_s": 4, "memory_kb": 5, "cpu_delta": 6},
    "iterations": {"iteration": 4, "time_s": 5, "cpu_delta": 6},
}
_FIELD_COUNTS = {"timing": 5, "resources": 7, "iterations": 7, "summary": 6}


def clean_lines(log_lines: DataFrame) -> DataFrame:
    """Lines once per (file_name, line_no), trailing carriage return removed.

    Copies of a line are identical rows, so a hash ``distinct`` removes them.
    """
    return (log_lines.select("file_name", "line_no", "line", "uploaded_at").distinct()
            .withColumn("text", F.regexp_replace("line", "\r$", "")))


def header_layout(text: Column) -> Column:
    """Layout named by a header line, or null when the text is no known header."""
    expr = F.when(text == header_line("summary"), F.lit("summary"))
    for layout in RAW_LAYOUTS:
        expr = expr.when(text == header_line(layout), F.lit(layout))
    return expr


def with_layout(lines: DataFrame) -> DataFrame:
    """Attach each file's layout (from its line 1) to all its lines."""
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", header_layout(F.col("text")).alias("layout")))
    return lines.join(headers, "file_name", "left")


def _field(i: int) -> Column:
    return F.get(F.col("__fields"), i)


def _int_ok(c: Column, typ: str = "int") -> Column:
    return c.rlike(_INTEGER) & c.try_cast(typ).isNotNull()


def _dec_ok(c: Column) -> Column:
    return c.rlike(_DECIMAL) & (F.abs(c.try_cast("double")) < F.lit(float("inf")))


def _layout_value(name: str, typ: str) -> Column:
    """The value ``name`` at its position for the line's layout, null when absent."""
    expr = None
    for layout, pos in _POSITIONS.items():
        if name in pos:
            v = _field(pos[name]).try_cast(typ)
            expr = F.when(F.col("layout") == layout, v) if expr is None else expr.when(F.col("layout") == layout, v)
    return expr


def _values_ok() -> Column:
    no_spaces = F.forall("__fields", lambda f: f == F.trim(f))
    ok = no_spaces & (_field(0) != "") & _int_ok(_field(1)) & _int_ok(_field(2)) & _int_ok(_field(3))
    per_layout = None
    for layout, pos in _POSITIONS.items():
        check = F.lit(True)
        for name, i in pos.items():
            whole = {"iteration": "int", "memory_kb": "bigint"}.get(name)
            check = check & (_int_ok(_field(i), whole) if whole else _dec_ok(_field(i)))
        per_layout = F.when(F.col("layout") == layout, check) if per_layout is None else \
            per_layout.when(F.col("layout") == layout, check)
    return ok & per_layout


def classify_raw_lines(log_lines: DataFrame, summaries: bool = False) -> DataFrame:
    """Every line of non-summary files with ``status``: good, empty, header or a reject reason.

    With ``summaries`` the lines of summary files stay too, as ``summary``.
    """
    lines = with_layout(clean_lines(log_lines))
    if not summaries:
        lines = lines.where(F.col("layout").isNull() | (F.col("layout") != "summary"))
    expected = F.when(F.col("layout") == "timing", 5).when(F.col("layout").isNotNull(), 7)
    fields = F.split(F.col("text"), ",", -1)
    status = (F.when(F.col("layout") == "summary", F.lit("summary"))
              .when(F.col("text") == "", F.lit("empty"))
              .when(F.col("layout").isNull(), F.lit("unknown_header"))
              .when(F.col("text") == header_layout_text(), F.lit("header"))
              .when(F.size("__fields") != expected, F.lit("field_count"))
              .when(~F.coalesce(_values_ok(), F.lit(False)), F.lit("bad_value"))
              .otherwise(F.lit("good")))
    return lines.withColumn("__fields", fields).withColumn("status", status)


def header_layout_text() -> Column:
    expr = None
    for layout in RAW_LAYOUTS:
        h = F.lit(header_line(layout))
        expr = F.when(F.col("layout") == layout, h) if expr is None else expr.when(F.col("layout") == layout, h)
    return expr


def raw_values() -> dict[str, Column]:
    """Typed values of a classified line; only those of good lines mean anything."""
    return {
        "experiment_id": experiment_from_path("file_name"), "layout": F.col("layout"), "scheduler": F.upper(_field(0)),
        "partitions": _field(1).try_cast("int"), "parallelism": _field(2).try_cast("int"),
        "shuffle_partitions": _field(3).try_cast("int"), "iteration": _layout_value("iteration", "int"),
        "time_s": _layout_value("time_s", "double"), "memory_kb": _layout_value("memory_kb", "bigint"),
        "cpu_delta": _layout_value("cpu_delta", "double")}


def typed_raw_rows(classified: DataFrame) -> DataFrame:
    """Good lines of raw result files as typed run rows."""
    return classified.where(F.col("status") == "good").select(
        "file_name", F.col("line_no").cast("int"), *[value.alias(name) for name, value in raw_values().items()])


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines of raw result files with the reason."""
    return (classified.where(~F.col("status").isin("good", "empty", "header"))
            .select("file_name", F.col("line_no").cast("int"), F.col("text").alias("line"),
                    F.col("status").alias("reason")))


def typed_summary_rows(log_lines: DataFrame) -> DataFrame:
    """Good lines of uploaded summary files as typed per-configuration means."""
    lines = with_layout(clean_lines(log_lines)).where(F.col("layout") == "summary") \
        .where(F.col("line_no") > 1).withColumn("__fields", F.split(F.col("text"), ",", -1))
    ok = ((F.size("__fields") == 6) & F.forall("__fields", lambda f: f == F.trim(f)) & (_field(0) != "")
          & _int_ok(_field(1)) & _int_ok(_field(2)) & _int_ok(_field(3)) & _dec_ok(_field(4)) & _dec_ok(_field(5)))
    stamp = F.regexp_extract("file_name", r"([^/]+)-results\.csv$", 1)
    return lines.where(F.coalesce(ok, F.lit(False))).select(
        "file_name", F.col("line_no").cast("int"), experiment_from_path("file_name").alias("experiment_id"),
        F.when(stamp == "", F.lit(None)).otherwise(stamp).alias("run_stamp"),
        F.upper(F.trim(_field(0))).alias("scheduler"),
        _field(1).try_cast("int").alias("partitions"), _field(2).try_cast("int").alias("parallelism"),
        _field(3).try_cast("int").alias("shuffle_partitions"),
        _field(4).try_cast("double").alias("avg_time_s"), _field(5).try_cast("double").alias("avg_cpu_delta"))
