"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rel) -> None:
    ours = spark_df.collect()
    theirs = duck_rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_rel.columns]
    a, b = normalised(ours), normalised(theirs)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    assert a == b
