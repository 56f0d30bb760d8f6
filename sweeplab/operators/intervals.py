"""Overlaps of timed intervals that share a key, such as runs on one host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def overlapping_pairs(intervals: DataFrame, keys: Sequence[str], slot_s: float) -> DataFrame:
    """Pairs (a, b) of ``intervals`` (keys, item, start_s, end_s) that share time, each pair once and a before b.

    Time is cut into slots of ``slot_s`` seconds and an interval goes into
    each slot that it touches, so a busy key is spread over as many groups as
    it has slots.  Two intervals may share several slots; they count in the
    one where the later of them starts.  Touching at one instant is no overlap.
    """
    first, last = F.floor(F.col("start_s") / slot_s), F.floor(F.col("end_s") / slot_s)
    dealt = intervals.withColumn("__slot", F.explode(F.sequence(first, last)))
    a, b = dealt.alias("a"), dealt.alias("b")
    same = F.col("a.__slot") == F.col("b.__slot")
    for k in keys:
        same &= F.col(f"a.{k}") == F.col(f"b.{k}")
    before = F.struct("a.start_s", "a.item") < F.struct("b.start_s", "b.item")
    overlap = (F.col("b.start_s") < F.col("a.end_s")) & (F.floor(F.col("b.start_s") / slot_s) == F.col("b.__slot"))
    return a.join(b, same & before & overlap).select(
        *[F.col(f"a.{k}").alias(k) for k in keys],
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in intervals.columns if c not in keys])


def fresh_seconds(item: str, start: str, end: str) -> Column:
    """Seconds of each interval that no earlier one of the same ``item`` covers; they add up to the length of the union."""
    earlier = Window.partitionBy(item).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    return F.greatest(F.lit(0.0), F.col(end) - F.greatest(F.col(start), F.coalesce(F.max(end).over(earlier), F.col(start))))
