"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweeplab.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (columns a, b); ids share a root exactly if links connect them.

    Each pass maps every id to the neighbour (or itself) that comes first in
    an order drawn anew, and replaces the links by links between those.  The
    number of ids still linked falls by a constant factor a pass, so long
    chains end after a logarithmic number of passes.  The result of every
    pass is a stored table, which a lost executor can't take away.  Which
    member becomes the root is arbitrary but the same in every run.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.where("a <> b").distinct())
    labels = edges.select(F.col("a").alias("id"), F.col("a").alias("root")).distinct()
    for turn in count():
        if edges.isEmpty():
            return labels
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("r"), F.col(c).alias("v"))
        first = F.least(F.min(rank("b")), F.first(rank("a")))["v"]
        to = materialize(edges.groupBy("a").agg(first.alias("to")))
        labels = materialize(labels.join(to.withColumnRenamed("a", "root"), "root", "left")
                             .select("id", F.coalesce("to", "root").alias("root")))
        ends = edges.join(to, "a").select("b", F.col("to").alias("new_a"))
        ends = ends.join(to.select(F.col("a").alias("b"), F.col("to").alias("new_b")), "b")
        edges = materialize(ends.where("new_a <> new_b")
                            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
