"""Mix sources to target weights that change over the course of training.

Each source has a weight that runs in a straight line from its start to its
end value.  The area under that line is the source's share of the mix; the
documents of the source, in a shuffled but fixed order and repeated in whole
epochs, fill the share, and each copy is used at the training time when the
source's cumulative demand reaches it.  Sorting by that time gives the order
in which training reads the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweeplab.operators.ordered import null_safe_join, ordered_positions, ranged_frame, scan
from sweeplab.session import materialize

# (start, end) weights dealt to the sources in turn; the means are 5, 2 and 1.
RAMPS = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def ramps_in_turn(sources: DataFrame, ramps=RAMPS) -> DataFrame:
    """(source, start_weight, end_weight): ``ramps`` dealt to the sources by code point, null last."""
    turn = F.pmod(F.col("pos") - 1, F.lit(len(ramps)))
    pick = [F.element_at(F.array(*[F.lit(float(r[side])) for r in ramps]), (turn + 1).cast("int"))
            for side in (0, 1)]
    return (ordered_positions(sources.select("source").distinct(), [], [F.col("source").asc_nulls_last()])
            .select("source", pick[0].alias("start_weight"), pick[1].alias("end_weight")))


def source_targets(sizes: DataFrame, ramps: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Words wanted from each source: the size of all sources shared by weight.

    No target exceeds ``max_epochs`` times its source's size; what a source
    can't take is shared among the others by weight.  The shares are
    level * weight below the limits, so the search is for one number, the
    level; each pass is one aggregate over the per-source table and either
    finds sources over their limit or ends.  Empty sources get 0.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    rows = materialize(null_safe_join(sizes, ramps, ["source"], "left")
                       .withColumn("weight", F.coalesce(weight, F.lit(0.0)))
                       .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs))))
    total = float(rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("limit") <= F.col("weight") * F.lit(level)
        got = rows.agg(F.count_if(capped), F.sum(F.when(capped, F.col("limit")).otherwise(0.0)),
                       F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if got[0] == full or not got[2]:
            break
        full, level = got[0], max(level, (total - got[1]) / got[2])
    return rows.withColumn("target", F.least("limit", F.col("weight") * F.lit(level))).drop("weight", "limit")


def plan_mix(docs: DataFrame, ramps: DataFrame, max_epochs: int = 3) -> DataFrame:
    """How often and when the mix uses each document.

    ``docs`` has doc_id, source, size.  Returns one row per distinct
    (doc_id, source, size) with source_size, target, copies and ``times``,
    the training time (0 to 1) of every copy.  Rows that repeat all three are
    planned as one.  A copy is used when its middle word lies within the
    source's target, so a source misses its target by half a document at most.
    """
    sizes = materialize(docs.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("__rows")))
    words = F.col("size") * F.col("__rows")
    targets = source_targets(sizes.groupBy("source").agg(F.sum(words).alias("source_size")), ramps, max_epochs)
    order = [F.xxhash64("doc_id").asc(), F.col("doc_id").asc(), F.col("size").asc()]
    offsets = scan(ranged_frame(sizes, ["source"], order), ["source"], words, "sum", "__offset", inclusive=False)
    rows = null_safe_join(offsets.drop("__pid", "__mid"), targets, ["source"], "left")
    before = F.coalesce("__offset", F.lit(0))
    copies = F.ceil((F.col("target") - before - words / 2) / F.col("source_size"))
    copies = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_epochs), copies))).otherwise(0)

    def time_of(epoch):
        # Invert the area under the ramp: how far training is when demand has reached this copy.
        share = (epoch * F.col("source_size") + before) / F.col("target")
        a, b = F.col("start_weight"), F.col("end_weight")
        return (a + b) * share / (a + F.sqrt(a * a + (b * b - a * a) * share))

    epochs = F.filter(F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda e: e < F.col("copies"))
    return (rows.withColumn("copies", copies.cast("int")).withColumn("times", F.transform(epochs, time_of))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "times"))


def mix_documents(docs: DataFrame, size, ramps=RAMPS, max_epochs: int = 3) -> DataFrame:
    """The mix itself: every copy as a row of ``docs``, range-sorted by training time.

    ``docs`` needs doc_id and source; ``size`` is an expression for a
    document's words.  All columns of ``docs`` come back, under their names.
    """
    packed = docs.select("doc_id", "source", size.alias("size"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    plan = plan_mix(packed.select("doc_id", "source", "size"), ramps_in_turn(packed, ramps), max_epochs)
    used = plan.where("copies > 0").select("doc_id", "source", "size", "times")
    copies = (null_safe_join(packed, used, ["doc_id", "source", "size"])
              .select("row", F.explode("times").alias("time")))
    return copies.sort("time", F.xxhash64("row.doc_id")).select("row.*")


def mix_plan_by_document(docs: DataFrame, size, ramps=RAMPS, max_epochs: int = 3) -> DataFrame:
    """One row per document, in training order: doc_id, size, source_size, target, taken, first_time.

    ``taken`` counts the words the mix uses, repeats included; documents it
    leaves out come last, with 0 and a null time.  A null text has size 0.
    """
    sized = docs.select("doc_id", "source", size.alias("size"))
    sized = materialize(sized)
    plan = plan_mix(sized, ramps_in_turn(sized, ramps), max_epochs)
    rows = null_safe_join(sized, plan, ["doc_id", "source", "size"])
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       F.get("times", F.lit(0)).alias("first_time")).sort(F.col("first_time").asc_nulls_last(),
                                                                          F.xxhash64("doc_id"))
