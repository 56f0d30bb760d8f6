"""Jump consistent hashing: stable keys to shards without a ring table.

A key's shard is where a sequence of forward jumps, drawn from the key alone,
last lands below the shard count.  A larger count only lets the last jump
land in a new shard, so adding shards moves exactly the rows the new shards
need and never moves a row between old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.text import whole
from sweeplab.operators.ordered import ordered_positions

# Jumps tried for every row; a row needs about ln(shards) of them.  Rows that need more go on below.
USUAL_JUMPS = 40


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0..shards-1 of ``key`` (any hashable type; null is a key of its own).

    The draws are XXH64 of (key, jump number), 31 bits each.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33)
        after = F.floor((state["next"] + 1) * (F.lit(2.0 ** 31) / (draw + 1))).cast("long")
        return F.when(state["next"] < shards,
                      F.struct(state["next"].alias("at"), after.alias("next"))).otherwise(state)

    def jumps(state: Column, first: int, last: int) -> Column:
        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), state, jump)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    if shards <= USUAL_JUMPS:
        return jumps(start, 1, shards)["at"].cast("int")
    usual = jumps(start, 1, USUAL_JUMPS)
    # Every jump moves at least one shard on, so ``shards`` jumps always suffice.
    return F.when(usual["next"] >= shards, usual["at"]).otherwise(
        jumps(usual, USUAL_JUMPS + 1, shards)["at"]).cast("int")


def assign_shards(docs: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` by ``key``, and ``grown_shard``: where the row goes with one shard more."""
    return docs.withColumns({"shard": jump_shard(F.col(key), shards),
                             "grown_shard": jump_shard(F.col(key), shards + 1)})


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Documents by shard with a gapless ``slot`` inside each shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law,
    shard, slot, grown_shard.  A null text has no bytes and the checksum of
    an empty text; repeated rows share a shard and get slots of their own.
    Slots follow XXH64(doc_id), so a shard reads in a shuffled but stable
    order; range partitions number them, whatever a shard's size.
    """
    text = whole("text").cast("binary")
    sized = docs.select("doc_id", (F.octet_length(whole("text")).cast("long") + 1).alias("size"),
                        F.crc32(text).alias("text_crc32"))
    placed = assign_shards(sized, "doc_id", shards)
    order = [F.xxhash64("doc_id").asc(), F.col("doc_id").asc(), F.col("text_crc32").asc(), F.col("size").asc()]
    numbered = ordered_positions(placed, ["shard"], order, out="slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                           (F.col("slot") - 1).alias("slot"), "grown_shard")
