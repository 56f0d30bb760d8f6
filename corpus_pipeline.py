"""From raw documents to training tokens, in five stages.

Toxic and low-quality documents go, one document of each group of near
duplicates stays, the sources are mixed to their target weights, and the
texts of the mix become piece ids.  Each stage works on all that the one
before it kept; its result is stored, so a lost executor costs a part of one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.llm import mixing, pairwise_quality, piece_lattice, simhash, toxicity
from sweeplab.llm.jobs import default_piece_model
from sweeplab.llm.text import word_count
from sweeplab.session import work_dir
from sweeplab.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold, learned from all labels."""
    scored = toxicity.with_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(False), out="__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.THRESHOLD).drop("__toxicity")


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality reaches the threshold, learned from all labels."""
    scored = pairwise_quality.with_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(False), out="__quality")
    return scored.where(F.col("__quality") >= pairwise_quality.THRESHOLD).drop("__quality")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with fingerprints of four-word shingles at most four bits apart."""
    return simhash.keep_one_of_each(docs, width=4, max_distance=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that each source meets its target."""
    return mixing.mix_documents(docs, word_count("text"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and piece ids of every document of the mix."""
    return piece_lattice.encode(docs, default_piece_model())


STAGES = [
    ("toxicity", without_toxic),
    ("quality classifier", of_good_quality),
    ("SimHash near-dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
