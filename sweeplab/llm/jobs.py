"""Jobs of (spark, base_dir): the operators of this package over whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweeplab.llm import (kneser_ney, licences, mixing, near_vectors, page_text, pairwise_quality, piece_lattice,
                          quality_rules, sharding, simhash, toxicity)
from sweeplab.llm.labelled import held_out
from sweeplab.llm.text import word_count
from sweeplab.sources.tables import read_table


def default_piece_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def training_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, in training order."""
    return mixing.mix_plan_by_document(read_table(spark, base_dir, "documents"), word_count("text"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard among 16, its slot there, and its shard once there are 17."""
    return sharding.shard_documents(read_table(spark, base_dir, "documents"), 16)


def licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences found in every document, as its whole text or as a line."""
    return licences.scan_licences(read_table(spark, base_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length, symbol and repetition counts of every document and whether the rules keep it."""
    return quality_rules.apply_rules(read_table(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicate texts for every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"), width=4, max_distance=4)


def toxicity_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; ``held_out`` marks the other third."""
    unseen = held_out(3, 1)
    scored = toxicity.with_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"),
                                    unseen, out="score")
    return scored.select("doc_id", unseen.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; ``held_out`` marks the other fifth."""
    unseen = held_out(5, 0)
    scored = pairwise_quality.with_quality(read_table(spark, base_dir, "documents"),
                                           read_table(spark, base_dir, "labels"), unseen, out="score")
    return scored.select("doc_id", unseen.alias("held_out"), "score",
                         (F.col("score") >= pairwise_quality.THRESHOLD).cast("int").alias("predicted"))


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding: cosine 0.95 or more."""
    return near_vectors.near_vectors(read_table(spark, base_dir, "embeddings"), 0.95)


def document_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 probability of every document under a model of six sevenths of them; ``held_out`` marks the others."""
    unseen = held_out(7, 2)
    scores = kneser_ney.score_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"), ~unseen)
    return scores.select("doc_id", unseen.alias("held_out"), *scores.columns[1:])


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and the CRC-32 of the text that they decode to."""
    model_file = model_file or default_piece_model()
    encoded = piece_lattice.encode(read_table(spark, base_dir, "documents"), model_file)
    return piece_lattice.decode(encoded, model_file, out="decoded").select(
        "doc_id", "ids", F.size("ids").alias("n_pieces"), F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    read = page_text.with_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return read.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
