"""Runnable corpus jobs ``job(spark, root)`` over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm import (alignment, collocations, language, mixing, neighbours, ngram_join, packing, quality, repeats, scoring,
                            secret_scan, sharding)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with no shard above the byte limit."""
    return sharding.shards(_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality.quality_report(_documents(spark, root))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under a word and a byte model of the corpus."""
    return scoring.document_scores(_documents(spark, root))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, tokens, access keys and long hexadecimal strings in every document."""
    return secret_scan.secret_report(_documents(spark, root))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from its text alone."""
    return language.language_report(_documents(spark, root))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1024 tokens."""
    return packing.packed_pieces(_documents(spark, root))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_join.near_duplicates(_documents(spark, root))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix to target weights takes."""
    return mixing.mixture_report(_documents(spark, root))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return collocations.collocations(_documents(spark, root))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in passages of 400 bytes that repeat, and the hash of what is left."""
    found = repeats.without_repeats(_documents(spark, root))
    return found.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.aligned_documents(_documents(spark, root))
